"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and a job of
(spark, tables_dir) that applies it to the stored tables.  Missing texts
count as empty unless an operator says otherwise, extra columns of the input
are ignored or passed on untouched, and an empty table gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Python task code here ships to executors by value, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
