"""Change detection along an order, without gathering a key into one task.

``changed_rows`` keeps the first row of every key and each later row whose
values differ from the row before it (same key, in order).  A window
partitioned by key would order all rows of a key in one task, so a key
holding a third of the data would stall one executor.  Instead the rows are
range-partitioned on (key, order) -- a hot key spreads over many ranges --
and sorted within each range; each range compares neighbouring rows with
vectorized Arrow functions, and the first row of each range is settled against the
last row of the range before it (one row per range, broadcast).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.session import StageWriter

# Task code ships to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Kinds of rows the per-range pass emits.
KEPT, BOUNDARY, LAST = 0, 1, 2


def _mark(batches):
    """Rows whose ``_state`` differs from the row before, each range's first row and its last."""
    prev = tail = None
    for batch in batches:
        if not batch.num_rows:
            continue
        state = batch.column("_state")
        before = pa.concat_arrays([pa.array([prev], state.type), state.slice(0, batch.num_rows - 1)])
        changed = pc.fill_null(pc.not_equal(state, before), True)
        kinds = np.full(batch.num_rows, KEPT, np.int32)
        if prev is None:
            kinds[0] = BOUNDARY
        prev, tail = state[-1].as_py(), batch.slice(batch.num_rows - 1)
        yield batch.append_column("_kind", pa.array(kinds)).filter(changed)
    if tail is not None:
        yield tail.append_column("_kind", pa.array([LAST], pa.int32()))


def changed_rows(df: DataFrame, key: str, order: list[str], values: list[str], ranges: int | None = None) -> DataFrame:
    """First row per ``key`` plus every row whose ``values`` differ from the previous row of its key.

    One pass over range-partitioned, sorted rows emits the rows that differ
    from their predecessor within the range, each range's first row (settled
    later) and each range's last row; that pass is written once under the
    shared folder, because range bounds are sampled per execution and every
    later step must see the same ranges.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [key, *order, *[c for c in df.columns if c not in (key, *order)]]
    ranged = (
        df.select(*cols)
        .repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in (key, *order)])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in (key, *order)])
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_state", F.to_json(F.struct(key, *values)))
    )
    out_schema = T.StructType(list(ranged.schema.fields) + [T.StructField("_kind", T.IntegerType())])
    marked = StageWriter(spark, "changes")(ranged.mapInArrow(_mark, out_schema))
    # one row per non-empty range; the range before a boundary is the nearest
    # non-empty one
    last = marked.filter(F.col("_kind") == LAST).select("_range", "_state")
    prior = last.select("_range", F.lag("_state").over(Window.orderBy("_range")).alias("_prev"))
    inner = marked.filter(F.col("_kind") == KEPT)
    settled = marked.filter(F.col("_kind") == BOUNDARY).join(F.broadcast(prior), "_range", "left")
    kept_edges = settled.filter(~F.equal_null("_prev", "_state")).drop("_prev")
    return inner.unionByName(kept_edges).drop("_range", "_state", "_kind")
