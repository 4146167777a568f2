"""Column expressions shared by the reports and the loader.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from shelfmark.functions.columns import (
    exact_mean,
    four_digit_year,
    identifier_elements,
    normalize_text,
    split_list,
    trim_space,
    utf8_bytes,
    year_num,
)

__all__ = [
    "exact_mean",
    "four_digit_year",
    "identifier_elements",
    "normalize_text",
    "split_list",
    "trim_space",
    "utf8_bytes",
    "year_num",
]
