"""Report output: serial numbers, CSV export, and running every report at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.plans.reports import REPORTS
from shelfmark.session import StageWriter, join_path

# CSV settings that keep every text as it is. NULL is written as the NUL
# character, which no stored text consists of, so it differs from '' and all else.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\0",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}


def numbered(result: DataFrame, order_by: list[str] | None = None, small: bool = False) -> DataFrame:
    """Put a 1-based ``S.No`` column first, in result order.

    ``small`` results (a top-k) are numbered with one window.  Otherwise rows
    are range-partitioned on the order keys and sorted within each range;
    each row's place in its range comes from ``monotonically_increasing_id``
    (consecutive within a partition), that numbering is written once under
    the shared folder -- range bounds are sampled per execution, so it must
    not be recomputed -- and each range is shifted by the sizes of the ranges
    before it (one row per range, broadcast).  No task sees every row.
    """
    keys = [F.col(c).asc_nulls_first() for c in (order_by or result.columns)]
    if small:
        return result.select(F.row_number().over(Window.orderBy(*keys)).alias("S.No"), *result.columns)
    part = F.spark_partition_id()
    ranged = (
        result.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", part)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33) + 1)
    )
    tagged = StageWriter(result.sparkSession, "numbered")(ranged)
    sizes = tagged.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local")).alias("S.No"), *result.columns
    )


def export_csv(result: DataFrame, path: str) -> DataFrame:
    """Write ``result`` as a CSV folder with a header row and return it read back."""
    result.write.options(**CSV_OPTIONS).csv(path)
    return read_csv(result.sparkSession, path, result.schema)


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def run_all_reports(books: DataFrame, folder: str) -> DataFrame:
    """Evaluate every report over one cached scan and write each result as Parquet under its name.

    The long texts that no report reads are not cached.
    Returns one row per report: its name, the folder written and the row count.
    """
    cached = books.drop("book_description", "industryIdentifiers", "imageLinks", "buyLink").cache()
    try:
        rows = []
        for name, report in REPORTS.items():
            out = join_path(folder, name)
            report(cached).write.parquet(out)
            rows.append((name, out))
    finally:
        cached.unpersist()
    spark = books.sparkSession
    counts = [
        (name, out, spark.read.parquet(out).count()) for name, out in rows
    ]
    return spark.createDataFrame(counts, "report string, path string, rows bigint")


# DuckDB statement of the serial-numbered title-keyword report.
NUMBERED_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY book_title, book_id) AS "S.No", book_title, book_authors AS author, year
FROM books WHERE contains(book_title, 'Science')
"""
