"""The catalog scan: every report starts from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.schema import BOOKS_SCHEMA
from shelfmark.sources.tables import read_parquet_checked


# DuckDB statement of the scan: every stored row and column, unchanged.
CATALOG_SCAN_SQL = "SELECT * FROM books"


def catalog_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored catalog snapshot with the fixed 24-column schema.

    Values come back unchanged: NULL stays NULL, '' stays '', text is neither
    trimmed nor case-changed.  The stored schema is checked first; a column
    stored with another type raises ``SchemaMismatch``.  Filters and column
    selections applied by callers reach the Parquet scan.
    """
    return read_parquet_checked(spark, path, BOOKS_SCHEMA)


def catalog_from_jdbc(spark: SparkSession, url: str, table: str = "books", **options) -> DataFrame:
    """Read an existing catalog kept in a SQL database through JDBC.

    Connection properties (user, password, driver, partitioning) come from the
    caller; none are stored here.  The result is cast to the catalog schema.
    """
    from pyspark.sql import functions as F

    raw = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in BOOKS_SCHEMA.fields])


def create_catalog(spark: SparkSession, path: str, rows: DataFrame | None = None) -> DataFrame:
    """Create a catalog table at ``path`` with the fixed schema, optionally filled with ``rows``.

    Fails if the table exists.  ``rows`` must carry the 24 catalog columns;
    they are cast to the catalog types.  Returns the new table's scan.
    """
    from pyspark.sql import functions as F

    if rows is None:
        rows = spark.createDataFrame([], BOOKS_SCHEMA)
    typed = rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in BOOKS_SCHEMA.fields])
    typed.write.mode("errorifexists").parquet(path)
    return catalog_scan(spark, path)
