"""Reading the stored tables with their declared schemas.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every read checks the stored schema against the declared one (from the
footers, no data scan) so that a column stored with another type fails
loudly instead of being cast silently; the checked scan itself is returned,
so a large folder is listed once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfmark.schema import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType))
    return dt


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    have = {f.name: _strip_nullability(f.dataType) for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != _strip_nullability(f.dataType):
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parquet_checked(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Scan Parquet at ``path``, checked against ``declared``, with its columns in declared order."""
    scan = spark.read.parquet(path)
    check_schema(scan.schema, declared, path)
    return scan.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a table folder, schema-checked."""
    return read_parquet_checked(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])
