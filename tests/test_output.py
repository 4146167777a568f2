"""Report lookup, serial numbers, CSV round trip and running all reports."""

from __future__ import annotations

import os

import pytest

from shelfmark.plans import output
from shelfmark.plans.reports import REPORTS, UnknownReport, run_report
from shelfmark.sources.catalog import catalog_scan


def test_unknown_report_is_an_error(spark, data_root):
    books = catalog_scan(spark, os.path.join(data_root, "sf0.001", "books.parquet"))
    with pytest.raises(UnknownReport):
        run_report(books, "no_such_report")
    assert run_report(books, "format_counts").count() >= 1


def test_csv_round_trip_keeps_blank_null_and_punctuation(spark, scratch):
    rows = [("", 11), (None, 12), ('Ann, "Jr."\nsecond line', 13), ("plain", 14)]
    df = spark.createDataFrame(rows, "publisher string, book_count bigint")
    back = output.export_csv(df, os.path.join(scratch, "out"))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    header = [f for f in os.listdir(os.path.join(scratch, "out")) if f.endswith(".csv")]
    with open(os.path.join(scratch, "out", header[0])) as fh:
        assert fh.readline().strip() == "publisher,book_count"


def test_export_of_prolific_publishers(spark, data_root, scratch):
    books = catalog_scan(spark, os.path.join(data_root, "odd", "books.parquet"))
    result = run_report(books, "prolific_publishers")
    back = output.export_csv(result, os.path.join(scratch, "pp"))
    assert sorted(back.collect(), key=str) == sorted(result.collect(), key=str)


@pytest.mark.parametrize("small", [True, False])
def test_serial_numbers_are_gapless(spark, data_root, small):
    books = catalog_scan(spark, os.path.join(data_root, "sf0.01", "books.parquet"))
    res = run_report(books, "title_keyword")
    got = output.numbered(res, ["book_title", "author", "year"], small=small).collect()
    assert [r["S.No"] for r in got] == list(range(1, len(got) + 1)) or sorted(r["S.No"] for r in got) == list(
        range(1, len(got) + 1))
    ordered = sorted(got, key=lambda r: r["S.No"])
    keys = [(r.book_title, r.author or "", r.year or "") for r in ordered]
    assert keys == sorted(keys)


def test_run_all_reports_writes_each(spark, data_root, scratch):
    books = catalog_scan(spark, os.path.join(data_root, "sf0.001", "books.parquet"))
    got = {r.report: r.rows for r in output.run_all_reports(books, os.path.join(scratch, "all")).collect()}
    assert set(got) == set(REPORTS)
    assert got["format_counts"] >= 1


def test_create_catalog_has_fixed_schema_and_refuses_overwrite(spark, data_root, scratch):
    from pyspark.sql.utils import AnalysisException

    from shelfmark.schema import BOOKS_SCHEMA
    from shelfmark.sources.catalog import create_catalog

    path = os.path.join(scratch, "books")
    empty = create_catalog(spark, path)
    assert empty.count() == 0
    assert [(f.name, f.dataType) for f in empty.schema.fields] == [(f.name, f.dataType) for f in BOOKS_SCHEMA.fields]
    with pytest.raises(AnalysisException):
        create_catalog(spark, path)


def test_catalog_scan_refuses_other_types(spark, scratch):
    from shelfmark.sources.catalog import catalog_scan
    from shelfmark.sources.tables import SchemaMismatch

    path = os.path.join(scratch, "wrong")
    spark.createDataFrame([("a", 1.5)], "book_id string, averageRating double").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        catalog_scan(spark, path)


def test_numbered_report_follows_report_order(spark, data_root):
    from shelfmark import jobs

    tables = os.path.join(data_root, "sf0.01")
    got = sorted(jobs.numbered_report(spark, tables).collect(), key=lambda r: r["S.No"])
    report = run_report(catalog_scan(spark, os.path.join(tables, "books.parquet")), "title_keyword").collect()
    assert [r["S.No"] for r in got] == list(range(1, len(report) + 1))
    assert [tuple(r)[1:] for r in got] == [tuple(r) for r in report]


def test_catalog_scan_returns_stored_values_unchanged(spark, data_root):
    import pyarrow.parquet as pq

    path = os.path.join(data_root, "odd", "books.parquet")
    want = sorted(tuple(r.values()) for r in pq.read_table(path).to_pylist())
    got = sorted(tuple(r) for r in catalog_scan(spark, path).collect())
    assert len(got) == len(want)
    assert got == want
