"""Rules that hold exactly: valid bodies, equal means, restarts, large counts, lossless export."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfmark import jobs
from shelfmark.functions import exact_mean, four_digit_year
from shelfmark.operators.ordered import changed_rows
from shelfmark.plans.output import export_csv
from shelfmark.sources.pages import page_items, parse_pages
from shelfmark.sources.search import _ends
from shelfmark.sources.tables import read_table
from shelfmark.streaming import streams


@pytest.mark.parametrize(
    "body, kind",
    [("", 0), ("{} x", 0), ("{'items': []}", 0), ('{"items": [', 0), (None, 0), ("[]", 2), ('{"items": null}', 2), ("{}", 2)],
)
def test_bodies_are_judged_strictly(spark, body, kind):
    page = spark.createDataFrame([(200, body)], "status int, body string")
    row = parse_pages(page).first()
    assert (row["kind"], row["items"]) == (kind, [])
    assert _ends(200, body, 10)


def test_equal_means_from_different_counts_are_equal(spark):
    rows = [("a", Decimal("4.10"))] + [("b", Decimal("4.10"))] * 3
    got = spark.createDataFrame(rows, "k string, v decimal(3,2)").groupBy("k").agg(exact_mean("v").alias("m")).collect()
    assert {r["m"] for r in got} == {4.1}


def test_year_with_a_line_break_is_no_year(spark):
    years = spark.createDataFrame([("2010",), ("2010\n",)], "y string").select(four_digit_year("y").alias("y")).collect()
    assert [r["y"] for r in years] == [2010, None]


def test_changes_between_large_counts_are_seen(spark):
    rows = [("a", 1, 2**53), ("a", 2, 2**53 + 1), ("a", 3, 2**53 + 1), ("a", 4, None), ("b", 1, None)]
    got = changed_rows(spark.createDataFrame(rows, "k string, n int, v bigint"), "k", ["n"], ["v"]).collect()
    assert sorted((r["k"], r["n"], r["v"]) for r in got if r["v"]) == [("a", 1, 2**53), ("a", 2, 2**53 + 1)]
    assert len(got) == 4


def test_export_keeps_every_text(spark, scratch):
    rows = [(" A",), ("A ",), ("\\N",), ("",), (None,), ('"',), ("a\nb",), ("a,b",)]
    table = spark.createDataFrame(rows, "t string").withColumn("n", F.lit(1))
    back = export_csv(table, os.path.join(scratch, "csv"))
    assert sorted(back.collect(), key=str) == sorted(table.collect(), key=str)


def test_pages_that_arrive_after_a_restart_count(spark, data_root, scratch):
    pages = read_table(spark, os.path.join(data_root, "sf0.01"), "result_pages")
    landing, out, state = (os.path.join(scratch, x) for x in ("landing", "out", "state"))
    pages.filter("page_id % 3 > 0").write.parquet(landing)
    streams.stream_page_items(spark, landing + "/", out, state)
    pages.filter("page_id % 3 = 0").write.mode("append").parquet(landing)
    got, want = streams.stream_page_items(spark, landing + "/", out, state), page_items(pages)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_unfinished_marker_does_not_stop_a_restart(spark, data_root, scratch):
    tables, state = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "state")
    os.makedirs(os.path.join(state, "progress", "00000000-stopped", "_temporary"))
    first = jobs.resume_ingest_after_stop(spark, tables, state)
    again = jobs.resume_ingest_after_stop(spark, tables, state)
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
