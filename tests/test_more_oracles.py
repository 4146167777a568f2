"""Scan, normalizer, refusal rules and serial numbers compared with DuckDB statements."""

from __future__ import annotations

import os

import pytest

from shelfmark import jobs
from shelfmark.operators.normalize import NORMALIZE_VOLUMES_SQL, normalize_step_sql
from shelfmark.operators.reject import REJECT_ROWS_SQL
from shelfmark.plans.output import NUMBERED_REPORT_SQL
from shelfmark.sources.catalog import CATALOG_SCAN_SQL

from conftest import duck, rows_equal

CASES = {
    "catalog_scan": (jobs.catalog_scan, CATALOG_SCAN_SQL, False),
    "normalize_volumes": (jobs.normalize_volumes, NORMALIZE_VOLUMES_SQL, False),
    "join_lists": (jobs.join_lists, normalize_step_sql("book_authors", "categories"), False),
    "format_identifiers": (jobs.format_identifiers, normalize_step_sql("industryIdentifiers"), False),
    "extract_year": (jobs.extract_year, normalize_step_sql("year"), False),
    "reject_rows": (jobs.reject_rows, REJECT_ROWS_SQL, False),
    "numbered_report": (jobs.numbered_report, NUMBERED_REPORT_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    fn, sql, ordered = CASES[name]
    tables = os.path.join(data_root, folder)
    rows_equal(fn(spark, tables).collect(), duck(tables).execute(sql).fetchall(), ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_upsert_matches_duckdb(spark, data_root, folder):
    from shelfmark.operators.upsert import CATALOG_UPSERT_SQL

    tables = os.path.join(data_root, folder)
    rows_equal(jobs.catalog_upsert(spark, tables).collect(), duck(tables).execute(CATALOG_UPSERT_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_items_match_duckdb(spark, data_root, folder):
    from shelfmark.sources.pages import PAGE_ITEMS_SQL

    tables = os.path.join(data_root, folder)
    rows_equal(jobs.page_items(spark, tables).collect(), duck(tables).execute(PAGE_ITEMS_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_term_fetch_summary_matches_duckdb(spark, data_root, folder):
    from shelfmark.plans.load_analysis import TERM_FETCH_SUMMARY_SQL

    tables = os.path.join(data_root, folder)
    rows_equal(jobs.term_fetch_summary(spark, tables).collect(), duck(tables).execute(TERM_FETCH_SUMMARY_SQL).fetchall())


@pytest.mark.parametrize("name", ["isbn_work_clusters", "coauthor_components"])
def test_components_match_duckdb(spark, data_root, name):
    from shelfmark.plans import graphs

    tables = os.path.join(data_root, "sf0.01")
    sql = {"isbn_work_clusters": graphs.ISBN_WORK_CLUSTERS_SQL, "coauthor_components": graphs.COAUTHOR_COMPONENTS_SQL}
    rows_equal(getattr(jobs, name)(spark, tables).collect(), duck(tables).execute(sql[name]).fetchall())
