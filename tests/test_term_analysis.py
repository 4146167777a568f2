"""Term analyses, the work catalog, its versions and searches, compared with DuckDB statements."""

from __future__ import annotations

import os

import pytest

from shelfmark import jobs
from shelfmark.plans import catalog_analysis as ca
from shelfmark.plans import graphs as gr
from shelfmark.plans import load_analysis as la
from shelfmark.plans import term_analysis as ta

from conftest import duck, rows_equal

CASES = {
    "term_price_spread": (jobs.term_price_spread, ta.TERM_PRICE_SPREAD_SQL),
    "term_exclusive_books": (jobs.term_exclusive_books, ta.TERM_EXCLUSIVE_BOOKS_SQL),
    "unfinished_terms": (jobs.unfinished_terms, ta.UNFINISHED_TERMS_SQL),
    "backfill_search_keys": (jobs.backfill_search_keys, ta.BACKFILL_SEARCH_KEYS_SQL),
    "isbn_conflicts": (jobs.isbn_conflicts, ca.ISBN_CONFLICTS_SQL),
    "catalog_search": (jobs.catalog_search, ca.CATALOG_SEARCH_SQL),
    "catalog_sql": (jobs.catalog_sql, jobs.BOOKS_PER_LANGUAGE),
    "catalog_versions": (jobs.catalog_versions, la.CATALOG_VERSIONS_SQL),
    "work_catalog": (jobs.work_catalog, gr.WORK_CATALOG_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = os.path.join(data_root, folder)
    got = job(spark, tables).collect()
    assert got
    rows_equal(got, duck(tables).execute(sql).fetchall(), ordered=name == "catalog_search")


def test_a_query_without_words_finds_nothing(spark, data_root):
    assert jobs.catalog_search(spark, os.path.join(data_root, "odd"), "...").collect() == []


def test_current_versions_are_the_loaded_catalog(spark, data_root):
    tables = os.path.join(data_root, "odd")
    columns = ["book_id", "book_title", "book_authors", "averageRating", "ratingsCount"]
    current = jobs.catalog_versions(spark, tables).filter("valid_to IS NULL").select(columns)
    assert sorted(map(str, current.collect())) == sorted(map(str, jobs.catalog_upsert(spark, tables).select(columns).collect()))
