"""Load, page and volume-history analyses against DuckDB statements and plain-Python rules."""

from __future__ import annotations

import os

import pytest

import brute_force as bf
from shelfmark.plans import load_analysis as la
from shelfmark.sources.catalog import catalog_scan
from shelfmark.sources.tables import read_table

from conftest import duck, rows_equal


def _t(spark, tables, name):
    if name == "books":
        return catalog_scan(spark, os.path.join(tables, "books.parquet"))
    return read_table(spark, tables, name)


CASES = {
    "fetch_plan": (la.fetch_plan, ["search_terms"], la.FETCH_PLAN_SQL),
    "batch_status_summary": (
        la.batch_status_summary, ["load_batches", "result_pages", "volumes"], la.BATCH_STATUS_SUMMARY_SQL),
    "search_term_variants": (la.search_term_variants, ["search_terms"], la.SEARCH_TERM_VARIANTS_SQL),
    "stale_terms": (la.stale_terms, ["search_terms", "result_pages"], la.STALE_TERMS_SQL),
    "late_volume_rows": (la.late_volume_rows, ["volumes", "load_batches"], la.LATE_VOLUME_ROWS_SQL),
    "new_vs_known_per_batch": (la.new_vs_known_per_batch, ["volumes", "books"], la.NEW_VS_KNOWN_PER_BATCH_SQL),
    "rating_history": (la.rating_history, ["volumes"], la.RATING_HISTORY_SQL),
    "price_history": (la.price_history, ["volumes"], la.PRICE_HISTORY_SQL),
    "rating_growth": (la.rating_growth, ["volumes"], la.RATING_GROWTH_SQL),
    "term_book_overlap": (la.term_book_overlap, ["volumes"], la.TERM_BOOK_OVERLAP_SQL),
    "publisher_book_counts": (la.publisher_book_counts, ["volumes"], la.PUBLISHER_BOOK_COUNTS_SQL),
    "author_year_multi_publisher": (
        la.author_year_multi_publisher, ["volumes"], la.AUTHOR_YEAR_MULTI_PUBLISHER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    fn, inputs, sql = CASES[name]
    tables = os.path.join(data_root, folder)
    got = fn(*[_t(spark, tables, t) for t in inputs]).collect()
    want = duck(tables).execute(sql).fetchall()
    rows_equal(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_term_fetch_summary_matches_rules(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    pages = bf.table(tables, "result_pages")
    uniq = {}
    for p in pages:
        uniq.setdefault((p["batch_id"], p["search_key"], p["start_index"]), p)
    want = {}
    for (b, t, s), p in uniq.items():
        w = want.setdefault(t, {"loads": set(), "pages": 0, "ok": 0, "rl": 0, "failed": 0, "items": 0,
                                "ids": set(), "last": None})
        w["loads"].add(b)
        w["pages"] += 1
        w["ok"] += p["status"] == 200
        w["rl"] += p["status"] == 429
        w["failed"] += p["status"] is None
        w["last"] = p["fetched_at"] if w["last"] is None else max(w["last"], p["fetched_at"])
    for b, t, s, i, iid, _ in bf.page_items(pages):
        want[t]["items"] += 1
        if iid is not None:
            want[t]["ids"].add(iid)
    got = {r["search_key"]: r for r in la.term_fetch_summary(read_table(spark, tables, "result_pages")).collect()}
    assert set(got) == set(want)
    for t, w in want.items():
        g = got[t]
        assert (g.loads, g.pages, g.ok_pages, g.rate_limited, g.failed, g.kept_items, g.distinct_books) == (
            len(w["loads"]), w["pages"], w["ok"], w["rl"], w["failed"], w["items"], len(w["ids"]))
        assert g.last_fetched_at.replace(tzinfo=None) == w["last"].replace(tzinfo=None)


def test_term_overlap_blocks_a_popular_id(spark):
    # one id under 300 terms, the rest under few (made up for the test)
    rows = [(f"t{i:03d}", "hot") for i in range(300)]
    rows += [(f"t{i:03d}", f"id{j}") for i in range(0, 300, 50) for j in range(6)]
    rows += [("t001", f"id{j}") for j in range(6)]
    vols = spark.createDataFrame(rows, "search_key string, id string")
    got = {(r.term_a, r.term_b): r.shared for r in la.term_book_overlap(vols, min_shared=2, block=16).collect()}
    sets = {}
    for t, i in rows:
        sets.setdefault(t, set()).add(i)
    want = {}
    terms = sorted(sets)
    for x in range(len(terms)):
        for y in range(x + 1, len(terms)):
            s = len(sets[terms[x]] & sets[terms[y]])
            if s >= 2:
                want[(terms[x], terms[y])] = s
    assert got == want
