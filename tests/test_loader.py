"""Loader plans against plain-Python statements of the same rules, plus hand-built cases."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

import brute_force as bf
from shelfmark.operators.normalize import normalize_volumes
from shelfmark.operators.reject import reject_rows
from shelfmark.schema import BOOK_COLUMNS, RESULT_PAGES_SCHEMA
from shelfmark.sources.catalog import catalog_scan
from shelfmark.sources.pages import page_items
from shelfmark.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _catalog_rows(df) -> dict:
    return {r["book_id"]: r.asDict() for r in df.collect()}


def _same_catalog(got: dict, want: dict) -> None:
    assert set(got) == set(want)
    for bid, w in want.items():
        g = got[bid]
        for c in BOOK_COLUMNS:
            gv, wv = g[c], w[c]
            if isinstance(wv, float):
                wv = Decimal(repr(wv))
            assert gv == wv, (bid, c, gv, wv)


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_matches_rules(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {
        tuple(r[k] for k in bf.ARRIVAL): r.asDict()
        for r in normalize_volumes(read_table(spark, tables, "volumes")).collect()
    }
    want = {}
    for r in bf.table(tables, "volumes"):
        want.setdefault(tuple(r[k] for k in bf.ARRIVAL), bf.flatten(r))
    assert set(got) == set(want)
    for k, w in want.items():
        for c, v in w.items():
            if not c.startswith("_"):
                assert got[k][c] == v, (k, c, got[k][c], v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_rows_match_rules(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {tuple(r[:4]): r["reason"] for r in reject_rows(read_table(spark, tables, "volumes")).collect()}
    want = {}
    for r in bf.table(tables, "volumes"):
        why = bf.reason(bf.flatten(r))
        if why is not None:
            want[tuple(r[k] for k in bf.ARRIVAL)] = why
    assert got == want
    assert len(want) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_items_match_rules(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = sorted(
        tuple(r) for r in page_items(read_table(spark, tables, "result_pages")).collect()
    )
    want = sorted(t[:5] for t in bf.page_items(bf.table(tables, "result_pages")))
    assert got == want
    assert len(want) > 0


# ---------------------------------------------------------------- hand-built cases
def _page(batch, term, start, status, items=None, body=None, size=40):
    if body is None and status is not None and items is not None:
        body = json.dumps({"kind": "books#volumes", "items": [{"id": f"{term}-{start}-{i}"} for i in range(items)]})
    return (1, batch, term, start, size, status, body, None, None)


def test_pagination_stop_rules(spark):
    pages = [
        # 25 full pages and a 26th beyond the offset limit
        *[_page(1, "full", s, 200, 40) for s in range(0, 1040, 40)],
        # 40, 7, [40]
        _page(1, "short", 0, 200, 40), _page(1, "short", 40, 200, 7), _page(1, "short", 80, 200, 40),
        # 40, no items key, [40]
        _page(1, "noitems", 0, 200, 40), _page(1, "noitems", 40, 200, body='{"kind": "x"}'),
        _page(1, "noitems", 80, 200, 40),
        # 40, status 429, [40]
        _page(1, "limited", 0, 200, 40), _page(1, "limited", 40, 429, body='{"error": 1}'),
        _page(1, "limited", 80, 200, 40),
        # 40 then an exception
        _page(1, "raised", 0, 200, 40), _page(1, "raised", 40, None),
        # 40 then truncated JSON (made up for the test)
        _page(1, "broken", 0, 200, 40), _page(1, "broken", 40, 200, body='{"items": [{"id": "x"'),
        # 7 then an exception that is never reached
        _page(1, "early", 0, 200, 7), _page(1, "early", 40, None),
        # a gap: offset 40 missing
        _page(1, "gap", 0, 200, 40), _page(1, "gap", 80, 200, 40),
        # exact copy of a page
        _page(1, "copy", 0, 200, 3), _page(1, "copy", 0, 200, 3),
    ]
    df = spark.createDataFrame(pages, RESULT_PAGES_SCHEMA)
    got = {}
    for r in page_items(df).collect():
        got[r["search_key"]] = got.get(r["search_key"], 0) + 1
    assert got == {"full": 1000, "short": 47, "noitems": 40, "limited": 40, "early": 7, "gap": 40, "copy": 3}


def _vol(seq, vid, title, authors, rating, count, pages, retail, year):
    v = {"title": title, "authors": authors, "averageRating": rating, "ratingsCount": count,
         "pageCount": pages, "publishedDate": year}
    s = {"retailPrice": None if retail is None else {"amount": retail, "currencyCode": "USD"}}
    return {"batch_id": 1, "search_key": "t", "start_index": 0, "position": seq, "id": vid,
            "volumeInfo": v, "saleInfo": s, "landed_at": None}
