"""The catalog kept across runs: any spread of the landed rows over runs gives the catalog of one run."""

from __future__ import annotations

import json
import os

import pytest

import brute_force as bf
from shelfmark.plans import sync
from shelfmark.schema import BOOKS_SCHEMA, RESULT_PAGES_SCHEMA, VOLUMES_SCHEMA
from shelfmark.sources.catalog import catalog_scan
from shelfmark.sources.tables import read_table
from test_loader import _catalog_rows, _same_catalog, _vol


def _expected(tables: str) -> dict:
    """Books after both feeds in order of arrival, an item of a page before a volume row of the same place."""
    landed = [(0, {"batch_id": b, "search_key": t, "start_index": s, "position": i, "flat": bf.flatten(item)})
              for b, t, s, i, _, item in bf.page_items(bf.table(tables, "result_pages")) if isinstance(item, dict)]
    landed += [(1, row) for row in bf.volumes_landed(tables)]
    rows = [row for _, row in sorted(landed, key=lambda x: (*[x[1][k] for k in bf.ARRIVAL], x[0]))]
    return bf.upsert(bf.table(tables, "books"), rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_spread_over_runs_gives_the_same_catalog(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    books = catalog_scan(spark, os.path.join(tables, "books.parquet"))
    volumes, pages = read_table(spark, tables, "volumes"), read_table(spark, tables, "result_pages")
    parts = 3
    spread = [
        [f"pmod(xxhash64({keys}), {parts}) = {part}" for part in range(parts)]
        for keys in ("batch_id, search_key, start_index, position", "batch_id, search_key, start_index")
    ]
    nothing = books.limit(0)
    for part in range(parts):
        # the catalog to start from serves the first run only; the last run also merges the kept tables
        kept = sync.sync_catalog(
            spark, scratch, nothing if part else books, volumes.filter(spread[0][part]), pages.filter(spread[1][part]),
            merge_after=2,
        )
    _same_catalog(_catalog_rows(kept), _expected(tables))
    again = sync.sync_catalog(spark, scratch, nothing, volumes, pages)
    assert sorted(again.inputFiles()) == sorted(kept.inputFiles())


def _page(term, start, ids, status=200, body=None):
    """A made-up page of two items a page."""
    items = [{"id": i, "volumeInfo": {"title": f"{term}-{start}"}} for i in ids]
    return (1, 1, term, start, 2, status, body or json.dumps({"items": items}), None, None)


def _titles(catalog) -> dict:
    return {r["book_id"]: r["book_title"] for r in catalog.collect()}


def test_late_pages_add_and_take_back_items(spark, scratch):
    books = spark.createDataFrame([("known", *[None] * 23)], BOOKS_SCHEMA)
    no_books, no_volumes = books.limit(0), spark.createDataFrame([], VOLUMES_SCHEMA)

    def run(*pages, volumes=no_volumes):
        return _titles(sync.sync_catalog(
            spark, scratch, books if not pages or pages[0][3] == 0 else no_books, volumes,
            spark.createDataFrame(list(pages), RESULT_PAGES_SCHEMA),
        ))

    # the page at offset 2 is missing, so the one at 4 does not count yet
    assert run(_page("t", 0, ["known", "a"]), _page("t", 4, ["c", "d"])) == {"known": "t-0", "a": "t-0"}
    row = spark.createDataFrame([{**_vol(9, "a", "file", ["Ann"], None, None, 1, None, ""), "search_key": "a"}],
                                VOLUMES_SCHEMA)
    # an earlier volume row becomes the first, not the last
    assert run(_page("t", 2, ["b", None]), volumes=row) == {
        "known": "t-0", "a": "t-0", "b": "t-2", "c": "t-4", "d": "t-4"}
    assert [r["reason"] for r in sync.refused_so_far(spark, scratch).collect()] == ["null_id"]
    # a page that cannot be read discards the whole term: its new books go and the known one is as it was
    assert run(_page("t", 6, [], body='{"items": [')) == {"known": None, "a": "file"}
    assert sync.refused_so_far(spark, scratch).count() == 0


def test_a_stopped_run_can_be_run_again(spark, scratch, monkeypatch):
    books, volumes = spark.createDataFrame([], BOOKS_SCHEMA), spark.createDataFrame([], VOLUMES_SCHEMA)
    first, second = (spark.createDataFrame([p], RESULT_PAGES_SCHEMA) for p in (_page("t", 0, ["a", "b"]), _page("t", 2, ["c"])))
    sync.sync_catalog(spark, scratch, books, volumes, first)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(sync, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            sync.sync_catalog(spark, scratch, books, volumes, second)
    assert set(_titles(sync.sync_catalog(spark, scratch, books, volumes, first))) == {"a", "b"}
    assert set(_titles(sync.sync_catalog(spark, scratch, books, volumes, second))) == {"a", "b", "c"}
