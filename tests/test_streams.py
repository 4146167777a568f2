"""Streaming jobs: final results equal the batch results however files arrive."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from shelfmark.sources.catalog import catalog_scan
from shelfmark.sources.pages import page_items
from shelfmark.sources.tables import read_table
from shelfmark.streaming import streams

from conftest import duck, rows_equal


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_in_pieces(src: str, folder: str, key: str, pieces: int) -> None:
    """Split a table into files that land out of order: later loads first."""
    t = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    keys = sorted(set(t.column(key).to_pylist()), reverse=True)
    for i in range(pieces):
        chosen = set(keys[i::pieces])
        mask = [k in chosen for k in t.column(key).to_pylist()]
        pq.write_table(t.filter(mask), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_status_and_latest_fetch(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    path = os.path.join(tables, "result_pages.parquet")
    got = streams.page_status_by_hour(spark, path, os.path.join(scratch, "h"), os.path.join(scratch, "hs"))
    rows_equal(got.collect(), duck(tables).execute(streams.PAGE_STATUS_BY_HOUR_SQL).fetchall())
    got = streams.stream_latest_term_fetch(spark, path, os.path.join(scratch, "l"), os.path.join(scratch, "ls"))
    rows_equal(got.collect(), duck(tables).execute(streams.STREAM_LATEST_TERM_FETCH_SQL).fetchall())


def test_stream_page_items_equals_batch(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    landing = os.path.join(scratch, "pages")
    _land_in_pieces(os.path.join(tables, "result_pages.parquet"), landing, "page_id", 5)
    got = streams.stream_page_items(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "st"))
    _same(got, page_items(read_table(spark, tables, "result_pages")))
