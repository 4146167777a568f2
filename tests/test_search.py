"""The search source: stop rules per term, replayed responses, saved pages."""

from __future__ import annotations

import json
import os
import sys

import pytest
from pyspark import cloudpickle

from shelfmark.schema import SEARCH_TERMS_SCHEMA
from shelfmark.sources.search import fetch_and_store, fetch_search_pages, replay_and_store
from shelfmark.sources.tables import read_table

# The scripted transport below runs inside Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Scripted:
    """A transport answering from a fixed script of pages (made up for the test)."""

    def __init__(self, script):
        self.script = script

    def __call__(self, term, start, size, lang):
        pages = self.script[term]
        k = start // size
        if k >= len(pages):
            return 200, json.dumps({"items": []}), None
        kind = pages[k]
        if kind == "raise":
            return None, None, "ConnectionError"
        if kind == 429:
            return 429, '{"error": "rate"}', None
        return 200, json.dumps({"items": [{"id": f"{term}{start}{i}"} for i in range(kind)]}), None


def test_requests_stop_at_each_end(spark):
    terms = spark.createDataFrame(
        [(1, "full", 40, None, True, None), (2, "short", 40, None, True, None), (3, "limited", 40, None, True, None),
         (4, "raised", 40, None, True, None), (5, "off", 40, None, False, None), (6, "small", 30, None, True, None)],
        SEARCH_TERMS_SCHEMA,
    )
    script = {"full": [40] * 30, "short": [40, 7, 40], "limited": [40, 429, 40], "raised": [40, "raise", 40],
              "small": [30] * 40}
    got = {}
    for r in fetch_search_pages(terms, Scripted(script), batch_id=9, tasks=3).collect():
        got.setdefault(r.search_key, []).append(r.start_index)
    assert sorted(got["full"]) == list(range(0, 1000, 40))
    assert sorted(got["short"]) == [0, 40]
    assert sorted(got["limited"]) == [0, 40]
    assert sorted(got["raised"]) == [0, 40]
    assert sorted(got["small"]) == list(range(0, 1000, 30))
    assert "off" not in got


class Recorded:
    """A transport answering from the given stored pages of each term's latest load."""

    def __init__(self, pages):
        self.pages = pages

    def __call__(self, term, start, size, lang):
        return self.pages[term].get(start, (200, json.dumps({"items": []}), "not stored"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replayed_pages_are_those_that_requests_would_get(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    terms, pages = read_table(spark, tables, "search_terms"), read_table(spark, tables, "result_pages")
    saved = replay_and_store(terms, pages, 1, os.path.join(scratch, "replayed")).collect()
    assert len(saved) > 0
    assert {r.batch_id for r in saved} == {1}
    assert len({(r.search_key, r.start_index) for r in saved}) == len(saved)

    stored = {}
    for r in sorted(pages.collect(), key=lambda r: r.batch_id):
        batch, found = stored.get(r.search_key, (None, {}))
        found = found if batch == r.batch_id else {}
        found[r.start_index] = (r.status, r.body, r.error, r.max_results)
        stored[r.search_key] = (r.batch_id, found)
    script = {term: {at: x[:3] for at, x in found.items()} for term, (_, found) in stored.items()}
    # request pages of the size that was stored
    sizes = {term: next(iter(found.values()))[3] for term, (_, found) in stored.items()}
    asked = spark.createDataFrame(
        [(t.term_id, t.search_key, sizes[t.search_key], None, t.active, None)
         for t in terms.collect() if t.search_key in sizes and t.max_results and t.max_results >= 1],
        SEARCH_TERMS_SCHEMA,
    )
    fetched = fetch_and_store(asked, Recorded(script), 1, os.path.join(scratch, "fetched")).collect()
    want = {(r.search_key, r.start_index, r.status, r.body) for r in fetched if r.error != "not stored"}
    assert {(r.search_key, r.start_index, r.status, r.body) for r in saved} == want
