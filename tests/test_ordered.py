"""Change detection along an order, against a plain loop, with a hot key and empty ranges."""

from __future__ import annotations

import random

from shelfmark.operators.ordered import changed_rows


def _loop(rows):
    out, prev = [], {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        if r[0] not in prev or prev[r[0]] != r[2:]:
            out.append(r)
        prev[r[0]] = r[2:]
    return sorted(out)


def test_matches_loop_with_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        # one key holds a third of the rows; values repeat often, NULLs included (made up for the test)
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(200)}"
        val = rng.choice([None, 1.0, 2.0])
        cnt = rng.choice([None, 5])
        rows.append((key, i, val, cnt))
    df = spark.createDataFrame(rows, "id string, seq int, v double, c int")
    got = sorted(tuple(r) for r in changed_rows(df, "id", ["seq"], ["v", "c"], ranges=16).select(
        "id", "seq", "v", "c").collect())
    assert got == _loop(rows)


def test_more_ranges_than_rows(spark):
    rows = [("a", 1, 1.0, 1), ("a", 2, 1.0, 1), ("b", 1, None, None)]
    df = spark.createDataFrame(rows, "id string, seq int, v double, c int")
    got = sorted(tuple(r) for r in changed_rows(df, "id", ["seq"], ["v", "c"], ranges=50).select(
        "id", "seq", "v", "c").collect())
    assert got == [("a", 1, 1.0, 1), ("b", 1, None, None)]
