"""Estimates against exact counts, and the sample against its size and determinism promises."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from shelfmark.functions import split_list
from shelfmark.operators.sketches import heavy_hitters
from shelfmark.plans import estimates as es
from shelfmark.sources.catalog import catalog_scan
from shelfmark.sources.tables import read_table


def _books(spark, data_root, folder="sf0.1"):
    return catalog_scan(spark, os.path.join(data_root, folder, "books.parquet"))


def _within(est: dict, exact: dict):
    assert set(est) == set(exact)
    off = [abs(est[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(off) <= 0.10
    assert sum(o <= 0.05 for o in off) >= 0.95 * len(off)


def test_distinct_books_per_term(spark, data_root):
    vols = read_table(spark, os.path.join(data_root, "sf0.1"), "volumes")
    exact = {r[0]: r[1] for r in vols.groupBy("search_key").agg(F.count_distinct("id")).collect()}
    est = {r[0]: r[1] for r in es.approx_distinct_books_per_term(vols).collect()}
    _within(est, exact)


def test_distinct_authors_per_category(spark, data_root):
    b = _books(spark, data_root)
    pairs = b.select(F.explode(F.array_distinct(split_list("categories"))).alias("c"),
                     F.explode_outer(F.array_distinct(split_list("book_authors"))).alias("a"))
    exact = {r[0]: r[1] for r in pairs.groupBy("c").agg(F.count_distinct("a")).collect()}
    est = {r[0]: r[1] for r in es.approx_distinct_authors_per_category(b).collect()}
    _within(est, exact)


def test_rating_quartiles_are_ranked_values(spark, data_root):
    b = _books(spark, data_root)
    rated = [(r[0], float(r[1])) for r in b.filter("averageRating > 0 AND ratingsCount > 0")
             .select("language", "averageRating").collect()]
    groups = {}
    for lang, v in rated:
        groups.setdefault(lang, []).append(v)
    got = {r[0]: r for r in es.approx_rating_quantiles(b).collect()}
    assert set(got) == set(groups)
    for lang, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[lang].rated_books == n
        slack = max(1, 0.01 * n)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[lang][name]
            assert v in vals
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            assert lo - slack <= q * n <= hi + 1 + slack


def test_heavy_hitters_guarantees(spark):
    # one name holds a third of the rows; a long tail of rare names (made up for the test)
    rows = [("hot",)] * 3000 + [("warm",)] * 40 + [("cool",)] * 4 + [(f"n{i}",) for i in range(6000)]
    items = spark.createDataFrame(rows, "item string").repartition(8)
    n = len(rows)
    got = {r[0]: r[1] for r in heavy_hitters(items, support=0.001, error=0.0001).collect()}
    true = {"hot": 3000, "warm": 40, "cool": 4}
    assert "hot" in got and "warm" in got
    assert "cool" not in got or true["cool"] >= 0.0005 * n
    for k, v in got.items():
        assert abs(v - true.get(k, 1)) <= 0.0001 * n


def test_top_authors_returns_frequent_names(spark, data_root):
    b = _books(spark, data_root)
    occ = b.select(F.explode(F.array_distinct(split_list("book_authors"))).alias("a"))
    exact = {r[0]: r[1] for r in occ.groupBy("a").count().collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in es.approx_top_authors(b).collect()}
    for name, c in exact.items():
        if c >= 0.001 * n:
            assert name in got
        if c < 0.0005 * n:
            assert name not in got
    for name, v in got.items():
        assert abs(v - exact[name]) <= 0.0001 * n


def test_sample_sizes_and_seed(spark, data_root):
    b = _books(spark, data_root)
    sizes = {r[0]: r[1] for r in b.groupBy("language").count().collect()}
    s1 = es.sample_books_by_language(b, fraction=0.05, seed=7).collect()
    s2 = es.sample_books_by_language(b, fraction=0.05, seed=7).collect()
    s3 = es.sample_books_by_language(b, fraction=0.05, seed=8).collect()
    per = {}
    for r in s1:
        per[r.language] = per.get(r.language, 0) + 1
    assert per == {k: math.ceil(0.05 * v) for k, v in sizes.items()}
    assert len({r.book_id for r in s1}) == len(s1)
    assert sorted(s1) == sorted(s2)
    assert sorted(s1) != sorted(s3)


def test_sample_whole_stratum_and_nulls(spark):
    rows = [(f"b{i}", None if i % 3 == 0 else "en") for i in range(30)]
    df = spark.createDataFrame(rows, "book_id string, language string")
    got = es.sample_books_by_language(df, fraction=1.0, seed=1).collect()
    assert sorted(r.book_id for r in got) == sorted(r[0] for r in rows)
