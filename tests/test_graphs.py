"""Graph operators against a union-find and a dense PageRank over the same catalog."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from shelfmark.operators.graph import connected_components
from shelfmark.plans import graphs
from shelfmark.sources.catalog import catalog_scan


def _names(authors):
    if authors is None:
        return []
    out = []
    for p in authors.split(","):
        p = p.strip()
        if p and p not in out:
            out.append(p)
    return out


class _UF:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.p[max(ra, rb)] = min(ra, rb)


def _components(uf, nodes):
    groups = {}
    for n in nodes:
        groups.setdefault(uf.find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_isbn_work_clusters(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    uf, seen, nodes = _UF(), {}, set()
    for b in bf.table(tables, "books"):
        for e in (b["industryIdentifiers"] or "").split(","):
            if ":" not in e:
                continue
            t, v = e.split(":", 1)
            if t in ("ISBN_13", "ISBN_10"):
                nodes.add(b["book_id"])
                uf.find(b["book_id"])
                if (t, v) in seen:
                    uf.union(seen[(t, v)], b["book_id"])
                else:
                    seen[(t, v)] = b["book_id"]
    want = _components(uf, nodes)
    got = {r[0]: (r[1], r[2]) for r in graphs.isbn_work_clusters(
        catalog_scan(spark, os.path.join(tables, "books.parquet"))).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coauthor_components(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    uf, nodes = _UF(), set()
    for b in bf.table(tables, "books"):
        names = _names(b["book_authors"])
        for n in names:
            nodes.add(n)
            uf.find(n)
            uf.union(names[0], n)
    want = _components(uf, nodes)
    got = {r[0]: (r[1], r[2]) for r in graphs.coauthor_components(
        catalog_scan(spark, os.path.join(tables, "books.parquet"))).collect()}
    assert got == want


def test_author_rank_matches_dense_pagerank(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    books = [_names(b["book_authors"]) for b in bf.table(tables, "books")]
    names = sorted({n for ns in books for n in ns})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for ns in books:
        for a in ns:
            for b in ns:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        nxt += 0.85 * (w / np.where(out == 0, 1, out)[:, None]).T @ np.where(out == 0, 0, r)
        done = np.abs(nxt - r).max() < 1e-15
        r = nxt
        if done:
            break
    got = {row[0]: row[1] for row in graphs.author_rank(
        catalog_scan(spark, os.path.join(tables, "books.parquet"))).collect()}
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1) < 1e-9
    for name in names:
        assert abs(got[name] - r[idx[name]]) <= 1e-4 * r[idx[name]], name


def test_long_chain_with_its_smallest_node_at_the_far_end(spark):
    n = 1000
    chain = spark.range(1, n).select(F.col("id").alias("src"), F.when(F.col("id") < n - 1, F.col("id") + 1).otherwise(0).alias("dst"))
    labels = connected_components(spark.range(n + 1).withColumnRenamed("id", "node"), chain)
    assert {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()} == {0: n, n: 1}
