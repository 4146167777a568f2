"""Learning jobs: output shape, ranges and label sets (the tables carry little signal)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfmark.plans import learning
from shelfmark.sources.catalog import catalog_scan


def _books(spark, data_root):
    return catalog_scan(spark, os.path.join(data_root, "sf0.01", "books.parquet"))


def test_rating_regressor_predicts_every_book_in_range(spark, data_root):
    b = _books(spark, data_root)
    p = learning.rating_regressor(b)
    assert p.count() == b.count() == p.select("book_id").distinct().count()
    lo, hi = p.agg(F.min("predicted_rating"), F.max("predicted_rating")).first()
    assert 1.0 <= lo <= hi <= 5.0
    # holdout error is no worse than predicting the training mean (within noise)
    rated = b.filter("averageRating > 0 AND ratingsCount > 0")
    mean = rated.filter(~learning.in_holdout()).agg(F.avg(F.col("averageRating").cast("double"))).first()[0]
    ho = rated.filter(learning.in_holdout()).join(p, "book_id")
    model, base = ho.agg(
        F.avg((F.col("predicted_rating") - F.col("averageRating").cast("double")) ** 2),
        F.avg((F.lit(mean) - F.col("averageRating").cast("double")) ** 2),
    ).first()
    assert model <= base * 1.01


def test_category_classifier_suggests_training_labels(spark, data_root):
    b = _books(spark, data_root)
    got = learning.category_classifier(b)
    blank = b.filter(F.col("categories").isNull() | (F.col("categories") == "")).count()
    assert got.count() == blank > 0
    labels = {r[0] for r in b.select(F.trim(F.substring_index("categories", ",", 1))).distinct().collect()}
    assert {r[0] for r in got.select("predicted_category").distinct().collect()} <= labels


def test_topic_clusters_cover_described_books(spark, data_root):
    b = _books(spark, data_root)
    got = learning.description_topic_clusters(b, k=5)
    described = b.filter(F.col("book_description").isNotNull() & (F.trim("book_description") != "")).count()
    assert got.count() == described
    assert got.select("topic").distinct().count() <= 5


def test_top_k_per_group_matches_sorting(spark):
    import random

    rng = random.Random(5)
    # one group holds most rows; scores repeat so ties are broken by item (made up for the test)
    rows = [("big" if i % 4 else f"g{i % 7}", f"w{i}", rng.randrange(50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "topic string, word string, count int")
    got = sorted(tuple(r) for r in learning.top_k_per_group(df, "topic", "word", "count", 3, salts=16).collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.extend(members[:3])
    assert got == sorted(want)
