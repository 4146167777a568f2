"""Cheap estimates and samples of the catalog and of landed volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import split_list
from shelfmark.operators.sampling import stratified_sample
from shelfmark.operators.sketches import approx_distinct, approx_quartiles, heavy_hitters


def approx_distinct_books_per_term(volumes: DataFrame) -> DataFrame:
    """Estimated distinct volume ids per search term (HyperLogLog, cheap on the hot term)."""
    return approx_distinct(volumes, "search_key", "id", "approx_books")


def approx_distinct_authors_per_category(books: DataFrame) -> DataFrame:
    """Estimated distinct individual author names per individual category."""
    pairs = books.select(
        F.explode(F.array_distinct(split_list("categories"))).alias("category"),
        F.array_distinct(split_list("book_authors")).alias("names"),
    ).select("category", F.explode_outer("names").alias("name"))
    return approx_distinct(pairs, "category", "name", "approx_authors")


def approx_rating_quantiles(books: DataFrame) -> DataFrame:
    """Approximate quartiles of real ratings (rating and count above 0) per language."""
    rated = books.filter((F.col("averageRating") > 0) & (F.col("ratingsCount") > 0))
    return approx_quartiles(rated, "language", "averageRating").withColumnRenamed("n", "rated_books")


def approx_top_authors(books: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Individual author names in at least ``support`` of all (book, name) occurrences."""
    items = books.select(F.explode(F.array_distinct(split_list("book_authors"))).alias("item"))
    return heavy_hitters(items, support, error).withColumnRenamed("item", "author")


def sample_books_by_language(books: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * n) random books from each language stratum of n books."""
    return stratified_sample(books.select("book_id", "language"), "language", "book_id", fraction, seed)
