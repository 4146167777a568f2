"""Reports and catalog analyses compared with DuckDB statements of the same result."""

from __future__ import annotations

import os

import pytest

from shelfmark.plans import catalog_analysis as ca
from shelfmark.plans import reports as rp
from shelfmark.sources.catalog import catalog_scan

from conftest import duck, rows_equal

ORDERED = {
    "top_publisher_by_count",
    "top_publisher_by_rating",
    "most_expensive",
    "discounted_books",
    "top_authors",
    "top_categories_by_pages",
    "above_avg_ratings_count",
    "same_author_same_year",
    "title_keyword",
    "priciest_year",
    "author_year_repeats",
    "rating_outliers",
    "top_rated_prolific_publisher",
    "true_discount_books",
    "title_keyword_any_case",
}

ANALYSES = {
    "catalog_profile": (ca.catalog_profile, ca.CATALOG_PROFILE_SQL),
    "isbn_duplicate_books": (ca.isbn_duplicate_books, ca.ISBN_DUPLICATE_BOOKS_SQL),
    "identifier_type_counts": (ca.identifier_type_counts, ca.IDENTIFIER_TYPE_COUNTS_SQL),
    "author_summary": (ca.author_summary, ca.AUTHOR_SUMMARY_SQL),
    "individual_author_counts": (ca.individual_author_counts, ca.INDIVIDUAL_AUTHOR_COUNTS_SQL),
    "category_page_averages": (ca.category_page_averages, ca.CATEGORY_PAGE_AVERAGES_SQL),
    "category_year_counts": (ca.category_year_counts, ca.CATEGORY_YEAR_COUNTS_SQL),
    "author_rating_means_rated_only": (ca.author_rating_means_rated_only, ca.AUTHOR_RATING_MEANS_RATED_ONLY_SQL),
    "consecutive_year_runs": (ca.consecutive_year_runs, ca.CONSECUTIVE_YEAR_RUNS_SQL),
    "duplicate_listing_candidates": (ca.duplicate_listing_candidates, ca.DUPLICATE_LISTING_CANDIDATES_SQL),
    "language_saleability_matrix": (ca.language_saleability_matrix, ca.LANGUAGE_SALEABILITY_MATRIX_SQL),
    "price_band_histogram": (ca.price_band_histogram, ca.PRICE_BAND_HISTOGRAM_SQL),
    "sale_price_consistency": (ca.sale_price_consistency, ca.SALE_PRICE_CONSISTENCY_SQL),
    "avg_price_by_format_currency": (ca.avg_price_by_format_currency, ca.AVG_PRICE_BY_FORMAT_CURRENCY_SQL),
    "true_discount_books": (ca.true_discount_books, ca.TRUE_DISCOUNT_BOOKS_SQL),
    "title_keyword_any_case": (ca.title_keyword_any_case, ca.TITLE_KEYWORD_ANY_CASE_SQL),
}

CASES = [(n, rp.REPORTS[n], rp.REPORT_SQL[n]) for n in rp.REPORTS] + [(n, f, s) for n, (f, s) in ANALYSES.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, fn, sql):
    tables = os.path.join(data_root, folder)
    got = fn(catalog_scan(spark, os.path.join(tables, "books.parquet"))).collect()
    want = duck(tables).execute(sql).fetchall()
    rows_equal(got, want, ordered=name in ORDERED)
