"""Plan checks: catalog, analysis and load jobs stay in the JVM and push work into the scan."""

from __future__ import annotations

import pytest

from shelfmark import jobs

JVM_ONLY = [
    "format_counts", "top_publisher_by_count", "top_publisher_by_rating", "most_expensive", "recent_long_books",
    "discounted_books", "avg_pages_by_format", "top_authors", "prolific_publishers", "top_categories_by_pages",
    "many_author_books", "above_avg_ratings_count", "same_author_same_year", "title_keyword", "priciest_year",
    "consecutive_year_authors", "author_year_repeats", "avg_price_by_format", "rating_outliers",
    "top_rated_prolific_publisher", "catalog_profile", "isbn_duplicate_books", "identifier_type_counts",
    "author_summary", "individual_author_counts", "category_page_averages", "category_year_counts",
    "duplicate_listing_candidates", "language_saleability_matrix", "price_band_histogram",
    "sale_price_consistency", "normalize_volumes", "page_items", "catalog_snapshot_diff", "term_fetch_summary",
    "new_vs_known_per_batch", "rating_growth", "late_volume_rows", "stale_terms",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, name


def test_report_filters_reach_the_scan(spark, data_root):
    plan = _plan(jobs.title_keyword(spark, f"{data_root}/sf0.001"))
    assert "StringContains(book_title,Science)" in plan
    assert "ReadSchema: struct<book_id:string,book_title:string,book_authors:string,year:string>" in plan


def test_top_k_reports_do_not_sort_everything(spark, data_root):
    plan = _plan(jobs.most_expensive(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
