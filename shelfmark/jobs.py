"""Jobs: each reads the tables it needs from a table folder and returns its result.

A table folder holds ``books.parquet``, ``volumes.parquet``,
``result_pages.parquet``, ``search_terms.parquet`` and ``load_batches.parquet``.
Every job has the signature ``job(spark, tables_dir) -> DataFrame`` and
returns a lazy DataFrame; the caller decides the action.  Jobs that write
(snapshots, quarantine tables, exports, stream state) write under the shared
work folder named by the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.normalize import normalize_volumes as _normalize
from shelfmark.operators.reject import reject_rows as _reject_rows
from shelfmark.plans import catalog_analysis as ca
from shelfmark.plans import estimates as es
from shelfmark.plans import output as out_
from shelfmark.plans import graphs as gr
from shelfmark.plans import ingest as _ingest
from shelfmark.plans import learning as ml
from shelfmark.plans import load_analysis as la
from shelfmark.plans import reports as rp
from shelfmark.plans import sync as _sync
from shelfmark.plans import term_analysis as ta
from shelfmark.session import join_path, run_folder
from shelfmark.streaming import streams as st
from shelfmark.sources.catalog import catalog_scan as _scan
from shelfmark.sources.catalog import create_catalog
from shelfmark.sources.pages import page_items as _page_items
from shelfmark.sources.search import replay_and_store
from shelfmark.sources.tables import read_table, table_path


def books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan(spark, table_path(tables_dir, "books"))


# ---------------------------------------------------------------- catalog scan and reports
def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books(spark, tables_dir)


def format_counts(spark, tables_dir):
    return rp.format_counts(books(spark, tables_dir))


def top_publisher_by_count(spark, tables_dir):
    return rp.top_publisher_by_count(books(spark, tables_dir))


def top_publisher_by_rating(spark, tables_dir):
    return rp.top_publisher_by_rating(books(spark, tables_dir))


def most_expensive(spark, tables_dir):
    return rp.most_expensive(books(spark, tables_dir))


def recent_long_books(spark, tables_dir):
    return rp.recent_long_books(books(spark, tables_dir))


def discounted_books(spark, tables_dir):
    return rp.discounted_books(books(spark, tables_dir))


def avg_pages_by_format(spark, tables_dir):
    return rp.avg_pages_by_format(books(spark, tables_dir))


def top_authors(spark, tables_dir):
    return rp.top_authors(books(spark, tables_dir))


def prolific_publishers(spark, tables_dir):
    return rp.prolific_publishers(books(spark, tables_dir))


def top_categories_by_pages(spark, tables_dir):
    return rp.top_categories_by_pages(books(spark, tables_dir))


def many_author_books(spark, tables_dir):
    return rp.many_author_books(books(spark, tables_dir))


def above_avg_ratings_count(spark, tables_dir):
    return rp.above_avg_ratings_count(books(spark, tables_dir))


def same_author_same_year(spark, tables_dir):
    return rp.same_author_same_year(books(spark, tables_dir))


def title_keyword(spark, tables_dir):
    return rp.title_keyword(books(spark, tables_dir))


def priciest_year(spark, tables_dir):
    return rp.priciest_year(books(spark, tables_dir))


def consecutive_year_authors(spark, tables_dir):
    return rp.consecutive_year_authors(books(spark, tables_dir))


def author_year_repeats(spark, tables_dir):
    return rp.author_year_repeats(books(spark, tables_dir))


def avg_price_by_format(spark, tables_dir):
    return rp.avg_price_by_format(books(spark, tables_dir))


def rating_outliers(spark, tables_dir):
    return rp.rating_outliers(books(spark, tables_dir))


def top_rated_prolific_publisher(spark, tables_dir):
    return rp.top_rated_prolific_publisher(books(spark, tables_dir))


# ---------------------------------------------------------------- catalog analyses
def catalog_profile(spark, tables_dir):
    return ca.catalog_profile(books(spark, tables_dir))


def isbn_duplicate_books(spark, tables_dir):
    return ca.isbn_duplicate_books(books(spark, tables_dir))


def isbn_conflicts(spark, tables_dir):
    return ca.isbn_conflicts(books(spark, tables_dir))


def catalog_search(spark, tables_dir, query: str = "Data Science", k: int = 40):
    return ca.catalog_search(books(spark, tables_dir), query, k)


def identifier_type_counts(spark, tables_dir):
    return ca.identifier_type_counts(books(spark, tables_dir))


def author_summary(spark, tables_dir):
    return ca.author_summary(books(spark, tables_dir))


def individual_author_counts(spark, tables_dir):
    return ca.individual_author_counts(books(spark, tables_dir))


def category_page_averages(spark, tables_dir):
    return ca.category_page_averages(books(spark, tables_dir))


def category_year_counts(spark, tables_dir):
    return ca.category_year_counts(books(spark, tables_dir))


def author_rating_means_rated_only(spark, tables_dir):
    return ca.author_rating_means_rated_only(books(spark, tables_dir))


def consecutive_year_runs(spark, tables_dir):
    return ca.consecutive_year_runs(books(spark, tables_dir))


def duplicate_listing_candidates(spark, tables_dir):
    return ca.duplicate_listing_candidates(books(spark, tables_dir))


def language_saleability_matrix(spark, tables_dir):
    return ca.language_saleability_matrix(books(spark, tables_dir))


def price_band_histogram(spark, tables_dir):
    return ca.price_band_histogram(books(spark, tables_dir))


def sale_price_consistency(spark, tables_dir):
    return ca.sale_price_consistency(books(spark, tables_dir))


def avg_price_by_format_currency(spark, tables_dir):
    return ca.avg_price_by_format_currency(books(spark, tables_dir))


def true_discount_books(spark, tables_dir):
    return ca.true_discount_books(books(spark, tables_dir))


def title_keyword_any_case(spark, tables_dir):
    return ca.title_keyword_any_case(books(spark, tables_dir))


BOOKS_PER_LANGUAGE = "SELECT language, count(*) AS n_books FROM books GROUP BY language ORDER BY n_books DESC, language"


def catalog_sql(spark, tables_dir, statement: str = BOOKS_PER_LANGUAGE):
    """The result of a SQL statement of the caller's own on the catalog, which it finds under the name ``books``.

    The name is set in a session of its own, so the caller's views stay as they are.
    """
    own = spark.newSession()
    books(own, tables_dir).createOrReplaceTempView("books")
    return own.sql(statement)


def run_report(spark, tables_dir, name: str = "top_rated_prolific_publisher"):
    """Evaluate the report registered under ``name``; unknown names raise."""
    return rp.run_report(books(spark, tables_dir), name)




# ---------------------------------------------------------------- loads


def normalize_volumes(spark, tables_dir):
    return _normalize(read_table(spark, tables_dir, "volumes"))


def reject_rows(spark, tables_dir):
    """Refused landed rows, written to a quarantine table and read back."""
    out = join_path(run_folder(spark, "reject_rows"), "quarantine")
    _reject_rows(read_table(spark, tables_dir, "volumes")).write.parquet(out)
    return spark.read.schema(_ingest.QUARANTINE_SCHEMA).parquet(out)


def catalog_upsert(spark, tables_dir):
    """Apply all landed volumes to the catalog; writes quarantine and a new snapshot."""
    result = _ingest.load_volumes(books(spark, tables_dir), read_table(spark, tables_dir, "volumes"))
    return _ingest.write_load(result, run_folder(spark, "catalog_upsert"))


def page_items(spark, tables_dir):
    return _page_items(read_table(spark, tables_dir, "result_pages"))


def ingest_pages_to_catalog(spark, tables_dir):
    """The whole load from stored result pages; writes quarantine and a new snapshot."""
    result = _ingest.load_pages(books(spark, tables_dir), read_table(spark, tables_dir, "result_pages"))
    return _ingest.write_load(result, run_folder(spark, "ingest_pages_to_catalog"))


def resume_ingest_after_stop(spark, tables_dir, state: str | None = None):
    """Load-by-load ingest with durable progress. Name the same ``state`` folder again to go on after a stop."""
    return _ingest.resume_ingest(
        spark,
        books(spark, tables_dir),
        read_table(spark, tables_dir, "volumes"),
        state or run_folder(spark, "resume_ingest"),
    )


def sync_catalog(spark, tables_dir, place: str | None = None):
    """One catalog kept up to date from both feeds. Name the same ``place`` folder again to go on from it."""
    return _sync.sync_catalog(
        spark,
        place or run_folder(spark, "sync_catalog"),
        books(spark, tables_dir),
        read_table(spark, tables_dir, "volumes"),
        read_table(spark, tables_dir, "result_pages"),
    )


def catalog_snapshot_diff(spark, tables_dir):
    b = books(spark, tables_dir)
    new = _ingest.load_volumes(b, read_table(spark, tables_dir, "volumes")).catalog
    return _ingest.snapshot_diff(b, new)


# ---------------------------------------------------------------- load analyses
def fetch_plan(spark, tables_dir):
    return la.fetch_plan(read_table(spark, tables_dir, "search_terms"))


def term_fetch_summary(spark, tables_dir):
    return la.term_fetch_summary(read_table(spark, tables_dir, "result_pages"))


def batch_status_summary(spark, tables_dir):
    return la.batch_status_summary(
        read_table(spark, tables_dir, "load_batches"),
        read_table(spark, tables_dir, "result_pages"),
        read_table(spark, tables_dir, "volumes"),
    )


def search_term_variants(spark, tables_dir):
    return la.search_term_variants(read_table(spark, tables_dir, "search_terms"))


def stale_terms(spark, tables_dir):
    return la.stale_terms(read_table(spark, tables_dir, "search_terms"), read_table(spark, tables_dir, "result_pages"))


def term_price_spread(spark, tables_dir):
    return ta.term_price_spread(read_table(spark, tables_dir, "result_pages"))


def term_exclusive_books(spark, tables_dir):
    return ta.term_exclusive_books(read_table(spark, tables_dir, "volumes"), read_table(spark, tables_dir, "result_pages"))


def unfinished_terms(spark, tables_dir):
    return ta.unfinished_terms(read_table(spark, tables_dir, "search_terms"), read_table(spark, tables_dir, "result_pages"))


def backfill_search_keys(spark, tables_dir):
    """Writes a catalog snapshot with its missing search terms filled in; returns each book's term."""
    filled = ta.backfill_search_keys(
        books(spark, tables_dir), read_table(spark, tables_dir, "volumes"), read_table(spark, tables_dir, "result_pages")
    )
    snapshot = join_path(run_folder(spark, "backfill_search_keys"), "catalog")
    filled.write.parquet(snapshot)
    return _scan(spark, snapshot).select("book_id", "search_key")


def late_volume_rows(spark, tables_dir):
    return la.late_volume_rows(read_table(spark, tables_dir, "volumes"), read_table(spark, tables_dir, "load_batches"))


def new_vs_known_per_batch(spark, tables_dir):
    return la.new_vs_known_per_batch(read_table(spark, tables_dir, "volumes"), books(spark, tables_dir))


def rating_history(spark, tables_dir):
    return la.rating_history(read_table(spark, tables_dir, "volumes"))


def price_history(spark, tables_dir):
    return la.price_history(read_table(spark, tables_dir, "volumes"))


def catalog_versions(spark, tables_dir):
    return la.catalog_versions(books(spark, tables_dir), read_table(spark, tables_dir, "volumes"))


def rating_growth(spark, tables_dir):
    return la.rating_growth(read_table(spark, tables_dir, "volumes"))


def term_book_overlap(spark, tables_dir):
    return la.term_book_overlap(read_table(spark, tables_dir, "volumes"))


def publisher_book_counts(spark, tables_dir):
    return la.publisher_book_counts(read_table(spark, tables_dir, "volumes"))


def author_year_multi_publisher(spark, tables_dir):
    return la.author_year_multi_publisher(read_table(spark, tables_dir, "volumes"))


# ---------------------------------------------------------------- graphs
def isbn_work_clusters(spark, tables_dir):
    return gr.isbn_work_clusters(books(spark, tables_dir))


def work_catalog(spark, tables_dir):
    return gr.work_catalog(books(spark, tables_dir))


def coauthor_components(spark, tables_dir):
    return gr.coauthor_components(books(spark, tables_dir))


def author_rank(spark, tables_dir):
    return gr.author_rank(books(spark, tables_dir))


# ---------------------------------------------------------------- estimates and samples
def approx_distinct_books_per_term(spark, tables_dir):
    return es.approx_distinct_books_per_term(read_table(spark, tables_dir, "volumes"))


def approx_distinct_authors_per_category(spark, tables_dir):
    return es.approx_distinct_authors_per_category(books(spark, tables_dir))


def approx_rating_quantiles(spark, tables_dir):
    return es.approx_rating_quantiles(books(spark, tables_dir))


def approx_top_authors(spark, tables_dir):
    return es.approx_top_authors(books(spark, tables_dir))


def sample_books_by_language(spark, tables_dir):
    return es.sample_books_by_language(books(spark, tables_dir))


# ---------------------------------------------------------------- report output
def export_report(spark, tables_dir, name: str = "prolific_publishers"):
    """Write a report as a CSV folder with a header row; returns the rows read back."""
    out = join_path(run_folder(spark, "export_report"), name)
    return out_.export_csv(rp.run_report(books(spark, tables_dir), name), out)


def run_all_reports(spark, tables_dir):
    """Every report over one cached scan, each written under its name."""
    return out_.run_all_reports(books(spark, tables_dir), run_folder(spark, "reports"))


# ---------------------------------------------------------------- streams
def page_status_by_hour(spark, tables_dir):
    run = run_folder(spark, "page_status_by_hour")
    return st.page_status_by_hour(
        spark, table_path(tables_dir, "result_pages"), join_path(run, "out"), join_path(run, "state")
    )


def stream_latest_term_fetch(spark, tables_dir):
    run = run_folder(spark, "stream_latest_term_fetch")
    return st.stream_latest_term_fetch(
        spark, table_path(tables_dir, "result_pages"), join_path(run, "out"), join_path(run, "state")
    )


def stream_page_items(spark, tables_dir, state: str | None = None):
    """Kept items as pages arrive. Name the same ``state`` folder again to go on after a stop."""
    run = state or run_folder(spark, "stream_page_items")
    return st.stream_page_items(
        spark, table_path(tables_dir, "result_pages"), join_path(run, "out"), join_path(run, "state")
    )


def stream_volume_upsert(spark, tables_dir, state: str | None = None):
    """The catalog as volume files land. Name the same ``state`` folder again to go on after a stop."""
    return st.stream_volume_upsert(
        spark,
        books(spark, tables_dir),
        table_path(tables_dir, "volumes"),
        state or run_folder(spark, "stream_volume_upsert"),
    )


# ---------------------------------------------------------------- learning
def rating_regressor(spark, tables_dir):
    return ml.rating_regressor(books(spark, tables_dir))


def category_classifier(spark, tables_dir):
    return ml.category_classifier(books(spark, tables_dir))


def description_topic_clusters(spark, tables_dir):
    return ml.description_topic_clusters(books(spark, tables_dir))


# ---------------------------------------------------------------- search service
def fetch_search_pages(spark, tables_dir, batch_id: int = 0):
    """Every active term's pages, replayed from the folder's latest stored load of the term and saved."""
    out = join_path(run_folder(spark, "fetch_search_pages"), "result_pages")
    return replay_and_store(
        read_table(spark, tables_dir, "search_terms"), read_table(spark, tables_dir, "result_pages"), batch_id, out
    )


# ---------------------------------------------------------------- loader steps and table setup
def search_source(spark, tables_dir):
    """The search service as a source: every active term's pages, replayed and saved."""
    return fetch_search_pages(spark, tables_dir)


def ingest_pipeline(spark, tables_dir):
    """Fetch, flatten, validate and upsert in one job: pages fetched through the source, then loaded."""
    pages = fetch_search_pages(spark, tables_dir, batch_id=0)
    result = _ingest.load_pages(books(spark, tables_dir), pages)
    return _ingest.write_load(result, run_folder(spark, "ingest_pipeline"))


def catalog_table(spark, tables_dir):
    """Create a catalog table with the fixed schema and fill it with the stored catalog."""
    path = join_path(run_folder(spark, "catalog_table"), "books")
    return create_catalog(spark, path, books(spark, tables_dir))


def numbered_report(spark, tables_dir, keyword: str = "Science"):
    """The title-keyword report with a 1-based serial number first, in the report's order (title, book_id)."""
    hits = books(spark, tables_dir).filter(F.col("book_title").contains(keyword))
    shaped = hits.select("book_id", "book_title", F.col("book_authors").alias("author"), "year")
    return out_.numbered(shaped, ["book_title", "book_id"]).drop("book_id")


def _steps(spark, tables_dir, *cols):
    return _normalize(read_table(spark, tables_dir, "volumes")).select(
        "batch_id", "search_key", "start_index", "position", *cols
    )


def nested_defaults(spark, tables_dir):
    """Every flattened volume with the loader's default in place of each absent field."""
    return _normalize(read_table(spark, tables_dir, "volumes"))


def join_lists(spark, tables_dir):
    """Authors and categories of every volume joined with ',' in order."""
    return _steps(spark, tables_dir, "book_authors", "categories")


def format_identifiers(spark, tables_dir):
    """Identifiers of every volume rendered as type:identifier and joined with ','."""
    return _steps(spark, tables_dir, "industryIdentifiers")


def extract_year(spark, tables_dir):
    """The publication year of every volume: the text before the first '-'."""
    return _steps(spark, tables_dir, "year")
