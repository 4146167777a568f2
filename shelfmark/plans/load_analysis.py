"""Analyses of loads: search terms, stored pages, landed volumes and their history.

Stored pages and landed rows may hold exact copies; each analysis counts a
landing once by its key.  Where a DuckDB statement states the result exactly
it sits beside the analysis as ``*_SQL`` over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import normalize_text
from shelfmark.operators.normalize import flatten
from shelfmark.operators.ordered import changed_rows
from shelfmark.operators.reject import TAGGED_VOLUMES_SQL
from shelfmark.operators.upsert import fold_landed
from shelfmark.plans.ingest import split_landed
from shelfmark.schema import ARRIVAL_KEYS, OFFSET_LIMIT, UPDATED_COLUMNS
from shelfmark.sources.pages import PAGE_KEYS, page_items


def _distinct_pages(result_pages: DataFrame, *cols: str) -> DataFrame:
    """One row per stored page key with the chosen (identical-across-copies) columns."""
    rest = [c for c in cols if c not in PAGE_KEYS]
    return result_pages.groupBy(*PAGE_KEYS).agg(*[F.first(c).alias(c) for c in rest])


def _distinct_volumes(volumes: DataFrame, *cols: str) -> DataFrame:
    rest = [c for c in cols if c not in ARRIVAL_KEYS]
    return volumes.select(*ARRIVAL_KEYS, *rest).dropDuplicates(ARRIVAL_KEYS)


# ---------------------------------------------------------------- fetch plan
def fetch_plan(search_terms: DataFrame, offset_limit: int = OFFSET_LIMIT) -> DataFrame:
    """Page requests a load issues: per active term, offsets 0, m, 2m, ... below the limit."""
    m = F.col("max_results")
    return (
        search_terms.filter(F.col("active") & m.isNotNull() & (m >= 1))
        .select(
            "term_id",
            F.explode(F.sequence(F.lit(0), F.lit(offset_limit - 1), m)).alias("start_index"),
            "search_key",
            "max_results",
        )
    )


FETCH_PLAN_SQL = """
SELECT term_id, CAST(s AS INTEGER) AS start_index, search_key, max_results
FROM search_terms, range(0, 1000, max_results) t(s)
WHERE active AND max_results IS NOT NULL AND max_results >= 1
"""


# ---------------------------------------------------------------- per term and per load
def term_fetch_summary(result_pages: DataFrame) -> DataFrame:
    """Per search term: loads, pages, outcomes, kept items, distinct books, last fetch."""
    pages = _distinct_pages(result_pages, "status", "fetched_at")
    per_term = pages.groupBy("search_key").agg(
        F.count_distinct("batch_id").alias("loads"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("status") == 200).alias("ok_pages"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.count_if(F.col("status").isNull()).alias("failed"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    items = (
        page_items(result_pages)
        .groupBy("search_key")
        .agg(F.count(F.lit(1)).alias("kept_items"), F.count_distinct("id").alias("distinct_books"))
    )
    zero = F.lit(0).cast("bigint")
    return per_term.join(items, "search_key", "left").select(
        "search_key",
        "loads",
        "pages",
        "ok_pages",
        "rate_limited",
        "failed",
        F.coalesce("kept_items", zero).alias("kept_items"),
        F.coalesce("distinct_books", zero).alias("distinct_books"),
        "last_fetched_at",
    )


def _term_fetch_summary_sql() -> str:
    from shelfmark.sources.pages import PAGE_ITEMS_SQL

    return f"""
WITH p AS (SELECT DISTINCT ON (batch_id, search_key, start_index) * FROM result_pages),
s AS (SELECT search_key, count(DISTINCT batch_id) AS loads, count(*) AS pages,
             count(*) FILTER (WHERE status = 200) AS ok_pages, count(*) FILTER (WHERE status = 429) AS rate_limited,
             count(*) FILTER (WHERE status IS NULL) AS failed, max(fetched_at) AS last_fetched_at
      FROM p GROUP BY search_key),
i AS (SELECT search_key, count(*) AS kept_items, count(DISTINCT id) AS distinct_books
      FROM ({PAGE_ITEMS_SQL}) GROUP BY search_key)
SELECT s.search_key, loads, pages, ok_pages, rate_limited, failed, coalesce(kept_items, 0) AS kept_items,
       coalesce(distinct_books, 0) AS distinct_books, last_fetched_at
FROM s LEFT JOIN i USING (search_key)
"""


# DuckDB statement of the per-term fetch summary.
TERM_FETCH_SUMMARY_SQL = _term_fetch_summary_sql()


def batch_status_summary(load_batches: DataFrame, result_pages: DataFrame, volumes: DataFrame) -> DataFrame:
    """Per load in the run log: distinct landed rows, terms and duration."""
    pages = (
        result_pages.select(*PAGE_KEYS)
        .distinct()
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("p_rows"), F.count_distinct("search_key").alias("p_terms"))
    )
    vols = (
        volumes.select(*ARRIVAL_KEYS)
        .distinct()
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("v_rows"), F.count_distinct("search_key").alias("v_terms"))
    )
    api = F.col("source") == "api"
    file = F.col("source") == "file"
    zero = F.lit(0).cast("bigint")
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return (
        load_batches.join(pages, "batch_id", "left")
        .join(vols, "batch_id", "left")
        .select(
            "batch_id",
            "source",
            "state",
            F.coalesce(F.when(api, F.col("p_rows")).when(file, F.col("v_rows")), zero).alias("landed_rows"),
            F.coalesce(F.when(api, F.col("p_terms")).when(file, F.col("v_terms")), zero).alias("terms"),
            (micros / F.lit(1e6)).alias("duration_s"),
        )
    )


BATCH_STATUS_SUMMARY_SQL = """
WITH p AS (SELECT batch_id, count(*) AS n, count(DISTINCT search_key) AS t
           FROM (SELECT DISTINCT batch_id, search_key, start_index FROM result_pages) GROUP BY batch_id),
     v AS (SELECT batch_id, count(*) AS n, count(DISTINCT search_key) AS t
           FROM (SELECT DISTINCT batch_id, search_key, start_index, position FROM volumes) GROUP BY batch_id)
SELECT b.batch_id, b.source, b.state,
       coalesce(CASE WHEN b.source = 'api' THEN p.n WHEN b.source = 'file' THEN v.n END, 0) AS landed_rows,
       coalesce(CASE WHEN b.source = 'api' THEN p.t WHEN b.source = 'file' THEN v.t END, 0) AS terms,
       (epoch_us(b.finished_at) - epoch_us(b.started_at)) / 1e6 AS duration_s
FROM load_batches b LEFT JOIN p USING (batch_id) LEFT JOIN v USING (batch_id)
"""


def search_term_variants(search_terms: DataFrame) -> DataFrame:
    """Terms entered more than once in different case or spacing."""
    return (
        search_terms.groupBy(normalize_text("search_key").alias("norm"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_list("term_id")).alias("term_ids"),
            F.count_if(F.col("active")).alias("active_count"),
        )
        .filter(F.col("variants") >= 2)
    )


SEARCH_TERM_VARIANTS_SQL = r"""
SELECT regexp_replace(regexp_replace(lower(search_key), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS norm,
       count(*) AS variants, list_sort(list(term_id)) AS term_ids, count(*) FILTER (WHERE active) AS active_count
FROM search_terms GROUP BY 1 HAVING count(*) >= 2
"""


def stale_terms(search_terms: DataFrame, result_pages: DataFrame, days: int = 30) -> DataFrame:
    """Active terms without a 200 page in the last ``days`` days of fetched data."""
    latest = result_pages.select(F.max("fetched_at")).scalar()
    last_ok = (
        result_pages.filter(F.col("status") == 200)
        .groupBy("search_key")
        .agg(F.max("fetched_at").alias("last_ok"))
    )
    cutoff = F.timestamp_micros(F.unix_micros(latest) - F.lit(days * 86_400_000_000))
    return (
        search_terms.filter(F.col("active"))
        .join(last_ok, "search_key", "left")
        .filter(F.col("last_ok").isNull() | (F.col("last_ok") < cutoff))
        .select("term_id", "search_key", "last_ok")
    )


STALE_TERMS_SQL = """
WITH t AS (SELECT max(fetched_at) AS latest FROM result_pages),
ok AS (SELECT search_key, max(fetched_at) AS last_ok FROM result_pages WHERE status = 200 GROUP BY search_key)
SELECT s.term_id, s.search_key, ok.last_ok FROM search_terms s LEFT JOIN ok USING (search_key), t
WHERE s.active AND (ok.last_ok IS NULL OR ok.last_ok < t.latest - INTERVAL 30 DAY)
"""


def late_volume_rows(volumes: DataFrame, load_batches: DataFrame, hours: float = 24.0) -> DataFrame:
    """Landed volume rows that arrived more than ``hours`` after their load started."""
    rows = volumes.select(*ARRIVAL_KEYS, "id", "landed_at")
    delay = (F.unix_micros("landed_at") - F.unix_micros("started_at")) / F.lit(3.6e9)
    return (
        rows.join(load_batches.select("batch_id", "started_at"), "batch_id")
        .withColumn("delay_hours", delay)
        .filter(F.col("delay_hours") > hours)
        .select(*ARRIVAL_KEYS, "id", "landed_at", "started_at", "delay_hours")
        .dropDuplicates(ARRIVAL_KEYS)
    )


LATE_VOLUME_ROWS_SQL = """
SELECT v.batch_id, v.search_key, v.start_index, v.position, v.id, v.landed_at, b.started_at,
       (epoch_us(v.landed_at) - epoch_us(b.started_at)) / 3.6e9 AS delay_hours
FROM (SELECT DISTINCT ON (batch_id, search_key, start_index, position) * FROM volumes) v
JOIN load_batches b USING (batch_id)
WHERE (epoch_us(v.landed_at) - epoch_us(b.started_at)) / 3.6e9 > 24
"""


def new_vs_known_per_batch(volumes: DataFrame, books: DataFrame) -> DataFrame:
    """Per volume load: rows, distinct ids, ids already in the catalog, ids seen first, NULL ids.

    Ids are made distinct per load before any join, so an id that recurs in
    many rows costs one row per load; the catalog side is unique per id.
    """
    rows = _distinct_volumes(volumes, "id")
    per_batch = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("null_ids")
    )
    pairs = rows.filter(F.col("id").isNotNull()).select("batch_id", "id").distinct()
    first = pairs.groupBy("id").agg(F.min("batch_id").alias("first_batch"))
    known = books.select(F.col("book_id").alias("id"), F.lit(True).alias("known"))
    flagged = pairs.join(first, "id").join(known, "id", "left")
    counts = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("known").isNotNull()).alias("known"),
        F.count_if(F.col("known").isNull() & (F.col("batch_id") == F.col("first_batch"))).alias("first_seen"),
    )
    zero = F.lit(0).cast("bigint")
    return per_batch.join(counts, "batch_id", "left").select(
        "batch_id",
        "rows",
        F.coalesce("ids", zero).alias("ids"),
        F.coalesce("known", zero).alias("known"),
        F.coalesce("first_seen", zero).alias("first_seen"),
        "null_ids",
    )


NEW_VS_KNOWN_PER_BATCH_SQL = """
WITH r AS (SELECT DISTINCT batch_id, search_key, start_index, position, id FROM volumes),
p AS (SELECT DISTINCT batch_id, id FROM r WHERE id IS NOT NULL),
f AS (SELECT id, min(batch_id) AS first_batch FROM p GROUP BY id),
c AS (SELECT p.batch_id, count(*) AS ids, count(b.book_id) AS known,
             count(*) FILTER (WHERE b.book_id IS NULL AND p.batch_id = f.first_batch) AS first_seen
      FROM p JOIN f USING (id) LEFT JOIN books b ON b.book_id = p.id GROUP BY p.batch_id),
n AS (SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids FROM r GROUP BY batch_id)
SELECT n.batch_id, n.rows, coalesce(c.ids, 0) AS ids, coalesce(c.known, 0) AS known,
       coalesce(c.first_seen, 0) AS first_seen, n.null_ids
FROM n LEFT JOIN c USING (batch_id)
"""


# ---------------------------------------------------------------- volume histories
def _observations(volumes: DataFrame, *fields) -> DataFrame:
    return _distinct_volumes(volumes.filter(F.col("id").isNotNull()), "id", "landed_at", *fields)


def _changes(obs: DataFrame, value_cols: list[str]) -> DataFrame:
    """First observation of each id and every one whose values differ from the previous one.

    Ordered by range partitions rather than a window per id, so an id seen
    in a large share of all rows is spread over many tasks.
    """
    return changed_rows(obs, "id", ARRIVAL_KEYS, value_cols)


def rating_history(volumes: DataFrame) -> DataFrame:
    """Per volume, the observations at which its rating or ratings count changed."""
    obs = _distinct_volumes(
        volumes.filter(F.col("id").isNotNull()).select(
            *ARRIVAL_KEYS,
            "id",
            F.col("volumeInfo.averageRating").alias("rating"),
            F.col("volumeInfo.ratingsCount").alias("rating_count"),
            "landed_at",
        ),
        "id",
        "rating",
        "rating_count",
        "landed_at",
    )
    return _changes(obs, ["rating", "rating_count"]).select(
        "id", *ARRIVAL_KEYS, "rating", "rating_count", "landed_at"
    )


RATING_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT ON (batch_id, search_key, start_index, position)
             id, batch_id, search_key, start_index, position,
             volumeInfo.averageRating AS rating, volumeInfo.ratingsCount AS rating_count, landed_at
           FROM volumes WHERE id IS NOT NULL),
w AS (SELECT *, lag(struct_pack(rating, rating_count)) OVER (PARTITION BY id ORDER BY batch_id, search_key,
             start_index, position) AS prev,
             row_number() OVER (PARTITION BY id ORDER BY batch_id, search_key, start_index, position) AS rn FROM o)
SELECT id, batch_id, search_key, start_index, position, rating, rating_count, landed_at FROM w
WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(rating, rating_count)
"""


def price_history(volumes: DataFrame) -> DataFrame:
    """Per volume, the observations at which its list or retail price (or currency) changed."""
    obs = _distinct_volumes(
        volumes.filter(F.col("id").isNotNull()).select(
            *ARRIVAL_KEYS,
            "id",
            F.col("saleInfo.listPrice.amount").alias("list_price"),
            F.col("saleInfo.retailPrice.amount").alias("retail_price"),
            F.col("saleInfo.retailPrice.currencyCode").alias("currency"),
        ),
        "id",
        "list_price",
        "retail_price",
        "currency",
    )
    return _changes(obs, ["list_price", "retail_price", "currency"]).select(
        "id", *ARRIVAL_KEYS, "list_price", "retail_price", "currency"
    )


PRICE_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT ON (batch_id, search_key, start_index, position)
             id, batch_id, search_key, start_index, position, saleInfo.listPrice.amount AS list_price,
             saleInfo.retailPrice.amount AS retail_price, saleInfo.retailPrice.currencyCode AS currency
           FROM volumes WHERE id IS NOT NULL),
w AS (SELECT *, lag(struct_pack(list_price, retail_price, currency)) OVER (PARTITION BY id ORDER BY batch_id,
             search_key, start_index, position) AS prev,
             row_number() OVER (PARTITION BY id ORDER BY batch_id, search_key, start_index, position) AS rn FROM o)
SELECT id, batch_id, search_key, start_index, position, list_price, retail_price, currency FROM w
WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(list_price, retail_price, currency)
"""


def catalog_versions(books: DataFrame, volumes: DataFrame) -> DataFrame:
    """Every state each book has had in the catalog, with the loads between which it held.

    A load overwrites title, authors, rating and ratings count with those of
    the book's last accepted row.  So each load's rows are first reduced to one
    per book, before any shuffle; a book then has at most one row per load to
    put in order, however often it landed.  The stored row comes before all
    loads and has no ``valid_from``.
    """
    landed = fold_landed(split_landed(flatten(volumes))[0], by=("batch_id",)).select(
        F.col("_vid").alias("book_id"), F.col("batch_id").alias("valid_from"), *[F.col("_last")[c].alias(c) for c in UPDATED_COLUMNS]
    )
    stored = books.select("book_id", F.lit(None).cast("long").alias("valid_from"), *UPDATED_COLUMNS)
    in_order = Window.partitionBy("book_id").orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*UPDATED_COLUMNS)
    # The first state has none before it, which differs from a state whose values are all NULL.
    states = stored.unionByName(landed).withColumn("before", F.lag(values).over(in_order))
    return (
        states.filter(~F.equal_null("before", values))
        .withColumn("version", F.row_number().over(in_order))
        .withColumn("valid_to", F.lead("valid_from").over(in_order))
        .select("book_id", "version", "valid_from", "valid_to", *UPDATED_COLUMNS)
    )


# DuckDB statement of every state each book has had.
CATALOG_VERSIONS_SQL = f"""
WITH accepted AS (
  SELECT batch_id, search_key, start_index, position, book_id, book_title, book_authors,
         CAST(averageRating AS DECIMAL(3,2)) AS averageRating, CAST(ratingsCount AS INTEGER) AS ratingsCount
  FROM ({TAGGED_VOLUMES_SQL}) WHERE reason IS NULL),
states AS (
  SELECT book_id, NULL AS valid_from, book_title, book_authors, averageRating, ratingsCount FROM books
  UNION ALL
  SELECT book_id, batch_id, book_title, book_authors, averageRating, ratingsCount FROM accepted
  QUALIFY row_number() OVER (PARTITION BY book_id, batch_id
                             ORDER BY search_key DESC, start_index DESC, position DESC) = 1),
compared AS (
  SELECT *, row_number() OVER w AS nth,
         lag(struct_pack(book_title, book_authors, averageRating, ratingsCount)) OVER w AS before
  FROM states WINDOW w AS (PARTITION BY book_id ORDER BY valid_from NULLS FIRST))
SELECT book_id, row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       book_title, book_authors, averageRating, ratingsCount
FROM compared
WHERE nth = 1 OR before IS DISTINCT FROM struct_pack(book_title, book_authors, averageRating, ratingsCount)
WINDOW w AS (PARTITION BY book_id ORDER BY valid_from NULLS FIRST)
"""


def rating_growth(volumes: DataFrame) -> DataFrame:
    """Per volume: observations, first and last ratings count (missing = 0), gain and maximum.

    First and last come from ``min_by``/``max_by`` on the arrival order, which
    pre-aggregate per partition, so a hot id is never gathered into one task.
    """
    count = F.coalesce(F.col("volumeInfo.ratingsCount"), F.lit(0).cast("bigint"))
    obs = _distinct_volumes(
        volumes.filter(F.col("id").isNotNull()).select(*ARRIVAL_KEYS, "id", count.alias("c")), "id", "c"
    )
    seq = F.struct(*ARRIVAL_KEYS)
    return (
        obs.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min_by("c", seq).alias("first_count"),
            F.max_by("c", seq).alias("last_count"),
            F.max("c").alias("max_count"),
        )
        .select(
            "id",
            "observations",
            "first_count",
            "last_count",
            (F.col("last_count") - F.col("first_count")).alias("gain"),
            "max_count",
        )
    )


RATING_GROWTH_SQL = """
WITH o AS (SELECT DISTINCT ON (batch_id, search_key, start_index, position)
             id, batch_id, search_key, start_index, position, coalesce(volumeInfo.ratingsCount, 0) AS c
           FROM volumes WHERE id IS NOT NULL)
SELECT id, count(*) AS observations,
       arg_min(c, (batch_id, search_key, start_index, position)) AS first_count,
       arg_max(c, (batch_id, search_key, start_index, position)) AS last_count,
       arg_max(c, (batch_id, search_key, start_index, position))
         - arg_min(c, (batch_id, search_key, start_index, position)) AS gain,
       max(c) AS max_count
FROM o GROUP BY id
"""


# ---------------------------------------------------------------- terms, publishers, authors
def term_book_overlap(volumes: DataFrame, min_shared: int = 5, block: int = 64) -> DataFrame:
    """Pairs of search terms sharing at least ``min_shared`` distinct volumes, with Jaccard.

    Terms meet through the ids they share.  An id listed under f terms
    contributes f*(f-1)/2 term pairs; to keep a popular id from putting all
    of them in one task, its terms are split into ceil(f / ``block``) hash
    blocks and every pair of blocks is joined as its own key, so no join key
    holds more than about 2 * ``block`` rows.  Pair counts are then summed
    with map-side partial aggregation.
    """
    pairs = volumes.filter(F.col("id").isNotNull()).select("search_key", "id").distinct()
    sizes = pairs.groupBy("search_key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_shared)
    # Terms with fewer ids share too few with any other.
    pairs = pairs.join(sizes, "search_key", "left_semi")
    spread = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("f"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("f") / F.lit(block))).cast("int")
    tagged = pairs.join(spread, "id").select(
        "search_key", "id", blocks.alias("k"), F.pmod(F.xxhash64("search_key"), blocks).cast("int").alias("b")
    )
    # each row meets every block of its id: key (id, lower block, higher block)
    meet = tagged.select(
        "search_key",
        "id",
        "b",
        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("other"),
    ).select(
        "search_key",
        "id",
        "b",
        F.least("b", "other").alias("lo"),
        F.greatest("b", "other").alias("hi"),
    )
    a = meet.filter(F.col("b") == F.col("lo")).select(F.col("search_key").alias("term_a"), "id", "lo", "hi")
    b = meet.filter(F.col("b") == F.col("hi")).select(F.col("search_key").alias("term_b"), "id", "lo", "hi")
    # within one block each unordered pair is met twice, across blocks once
    shared = (
        a.join(b, ["id", "lo", "hi"])
        .filter((F.col("lo") < F.col("hi")) | (F.col("term_a") < F.col("term_b")))
        .select(F.least("term_a", "term_b").alias("term_a"), F.greatest("term_a", "term_b").alias("term_b"))
        .groupBy("term_a", "term_b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    na = sizes.select(F.col("search_key").alias("term_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("search_key").alias("term_b"), F.col("n").alias("nb"))
    return (
        shared.join(na, "term_a")
        .join(nb, "term_b")
        .select(
            "term_a",
            "term_b",
            "shared",
            (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).cast("double").alias("jaccard"),
        )
    )


TERM_BOOK_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT search_key, id FROM volumes WHERE id IS NOT NULL),
n AS (SELECT search_key, count(*) AS n FROM p GROUP BY search_key),
s AS (SELECT a.search_key AS term_a, b.search_key AS term_b, count(*) AS shared
      FROM p a JOIN p b ON a.id = b.id AND a.search_key < b.search_key GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT term_a, term_b, shared, shared::DOUBLE / (na.n + nb.n - shared) AS jaccard
FROM s JOIN n na ON na.search_key = term_a JOIN n nb ON nb.search_key = term_b
"""


def publisher_book_counts(volumes: DataFrame) -> DataFrame:
    """Distinct books and distinct landed rows per real publisher name."""
    rows = _distinct_volumes(
        volumes.select(*ARRIVAL_KEYS, "id", F.col("volumeInfo.publisher").alias("publisher")), "id", "publisher"
    )
    return (
        rows.filter(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(F.count_distinct("id").alias("books"), F.count(F.lit(1)).alias("rows"))
    )


PUBLISHER_BOOK_COUNTS_SQL = """
SELECT publisher, count(DISTINCT id) AS books, count(*) AS rows
FROM (SELECT DISTINCT ON (batch_id, search_key, start_index, position) id, volumeInfo.publisher AS publisher
      FROM volumes)
WHERE publisher IS NOT NULL GROUP BY publisher
"""


def author_year_multi_publisher(volumes: DataFrame) -> DataFrame:
    """(author, year) with books under two or more distinct publishers."""
    year = F.substring_index(F.col("volumeInfo.publishedDate"), "-", 1)
    names = F.array_distinct(
        F.filter(
            F.transform(F.col("volumeInfo.authors"), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", "")),
            lambda x: x.isNotNull() & (x != ""),
        )
    )
    rows = volumes.filter(
        F.col("id").isNotNull() & F.col("volumeInfo.publisher").isNotNull() & year.rlike(r"^[0-9]{4}\z")
    ).select(
        F.explode(names).alias("author"),
        year.alias("year"),
        F.col("volumeInfo.publisher").alias("publisher"),
        "id",
    )
    return (
        rows.groupBy("author", "year")
        .agg(F.count_distinct("publisher").alias("publishers"), F.count_distinct("id").alias("books"))
        .filter(F.col("publishers") >= 2)
    )


AUTHOR_YEAR_MULTI_PUBLISHER_SQL = r"""
WITH r AS (SELECT id, volumeInfo.publisher AS publisher, split_part(volumeInfo.publishedDate, '-', 1) AS year,
                  unnest(volumeInfo.authors) AS a
           FROM volumes WHERE id IS NOT NULL AND volumeInfo.publisher IS NOT NULL),
n AS (SELECT id, publisher, year, regexp_replace(a, '^\s+|\s+$', '', 'g') AS author FROM r
      WHERE regexp_full_match(year, '[0-9]{4}'))
SELECT author, year, count(DISTINCT publisher) AS publishers, count(DISTINCT id) AS books
FROM n WHERE author IS NOT NULL AND author <> '' GROUP BY author, year HAVING count(DISTINCT publisher) >= 2
"""


