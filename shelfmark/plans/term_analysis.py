"""What each search term brings: prices, books of its own, unfinished loads, and the catalog's missing terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.pages import (
    COMPLETE,
    FAILED,
    MISSING,
    PAGE_ITEMS_SQL,
    kept_pages,
    page_items,
    page_summary,
    parse_pages,
    walk_pages,
)

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def term_price_spread(result_pages: DataFrame) -> DataFrame:
    """Quartiles of the retail prices among each term's kept items, per currency.

    Items are cut down to their price before the pages are shuffled.  Only a
    JSON number with a JSON string as its currency is a price.
    """
    price = F.transform("items", lambda item: F.get_json_object(item, "$.saleInfo.retailPrice"))
    prices = (
        kept_pages(parse_pages(result_pages).withColumn("items", price))
        .select("search_key", F.explode("items").alias("price"))
        .withColumn("price", F.try_parse_json("price"))
    )
    kind = lambda field: F.schema_of_variant(F.try_variant_get("price", f"$.{field}", "variant"))
    return (
        prices.filter(kind("amount").rlike("^(BIGINT|DECIMAL|DOUBLE)") & (kind("currencyCode") == "STRING"))
        .groupBy("search_key", F.try_variant_get("price", "$.currencyCode", "string").alias("currency"))
        .agg(
            F.count(F.lit(1)).alias("prices"),
            F.percentile(F.try_variant_get("price", "$.amount", "double"), QUARTILES).alias("q"),
        )
        .select(
            "search_key",
            "currency",
            "prices",
            *[F.col("q")[i].alias(n) for i, n in enumerate(["min_price", "q25", "median", "q75", "max_price"])],
        )
    )


TERM_PRICE_SPREAD_SQL = f"""
WITH i AS (SELECT batch_id, search_key, start_index, position FROM ({PAGE_ITEMS_SQL})),
p AS (SELECT DISTINCT ON (batch_id, search_key, start_index) batch_id, search_key, start_index, body FROM result_pages),
v AS (SELECT i.search_key, json_extract(p.body, '$.items[' || i.position || '].saleInfo.retailPrice') AS price
      FROM i JOIN p USING (batch_id, search_key, start_index)),
a AS (SELECT search_key, json_extract_string(price, '$.currencyCode') AS currency,
             CAST(json_extract_string(price, '$.amount') AS DOUBLE) AS amount
      FROM v WHERE json_type(price, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND json_type(price, '$.currencyCode') = 'VARCHAR')
SELECT search_key, currency, count(*) AS prices, min(amount), quantile_cont(amount, 0.25), quantile_cont(amount, 0.5),
       quantile_cont(amount, 0.75), max(amount)
FROM a GROUP BY search_key, currency
"""


def term_exclusive_books(volumes: DataFrame, result_pages: DataFrame) -> DataFrame:
    """Per search term, the books it finds and those that no other term finds.

    A book is exclusive if its smallest and largest terms are the same, which
    pre-aggregates however many terms find it.
    """
    found = (
        volumes.select("search_key", "id")
        .union(page_items(result_pages).select("search_key", "id"))
        .filter(F.col("search_key").isNotNull() & F.col("id").isNotNull())
        .distinct()
    )
    only = (
        found.groupBy("id")
        .agg(F.min("search_key").alias("search_key"), F.max("search_key").alias("last"))
        .filter(F.col("search_key") == F.col("last"))
    )
    terms = volumes.select("search_key").union(result_pages.select("search_key")).filter("search_key IS NOT NULL")
    counted = lambda rows, books, exclusive: rows.groupBy("search_key").agg(
        (F.count(F.lit(1)) * books).alias("books"), (F.count(F.lit(1)) * exclusive).alias("exclusive_books")
    )
    parts = counted(terms, 0, 0).union(counted(found, 1, 0)).union(counted(only, 0, 1))
    return parts.groupBy("search_key").agg(
        F.sum("books").alias("books"), F.sum("exclusive_books").alias("exclusive_books")
    )


TERM_EXCLUSIVE_BOOKS_SQL = f"""
WITH f AS (SELECT search_key, id FROM volumes UNION SELECT search_key, id FROM ({PAGE_ITEMS_SQL})),
n AS (SELECT id, count(DISTINCT search_key) AS terms FROM f WHERE id IS NOT NULL AND search_key IS NOT NULL GROUP BY id),
t AS (SELECT search_key FROM volumes UNION SELECT search_key FROM result_pages)
SELECT t.search_key, count(n.id) AS books, count(n.id) FILTER (WHERE terms = 1) AS exclusive_books
FROM t LEFT JOIN f ON f.search_key = t.search_key LEFT JOIN n ON n.id = f.id
WHERE t.search_key IS NOT NULL GROUP BY t.search_key
"""


def unfinished_terms(search_terms: DataFrame, result_pages: DataFrame) -> DataFrame:
    """Active terms whose latest load ended early, with the reason and the offset to go on from.

    Only the pages of each term's latest load are parsed.
    """
    latest = result_pages.groupBy("search_key").agg(F.max("batch_id").alias("batch_id"))
    pages = parse_pages(result_pages.join(latest, ["search_key", "batch_id"], "left_semi"))
    ends = pages.groupBy("search_key", "batch_id").agg(walk_pages(F.collect_list(page_summary())).alias("end"))
    reason = F.coalesce("end.reason", F.lit(MISSING))
    early = ends.select(
        "search_key",
        "batch_id",
        reason.alias("reason"),
        F.when(reason == FAILED, F.lit(0)).otherwise(F.col("end.next")).alias("next_start"),
    ).filter(F.col("reason") != COMPLETE)
    return (
        search_terms.filter("active")
        .join(early, "search_key")
        .select("term_id", "search_key", "batch_id", "reason", "next_start")
    )


UNFINISHED_TERMS_SQL = """
WITH RECURSIVE
p AS (SELECT DISTINCT ON (search_key, start_index) *
      FROM result_pages r WHERE batch_id = (SELECT max(batch_id) FROM result_pages m WHERE m.search_key = r.search_key)),
k AS (
  SELECT batch_id, search_key, start_index, max_results,
         CASE WHEN status IS NULL OR body IS NULL OR NOT json_valid(body) THEN 'failed'
              WHEN status <> 200 THEN 'refused'
              WHEN coalesce(json_array_length(body, '$.items'), 0) < max_results
                OR start_index + max_results >= 1000 THEN 'complete' END AS reason
  FROM p),
walk(batch_id, search_key, next_start, reason) AS (
  SELECT DISTINCT batch_id, search_key, 0, NULL::VARCHAR FROM p
  UNION ALL
  SELECT w.batch_id, w.search_key,
         CASE WHEN k.start_index IS NULL OR k.reason = 'refused' THEN w.next_start
              WHEN k.reason = 'failed' THEN 0 ELSE w.next_start + k.max_results END,
         CASE WHEN k.start_index IS NULL THEN 'missing' ELSE k.reason END
  FROM walk w LEFT JOIN k ON k.search_key = w.search_key AND k.start_index = w.next_start
  WHERE w.reason IS NULL)
SELECT term_id, t.search_key, batch_id, reason, next_start
FROM search_terms t JOIN walk w ON w.search_key = t.search_key
WHERE active AND reason IS NOT NULL AND reason <> 'complete'
"""


def backfill_search_keys(books: DataFrame, volumes: DataFrame, result_pages: DataFrame) -> DataFrame:
    """The catalog with each missing ``search_key`` set to the term that first returned the book."""
    landed = volumes.select("id", "batch_id", "search_key").union(
        page_items(result_pages).select("id", "batch_id", "search_key")
    )
    first = (
        landed.filter(F.col("id").isNotNull() & F.col("search_key").isNotNull())
        .groupBy(F.col("id").alias("book_id"))
        .agg(F.min(F.struct("batch_id", "search_key")).alias("first"))
    )
    return (
        books.join(first, "book_id", "left")
        .withColumn("search_key", F.coalesce("search_key", "first.search_key"))
        .select(*books.columns)
    )


BACKFILL_SEARCH_KEYS_SQL = f"""
WITH l AS (SELECT id, batch_id, search_key FROM volumes
           UNION ALL SELECT id, batch_id, search_key FROM ({PAGE_ITEMS_SQL})),
f AS (SELECT DISTINCT ON (id) id, search_key FROM l WHERE id IS NOT NULL AND search_key IS NOT NULL
      ORDER BY id, batch_id, search_key)
SELECT book_id, coalesce(b.search_key, f.search_key) AS search_key FROM books b LEFT JOIN f ON f.id = b.book_id
"""
