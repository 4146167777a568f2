"""Kept items of stored search-result pages, by the loader's stop rules.

Per (load, term) the pages form a chain: start at offset 0 and step by each
page's own page size.  Walking that chain:

* a page with no status, no body or a body that is not valid JSON discards
  every item of the term in that load;
* a status other than 200 ends the walk, keeping the earlier pages;
* a 200 page keeps its items (none when ``items`` is absent) and ends the
  walk when it is short or when the next offset would reach the offset limit;
* a missing next page ends the walk; pages after the end are ignored.

Bodies are parsed once with a fixed schema.  The walk runs over a small
per-page summary inside a window partitioned by (load, term) -- a group is
bounded by the offset limit, at most one page per offset -- using the
built-in ``aggregate`` higher-order function, so it stays in the JVM.  The
same window carries the pages to the explode, so the plan has one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.schema import OFFSET_LIMIT

PAGE_KEYS = ["batch_id", "search_key", "start_index"]
GROUP_KEYS = ["batch_id", "search_key"]

BODY_SCHEMA = T.StructType(
    [T.StructField("items", T.ArrayType(T.StringType())), T.StructField("_corrupt", T.StringType())]
)
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}

# Page outcomes for the walk.
DISCARD, STOP, OK = 0, 1, 2
# How a walk ended; a failed one keeps nothing.
FAILED, REFUSED, COMPLETE, MISSING = "failed", "refused", "complete", "missing"


def judge_pages(pages: DataFrame) -> DataFrame:
    """Pages with an outcome ``kind`` and their ``items`` as parsed values; copies and bodies are kept.

    The body is parsed as the only element of a JSON array, so empty bodies and
    text after the value are not valid.
    """
    parsed = pages.withColumn("_v", F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))))
    one, two = (F.try_variant_get("_v", f"$[{i}]", "variant").isNotNull() for i in range(2))
    kind = (
        F.when(F.col("status").isNull() | ~F.coalesce(one & ~two, F.lit(False)), F.lit(DISCARD))
        .when(F.col("status") != 200, F.lit(STOP))
        .otherwise(F.lit(OK))
    )
    items = F.coalesce(F.try_variant_get("_v", "$[0].items", "array<variant>"), F.array().cast("array<variant>"))
    return parsed.select(*pages.columns, kind.alias("kind"), items.alias("items"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``items`` (raw JSON per item) and an outcome ``kind``; copies are kept."""
    raw = F.from_json("body", BODY_SCHEMA, _JSON_OPTIONS)["items"]
    items = F.when(F.size("items") > 0, raw).otherwise(F.array().cast("array<string>"))
    return judge_pages(pages).withColumn("items", items).drop("body")


def page_ids(pages: DataFrame) -> DataFrame:
    """``parse_pages`` with each item cut down to its id; bodies are parsed once."""
    ids = F.transform("items", lambda item: F.try_variant_get(item, "$.id", "string"))
    return judge_pages(pages).withColumn("items", ids).drop("body")


def walk_pages(summaries: Column, offset_limit: int = OFFSET_LIMIT) -> Column:
    """Walk an array of page summaries by offset; returns struct(next, reason, kept).

    Each summary is struct(start_index, max_results, kind, n_items).  Copies of
    a page are harmless: once a page is walked the next offset moves past it.
    ``kept`` holds the offsets of pages with items, ``next`` the offset where
    the walk ended.  ``reason`` is NULL if it ran out of pages.
    """
    init = F.struct(
        F.lit(0).alias("next"), F.lit(None).cast("string").alias("reason"), F.array().cast("array<int>").alias("kept")
    )

    def step(acc: Column, p: Column) -> Column:
        at = acc["reason"].isNull() & (p["start_index"] == acc["next"])
        gap = acc["reason"].isNull() & (p["start_index"] > acc["next"])
        ok = at & (p["kind"] == OK)
        last = (p["n_items"] < p["max_results"]) | (p["start_index"] + p["max_results"] >= offset_limit)
        return F.struct(
            F.when(ok, p["start_index"] + p["max_results"]).otherwise(acc["next"]).alias("next"),
            F.when(at & (p["kind"] == DISCARD), FAILED)
            .when(at & (p["kind"] == STOP), REFUSED)
            .when(ok & last, COMPLETE)
            .when(gap, MISSING)
            .otherwise(acc["reason"])
            .alias("reason"),
            F.when(ok, F.concat(acc["kept"], F.array(p["start_index"]))).otherwise(acc["kept"]).alias("kept"),
        )

    return F.aggregate(F.array_sort(summaries), init, step)


def page_summary() -> Column:
    return F.struct(
        F.col("start_index"), F.col("max_results"), F.col("kind"), F.size("items").alias("n_items")
    )


def kept_pages(parsed: DataFrame, offset_limit: int = OFFSET_LIMIT) -> DataFrame:
    """Distinct parsed pages that the stop rules keep.

    The window shuffles by (load, term); removing copies afterwards reuses
    that partitioning, so it adds no second exchange.
    """
    w = Window.partitionBy(*GROUP_KEYS)
    walk = walk_pages(F.collect_list(page_summary()).over(w), offset_limit)
    return (
        parsed.withColumn("_walk", walk)
        .filter(~F.col("_walk.reason").eqNullSafe(FAILED) & F.array_contains("_walk.kept", F.col("start_index")))
        .drop("_walk")
        .dropDuplicates(PAGE_KEYS)
    )


def explode_items(pages: DataFrame) -> DataFrame:
    """One row per item of each page: arrival keys, the raw item JSON and its id."""
    return pages.select(*PAGE_KEYS, F.posexplode("items").alias("position", "item")).withColumn(
        "id", F.get_json_object("item", "$.id")
    )


def kept_ids(pages: DataFrame, offset_limit: int = OFFSET_LIMIT) -> DataFrame:
    """The stop rules on pages from ``page_ids``: one row per (load, term, offset, position) with the item id."""
    return kept_pages(pages, offset_limit).select(*PAGE_KEYS, F.posexplode("items").alias("position", "id"))


def page_items(result_pages: DataFrame, offset_limit: int = OFFSET_LIMIT) -> DataFrame:
    """Items kept by the stop rules: one row per (load, term, offset, position) with the item id."""
    return kept_ids(page_ids(result_pages), offset_limit)


# DuckDB statement of the kept items: a recursive walk of each (load, term) chain.
PAGE_ITEMS_SQL = """
WITH RECURSIVE
p AS (SELECT DISTINCT ON (batch_id, search_key, start_index) * FROM result_pages),
k AS (
  SELECT batch_id, search_key, start_index, max_results, body,
         CASE WHEN status IS NULL OR body IS NULL OR NOT json_valid(body) THEN 0
              WHEN status <> 200 THEN 1 ELSE 2 END AS kind,
         CAST(CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.items'), 0) ELSE 0 END AS BIGINT) AS n
  FROM p),
walk AS (
  SELECT * FROM k WHERE start_index = 0
  UNION ALL
  SELECT k.* FROM walk w JOIN k
    ON k.batch_id = w.batch_id AND k.search_key = w.search_key AND k.start_index = w.start_index + w.max_results
  WHERE w.kind = 2 AND w.n >= w.max_results AND w.start_index + w.max_results < 1000),
dropped AS (SELECT DISTINCT batch_id, search_key FROM walk WHERE kind = 0),
kept AS (
  SELECT w.* FROM walk w
  WHERE w.kind = 2 AND NOT EXISTS (
    SELECT 1 FROM dropped d WHERE d.batch_id = w.batch_id AND d.search_key = w.search_key))
SELECT batch_id, search_key, start_index, CAST(i AS INTEGER) AS position,
       json_extract_string(body, '$.items[' || i || '].id') AS id
FROM kept, range(n) t(i)
"""
