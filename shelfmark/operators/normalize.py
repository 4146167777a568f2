"""Flatten raw nested volumes into the catalog's loaded columns.

One projection of built-in expressions, with no UDF: every absent or NULL
field takes the loader's default, lists are joined with ',' and the year is
the text before the first '-'.  Nothing is trimmed, case-changed or
range-checked here; range checks are the job of ``reject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.schema import ARRIVAL_KEYS, LOADED_COLUMNS


def _join_list(arr: Column) -> Column:
    return F.coalesce(F.array_join(arr, ","), F.lit(""))


def _identifiers(ids: Column) -> Column:
    complete = F.filter(ids, lambda x: x["type"].isNotNull() & x["identifier"].isNotNull())
    return _join_list(F.transform(complete, lambda x: F.concat(x["type"], F.lit(":"), x["identifier"])))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def volume_columns(v: Column, s: Column, vid: Column) -> list[Column]:
    """The 23 loaded catalog columns of one raw volume, in table order."""
    return [
        vid.alias("book_id"),
        F.coalesce(v["title"], F.lit("N/A")).alias("book_title"),
        _text(v["subtitle"]).alias("book_subtitle"),
        _join_list(v["authors"]).alias("book_authors"),
        _text(v["description"]).alias("book_description"),
        _identifiers(v["industryIdentifiers"]).alias("industryIdentifiers"),
        F.coalesce(v["readingModes"]["text"], F.lit(False)).alias("text_readingModes"),
        F.coalesce(v["readingModes"]["image"], F.lit(False)).alias("image_readingModes"),
        F.coalesce(v["pageCount"], F.lit(0).cast("bigint")).alias("pageCount"),
        _join_list(v["categories"]).alias("categories"),
        _text(v["language"]).alias("language"),
        _text(v["imageLinks"]["thumbnail"]).alias("imageLinks"),
        F.coalesce(v["ratingsCount"], F.lit(0).cast("bigint")).alias("ratingsCount"),
        F.coalesce(v["averageRating"], F.lit(0.0)).alias("averageRating"),
        _text(s["country"]).alias("country"),
        _text(s["saleability"]).alias("saleability"),
        F.coalesce(s["isEbook"], F.lit(False)).alias("isEbook"),
        s["listPrice"]["amount"].alias("amount_listPrice"),
        s["listPrice"]["currencyCode"].alias("currencyCode_listPrice"),
        s["retailPrice"]["amount"].alias("amount_retailPrice"),
        s["retailPrice"]["currencyCode"].alias("currencyCode_retailPrice"),
        _text(s["buyLink"]).alias("buyLink"),
        F.substring_index(_text(v["publishedDate"]), "-", 1).alias("year"),
    ]


def flatten(volumes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Arrival keys, the 23 loaded columns and ``bad_identifier`` for every row.

    ``bad_identifier`` marks an identifier element missing its type or value,
    which the catalog refuses; the joined text simply leaves such elements out.
    Columns named in ``keep`` are passed through.
    """
    v, s = F.col("volumeInfo"), F.col("saleInfo")
    bad = F.coalesce(
        F.exists(v["industryIdentifiers"], lambda x: x["type"].isNull() | x["identifier"].isNull()), F.lit(False)
    )
    cols = volume_columns(v, s, F.col("id"))
    return volumes.select(*ARRIVAL_KEYS, *cols, bad.alias("bad_identifier"), *keep)


def normalize_volumes(volumes: DataFrame) -> DataFrame:
    """One flattened row per distinct arrival (batch, term, page offset, slot).

    Rows equal in their arrival keys are copies of one landing, so they are
    dropped by key; that de-duplication is the only shuffle.
    """
    return flatten(volumes).dropDuplicates(ARRIVAL_KEYS).select(*ARRIVAL_KEYS, *LOADED_COLUMNS)


# DuckDB statement of the flattened volumes, one row per arrival.
NORMALIZE_VOLUMES_SQL = """
SELECT batch_id, search_key, start_index, position,
  id AS book_id,
  coalesce(volumeInfo.title, 'N/A') AS book_title,
  coalesce(volumeInfo.subtitle, '') AS book_subtitle,
  coalesce(array_to_string(volumeInfo.authors, ','), '') AS book_authors,
  coalesce(volumeInfo.description, '') AS book_description,
  coalesce(array_to_string(list_transform(
    list_filter(volumeInfo.industryIdentifiers, lambda x: x.type IS NOT NULL AND x.identifier IS NOT NULL),
    lambda x: x.type || ':' || x.identifier), ','), '') AS industryIdentifiers,
  coalesce(volumeInfo.readingModes.text, false) AS text_readingModes,
  coalesce(volumeInfo.readingModes.image, false) AS image_readingModes,
  coalesce(volumeInfo.pageCount, 0) AS pageCount,
  coalesce(array_to_string(volumeInfo.categories, ','), '') AS categories,
  coalesce(volumeInfo.language, '') AS language,
  coalesce(volumeInfo.imageLinks.thumbnail, '') AS imageLinks,
  coalesce(volumeInfo.ratingsCount, 0) AS ratingsCount,
  coalesce(volumeInfo.averageRating, 0.0) AS averageRating,
  coalesce(saleInfo.country, '') AS country,
  coalesce(saleInfo.saleability, '') AS saleability,
  coalesce(saleInfo.isEbook, false) AS isEbook,
  saleInfo.listPrice.amount AS amount_listPrice,
  saleInfo.listPrice.currencyCode AS currencyCode_listPrice,
  saleInfo.retailPrice.amount AS amount_retailPrice,
  saleInfo.retailPrice.currencyCode AS currencyCode_retailPrice,
  coalesce(saleInfo.buyLink, '') AS buyLink,
  split_part(coalesce(volumeInfo.publishedDate, ''), '-', 1) AS year
FROM (SELECT DISTINCT ON (batch_id, search_key, start_index, position) * FROM volumes)
"""


def normalize_step_sql(*columns: str) -> str:
    """DuckDB statement of some flattened columns per arrival."""
    cols = ", ".join(["batch_id", "search_key", "start_index", "position", *columns])
    return f"SELECT {cols} FROM ({NORMALIZE_VOLUMES_SQL})"
