"""Validate flattened volumes against the catalog's column limits.

The catalog refuses a row it cannot store; the load then skips that row and
continues.  ``reject_reason`` names the first limit a row breaks, in a fixed
order, or is NULL for a row the catalog accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.normalize import NORMALIZE_VOLUMES_SQL, flatten
from shelfmark.schema import ARRIVAL_KEYS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Largest magnitudes of DECIMAL(3,2) and DECIMAL(10,2) after rounding to cents.
MAX_RATING = 9.99
MAX_PRICE = 99999999.99
# TEXT columns hold at most this many UTF-8 bytes.
MAX_TEXT_BYTES = 65535
TEXT_COLUMNS = [
    "book_subtitle",
    "book_authors",
    "book_description",
    "industryIdentifiers",
    "categories",
    "imageLinks",
    "buyLink",
]
# VARCHAR(n) columns and their limits in characters.
SHORT_COLUMNS = {
    "language": 10,
    "country": 10,
    "currencyCode_listPrice": 10,
    "currencyCode_retailPrice": 10,
    "saleability": 50,
}


def _beyond(x: Column, limit: float) -> Column:
    return F.coalesce(F.abs(F.round(x, 2)) > F.lit(limit), F.lit(False))


def _outside_int(x: Column) -> Column:
    return F.coalesce((x < F.lit(INT_MIN)) | (x > F.lit(INT_MAX)), F.lit(False))


def _over(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def reject_reason(bad_identifier: Column | None = None) -> Column:
    """First refusal reason of a flattened row, or NULL when it is accepted."""
    too_long_text = F.lit(False)
    for c in TEXT_COLUMNS:
        too_long_text = too_long_text | _over(F.octet_length(F.col(c)) > MAX_TEXT_BYTES)
    for c, n in SHORT_COLUMNS.items():
        too_long_text = too_long_text | _over(F.char_length(F.col(c)) > n)
    reason = (
        F.when(F.col("book_id").isNull(), F.lit("null_id"))
        .when(_over(F.char_length("book_title") > 255), F.lit("title_too_long"))
        .when(_over(F.char_length("year") > 4), F.lit("year_too_long"))
        .when(_outside_int(F.col("pageCount")) | _outside_int(F.col("ratingsCount")), F.lit("int_out_of_range"))
        .when(_beyond(F.col("averageRating"), MAX_RATING), F.lit("rating_out_of_range"))
        .when(
            _beyond(F.col("amount_listPrice"), MAX_PRICE) | _beyond(F.col("amount_retailPrice"), MAX_PRICE),
            F.lit("price_out_of_range"),
        )
        .when(too_long_text, F.lit("text_too_long"))
    )
    if bad_identifier is not None:
        reason = reason.when(bad_identifier, F.lit("bad_identifier"))
    return reason


def with_reject_reason(flat: DataFrame) -> DataFrame:
    """Add ``reason`` to rows of ``normalize.flatten`` (NULL when accepted)."""
    return flat.withColumn("reason", reject_reason(F.col("bad_identifier")))


def rejected(flat_with_reason: DataFrame) -> DataFrame:
    """The refused rows: arrival keys, the volume id and the reason."""
    return flat_with_reason.filter(F.col("reason").isNotNull()).select(
        *ARRIVAL_KEYS, F.col("book_id").alias("id"), "reason"
    )


def accepted(flat_with_reason: DataFrame) -> DataFrame:
    return flat_with_reason.filter(F.col("reason").isNull())


def reject_rows(volumes: DataFrame) -> DataFrame:
    """One row per distinct arrival that the catalog refuses, with its reason."""
    return rejected(with_reject_reason(flatten(volumes))).dropDuplicates(ARRIVAL_KEYS)


# DuckDB statement of the refused arrivals and their first reason.
REJECT_ROWS_SQL = """
WITH n AS (
  SELECT f.*, v.bad_identifier FROM ({normalized}) f
  JOIN (SELECT DISTINCT ON (batch_id, search_key, start_index, position) batch_id, search_key, start_index,
               position, coalesce(list_bool_or(list_transform(volumeInfo.industryIdentifiers,
                 lambda x: x.type IS NULL OR x.identifier IS NULL)), false) AS bad_identifier
        FROM volumes) v USING (batch_id, search_key, start_index, position))
SELECT batch_id, search_key, start_index, position, book_id AS id,
  CASE
    WHEN book_id IS NULL THEN 'null_id'
    WHEN length(book_title) > 255 THEN 'title_too_long'
    WHEN length(year) > 4 THEN 'year_too_long'
    WHEN pageCount NOT BETWEEN -2147483648 AND 2147483647
      OR ratingsCount NOT BETWEEN -2147483648 AND 2147483647 THEN 'int_out_of_range'
    WHEN abs(round(averageRating, 2)) > 9.99 THEN 'rating_out_of_range'
    WHEN coalesce(abs(round(amount_listPrice, 2)) > 99999999.99, false)
      OR coalesce(abs(round(amount_retailPrice, 2)) > 99999999.99, false) THEN 'price_out_of_range'
    WHEN strlen(book_subtitle) > 65535 OR strlen(book_authors) > 65535 OR strlen(book_description) > 65535
      OR strlen(industryIdentifiers) > 65535 OR strlen(categories) > 65535 OR strlen(imageLinks) > 65535
      OR strlen(buyLink) > 65535 OR length(language) > 10 OR length(country) > 10
      OR coalesce(length(currencyCode_listPrice) > 10, false) OR coalesce(length(currencyCode_retailPrice) > 10, false)
      OR length(saleability) > 50 THEN 'text_too_long'
    WHEN bad_identifier THEN 'bad_identifier'
  END AS reason
FROM n
"""


# Every flattened arrival with its reason (NULL when accepted).
TAGGED_VOLUMES_SQL = REJECT_ROWS_SQL.replace("{normalized}", NORMALIZE_VOLUMES_SQL).replace(
    "  END AS reason\nFROM n", "  END AS reason, n.*\nFROM n"
)

REJECT_ROWS_SQL = (
    "SELECT batch_id, search_key, start_index, position, id, reason "
    f"FROM ({TAGGED_VOLUMES_SQL}) WHERE reason IS NOT NULL"
)
