"""Fold landed volumes into the keyed catalog.

Rows apply in arrival order (batch, term, page offset, slot) and stored
catalog rows come before every landed row.  For each id the first row fixes
all loaded columns and the last row sets title, authors, rating and ratings
count -- a later default overwrites a real value, so a missing rating resets
it to 0.  Rows the catalog refuses count as neither first nor last.

Plan: landed rows are reduced per id with ``min_by``/``max_by`` on the arrival
order, which Spark pre-aggregates per partition before the shuffle, so an id
that recurs in a third of all rows still leaves each map task as one row.
The reduced rows (unique per id) are then full-outer joined with the stored
catalog (unique per id); neither side of that join has a hot key.  The fold
is associative, so applying loads one at a time gives the same catalog as
applying them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.schema import ARRIVAL_KEYS, BOOK_COLUMNS, BOOKS_SCHEMA, LOADED_COLUMNS, UPDATED_COLUMNS

_TYPES = {f.name: f.dataType for f in BOOKS_SCHEMA.fields}


def to_catalog_types(rows: DataFrame) -> DataFrame:
    """Cast flattened values to the catalog's types.

    Ratings and prices round half away from zero to cents; counts narrow to
    int.  Rows that would not fit are refused earlier by ``reject``.
    """
    cols = [F.col(c) for c in ARRIVAL_KEYS if c in rows.columns]
    for c in LOADED_COLUMNS:
        cols.append(F.col(c).try_cast(_TYPES[c]).alias(c))
    return rows.select(*cols)


def arrival_order() -> "F.Column":
    return F.struct(*[F.col(k) for k in ARRIVAL_KEYS])


def fold_landed(accepted_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per id: the first accepted row's loaded columns and the last row's updated columns.

    Output columns: ``by`` columns, ``_vid``, ``_first`` (struct of 22 loaded
    columns), ``_first_seq``, ``_last`` (struct of the 4 updated columns) and
    ``_last_seq``.  With ``by=("batch_id",)`` each load is folded separately.
    """
    typed = to_catalog_types(accepted_rows)
    seq = arrival_order()
    first = F.struct(*[F.col(c) for c in LOADED_COLUMNS if c != "book_id"])
    last = F.struct(*[F.col(c) for c in UPDATED_COLUMNS])
    return typed.groupBy(*by, F.col("book_id").alias("_vid")).agg(
        F.min_by(first, seq).alias("_first"),
        F.min(seq).alias("_first_seq"),
        F.max_by(last, seq).alias("_last"),
        F.max(seq).alias("_last_seq"),
    )


def fold_again(folded: DataFrame) -> DataFrame:
    """Per id the first and the last of rows folded load by load."""
    return folded.groupBy("_vid").agg(
        F.min_by("_first", "_first_seq").alias("_first"), F.max_by("_last", "_last_seq").alias("_last")
    )


def _merged_columns(known, landed) -> list:
    """Catalog columns of a joined row: stored row first, landed first row for new ids, last row's updates."""
    out = []
    for c in BOOK_COLUMNS:
        if c == "book_id":
            expr = F.coalesce(F.col("book_id"), F.col("_vid"))
        elif c == "search_key":
            expr = F.when(known, F.col("search_key"))
        elif c in UPDATED_COLUMNS:
            expr = F.when(landed, F.col("_last")[c]).otherwise(F.col(c))
        else:
            expr = F.when(known, F.col(c)).otherwise(F.col("_first")[c])
        out.append(expr.cast(_TYPES[c]).alias(c))
    return out


def merge_folded(books: DataFrame, folded: DataFrame) -> DataFrame:
    """Apply folded landed rows (``fold_landed``) to a catalog snapshot, with one join whatever their number."""
    j = books.join(folded, books["book_id"] == folded["_vid"], "full_outer")
    return j.select(*_merged_columns(F.col("book_id").isNotNull(), F.col("_vid").isNotNull()))


def upsert(books: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """The catalog after applying ``accepted_rows`` (flattened, not refused) to ``books``."""
    return merge_folded(books, fold_landed(accepted_rows))


def _upsert_sql() -> str:
    from shelfmark.operators.reject import TAGGED_VOLUMES_SQL

    seq = "(batch_id, search_key, start_index, position)"
    loaded = [c for c in LOADED_COLUMNS if c != "book_id"]
    casts = {
        "pageCount": "CAST(pageCount AS INTEGER)",
        "ratingsCount": "CAST(ratingsCount AS INTEGER)",
        "averageRating": "CAST(averageRating AS DECIMAL(3,2))",
        "amount_listPrice": "CAST(amount_listPrice AS DECIMAL(10,2))",
        "amount_retailPrice": "CAST(amount_retailPrice AS DECIMAL(10,2))",
    }
    typed = ", ".join(f"{casts.get(c, c)} AS {c}" for c in loaded)
    # whole-row structs: arg_min/arg_max skip NULL values, and a row is never NULL
    firsts = "arg_min(struct_pack(" + ", ".join(loaded) + f"), {seq}) AS fr"
    lasts = "arg_max(struct_pack(" + ", ".join(UPDATED_COLUMNS) + f"), {seq}) AS lr"
    out = []
    for c in BOOK_COLUMNS:
        if c == "book_id":
            out.append("coalesce(b.book_id, f.book_id) AS book_id")
        elif c == "search_key":
            out.append("b.search_key AS search_key")
        elif c in UPDATED_COLUMNS:
            out.append(f"CASE WHEN f.book_id IS NOT NULL THEN f.lr.{c} ELSE b.{c} END AS {c}")
        else:
            out.append(f"CASE WHEN b.book_id IS NOT NULL THEN b.{c} ELSE f.fr.{c} END AS {c}")
    return f"""
WITH t AS (SELECT batch_id, search_key, start_index, position, book_id, {typed}
           FROM ({TAGGED_VOLUMES_SQL}) WHERE reason IS NULL),
f AS (SELECT book_id, {firsts}, {lasts} FROM t GROUP BY book_id)
SELECT {", ".join(out)}
FROM books b FULL OUTER JOIN f ON b.book_id = f.book_id
"""


# DuckDB statement of the catalog after applying every accepted landed row.
CATALOG_UPSERT_SQL = _upsert_sql()
