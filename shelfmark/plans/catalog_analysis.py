"""Analyses of the stored catalog beyond the twenty reports.

They profile how much of the catalog is really known, validate sale fields,
and split the comma-joined author, category and identifier lists into their
pieces.  Splitting is done per row with built-in array functions, so the only
shuffles are the final group-bys, each with map-side partial aggregation; a
hot author or category therefore never lands whole in one task before it has
been pre-aggregated.

Each analysis with an exactly stated result has a DuckDB statement beside it
(``*_SQL``) over a view named ``books``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions import (
    exact_mean,
    four_digit_year,
    identifier_elements,
    normalize_text,
    split_list,
)
from shelfmark.plans.reports import run_starts
from shelfmark.schema import BOOKS_SCHEMA

# DuckDB pieces shared by the statements below: split a comma list, trim
# white space and drop empty pieces.
_DUCK_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _names(books: DataFrame, column: str, alias: str) -> DataFrame:
    """(book_id, piece) once per book for each distinct piece of a comma list."""
    return books.select(
        "book_id",
        F.explode(F.array_distinct(split_list(column))).alias(alias),
    )


# ---------------------------------------------------------------- catalog_profile
def _default_of(field: T.StructField):
    """The loader's value for a missing field, or None where it stores NULL or has none."""
    name, dt = field.name, field.dataType
    if name in ("book_id", "search_key") or name.startswith("amount_") or name.startswith("currencyCode_"):
        return None
    if name == "book_title":
        return "N/A"
    if isinstance(dt, T.StringType):
        return ""
    if isinstance(dt, T.BooleanType):
        return False
    return 0


def catalog_profile(books: DataFrame) -> DataFrame:
    """Per catalog column: rows, NULLs, blanks, loader defaults and distinct values.

    Counts of NULLs, blanks and defaults come from one aggregate over the
    wide table.  Distinct counts unpivot each column to text and group by
    (column, value), which pre-aggregates per partition before the shuffle.
    """
    fields = BOOKS_SCHEMA.fields
    aggs = [F.count(F.lit(1)).alias("rows_total")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        blank = F.count_if(c == "") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"b_{f.name}"))
        default = _default_of(f)
        by_default = F.count_if(c == F.lit(default)) if default is not None else F.lit(0).cast("bigint")
        aggs.append(by_default.alias(f"d_{f.name}"))
    wide = books.agg(*aggs)
    counts = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("rows_total"),
                        F.col(f"n_{f.name}").alias("null_count"),
                        F.col(f"b_{f.name}").alias("blank_count"),
                        F.col(f"d_{f.name}").alias("default_count"),
                    )
                    for f in fields
                ]
            )
        ).alias("p")
    ).select("p.*")
    values = books.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
                    for f in fields
                ]
            )
        ).alias("v")
    ).select("v.*")
    distinct = (
        values.filter(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return (
        counts.join(F.broadcast(distinct), "column_name", "left")
        .select(
            "column_name",
            "rows_total",
            "null_count",
            "blank_count",
            "default_count",
            F.coalesce("distinct_count", F.lit(0).cast("bigint")).alias("distinct_count"),
        )
    )


def _profile_sql() -> str:
    parts = []
    for f in BOOKS_SCHEMA.fields:
        n = f.name
        blank = f"count(*) FILTER (WHERE \"{n}\" = '')" if isinstance(f.dataType, T.StringType) else "0"
        d = _default_of(f)
        if d is None:
            default = "0"
        elif n == "book_title":
            default = "count(*) FILTER (WHERE book_title = 'N/A')"
        elif isinstance(f.dataType, T.StringType):
            default = f"count(*) FILTER (WHERE \"{n}\" = '')"
        elif isinstance(f.dataType, T.BooleanType):
            default = f"count(*) FILTER (WHERE \"{n}\" = false)"
        else:
            default = f"count(*) FILTER (WHERE \"{n}\" = 0)"
        parts.append(
            f"SELECT '{n}' AS column_name, count(*) AS rows_total, count(*) - count(\"{n}\") AS null_count, "
            f"{blank} AS blank_count, {default} AS default_count, count(DISTINCT \"{n}\") AS distinct_count "
            f"FROM books"
        )
    return "\nUNION ALL\n".join(parts)


CATALOG_PROFILE_SQL = _profile_sql()


# ---------------------------------------------------------------- identifiers
def _identifiers(books: DataFrame) -> DataFrame:
    return books.select("book_id", F.explode(identifier_elements("industryIdentifiers")).alias("e")).select(
        "book_id", F.col("e.id_type").alias("id_type"), F.col("e.id_value").alias("id_value")
    )


def isbn_duplicate_books(books: DataFrame) -> DataFrame:
    """ISBN-13 values held by two or more books, with the sorted ids of those books."""
    pairs = _identifiers(books).filter(F.col("id_type") == "ISBN_13").select(
        F.col("id_value").alias("isbn13"), "book_id"
    )
    return (
        pairs.distinct()
        .groupBy("isbn13")
        .agg(F.count(F.lit(1)).alias("book_count"), F.array_sort(F.collect_list("book_id")).alias("book_ids"))
        .filter(F.col("book_count") >= 2)
    )


_DUCK_ELEMENTS = """
WITH el AS (
  SELECT book_id, unnest(string_split(industryIdentifiers, ',')) AS e FROM books
  WHERE industryIdentifiers IS NOT NULL),
ids AS (
  SELECT book_id,
         CASE WHEN strpos(e, ':') > 0 THEN split_part(e, ':', 1) ELSE e END AS id_type,
         CASE WHEN strpos(e, ':') > 0 THEN substr(e, strpos(e, ':') + 1) END AS id_value
  FROM el WHERE e <> '')
"""

ISBN_DUPLICATE_BOOKS_SQL = (
    _DUCK_ELEMENTS
    + """
SELECT id_value AS isbn13, count(DISTINCT book_id) AS book_count,
       list_sort(list(DISTINCT book_id)) AS book_ids
FROM ids WHERE id_type = 'ISBN_13' GROUP BY id_value HAVING count(DISTINCT book_id) >= 2
"""
)


def isbn_conflicts(books: DataFrame) -> DataFrame:
    """ISBN-13 values whose books disagree on title or authors, case and spacing aside.

    Unknown titles and authors disagree with nothing.
    """
    title, authors = normalize_text("book_title"), normalize_text("book_authors")
    listings = books.select(
        "book_id",
        F.when((F.col("book_title") != "N/A") & (title != ""), title).alias("title"),
        F.when(authors != "", authors).alias("author"),
        F.explode(identifier_elements("industryIdentifiers")).alias("e"),
    ).filter((F.col("e.id_type") == "ISBN_13") & (F.col("e.id_value") != ""))
    known = lambda column, name: F.array_sort(F.collect_set(column)).alias(name)
    return (
        listings.groupBy(F.col("e.id_value").alias("isbn13"))
        .agg(known("book_id", "book_ids"), known("title", "titles"), known("author", "authors"))
        .filter((F.size("book_ids") >= 2) & ((F.size("titles") >= 2) | (F.size("authors") >= 2)))
    )


ISBN_CONFLICTS_SQL = (
    _DUCK_ELEMENTS
    + r""",
n AS (SELECT book_id, book_title,
             trim(regexp_replace(lower(book_title), '[\s\p{Z}]+', ' ', 'g')) AS title,
             trim(regexp_replace(lower(book_authors), '[\s\p{Z}]+', ' ', 'g')) AS author FROM books),
l AS (SELECT id_value, book_id, CASE WHEN book_title <> 'N/A' AND title <> '' THEN title END AS title,
             nullif(author, '') AS author
      FROM ids JOIN n USING (book_id) WHERE id_type = 'ISBN_13' AND id_value <> '')
SELECT id_value AS isbn13, list_sort(list(DISTINCT book_id)) AS book_ids,
       coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), []) AS titles,
       coalesce(list_sort(list(DISTINCT author) FILTER (WHERE author IS NOT NULL)), []) AS authors
FROM l GROUP BY id_value
HAVING count(DISTINCT book_id) >= 2 AND (count(DISTINCT title) >= 2 OR count(DISTINCT author) >= 2)
"""
)


def identifier_type_counts(books: DataFrame) -> DataFrame:
    """Per identifier type: elements, books having one, and distinct values."""
    return _identifiers(books).groupBy("id_type").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_distinct("book_id").alias("books"),
        F.count_distinct("id_value").alias("distinct_values"),
    )


IDENTIFIER_TYPE_COUNTS_SQL = (
    _DUCK_ELEMENTS
    + """
SELECT id_type, count(*) AS elements, count(DISTINCT book_id) AS books,
       count(DISTINCT id_value) AS distinct_values
FROM ids GROUP BY id_type
"""
)


# ---------------------------------------------------------------- authors and categories
def _duck_pieces(column: str, alias: str) -> str:
    trim = _DUCK_TRIM.format(x="p")
    return f"""
WITH raw AS (SELECT book_id, unnest(string_split({column}, ',')) AS p FROM books WHERE {column} IS NOT NULL),
pieces AS (SELECT DISTINCT book_id, {trim} AS {alias} FROM raw WHERE {trim} <> '')
"""


def author_summary(books: DataFrame) -> DataFrame:
    """One profile row per individual author name."""
    rated = (F.col("averageRating") > 0) & (F.col("ratingsCount") > 0)
    per_name = books.select(
        F.explode(F.array_distinct(split_list("book_authors"))).alias("author"),
        rated.alias("rated"),
        "averageRating",
        four_digit_year("year").alias("y"),
        "isEbook",
    )
    return per_name.groupBy("author").agg(
        F.count(F.lit(1)).alias("book_count"),
        F.count_if(F.col("rated")).alias("rated_books"),
        exact_mean(F.when(F.col("rated"), F.col("averageRating"))).alias("avg_rating"),
        F.min("y").alias("first_year"),
        F.max("y").alias("last_year"),
        F.count_if(F.col("isEbook")).alias("ebook_count"),
    )


AUTHOR_SUMMARY_SQL = (
    _duck_pieces("book_authors", "author")
    + """
SELECT author, count(*) AS book_count,
       count(*) FILTER (WHERE b.averageRating > 0 AND b.ratingsCount > 0) AS rated_books,
       sum(b.averageRating) FILTER (WHERE b.averageRating > 0 AND b.ratingsCount > 0)::DOUBLE
         / nullif(count(*) FILTER (WHERE b.averageRating > 0 AND b.ratingsCount > 0), 0) AS avg_rating,
       min(CASE WHEN regexp_full_match(b.year, '[0-9]{4}') THEN b.year::INT END) AS first_year,
       max(CASE WHEN regexp_full_match(b.year, '[0-9]{4}') THEN b.year::INT END) AS last_year,
       count(*) FILTER (WHERE b.isEbook) AS ebook_count
FROM pieces p JOIN books b USING (book_id) GROUP BY author
"""
)


def individual_author_counts(books: DataFrame) -> DataFrame:
    """Books per individual author name, splitting at every comma."""
    return _names(books, "book_authors", "author").groupBy("author").agg(F.count(F.lit(1)).alias("book_count"))


INDIVIDUAL_AUTHOR_COUNTS_SQL = (
    _duck_pieces("book_authors", "author")
    + """
SELECT author, count(*) AS book_count FROM pieces GROUP BY author
"""
)


def category_page_averages(books: DataFrame) -> DataFrame:
    """Books and mean page count per individual category."""
    per_cat = books.select(
        F.explode(F.array_distinct(split_list("categories"))).alias("category"), "pageCount"
    )
    return per_cat.groupBy("category").agg(
        F.count(F.lit(1)).alias("books"), exact_mean("pageCount").alias("avg_page_count")
    )


CATEGORY_PAGE_AVERAGES_SQL = (
    _duck_pieces("categories", "category")
    + """
SELECT category, count(*) AS books, sum(b.pageCount)::DOUBLE / nullif(count(b.pageCount), 0) AS avg_page_count
FROM pieces p JOIN books b USING (book_id) GROUP BY category
"""
)


def category_year_counts(books: DataFrame) -> DataFrame:
    """Books per individual category and four-digit publication year."""
    return (
        books.select(
            F.explode(F.array_distinct(split_list("categories"))).alias("category"),
            four_digit_year("year").alias("year"),
        )
        .filter(F.col("year").isNotNull())
        .groupBy("category", "year")
        .agg(F.count(F.lit(1)).alias("books"))
    )


CATEGORY_YEAR_COUNTS_SQL = (
    _duck_pieces("categories", "category")
    + """
SELECT category, b.year::INT AS year, count(*) AS books
FROM pieces p JOIN books b USING (book_id)
WHERE regexp_full_match(b.year, '[0-9]{4}') GROUP BY category, b.year::INT
"""
)


def author_rating_means_rated_only(books: DataFrame) -> DataFrame:
    """Mean rating per author string over real ratings only (rating and count above 0)."""
    return (
        books.filter((F.col("averageRating") > 0) & (F.col("ratingsCount") > 0))
        .groupBy(F.col("book_authors").alias("publisher"))
        .agg(F.count(F.lit(1)).alias("rated_books"), exact_mean("averageRating").alias("avg_rating"))
    )


AUTHOR_RATING_MEANS_RATED_ONLY_SQL = """
SELECT book_authors AS publisher, count(*) AS rated_books, sum(averageRating)::DOUBLE / count(*) AS avg_rating
FROM books WHERE averageRating > 0 AND ratingsCount > 0 GROUP BY book_authors
"""


def consecutive_year_runs(books: DataFrame) -> DataFrame:
    """Author strings with at least one run of three consecutive years, with their run starts."""
    return (
        run_starts(books)
        .groupBy(F.col("a").alias("author"))
        .agg(F.count(F.lit(1)).alias("run_starts"))
    )


CONSECUTIVE_YEAR_RUNS_SQL = """
WITH named AS (
  SELECT book_authors AS a, year,
         coalesce(TRY_CAST(regexp_extract(year, '^[0-9]+') AS BIGINT), 0) AS n
  FROM books WHERE book_authors IS NOT NULL AND year IS NOT NULL),
starts AS (SELECT DISTINCT a, year, n FROM named WHERE year <> '')
SELECT a AS author, count(DISTINCT year) AS run_starts FROM starts s
WHERE EXISTS (SELECT 1 FROM named x WHERE x.a = s.a AND x.n = s.n + 1)
  AND EXISTS (SELECT 1 FROM named x WHERE x.a = s.a AND x.n = s.n + 2)
GROUP BY a
"""


# ---------------------------------------------------------------- duplicates
def duplicate_listing_candidates(books: DataFrame) -> DataFrame:
    """Groups of books with the same normalized title and normalized author string."""
    eligible = books.filter(
        F.col("book_title").isNotNull()
        & (F.col("book_title") != "N/A")
        & F.col("book_authors").isNotNull()
        & (F.col("book_authors") != "")
    )
    return (
        eligible.select(
            normalize_text("book_title").alias("title"), normalize_text("book_authors").alias("authors"), "book_id"
        )
        .groupBy("title", "authors")
        .agg(F.count(F.lit(1)).alias("books"), F.array_sort(F.collect_list("book_id")).alias("book_ids"))
        .filter(F.col("books") >= 2)
    )


_DUCK_NORM = r"regexp_replace(regexp_replace(lower({x}), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')"

DUPLICATE_LISTING_CANDIDATES_SQL = f"""
SELECT {_DUCK_NORM.format(x="book_title")} AS title, {_DUCK_NORM.format(x="book_authors")} AS authors,
       count(DISTINCT book_id) AS books, list_sort(list(book_id)) AS book_ids
FROM books
WHERE book_title IS NOT NULL AND book_title <> 'N/A' AND book_authors IS NOT NULL AND book_authors <> ''
GROUP BY 1, 2 HAVING count(DISTINCT book_id) >= 2
"""


# ---------------------------------------------------------------- language and sale
def language_saleability_matrix(books: DataFrame) -> DataFrame:
    """Books per (language, saleability) with eBook and priced counts."""
    return books.groupBy("language", "saleability").agg(
        F.count(F.lit(1)).alias("books"),
        F.count_if(F.col("isEbook")).alias("ebooks"),
        F.count("amount_retailPrice").alias("priced"),
    )


LANGUAGE_SALEABILITY_MATRIX_SQL = """
SELECT language, saleability, count(*) AS books, count(*) FILTER (WHERE isEbook) AS ebooks,
       count(amount_retailPrice) AS priced
FROM books GROUP BY language, saleability
"""


def price_band_histogram(books: DataFrame) -> DataFrame:
    """Retail prices per currency in decade bands (0.01, 0.1, 1, 10, ...).

    The band is found from the digits of the whole part, so a price of
    exactly 1000.00 is in band 1000 without any floating-point logarithm.
    """
    p = F.col("amount_retailPrice")
    whole_digits = F.length(F.floor(p).cast("bigint").cast("string"))
    band = (
        F.when(p < 0, F.lit(-1))
        .when(p == 0, F.lit(0))
        .when(p >= 1, F.pow(F.lit(10.0), whole_digits - 1))
        .when(p >= F.lit(0.1), F.lit(0.1))
        .otherwise(F.lit(0.01))
    ).cast("decimal(12,2)")
    return (
        books.filter(p.isNotNull() & F.col("currencyCode_retailPrice").isNotNull())
        .groupBy(F.col("currencyCode_retailPrice").alias("currency"), band.alias("band_low"))
        .agg(F.count(F.lit(1)).alias("books"), F.min(p).alias("min_price"), F.max(p).alias("max_price"))
    )


PRICE_BAND_HISTOGRAM_SQL = """
SELECT currencyCode_retailPrice AS currency,
       CAST(CASE WHEN amount_retailPrice < 0 THEN -1
                 WHEN amount_retailPrice = 0 THEN 0
                 WHEN amount_retailPrice >= 1
                   THEN pow(10, length(CAST(CAST(floor(amount_retailPrice) AS BIGINT) AS VARCHAR)) - 1)
                 WHEN amount_retailPrice >= 0.1 THEN 0.1 ELSE 0.01 END AS DECIMAL(12,2)) AS band_low,
       count(*) AS books, min(amount_retailPrice) AS min_price, max(amount_retailPrice) AS max_price
FROM books WHERE amount_retailPrice IS NOT NULL AND currencyCode_retailPrice IS NOT NULL
GROUP BY 1, 2
"""


def sale_price_consistency(books: DataFrame) -> DataFrame:
    """One row per (book, issue) where price fields contradict the sale status or each other."""
    sale = F.col("saleability")
    lst, ret = F.col("amount_listPrice"), F.col("amount_retailPrice")
    lcur, rcur = F.col("currencyCode_listPrice"), F.col("currencyCode_retailPrice")
    checks = [
        ("for_sale_without_price", sale.isin("FOR_SALE", "FOR_SALE_AND_RENTAL") & ret.isNull()),
        ("priced_not_for_sale", (sale == "NOT_FOR_SALE") & (lst.isNotNull() | ret.isNotNull())),
        ("free_with_price", (sale == "FREE") & (ret > 0)),
        (
            "amount_without_currency",
            (lst.isNotNull() & (F.coalesce(lcur, F.lit("")) == ""))
            | (ret.isNotNull() & (F.coalesce(rcur, F.lit("")) == "")),
        ),
        ("currency_mismatch", lcur.isNotNull() & rcur.isNotNull() & (lcur != rcur)),
        ("negative_price", (lst < 0) | (ret < 0)),
    ]
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return books.select("book_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))


SALE_PRICE_CONSISTENCY_SQL = """
SELECT book_id, 'for_sale_without_price' AS issue FROM books
  WHERE saleability IN ('FOR_SALE', 'FOR_SALE_AND_RENTAL') AND amount_retailPrice IS NULL
UNION ALL SELECT book_id, 'priced_not_for_sale' FROM books
  WHERE saleability = 'NOT_FOR_SALE' AND (amount_listPrice IS NOT NULL OR amount_retailPrice IS NOT NULL)
UNION ALL SELECT book_id, 'free_with_price' FROM books WHERE saleability = 'FREE' AND amount_retailPrice > 0
UNION ALL SELECT book_id, 'amount_without_currency' FROM books
  WHERE (amount_listPrice IS NOT NULL AND coalesce(currencyCode_listPrice, '') = '')
     OR (amount_retailPrice IS NOT NULL AND coalesce(currencyCode_retailPrice, '') = '')
UNION ALL SELECT book_id, 'currency_mismatch' FROM books
  WHERE currencyCode_listPrice IS NOT NULL AND currencyCode_retailPrice IS NOT NULL
    AND currencyCode_listPrice <> currencyCode_retailPrice
UNION ALL SELECT book_id, 'negative_price' FROM books WHERE amount_listPrice < 0 OR amount_retailPrice < 0
"""


def avg_price_by_format_currency(books: DataFrame) -> DataFrame:
    """Mean retail price of eBooks and of physical books per retail currency."""
    price, ebook = F.col("amount_retailPrice"), F.col("isEbook")
    return (
        books.filter(price.isNotNull() & F.col("currencyCode_retailPrice").isNotNull())
        .groupBy(F.col("currencyCode_retailPrice").alias("currency"))
        .agg(
            F.coalesce(exact_mean(F.when(ebook, price)), F.lit(0.0)).alias("avg_ebook_price"),
            F.coalesce(exact_mean(F.when(~ebook, price)), F.lit(0.0)).alias("avg_physical_price"),
        )
    )


AVG_PRICE_BY_FORMAT_CURRENCY_SQL = """
SELECT currencyCode_retailPrice AS currency,
       coalesce(sum(CASE WHEN isEbook THEN amount_retailPrice END)::DOUBLE
                / nullif(count(CASE WHEN isEbook THEN amount_retailPrice END), 0), 0) AS avg_ebook_price,
       coalesce(sum(CASE WHEN NOT isEbook THEN amount_retailPrice END)::DOUBLE
                / nullif(count(CASE WHEN NOT isEbook THEN amount_retailPrice END), 0), 0) AS avg_physical_price
FROM books WHERE amount_retailPrice IS NOT NULL AND currencyCode_retailPrice IS NOT NULL
GROUP BY currencyCode_retailPrice
"""


def true_discount_books(books: DataFrame, threshold: int = 20) -> DataFrame:
    """Books sold below list price by more than ``threshold`` percent, decided exactly."""
    lst, ret = F.col("amount_listPrice"), F.col("amount_retailPrice")
    return (
        books.filter(
            lst.isNotNull() & ret.isNotNull() & (lst > 0) & (F.lit(100) * (lst - ret) > F.lit(threshold) * lst)
        )
        .select(
            "book_id",
            "book_title",
            lst.alias("list_price"),
            ret.alias("retail_price"),
            ((F.lit(1.0) - (ret * 100).cast("double") / (lst * 100).cast("double")) * 100).alias("discount_percentage"),
        )
        .orderBy(F.col("discount_percentage").desc_nulls_last(), F.col("book_id").asc_nulls_first())
    )


TRUE_DISCOUNT_BOOKS_SQL = """
SELECT book_id, book_title, amount_listPrice AS list_price, amount_retailPrice AS retail_price,
       (1 - (amount_retailPrice * 100)::DOUBLE / (amount_listPrice * 100)::DOUBLE) * 100 AS discount_percentage
FROM books
WHERE amount_listPrice IS NOT NULL AND amount_retailPrice IS NOT NULL AND amount_listPrice > 0
  AND 100 * (amount_listPrice - amount_retailPrice) > 20 * amount_listPrice
ORDER BY discount_percentage DESC, book_id
"""


def title_keyword_any_case(books: DataFrame, keyword: str = "Science") -> DataFrame:
    """Books whose lower-cased title contains the lower-cased ``keyword``, sorted by title."""
    return (
        books.filter(F.lower(F.col("book_title")).contains(keyword.lower()))
        .orderBy(F.col("book_title").asc_nulls_first(), F.col("book_id").asc_nulls_first())
        .select("book_id", "book_title", F.col("book_authors").alias("author"), "year")
    )


TITLE_KEYWORD_ANY_CASE_SQL = """
SELECT book_id, book_title, book_authors AS author, year FROM books
WHERE contains(lower(book_title), 'science') ORDER BY book_title, book_id
"""


# ---------------------------------------------------------------- search
def _words(text) -> F.Column:
    """Runs of letters, marks and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def _occurrences(word: str) -> F.Column:
    return F.size(F.filter("words", lambda found: found == word))


def catalog_search(books: DataFrame, query: str = "Data Science", k: int = 40) -> DataFrame:
    """The ``k`` books that match a search best, by BM25 over title, subtitle and description.

    A query without words finds nothing.
    """
    wanted = books.sparkSession.range(1).select(F.array_distinct(_words(F.lit(query)))).first()[0]
    text = F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in ("book_title", "book_subtitle", "book_description")])
    hits = [f"f{i}" for i in range(len(wanted))]
    counted = books.select("book_id", "book_title", _words(text).alias("words")).select(
        "book_id",
        "book_title",
        F.size("words").alias("length"),
        *[_occurrences(word).alias(f) for f, word in zip(hits, wanted)],
    )
    totals = counted.select(
        F.struct(F.count(F.lit(1)).alias("n"), F.avg("length").alias("length"), *[F.count_if(F.col(f) > 0).alias(f) for f in hits])
    ).scalar()
    score, found = F.lit(0.0), F.lit(False)
    for f in hits:
        rarity = F.log(1 + (F.col("all.n") - F.col(f"all.{f}") + 0.5) / (F.col(f"all.{f}") + 0.5))
        size = 1.2 * (0.25 + 0.75 * F.col("length") / F.col("all.length"))
        score += rarity * 2.2 * F.col(f) / (F.col(f) + size)
        found |= F.col(f) > 0
    best = (
        counted.filter(found)
        .withColumn("all", totals)
        .select("book_id", "book_title", F.round(score, 6).alias("score"))
        .orderBy(F.desc("score"), "book_id")
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "book_id"))
    return best.select(rank.alias("rank"), "book_id", "book_title", "score")


CATALOG_SEARCH_SQL = r"""
WITH w AS (SELECT book_id, book_title, regexp_extract_all(lower(concat(coalesce(book_title, ''), ' ',
             coalesce(book_subtitle, ''), ' ', coalesce(book_description, ''))), '[\p{L}\p{M}\p{Nd}]+') AS words FROM books),
c AS (SELECT book_id, book_title, len(words) AS l, len(list_filter(words, lambda x: x = 'data')) AS a,
             len(list_filter(words, lambda x: x = 'science')) AS b FROM w),
t AS (SELECT count(*) AS n, avg(l) AS mean, count(*) FILTER (WHERE a > 0) AS na, count(*) FILTER (WHERE b > 0) AS nb FROM c),
s AS (SELECT book_id, book_title, round(
        ln(1 + (n - na + 0.5) / (na + 0.5)) * 2.2 * a / (a + 1.2 * (0.25 + 0.75 * l / mean))
        + ln(1 + (n - nb + 0.5) / (nb + 0.5)) * 2.2 * b / (b + 1.2 * (0.25 + 0.75 * l / mean)), 6) AS score
      FROM c, t WHERE a > 0 OR b > 0)
SELECT CAST(row_number() OVER (ORDER BY score DESC, book_id) AS INTEGER) AS rank, book_id, book_title, score
FROM s ORDER BY score DESC, book_id LIMIT 40
"""
