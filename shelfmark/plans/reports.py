"""The twenty catalog reports.

Each report is a function ``books -> DataFrame`` over a catalog scan.  Each
computes exactly what its query states, including where a title says more
than the query does: "publisher" is the whole author string, the discount
formula finds retail prices more than 25% above list, and a "consecutive
years" author needs three run starts.  Where a query leaves ties open, the
group key or book_id breaks them so results are deterministic.

Text compares as exact binary strings; means are exact sums divided once
(``exact_mean``).  Each report also has a DuckDB statement of the same
result (``*_SQL``) over a view named ``books``, used to test it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import exact_mean, year_num

Report = Callable[..., DataFrame]


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


# ---------------------------------------------------------------- format_counts
def format_counts(books: DataFrame) -> DataFrame:
    """Books per eBook flag value; NULL is its own group."""
    return books.groupBy(F.col("isEbook").alias("ebook_available")).agg(F.count(F.lit(1)).alias("book_count"))


FORMAT_COUNTS_SQL = """
SELECT isEbook AS ebook_available, count(*) AS book_count FROM books GROUP BY isEbook
"""


# ---------------------------------------------------------------- author-string counts
def _author_counts(books: DataFrame, name: str, count_name: str) -> DataFrame:
    return books.groupBy(F.col("book_authors").alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def top_publisher_by_count(books: DataFrame) -> DataFrame:
    """The author string (called publisher) with the most books."""
    return _author_counts(books, "publisher", "total_books").orderBy(_desc("total_books"), _asc("publisher")).limit(1)


TOP_PUBLISHER_BY_COUNT_SQL = """
SELECT book_authors AS publisher, count(*) AS total_books FROM books
GROUP BY book_authors ORDER BY total_books DESC, publisher ASC NULLS FIRST LIMIT 1
"""


def top_authors(books: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` author strings with the most books."""
    return _author_counts(books, "author", "total_books").orderBy(_desc("total_books"), _asc("author")).limit(k)


TOP_AUTHORS_SQL = """
SELECT book_authors AS author, count(*) AS total_books FROM books
GROUP BY book_authors ORDER BY total_books DESC, author ASC NULLS FIRST LIMIT 3
"""


def prolific_publishers(books: DataFrame, min_books: int = 10) -> DataFrame:
    """Author strings with more than ``min_books`` books."""
    return _author_counts(books, "publisher", "book_count").filter(F.col("book_count") > min_books)


PROLIFIC_PUBLISHERS_SQL = """
SELECT book_authors AS publisher, count(*) AS book_count FROM books
GROUP BY book_authors HAVING count(*) > 10
"""


# ---------------------------------------------------------------- rating by author string
def top_publisher_by_rating(books: DataFrame) -> DataFrame:
    """The author string with the highest mean non-NULL rating, any book count."""
    return (
        books.filter(F.col("averageRating").isNotNull())
        .groupBy(F.col("book_authors").alias("publisher"))
        .agg(exact_mean("averageRating").alias("avg_rating"))
        .orderBy(_desc("avg_rating"), _asc("publisher"))
        .limit(1)
    )


TOP_PUBLISHER_BY_RATING_SQL = """
SELECT book_authors AS publisher, sum(averageRating)::DOUBLE / count(averageRating) AS avg_rating
FROM books WHERE averageRating IS NOT NULL
GROUP BY book_authors ORDER BY avg_rating DESC, publisher ASC NULLS FIRST LIMIT 1
"""


def top_rated_prolific_publisher(books: DataFrame, min_books: int = 10) -> DataFrame:
    """Highest mean rating among author strings with more than ``min_books`` rated books."""
    return (
        books.filter(F.col("averageRating").isNotNull())
        .groupBy(F.col("book_authors").alias("publisher"))
        .agg(
            exact_mean("averageRating").alias("average_rating"),
            F.count(F.lit(1)).alias("number_of_books"),
        )
        .filter(F.col("number_of_books") > min_books)
        .orderBy(_desc("average_rating"), _asc("publisher"))
        .limit(1)
    )


TOP_RATED_PROLIFIC_PUBLISHER_SQL = """
SELECT book_authors AS publisher, sum(averageRating)::DOUBLE / count(averageRating) AS average_rating,
       count(*) AS number_of_books
FROM books WHERE averageRating IS NOT NULL
GROUP BY book_authors HAVING count(*) > 10
ORDER BY average_rating DESC, publisher ASC NULLS FIRST LIMIT 1
"""


# ---------------------------------------------------------------- prices
def most_expensive(books: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest retail prices, whatever the currency."""
    return (
        books.filter(F.col("amount_retailPrice").isNotNull())
        .orderBy(_desc("amount_retailPrice"), _asc("book_id"))
        .limit(k)
        .select("book_title", F.col("amount_retailPrice").alias("retail_price"), "currencyCode_retailPrice")
    )


MOST_EXPENSIVE_SQL = """
SELECT book_title, amount_retailPrice AS retail_price, currencyCode_retailPrice FROM books
WHERE amount_retailPrice IS NOT NULL
ORDER BY amount_retailPrice DESC, book_id ASC LIMIT 5
"""


def discounted_books(books: DataFrame, threshold: int = 20) -> DataFrame:
    """Books whose discount formula ``(1 - list / retail) * 100`` exceeds ``threshold``.

    As written the formula finds retail prices more than 25% above list.  The
    test is exact in decimals, so a discount of exactly 20 fails.
    """
    retail, lst = F.col("amount_retailPrice"), F.col("amount_listPrice")
    return (
        books.filter(
            lst.isNotNull()
            & retail.isNotNull()
            & (retail > 0)
            & (F.lit(100) * (retail - lst) > F.lit(threshold) * retail)
        )
        .select(
            "book_id",
            "book_title",
            retail.alias("retail_price"),
            lst.alias("sale_price"),
            ((F.lit(1.0) - (lst * 100).cast("double") / (retail * 100).cast("double")) * 100).alias("discount_percentage"),
        )
        .orderBy(_desc("discount_percentage"), _asc("book_id"))
        .drop("book_id")
    )


DISCOUNTED_BOOKS_SQL = """
SELECT book_title, amount_retailPrice AS retail_price, amount_listPrice AS sale_price,
       (1 - (amount_listPrice * 100)::DOUBLE / (amount_retailPrice * 100)::DOUBLE) * 100 AS discount_percentage
FROM books
WHERE amount_listPrice IS NOT NULL AND amount_retailPrice IS NOT NULL AND amount_retailPrice > 0
  AND 100 * (amount_retailPrice - amount_listPrice) > 20 * amount_retailPrice
ORDER BY discount_percentage DESC, book_id ASC
"""


def priciest_year(books: DataFrame) -> DataFrame:
    """The year with the highest mean retail price; '' and NULL years are groups."""
    return (
        books.filter(F.col("amount_retailPrice").isNotNull())
        .groupBy("year")
        .agg(exact_mean("amount_retailPrice").alias("avg_price"))
        .orderBy(_desc("avg_price"), _asc("year"))
        .limit(1)
    )


PRICIEST_YEAR_SQL = """
SELECT year, sum(amount_retailPrice)::DOUBLE / count(amount_retailPrice) AS avg_price FROM books
WHERE amount_retailPrice IS NOT NULL GROUP BY year
ORDER BY avg_price DESC, year ASC NULLS FIRST LIMIT 1
"""


def avg_price_by_format(books: DataFrame) -> DataFrame:
    """One row: mean retail price of eBooks and of physical books, 0 when none."""
    price, ebook = F.col("amount_retailPrice"), F.col("isEbook")
    return books.agg(
        F.coalesce(exact_mean(F.when(ebook, price)), F.lit(0.0)).alias("avg_ebook_price"),
        F.coalesce(exact_mean(F.when(~ebook, price)), F.lit(0.0)).alias("avg_physical_price"),
    )


AVG_PRICE_BY_FORMAT_SQL = """
SELECT coalesce(sum(CASE WHEN isEbook THEN amount_retailPrice END)::DOUBLE
                / nullif(count(CASE WHEN isEbook THEN amount_retailPrice END), 0), 0) AS avg_ebook_price,
       coalesce(sum(CASE WHEN NOT isEbook THEN amount_retailPrice END)::DOUBLE
                / nullif(count(CASE WHEN NOT isEbook THEN amount_retailPrice END), 0), 0) AS avg_physical_price
FROM books
"""


# ---------------------------------------------------------------- pages
def recent_long_books(books: DataFrame, after_year: int = 2010, min_pages: int = 500) -> DataFrame:
    """Books with a numeric year above ``after_year`` and at least ``min_pages`` pages."""
    return books.filter((year_num("year") > after_year) & (F.col("pageCount") >= min_pages)).select(
        "book_title", "pageCount", "year"
    )


RECENT_LONG_BOOKS_SQL = """
SELECT book_title, pageCount, year FROM books
WHERE coalesce(TRY_CAST(regexp_extract(year, '^[0-9]+') AS BIGINT), 0) > 2010 AND year IS NOT NULL
  AND pageCount >= 500
"""


def avg_pages_by_format(books: DataFrame) -> DataFrame:
    """Mean page count of eBooks and of physical books (a NULL flag counts as physical)."""
    book_type = F.when(F.col("isEbook"), F.lit("eBooks")).otherwise(F.lit("Physical Books"))
    return (
        books.filter(F.col("pageCount").isNotNull())
        .groupBy(book_type.alias("book_type"))
        .agg(exact_mean("pageCount").alias("avg_page_count"))
    )


AVG_PAGES_BY_FORMAT_SQL = """
SELECT CASE WHEN isEbook THEN 'eBooks' ELSE 'Physical Books' END AS book_type,
       sum(pageCount)::DOUBLE / count(pageCount) AS avg_page_count
FROM books WHERE pageCount IS NOT NULL GROUP BY 1
"""


def top_categories_by_pages(books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` whole category strings with the highest mean page count."""
    return (
        books.groupBy("categories")
        .agg(exact_mean("pageCount").alias("avg_page_count"))
        .orderBy(_desc("avg_page_count"), _asc("categories"))
        .limit(k)
    )


TOP_CATEGORIES_BY_PAGES_SQL = """
SELECT categories, sum(pageCount)::DOUBLE / nullif(count(pageCount), 0) AS avg_page_count FROM books
GROUP BY categories ORDER BY avg_page_count DESC NULLS LAST, categories ASC NULLS FIRST LIMIT 10
"""


# ---------------------------------------------------------------- authors
def many_author_books(books: DataFrame, min_commas: int = 2) -> DataFrame:
    """Books whose author string holds more than ``min_commas`` commas."""
    a = F.col("book_authors")
    commas = F.length(a) - F.length(F.replace(a, F.lit(","), F.lit("")))
    return books.filter(commas > min_commas).select("book_title", "book_authors")


MANY_AUTHOR_BOOKS_SQL = """
SELECT book_title, book_authors FROM books
WHERE length(book_authors) - length(replace(book_authors, ',', '')) > 2
"""


def above_avg_ratings_count(books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` books with the most ratings among those above the catalog's mean count."""
    mean_count = books.select(exact_mean("ratingsCount")).scalar()
    return (
        books.filter(F.col("ratingsCount") > mean_count)
        .orderBy(_desc("ratingsCount"), _asc("book_id"))
        .limit(k)
        .select("book_title", "ratingsCount")
    )


ABOVE_AVG_RATINGS_COUNT_SQL = """
SELECT book_title, ratingsCount FROM books
WHERE ratingsCount > (SELECT sum(ratingsCount)::DOUBLE / count(ratingsCount) FROM books)
ORDER BY ratingsCount DESC, book_id ASC LIMIT 10
"""


def _with_year(books: DataFrame) -> DataFrame:
    return books.filter(F.col("year").isNotNull() & (F.col("year") != ""))


def same_author_same_year(books: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` books sharing author string and non-blank year with another book."""
    dated = _with_year(books).filter(F.col("book_authors").isNotNull())
    repeated = (
        dated.groupBy("book_authors", "year").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).drop("n")
    )
    return (
        dated.join(repeated, ["book_authors", "year"], "left_semi")
        .orderBy(_asc("year"), _asc("book_authors"), _asc("book_id"))
        .limit(k)
        .select("book_title", F.col("book_authors").alias("author"), "year")
    )


SAME_AUTHOR_SAME_YEAR_SQL = """
SELECT book_title, book_authors AS author, year FROM books
WHERE year IS NOT NULL AND year <> '' AND book_authors IS NOT NULL
  AND (book_authors, year) IN (
    SELECT (book_authors, year) FROM books
    WHERE year IS NOT NULL AND year <> '' AND book_authors IS NOT NULL
    GROUP BY book_authors, year HAVING count(*) > 1)
ORDER BY year, book_authors, book_id LIMIT 10
"""


def author_year_repeats(books: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` (author string, non-blank year) groups with more than one book."""
    return (
        _with_year(books)
        .groupBy(F.col("book_authors").alias("author"), "year")
        .agg(F.count(F.lit(1)).alias("book_count"))
        .filter(F.col("book_count") > 1)
        .orderBy(_asc("author"), _asc("year"))
        .limit(k)
    )


AUTHOR_YEAR_REPEATS_SQL = """
SELECT book_authors AS author, year, count(*) AS book_count FROM books
WHERE year IS NOT NULL AND year <> ''
GROUP BY book_authors, year HAVING count(*) > 1
ORDER BY author ASC NULLS FIRST, year ASC LIMIT 10
"""


def run_starts(books: DataFrame) -> DataFrame:
    """Per author string, its non-blank year strings that begin three consecutive years.

    A year string y of author a is a run start when a also has books whose
    numeric years are year_num(y) + 1 and year_num(y) + 2.  The (author, year)
    pairs are made distinct before the two semi-joins, so a prolific author
    string costs one row per year rather than one per book.
    """
    named = books.filter(F.col("book_authors").isNotNull() & F.col("year").isNotNull())
    nums = named.select(F.col("book_authors").alias("a"), year_num("year").alias("n")).distinct()
    starts = (
        named.filter(F.col("year") != "")
        .select(F.col("book_authors").alias("a"), "year")
        .distinct()
        .withColumn("n", year_num("year"))
    )
    one_after = nums.select("a", (F.col("n") - 1).alias("n"))
    two_after = nums.select("a", (F.col("n") - 2).alias("n"))
    return starts.join(one_after, ["a", "n"], "left_semi").join(two_after, ["a", "n"], "left_semi")


def consecutive_year_authors(books: DataFrame, min_starts: int = 3) -> DataFrame:
    """Author strings with at least ``min_starts`` run starts of three consecutive years."""
    return (
        run_starts(books)
        .groupBy(F.col("a").alias("author"))
        .agg(F.count(F.lit(1)).alias("consecutive_years"))
        .filter(F.col("consecutive_years") >= min_starts)
    )


CONSECUTIVE_YEAR_AUTHORS_SQL = """
WITH named AS (
  SELECT book_authors AS a, year,
         coalesce(TRY_CAST(regexp_extract(year, '^[0-9]+') AS BIGINT), 0) AS n
  FROM books WHERE book_authors IS NOT NULL AND year IS NOT NULL),
starts AS (SELECT DISTINCT a, year, n FROM named WHERE year <> '')
SELECT a AS author, count(DISTINCT year) AS consecutive_years FROM starts s
WHERE EXISTS (SELECT 1 FROM named x WHERE x.a = s.a AND x.n = s.n + 1)
  AND EXISTS (SELECT 1 FROM named x WHERE x.a = s.a AND x.n = s.n + 2)
GROUP BY a HAVING count(DISTINCT year) >= 3
"""


# ---------------------------------------------------------------- titles
def title_keyword(books: DataFrame, keyword: str = "Science") -> DataFrame:
    """Books whose title contains ``keyword`` (case-sensitive), sorted by title."""
    return (
        books.filter(F.col("book_title").contains(keyword))
        .orderBy(_asc("book_title"), _asc("book_id"))
        .select("book_title", F.col("book_authors").alias("author"), "year")
    )


TITLE_KEYWORD_SQL = """
SELECT book_title, book_authors AS author, year FROM books
WHERE contains(book_title, 'Science') ORDER BY book_title, book_id
"""


# ---------------------------------------------------------------- ratings
def rating_outliers(books: DataFrame, k: int = 2) -> DataFrame:
    """Books rated more than ``k`` population standard deviations from the mean.

    The test is exact: with ratings in hundredths a_i, n rated books,
    S1 = sum(a) and S2 = sum(a^2), a book is an outlier when
    (a*n - S1)^2 > k^2 * (n*S2 - S1^2).  The statistics are one scalar subquery.
    """
    rated = books.filter(F.col("averageRating").isNotNull())
    cents = (F.col("averageRating") * 100).cast("decimal(38,0)")
    stats = rated.select(
        F.struct(
            F.count(F.lit(1)).cast("decimal(38,0)").alias("n"),
            F.sum(cents).cast("decimal(38,0)").alias("s1"),
            F.sum(cents * cents).cast("decimal(38,0)").alias("s2"),
        )
    ).scalar()
    dev = cents * stats["n"] - stats["s1"]
    spread = stats["n"] * stats["s2"] - stats["s1"] * stats["s1"]
    return (
        rated.filter(dev * dev > F.lit(k * k) * spread)
        .orderBy(_desc("averageRating"), _asc("book_id"))
        .select("book_title", "averageRating", "ratingsCount")
    )


RATING_OUTLIERS_SQL = """
WITH s AS (SELECT avg(averageRating::DOUBLE) AS mu, stddev_pop(averageRating::DOUBLE) AS sd
           FROM books WHERE averageRating IS NOT NULL)
SELECT book_title, averageRating, ratingsCount FROM books, s
WHERE averageRating IS NOT NULL
  AND (averageRating::DOUBLE > mu + 2 * sd OR averageRating::DOUBLE < mu - 2 * sd)
ORDER BY averageRating DESC, book_id
"""


# ---------------------------------------------------------------- registry
REPORTS: dict[str, Report] = {
    "format_counts": format_counts,
    "top_publisher_by_count": top_publisher_by_count,
    "top_publisher_by_rating": top_publisher_by_rating,
    "most_expensive": most_expensive,
    "recent_long_books": recent_long_books,
    "discounted_books": discounted_books,
    "avg_pages_by_format": avg_pages_by_format,
    "top_authors": top_authors,
    "prolific_publishers": prolific_publishers,
    "top_categories_by_pages": top_categories_by_pages,
    "many_author_books": many_author_books,
    "above_avg_ratings_count": above_avg_ratings_count,
    "same_author_same_year": same_author_same_year,
    "title_keyword": title_keyword,
    "priciest_year": priciest_year,
    "consecutive_year_authors": consecutive_year_authors,
    "author_year_repeats": author_year_repeats,
    "avg_price_by_format": avg_price_by_format,
    "rating_outliers": rating_outliers,
    "top_rated_prolific_publisher": top_rated_prolific_publisher,
}

# Descriptions shown with a report's result.
REPORT_DESCRIPTIONS: dict[str, str] = {
    "format_counts": "Books per eBook flag value.",
    "top_publisher_by_count": "The author string with the most books.",
    "top_publisher_by_rating": "The author string with the highest mean rating.",
    "most_expensive": "The five highest retail prices, whatever the currency.",
    "recent_long_books": "Books published after 2010 with at least 500 pages.",
    "discounted_books": "Books whose computed discount exceeds 20%.",
    "avg_pages_by_format": "Mean page count of eBooks and of physical books.",
    "top_authors": "The three author strings with the most books.",
    "prolific_publishers": "Author strings with more than 10 books.",
    "top_categories_by_pages": "The ten category strings with the highest mean page count.",
    "many_author_books": "Books with more than two commas in their author string.",
    "above_avg_ratings_count": "The ten most-rated books above the mean ratings count.",
    "same_author_same_year": "The first ten books sharing author string and year with another.",
    "title_keyword": "Books whose title contains 'Science'.",
    "priciest_year": "The year with the highest mean retail price.",
    "consecutive_year_authors": "Author strings with three run starts of three consecutive years.",
    "author_year_repeats": "The first ten (author string, year) groups with more than one book.",
    "avg_price_by_format": "Mean retail price of eBooks and of physical books.",
    "rating_outliers": "Ratings more than two population standard deviations from the mean.",
    "top_rated_prolific_publisher": "Highest mean rating among author strings with more than ten rated books.",
}

REPORT_SQL: dict[str, str] = {
    "format_counts": FORMAT_COUNTS_SQL,
    "top_publisher_by_count": TOP_PUBLISHER_BY_COUNT_SQL,
    "top_publisher_by_rating": TOP_PUBLISHER_BY_RATING_SQL,
    "most_expensive": MOST_EXPENSIVE_SQL,
    "recent_long_books": RECENT_LONG_BOOKS_SQL,
    "discounted_books": DISCOUNTED_BOOKS_SQL,
    "avg_pages_by_format": AVG_PAGES_BY_FORMAT_SQL,
    "top_authors": TOP_AUTHORS_SQL,
    "prolific_publishers": PROLIFIC_PUBLISHERS_SQL,
    "top_categories_by_pages": TOP_CATEGORIES_BY_PAGES_SQL,
    "many_author_books": MANY_AUTHOR_BOOKS_SQL,
    "above_avg_ratings_count": ABOVE_AVG_RATINGS_COUNT_SQL,
    "same_author_same_year": SAME_AUTHOR_SAME_YEAR_SQL,
    "title_keyword": TITLE_KEYWORD_SQL,
    "priciest_year": PRICIEST_YEAR_SQL,
    "consecutive_year_authors": CONSECUTIVE_YEAR_AUTHORS_SQL,
    "author_year_repeats": AUTHOR_YEAR_REPEATS_SQL,
    "avg_price_by_format": AVG_PRICE_BY_FORMAT_SQL,
    "rating_outliers": RATING_OUTLIERS_SQL,
    "top_rated_prolific_publisher": TOP_RATED_PROLIFIC_PUBLISHER_SQL,
}


class UnknownReport(KeyError):
    """No report is registered under the requested name."""


def run_report(books: DataFrame, name: str, **params) -> DataFrame:
    """Look up a report by name and evaluate it on ``books``; unknown names raise."""
    try:
        report = REPORTS[name]
    except KeyError:
        raise UnknownReport(f"unknown report {name!r}; known: {', '.join(sorted(REPORTS))}") from None
    return report(books, **params)
