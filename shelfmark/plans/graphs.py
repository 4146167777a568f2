"""Works and communities found as graphs over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import four_digit_year, identifier_elements, split_list
from shelfmark.operators.graph import component_sizes, connected_components, coauthor_pagerank, star_edges


def isbn_work_clusters(books: DataFrame) -> DataFrame:
    """Books linked through any shared ISBN-13 or ISBN-10, transitively, as works."""
    el = books.select("book_id", F.explode(identifier_elements("industryIdentifiers")).alias("e")).filter(
        F.col("e.id_type").isin("ISBN_13", "ISBN_10")
    )
    members = el.select(
        F.col("book_id").alias("node"), F.struct(F.col("e.id_type"), F.col("e.id_value")).alias("g")
    ).distinct()
    nodes = members.select("node").distinct()
    labels = connected_components(nodes, star_edges(members, "g", "node"))
    return component_sizes(labels).select(
        F.col("node").alias("book_id"), F.col("label").alias("cluster_id"), F.col("size").alias("cluster_size")
    )


def work_catalog(books: DataFrame) -> DataFrame:
    """One record per work: listings linked by ISBN are merged, and the most rated one names the work.

    A book without an ISBN is a work of its own.
    """
    rated = (F.col("averageRating") > 0) & (F.col("ratingsCount") > 0)
    ratings = F.coalesce(F.sum(F.when(rated, F.col("ratingsCount"))), F.lit(0))
    # Ratings have two decimal places, so this sum of hundredths is whole and exact.
    points = F.sum(F.when(rated, (F.col("averageRating") * 100).cast("long") * F.col("ratingsCount")))
    lead = F.min(
        F.struct((-F.coalesce("ratingsCount", F.lit(0)).cast("long")).alias("order"), "book_id", "book_title", "book_authors")
    )
    works = isbn_work_clusters(books).select("book_id", "cluster_id")
    return (
        books.join(works, "book_id", "left")
        .groupBy(F.coalesce("cluster_id", "book_id").alias("work_id"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            lead.alias("lead"),
            ratings.alias("ratings"),
            F.try_divide(points.cast("double"), 100 * ratings).alias("avg_rating"),
            F.min(four_digit_year("year")).alias("first_year"),
            F.coalesce(F.bool_or("isEbook"), F.lit(False)).alias("has_ebook"),
        )
        .select(
            "work_id",
            "listings",
            F.col("lead.book_id").alias("lead_book_id"),
            F.col("lead.book_title").alias("title"),
            F.col("lead.book_authors").alias("authors"),
            "ratings",
            "avg_rating",
            "first_year",
            "has_ebook",
        )
    )


def _incidence(books: DataFrame) -> DataFrame:
    return books.select(F.col("book_id").alias("book"), F.explode(F.array_distinct(split_list("book_authors"))).alias("name"))


def coauthor_components(books: DataFrame) -> DataFrame:
    """Connected communities of individual author names linked by co-written books."""
    inc = _incidence(books)
    nodes = inc.select(F.col("name").alias("node")).distinct()
    labels = connected_components(nodes, star_edges(inc.withColumnRenamed("name", "node"), "book", "node"))
    return component_sizes(labels).select(
        F.col("node").alias("author"), F.col("label").alias("component_id"), F.col("size").alias("component_size")
    )


def author_rank(books: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of individual authors on the co-authorship graph weighted by shared books."""
    return coauthor_pagerank(_incidence(books), damping=damping).select(F.col("name").alias("author"), "rank")


# DuckDB statements of the two component queries: a recursive reachability
# closure, fine for checking small catalogs.
_NAMES_SQL = r"""
SELECT DISTINCT book_id, regexp_replace(p, '^\s+|\s+$', '', 'g') AS name
FROM (SELECT book_id, unnest(string_split(book_authors, ',')) AS p FROM books WHERE book_authors IS NOT NULL)
WHERE regexp_replace(p, '^\s+|\s+$', '', 'g') <> ''
"""

COAUTHOR_COMPONENTS_SQL = f"""
WITH RECURSIVE n AS ({_NAMES_SQL}),
e AS (SELECT DISTINCT a.name AS src, b.name AS dst FROM n a JOIN n b USING (book_id) WHERE a.name <> b.name),
r(node, reach) AS (
  SELECT DISTINCT name, name FROM n
  UNION
  SELECT r.node, e.dst FROM r JOIN e ON e.src = r.reach)
SELECT node AS author, min(reach) AS component_id, count(*) AS component_size FROM r GROUP BY node
"""

ISBN_WORK_CLUSTERS_SQL = """
WITH RECURSIVE el AS (
  SELECT book_id, unnest(string_split(industryIdentifiers, ',')) AS e FROM books WHERE industryIdentifiers IS NOT NULL),
ids AS (
  SELECT DISTINCT book_id, split_part(e, ':', 1) AS t, substr(e, strpos(e, ':') + 1) AS v
  FROM el WHERE strpos(e, ':') > 0 AND split_part(e, ':', 1) IN ('ISBN_13', 'ISBN_10')),
e AS (SELECT DISTINCT a.book_id AS src, b.book_id AS dst FROM ids a JOIN ids b USING (t, v) WHERE a.book_id <> b.book_id),
r(node, reach) AS (
  SELECT DISTINCT book_id, book_id FROM ids
  UNION
  SELECT r.node, e.dst FROM r JOIN e ON e.src = r.reach)
SELECT node AS book_id, min(reach) AS cluster_id, count(*) AS cluster_size FROM r GROUP BY node
"""

WORK_CATALOG_SQL = f"""
WITH c AS ({ISBN_WORK_CLUSTERS_SQL}),
b AS (SELECT coalesce(cluster_id, b.book_id) AS work_id, b.*, averageRating > 0 AND ratingsCount > 0 AS rated
      FROM books b LEFT JOIN c ON c.book_id = b.book_id),
l AS (SELECT DISTINCT ON (work_id) work_id, book_id, book_title, book_authors FROM b
      ORDER BY work_id, coalesce(ratingsCount, 0) DESC, book_id),
g AS (SELECT work_id, count(*) AS listings, coalesce(sum(ratingsCount) FILTER (WHERE rated), 0)::BIGINT AS ratings,
             (sum(averageRating * ratingsCount) FILTER (WHERE rated))::DOUBLE / sum(ratingsCount) FILTER (WHERE rated) AS avg_rating,
             min(CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN year::INT END) AS first_year,
             coalesce(bool_or(isEbook), false) AS has_ebook
      FROM b GROUP BY work_id)
SELECT work_id, listings, book_id AS lead_book_id, book_title AS title, book_authors AS authors, ratings, avg_rating,
       first_year, has_ebook
FROM g JOIN l USING (work_id)
"""
