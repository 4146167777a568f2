"""Graph operators over the catalog: connected components and co-authorship PageRank.

Links come from shared values (an ISBN, a book).  Linking every pair of
members of a group would grow with the square of the group, so each member
is linked only to the group's smallest member: a star with the same
connectivity and one edge per member.

Both algorithms iterate DataFrame joins and aggregations.  Each iteration's
result is written as a table under the shared checkpoint folder and read
back, which cuts lineage and lets a lost executor's work be recomputed from
the last written round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import StageWriter


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's smallest member."""
    hub = members.groupBy(group).agg(F.min(node).alias("dst"))
    return (
        members.join(hub, group)
        .select(F.col(node).alias("src"), "dst")
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").filter(F.col("lo") != F.col("m"))
    return moved.select(F.col("lo").alias("hi"), F.col("m").alias("lo")).union(
        least.select("hi", F.col("m").alias("lo"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction).  Large-star and small-star steps alternate until the edges no
    longer change: by then every node is linked straight to its component's
    smallest node.  Long chains halve in every round, so the rounds grow with
    the logarithm of the longest chain, and no round has more edges than the
    one before.  Returns (node, label).
    """
    stage = StageWriter(nodes.sparkSession, "components")
    mark = {"n": F.count(F.lit(1)), "sig": F.bit_xor(F.xxhash64("hi", "lo"))}
    pairs = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    )
    pairs, before = stage.observed(pairs.distinct(), **mark)
    while before["n"]:
        pairs, after = stage.observed(_small_star(_large_star(pairs).distinct()).distinct(), **mark)
        stage.drop(stage.count - 2)
        if after == before:
            break
        before = after
    return nodes.select("node").distinct().join(pairs.withColumnRenamed("hi", "node"), "node", "left").select(
        "node", F.coalesce("lo", "node").alias("label")
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    """(node, label, size) where size is the number of nodes sharing the label."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label")


def coauthor_pagerank(
    incidence: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-5,
) -> DataFrame:
    """PageRank of names on the co-authorship graph, weighted by shared books.

    ``incidence`` holds distinct (book, name) pairs.  The weight of (a, b) is
    the number of books listing both, so a's out-weight is W(a), the sum over
    its books of (names in the book - 1).  Instead of materializing co-author
    pairs, each round pushes x(a) = rank(a) / W(a) from names to books and back:

        incoming(b) = sum over b's books of S(book) - n2(b) * x(b),

    where S(book) is the sum of x over the book's names and n2(b) the number of
    b's books with another name.  Names with W = 0 spread their rank evenly
    over all names and receive nothing else, so their share is known at once.

    No rank is off by more than ``tolerance`` of its value, whatever the graph:
    links go both ways, so a round shrinks the largest change of rank / W by
    the damping factor at least, which bounds all changes still to come.  For
    the same reason the rounds grow only with the logarithm of the accuracy.
    Returns (name, rank) summing to 1.
    """
    stage = StageWriter(incidence.sparkSession, "pagerank")
    inc = stage(incidence.select("book", "name").distinct())
    sizes = inc.groupBy("book").agg(F.count(F.lit(1)).alias("k"))
    multi = stage(inc.join(sizes.filter(F.col("k") >= 2), "book"))
    per_name = multi.groupBy("name").agg(
        F.sum(F.col("k") - 1).cast("double").alias("w"), F.count(F.lit(1)).cast("double").alias("n2")
    )
    names = inc.select("name").distinct()
    n = names.count()
    static = names.join(per_name, "name", "left").select(
        "name", F.coalesce("w", F.lit(0.0)).alias("w"), F.coalesce("n2", F.lit(0.0)).alias("n2")
    )
    links = multi.select("book", "name")
    found = static.agg(F.count_if(F.col("w") == 0), F.sum("w")).first()
    base = (1.0 - damping) / (n - damping * found[0]) if n else 0.0
    # Without jumps, ranks would be in proportion to W: the nearest start.
    start = F.when(F.col("w") > 0, F.col("w") * ((1.0 - found[0] * base) / (found[1] or 1.0))).otherwise(F.lit(base))
    ranks = stage(static.select("name", start.alias("rank"), "w", "n2"))
    while True:
        x = ranks.select("name", F.when(F.col("w") > 0, F.col("rank") / F.col("w")).otherwise(0.0).alias("x"))
        per_book = links.join(x, "name").groupBy("book").agg(F.sum("x").alias("s"))
        back = links.join(per_book, "book").groupBy("name").agg(F.sum("s").alias("back"))
        received = F.coalesce("back", F.lit(0.0)) - F.col("n2") * F.col("x")
        new = ranks.join(back, "name", "left").join(x, "name").select(
            "name", (F.lit(base) + F.lit(damping) * received).alias("rank"), "w", "n2", F.col("rank").alias("old")
        )
        linked = F.col("w") > 0
        written, seen = stage.observed(
            new,
            change=F.max(F.when(linked, F.abs(F.col("rank") - F.col("old")) / F.col("w"))),
            weight=F.max(F.when(linked, F.col("w") / F.col("rank"))),
        )
        stage.drop(stage.count - 2)
        ranks = written.drop("old")
        if seen["change"] is None or seen["change"] * seen["weight"] * damping / (1 - damping) <= tolerance:
            return ranks.select("name", "rank")
