"""Near-duplicate vectors: an inverted index of coarse lists with product-quantised residuals.

Every vector is filed in the list of its nearest centre, and what remains after
subtracting the centre is stored as one code per subspace.  A vector is looked
up in its own list and in all others whose border it is close to.  There its
distances to the filed codes come from lookup tables, one per subspace, and
those that can reach the wanted cosine are computed exactly.

Lists with many vectors are split into blocks that are compared in different
tasks.  A task returns a count per vector and links that connect what is alike,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.graph import connected_components
from shelfmark.session import StageWriter
from shelfmark.sources.tables import table_path

SIMILARITY = 0.95
#: Centres and codes are learnt from at most this many different vectors.
SAMPLE = 16_384
#: Vectors per list that the number of lists aims at, and the most lists.
PER_LIST = 500
MAX_LISTS = 1024
SUBSPACES = 8
CODES = 64
#: Similar vectors differ by a vector of bounded length; its share along one direction is rarely more than this many times the mean.
MARGIN = 3.0
#: Vectors of a list that one task looks up, or looks through.
BLOCK = 4096
#: Vectors looked up at once.
STEP = 256


def _centres(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(8):
        nearest = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        filled = np.bincount(nearest, minlength=len(centres))
        centres[filled > 0] = sums[filled > 0] / filled[filled > 0, None]
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the squared length of each point."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _distances(points, centres).argmin(axis=1)


def _unit(vectors: pa.Array) -> np.ndarray:
    """Unit vectors, filled up with zeros to a multiple of the subspaces."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return np.pad(flat / np.linalg.norm(flat, axis=1, keepdims=True), ((0, 0), (0, -flat.shape[1] % SUBSPACES)))


def _coded(left: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The nearest code in each subspace."""
    return np.stack([_nearest(part, book) for part, book in zip(np.split(left, SUBSPACES, axis=1), books)], axis=1)


def _filing(centres: np.ndarray, similarity: float):
    """File every vector in its list, and as a query in the lists before it that similar vectors may be in."""
    apart = np.sqrt(np.maximum(((centres[:, None] - centres) ** 2).sum(axis=2), 0))
    reach = MARGIN * np.sqrt((2 - 2 * similarity) / centres.shape[1])

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                distances = _distances(_unit(part.column("vector")), centres)
                own = distances.argmin(axis=1)
                near = distances - distances.min(axis=1, keepdims=True) <= 2 * reach * apart[own]
                # Each pair of lists is compared once, in the first of the two.
                near &= np.arange(len(centres)) <= own[:, None]
                row, where = np.nonzero(near)
                columns = [pa.array(where.astype(np.int32)), pa.array(where == own[row]), *(part.column(c).take(pa.array(row)) for c in ("node", "n", "vector"))]
                yield pa.RecordBatch.from_arrays(columns, ["list", "filed", "node", "n", "vector"])

    return filed


def _connecting(alike: np.ndarray, queries: np.ndarray, stored: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the matrix ``alike`` connects, about one per vector."""
    left, free = alike.any(axis=1), alike.any(axis=0)
    while left.any():
        first = int(left.argmax())
        rows, seen = np.array([first]), int(queries[first])
        left[first] = False
        while len(rows):
            columns = np.flatnonzero(alike[rows].any(axis=0) & free)
            free[columns] = False
            yield from ((seen, int(c)) for c in stored[columns])
            rows = np.flatnonzero(alike[:, columns].any(axis=1) & left)
            left[rows] = False
            yield from ((seen, int(r)) for r in queries[rows])


def _comparing(centres: np.ndarray, books: np.ndarray, similarity: float):
    """Compare the queries of one block with the vectors filed in another, of one list."""

    def compared(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        query = group.column("query").to_numpy()
        vectors = _unit(group.column("vector").combine_chunks())
        node, n, filed = (group.column(c).to_numpy() for c in ("node", "n", "filed"))
        centre = centres[group.column("list")[0].as_py()]
        asked, there = np.flatnonzero(query), np.flatnonzero(~query)
        codes = _coded(vectors[there] - centre, books)
        rebuilt = centre + np.concatenate([book[c] for book, c in zip(books, codes.T)], axis=1)
        # A unit vector's product with the stored one is off by no more than this.
        slack = np.linalg.norm(vectors[there] - rebuilt, axis=1) + 1e-9
        alike = np.zeros((len(asked), len(there)), bool)
        for start in range(0, len(asked), STEP):
            some = vectors[asked[start : start + STEP]]
            near = (some @ centre)[:, None] + slack
            for part, book, code in zip(np.split(some, SUBSPACES, axis=1), books, codes.T):
                near += (part @ book.T)[:, code]
            near = near >= similarity
            columns = np.flatnonzero(near.any(axis=0))
            exact = some @ vectors[there[columns]].T >= similarity
            alike[start : start + STEP, columns] = exact & near[:, columns]
        # Vectors filed in this list meet each other in both roles and count once.
        alike &= ~(filed[asked][:, None] & (node[asked][:, None] >= node[there]))
        links = list(_connecting(alike, node[asked], node[there]))
        counts = np.concatenate([alike @ n[there], n[asked] @ alike])
        nodes, some = np.concatenate([node[asked], node[there]]), counts > 0
        src, dst = ([link[i] for link in links] for i in (0, 1))
        columns = [nodes[some].tolist() + src, [None] * int(some.sum()) + dst, counts[some].tolist() + [0] * len(links)]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("src", "dst", "n"), columns)})

    return compared


def similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: ``key``, ``n_links`` and ``component_id``.

    ``n_links`` is the number of other rows whose cosine is at least
    ``similarity``, and ``component_id`` the smallest key reachable through
    such links, the row's own included.  Rows with equal vectors are compared
    once.  Vectors that are missing, empty or zero, or have missing or infinite
    components, link with nothing; so do those whose length is not the
    commonest one in the sample.  Links are exact where found; which lists are searched decides how
    many are found, almost all if similar vectors differ in no special direction.
    """
    stage = StageWriter(rows.sparkSession, "vectors")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    node = F.when(sound, F.xxhash64(vector))
    rows = rows.select(F.col(key).alias("key"), node.alias("node"), F.col(vector).alias("vector"))
    distinct = stage(rows.filter("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.first("vector").alias("vector")))
    total = distinct.count()
    sizes = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size = sizes[0]["size"] if sizes else 0
    distinct = distinct.filter(F.size("vector") == size)
    marked = rows.select("key", "node")
    if not size:
        return marked.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    sample = _unit(distinct.orderBy("node").limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks())
    rng = np.random.default_rng(0)
    centres = _centres(sample, int(np.clip(total // PER_LIST, 1, MAX_LISTS)), rng)
    left = sample - centres[_nearest(sample, centres)]
    books = np.stack([np.resize(_centres(part, CODES, rng), (CODES, part.shape[1])) for part in np.split(left, SUBSPACES, axis=1)])

    filed = stage(distinct.mapInArrow(_filing(centres, similarity), f"list int, filed boolean, node long, n long, vector {dict(distinct.dtypes)['vector']}"))
    blocks = filed.groupBy("list").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("asked"), F.ceil(F.count_if("filed") / BLOCK).cast("int").alias("there")
    )
    placed = filed.join(F.broadcast(blocks), "list")  # at most MAX_LISTS rows
    spot = lambda of: F.pmod("node", F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    columns = ["list", "filed", "node", "n", "vector"]
    queries = placed.select(*columns, F.lit(True).alias("query"), spot("asked").alias("a"), every("there").alias("b"))
    stored = placed.filter("filed").select(*columns, F.lit(False).alias("query"), every("asked").alias("a"), spot("there").alias("b"))
    found = stage(queries.union(stored).groupBy("list", "a", "b").applyInArrow(_comparing(centres, books, similarity), "src long, dst long, n long"))

    links = found.filter("dst is not null").select("src", "dst")
    labels = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    counts = found.filter("dst is null").groupBy(F.col("src").alias("node")).agg(F.sum("n").alias("linked"))
    copies = marked.filter("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first"))
    nodes = stage(copies.join(counts, "node", "left").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    firsts = nodes.groupBy("label").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(firsts, "label").select("node", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    return marked.join(nodes, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "key").alias("component_id")
    )


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored vector with its number of similar ones, its group, and whether it is the one of the group to keep."""
    found = similar_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
