"""Hard negatives: for a pair of like rows, the most similar rows of other labels that are still clearly less similar.

An anchor's positives each set a window of scores for their negatives, and the
windows overlap.  Their upper limits split the scores into disjoint slots.
Every task keeps an anchor's best few rows per slot, whatever the number of
windows, and a positive's negatives are the best of its own slot and all lower
ones together.

All rows are held against all anchors, in blocks: both sides are packed into
rows of a few thousand vectors, so a task multiplies two matrices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import StageWriter

#: Vectors packed into one row.
BLOCK = 4096
PACKED = "ids binary, labels binary, vectors binary, limits binary"


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (id, label, vector, limits) into blocks; an anchor's upper limits are filled up with -inf."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            ids, labels = (part.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            vectors = np.array(part.column(2).to_pylist(), np.float64)
            limits = part.column(3).to_pylist()
            filled = np.full((len(ids), max(map(len, limits))), -np.inf)
            for row, known in zip(filled, limits):
                row[: len(known)] = known
            yield pa.RecordBatch.from_pylist([{k: v.tobytes() for k, v in zip(("ids", "labels", "vectors", "limits"), (ids, labels, vectors, filled))}])


def _best(k: int, same_label: bool):
    """Per anchor and slot of a pair of blocks, the ``k`` rows with the highest scores."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, labels, anchors, anchor_labels = (np.frombuffer(pair[c], np.int64) for c in ("ids", "labels", "a_ids", "a_labels"))
                vectors, of_anchors, limits = (np.frombuffer(pair[c]) for c in ("vectors", "a_vectors", "a_limits"))
                limits = limits.reshape(len(anchors), -1)
                found = []
                for at in range(len(anchors)):
                    fit = np.flatnonzero((labels == anchor_labels[at]) == same_label)
                    if same_label:
                        fit = fit[ids[fit] != anchors[at]]
                    scores = vectors.reshape(len(ids), -1)[fit] @ of_anchors.reshape(len(anchors), -1)[at]
                    slots = (limits[at] >= scores[:, None]).sum(axis=1)
                    for slot in np.unique(slots[slots > 0]):
                        inside = np.flatnonzero(slots == slot)
                        if len(inside) > k:  # keep ties with the last one, then decide them by id
                            inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
                        first = inside[np.lexsort((ids[fit[inside]], -scores[inside]))[:k]]
                        found += zip([int(anchors[at])] * k, [int(slot)] * k, ids[fit[first]].tolist(), scores[first].tolist())
                columns = zip(*found) if found else ([], [], [], [])
                types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "slot", "other", "score"])

    return best


def _first(found: DataFrame, k: int, *by: str) -> DataFrame:
    """The first ``k`` rows per group, ranked by score and then id."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 10, low: float = 0.3, high: float = 0.9) -> DataFrame:
    """Negatives for each anchor's closest rows of its own label.

    Both tables have ``id`` (long), ``label`` (long) and ``vector`` (numbers,
    all of one length); the score is the inner product.  A positive with score
    p takes the first ``n_negatives`` rows of other labels with scores from
    ``low * p`` to ``high * p``: all limits count in whole hundredths and are
    exact for whole scores.  Equal scores are ranked by id.  Rows without an
    id, a label or a vector, or with a missing or infinite component, take no
    part; a positive without negatives, or with a score below 0, has no rows.

    Returns (anchor, positive, rank, negative, positive_score, negative_score).
    """
    stage = StageWriter(rows.sparkSession, "negatives")
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
    sound &= F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    limits = F.array(F.lit(float("inf")))
    whole = lambda t: t.filter(sound).select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>").alias("vector"))
    anchors = stage(whole(anchors))
    blocks = stage(whole(rows).withColumn("limits", limits).mapInArrow(_pack, PACKED)).drop("limits")

    def against(limited: DataFrame, k: int, same_label: bool) -> DataFrame:
        packed = limited.select("id", "label", "vector", "limits").mapInArrow(_pack, PACKED)
        packed = stage(packed).select(*[F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "vectors", "limits")])
        return blocks.join(packed).mapInArrow(_best(k, same_label), "anchor long, slot int, other long, score double")

    positives = _first(against(anchors.withColumn("limits", limits), n_positives, True), n_positives, "anchor")
    positives = stage(positives.select("anchor", F.col("rank").alias("window"), F.col("other").alias("positive"), F.col("score").alias("p")))
    percent = lambda share: F.lit(round(100 * share)) * F.col("p") / 100
    uppers = positives.groupBy("anchor").agg(F.reverse(F.array_sort(F.collect_list(percent(high)))).alias("limits"))
    limited = anchors.join(uppers, anchors["id"] == uppers["anchor"])
    slots = _first(against(limited, n_negatives, False), n_negatives, "anchor", "slot").drop("rank")
    windows = positives.withColumn("least", percent(low))
    merged = windows.join(slots, "anchor").filter((F.col("slot") >= F.col("window")) & (F.col("score") >= F.col("least")) & (F.col("p") >= 0))
    return _first(merged, n_negatives, "anchor", "positive").select(
        "anchor", "positive", "rank", F.col("other").alias("negative"), F.col("p").alias("positive_score"), F.col("score").alias("negative_score")
    )
