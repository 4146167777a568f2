"""Near-duplicate documents: SimHash fingerprints linked through a byte-position index.

A 64-bit fingerprint is eight positional bytes.  Two fingerprints that differ
in at most ``max_distance`` bits agree in at least ``8 - max_distance`` bytes.
Postings of a single byte would hold 1/256 of the corpus each, so a posting
here is three positional bytes together, with the triples chosen so that any
guaranteed set of agreeing bytes contains one.  Within a posting the shared
positional bytes are counted, pairs with fewer than the guaranteed number go,
and the rest are verified by their bit distance.

Copies share a fingerprint and enter the index once.  A posting emits a
spanning forest of its links, not all its pairs, so a large group of near
copies costs one row per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmark.operators.graph import connected_components
from shelfmark.session import StageWriter
from shelfmark.sources.tables import table_path

HASH_SEED = 42
#: Shingle hashes whose bits are counted at once.
BLOCK = 65_536


def simhash(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle, len(words))
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, size: at + size + 1, initial=0))
    ones, total = np.zeros(64, np.int64), len(words) - n + 1
    for first in range(0, total, BLOCK):
        spans = zip(starts[first : min(first + BLOCK, total)], starts[first + n :])
        hashes = np.array([xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """``simhash`` of a text column."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle) for t in texts), pa.int64())

    return hashed(text)


def posting_positions(agreeing: int) -> list[tuple[int, ...]]:
    """Sets of up to three byte positions such that any ``agreeing`` of the eight positions contain one."""
    size = min(3, agreeing)
    left = {frozenset(c) for c in combinations(range(8), agreeing)}
    chosen = []
    while left:
        best = max(combinations(range(8), size), key=lambda c: sum(s.issuperset(c) for s in left))
        chosen.append(best)
        left = {s for s in left if not s.issuperset(best)}
    return chosen


def _posting(bits: Column, number: int, positions: tuple[int, ...]) -> Column:
    key = F.lit(number).cast("long")
    for p in positions:
        key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned(bits, 8 * p).bitwiseAND(F.lit(255).cast("long")))
    return key


def _whole_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup a partition sorted by key so that no key's run is cut between blocks."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[0][0][0] != keys[0]):
            held.append((keys[:cut], bits[:cut]))
            yield tuple(np.concatenate(x) for x in zip(*held))
            held = []
        held.append((keys[cut:], bits[cut:]))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _linked(one: np.ndarray | np.int64, others: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of ``others`` share enough positional bytes with ``one`` and are within the bit distance."""
    differing = np.bitwise_xor(one, others).view(np.uint64)
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    return (shared >= 8 - max_distance) & (np.bitwise_count(differing) <= max_distance)


def _forest(bits: np.ndarray, max_distance: int) -> Iterator[tuple[np.int64, np.ndarray]]:
    """Links that connect whatever is connected within one posting: each member is reached once."""
    left = bits
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _linked(one, left, max_distance)
            if near.any():
                yield one, left[near]
                reached.extend(left[near])
                left = left[~near]


def _posting_links(max_distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bits in _whole_runs(batches):
            edges = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.append(0, edges), np.append(edges, len(keys))
            pairs = starts[ends - starts == 2]
            near = _linked(bits[pairs], bits[pairs + 1], max_distance)
            src, dst = [bits[pairs][near]], [bits[pairs + 1][near]]
            for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                for one, found in _forest(bits[a:b], max_distance):
                    src.append(np.full(len(found), one))
                    dst.append(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    return links


def fingerprint_links(bits: DataFrame, max_distance: int) -> DataFrame:
    """Links (src, dst) between distinct fingerprints, given in column ``bits``.

    Fingerprints are connected through these links exactly when they are
    connected through pairs that differ in at most ``max_distance`` bits.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must be from 0 to 7: beyond that no byte is sure to agree")
    postings = F.array(*[_posting(F.col("bits"), i, p) for i, p in enumerate(posting_positions(8 - max_distance))])
    sorted_postings = (
        bits.select(F.explode(postings).alias("posting"), "bits").repartition("posting").sortWithinPartitions("posting")
    )
    return sorted_postings.mapInArrow(_posting_links(max_distance), "src long, dst long").distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``key``, ``text_hash`` (tells rows that
    share a key apart), ``bits`` (the fingerprint), ``label`` (the group) and
    ``component_id``, the smallest key of the group (NULL if none of its rows
    has a key).  Texts without words, missing ones included, share fingerprint 0.
    """
    stage = StageWriter(docs.sparkSession, "simhash")
    marked = stage(
        docs.select(
            F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), fingerprint(F.col(text), shingle).alias("bits")
        )
    )
    distinct = stage(marked.groupBy("bits").agg(F.min("key").alias("first")))
    labels = connected_components(distinct.select(F.col("bits").alias("node")), fingerprint_links(distinct, max_distance))
    labels = distinct.join(labels.withColumnRenamed("node", "bits"), "bits")
    first = labels.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = labels.select("bits", "label").join(first, "label").select("bits", "label", "component_id")
    return marked.join(groups, "bits").select(F.col("key").alias(key), "text_hash", "bits", "label", "component_id")


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest key, with all its columns.

    Rows with equal keys but other texts, and rows without a key, are grouped
    by their texts like any others.  Of rows equal in key and text, one stays.
    """
    found = near_duplicates(docs.select(key, text), key, text, shingle, max_distance)
    keepers = found.groupBy("label").agg(
        F.min(F.struct(F.col(key).isNull(), F.col(key).alias("key"), "text_hash")).alias("keep")
    )
    keep = keepers["keep"]  # the documents may have a column of that name
    same = docs[key].eqNullSafe(keep["key"]) & (F.xxhash64(docs[text]) == keep["text_hash"])
    return docs.join(keepers.select("keep"), same, "left_semi").dropDuplicates([key, text])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hex and the smallest document id of its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
