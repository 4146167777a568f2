"""Packing tokenized documents into as few fixed-length sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` of them.
So the packing is worked out once on the counts per length: first the
Martello-Toth reduction fixes small sets of documents that are provably as
good as anything else their longest member could share a sequence with, then
best fit decreasing places the rest.  The result is a short list of patterns,
each repeated many times, and every document finds its place from its length
and its rank among the documents of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.bpe import WordEncoder
from shelfmark.session import StageWriter
from shelfmark.sources.tables import table_path

CAPACITY = 2048
#: The token after every document.
END = np.uint32(0).tobytes()

#: (repeat, ((length, copies), ...)): so many sequences, each with these documents in this order.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


def _best_pair(lengths: list[int], room: int) -> int:
    """The largest sum of two of the sorted lengths that fits."""
    best, low, high = 0, 0, len(lengths) - 1
    while low < high:
        total = lengths[low] + lengths[high]
        if total <= room:
            best, low = max(best, total), low + 1
        else:
            high -= 1
    return best


def reduce_dominated(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Take out of ``counts`` the sets that some optimal packing contains, and return them.

    For the longest document left, a set dominates if every other set it
    could join would fit in the dominating set's place: it alone if nothing
    else fits; with the longest partner that fits, if that fills the sequence,
    if no two others fit, or if no three fit and no two are longer than the
    partner.  Taking sets out can make others dominate, so this repeats.
    """
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            while counts[length]:
                counts[length] -= 1
                present = sorted(size for size, n in counts.items() if n)
                smallest = [size for size in present[:3] for _ in range(min(3, counts[size]))][:3]
                counts[length] += 1
                room = capacity - length
                fitting = bisect_left(present, room + 1)
                if not fitting:
                    fixed.append((counts.pop(length), ((length, 1),)))
                    changed = True
                    continue
                partner = present[fitting - 1]
                twice = [size for size in present[:fitting] for _ in range(min(2, counts[size]))]
                if not (
                    partner == room
                    or sum(smallest[:2]) > room
                    or len(smallest) < 2
                    or ((len(smallest) < 3 or sum(smallest) > room) and _best_pair(twice, room) <= partner)
                ):
                    break
                if partner == length:
                    repeat, content = counts[length] // 2, ((length, 2),)
                else:
                    repeat, content = min(counts[length], counts[partner]), ((length, 1), (partner, 1))
                if partner != room:  # holds for as long as three documents of each length are left
                    repeat = max(1, repeat - 3)
                fixed.append((repeat, content))
                for size, copies in content:
                    counts[size] -= repeat * copies
                changed = True
    return fixed


def best_fit(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Best fit decreasing, for all documents of a length and all sequences filled alike at once."""
    rooms: list[int] = []
    filled: dict[int, list[Pattern]] = {}

    def put(repeat: int, content: tuple, room: int) -> None:
        if repeat:
            if room not in filled:
                insort(rooms, room)
            filled.setdefault(room, []).append((repeat, content))

    for length in sorted((size for size, n in counts.items() if n), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                repeat, content = filled[room].pop()
                if not filled[room]:
                    del filled[room], rooms[at]
            else:
                room, repeat, content = capacity, left, ()
            copies = min(room // length, left)
            used = min(repeat, left // copies)
            put(used, (*content, (length, copies)), room - copies * length)
            left -= used * copies
            if content:
                put(repeat - used, content, room)
    return [pattern for group in filled.values() for pattern in group]


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns that hold exactly the given number of documents of every length."""
    left = Counter(counts)
    return reduce_dominated(left, capacity) + best_fit(left, capacity)


def _places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first rank, copies, first sequence, offset), sorted: who goes where."""
    rows, ranks, sequence = [], Counter(), 0
    for repeat, content in patterns:
        offset = 0
        for length, copies in content:
            rows.append((length, ranks[length], copies, sequence, offset))
            ranks[length] += repeat * copies
            offset += length * copies
        sequence += repeat
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut(docs: DataFrame, key: str, text: str, capacity: int, with_ids: bool, folder: str | None) -> DataFrame:
    """Tokenize every text and cut it into pieces of at most ``capacity`` tokens, the first one the shorter.

    ``task`` and ``nth`` number the pieces of each length within their task.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, nth = WordEncoder(folder), TaskContext.get().partitionId(), Counter()
        names = ["key", "piece", "start", "length", "ids_crc32", "task", "nth", "ids"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for row, value in enumerate(part.column(1)):
                    ids = encoder.encode(value.as_py()) + END
                    first = (len(ids) // 4 - 1) % capacity + 1
                    edges = [0, *range(4 * first, len(ids) + 1, 4 * capacity)]
                    for number, (a, b) in enumerate(zip(edges, edges[1:])):
                        length = (b - a) // 4
                        rows.append((row, number, a // 4, length, zlib.crc32(ids[a:b]), task, nth[length], ids[a:b] if with_ids else None))
                        nth[length] += 1
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(columns[0])), pa.array(columns[1], pa.int32())]
                    + [pa.array(c, pa.int64()) for c in columns[2:7]]
                    + [pa.array(columns[7], pa.binary())],
                    names,
                )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, task long, nth long, ids binary"
    return docs.select(F.col(key), F.col(text)).mapInArrow(pieces, schema)


def pack(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    with_ids: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Place every document, followed by token 0, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``key``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset``
    (its place in the sequence), and ``ids`` (little-endian unsigned 32-bit)
    if asked for.  Missing and empty texts take one token.
    """
    spark = docs.sparkSession
    found = StageWriter(spark, "packing")(cut(docs, key, text, capacity, with_ids, folder))
    by_task = found.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = {length: n for length, n in by_task.groupBy("length").agg(F.sum("n")).toLocalIterator()}
    places = spark.sparkContext.broadcast(_places(pack_lengths(counts, capacity)))

    @F.arrow_udf("sequence_id long, offset long")
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        table, sizes, ranks = places.value, length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        order = np.lexsort((ranks, sizes))
        row = np.empty(len(sizes), np.int64)
        for size in np.unique(sizes):
            own = slice(*np.searchsorted(table[:, 0], [size, size + 1]))
            mine = order[slice(*np.searchsorted(sizes[order], [size, size + 1]))]
            row[mine] = own.start + np.searchsorted(table[own, 1], ranks[mine], side="right") - 1
        _, first, copies, sequence, offset = table[row].T
        nth = ranks - first
        return pa.StructArray.from_arrays(
            [pa.array(sequence + nth // copies), pa.array(offset + nth % copies * sizes)], ["sequence_id", "offset"]
        )

    ranked = found.join(bases, ["length", "task"]).withColumn("at", placed("length", F.col("base") + F.col("nth")))
    columns = [F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return ranked.select(*columns, *["ids"] * with_ids)


def sequences(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, the keys in it in order, and its token ids."""
    placed = pack(docs, key, text, with_ids=True, folder=folder)
    held = F.array_sort(F.collect_list(F.struct("offset", F.col(key).alias("key"), "length", "ids")))
    rows = placed.groupBy("sequence_id").agg(held.alias("held"))
    joined = F.aggregate("held", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return rows.select("sequence_id", F.col("held.key").alias("keys"), F.col("held.length").alias("lengths"), joined.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return pack(spark.read.parquet(table_path(tables_dir, "documents")))
