"""Collocations: word sequences that occur together far more often than their parts would by chance.

Sequences are counted length by length as stripes: each prefix keys the counts
of the words that follow it.  A stripe gives the counts of all its prefix's
extensions, and its largest count tells whether the prefix only ever occurs
inside one of them.  A sequence is only counted if the two sequences one word
shorter inside it are frequent themselves.  Texts are split into words once to
count these and once to encode the frequent ones; all longer sequences are
counted on the encoded texts.

Words and sequences are 64-bit numbers until the end; those of different
languages differ, so no language needs a pass of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmark.session import StageWriter
from shelfmark.sources.tables import table_path

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: Numbers of frequent sequences are sent to every task up to this many (32 MB); beyond it, longer sequences are counted unfiltered.
MAX_SENT = 4_000_000
#: Different words that a task counts, or whose numbers it remembers, before it starts afresh.
MAX_KNOWN = 250_000
#: Words that a task sorts at once; it encodes an eighth as many at once.  Only a longer text takes more memory.
WORDS_AT_ONCE = 2_000_000
#: Tasks that rank one language's sequences before its best are ranked together.
SALTS = 64
TOKENS = re.compile(rb"[.,;:!?\x0a-\x0d]+|[^ \t.,;:!?\x0a-\x0d]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The number of a sequence that goes on with ``word``."""
    mixed = (prefix ^ (prefix >> np.uint64(29))) * MULTIPLIER + word
    return mixed ^ (mixed >> np.uint64(32))


class _Numbers(dict):
    """Word numbers of one language, 0 for breaks between pieces."""

    def __init__(self, lang: str):
        self.seed = xxh64_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = 0 if word[0] in b".,;:!?\n\v\f\r" else xxh64_intdigest(word, self.seed) or 1
        return number


def _counted(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, found in counts.items():
        number = _Numbers(lang)
        words = [w for w in found if number[w]]
        numbers = pa.array(np.array([number[w] for w in words], np.uint64).view(np.int64))
        columns = [pa.array([lang] * len(words), pa.string()), numbers, pa.array([w.decode() for w in words], pa.string())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([found[w] for w in words], pa.int64())], ["lang", "number", "word", "a"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of single words (lang, number, word, a); a word has a row for each time that the task started afresh."""
    counts: dict[str, Counter] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(*batch.columns):
            found = counts.setdefault(lang.as_py(), Counter())
            held -= len(found)
            found.update(TOKENS.findall(text.as_py().encode().lower()))
            held += len(found)
            if held > MAX_KNOWN:
                yield from _counted(counts)
                counts, held = {}, 0
    yield from _counted(counts)


def _encoded(frequent):
    """Each text as the numbers of its words, with one 0 for every break and run of words that are not frequent, and at the end.

    ``frequent`` holds the sorted numbers of the frequent words, or None if all may be.
    """

    def kept(tokens: list[int], ends: list[int]) -> pa.RecordBatch:
        words = np.array(tokens, np.uint64)
        if frequent and len(frequent.value):
            known = frequent.value
            words[known[np.minimum(np.searchsorted(known, words), len(known) - 1)] != words] = 0
        keep = (words != 0) | np.append(True, words[:-1] != 0)[: len(words)]
        keep[ends] = True
        offsets = np.append(0, np.cumsum(keep)[ends]).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[keep].view(np.int64)))], ["words"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, _Numbers] = {}
        tokens, ends, known = [], [], 0
        for batch in batches:
            for lang, text in zip(*batch.columns):
                number = numbers.setdefault(lang.as_py(), _Numbers(lang.as_py()))
                known -= len(number)
                tokens += [number[w] for w in TOKENS.findall(text.as_py().encode().lower())]
                known += len(number)
                ends.append(len(tokens))
                tokens.append(0)
                if known > MAX_KNOWN:
                    numbers, known = {}, 0
                if len(tokens) > WORDS_AT_ONCE // 8:
                    yield kept(tokens, ends)
                    tokens, ends = [], []
        if ends:
            yield kept(tokens, ends)

    return encoded


def _parts(texts: pa.ListArray) -> Iterator[np.ndarray]:
    """The words of as many whole texts as hold ``WORDS_AT_ONCE``, or of one longer text."""
    words, offsets = texts.values.to_numpy().view(np.uint64), texts.offsets.to_numpy()
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + WORDS_AT_ONCE, "right")) - 1)
        yield words[offsets[start] : offsets[end]]
        start = end


def _stripes(length: int, frequent):
    """Count the sequences of ``length`` words in encoded texts as stripes (prefix, next, a), part by part.

    ``frequent`` holds the sorted numbers of the frequent sequences one word shorter, or None if all may be.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value if frequent else None
        for words in (part for batch in batches for part in _parts(batch.column(0))):
            shorter, whole = words, words != 0
            for more in range(1, length - 1):
                shorter, whole = _extended(shorter[:-1], words[more:]), whole[:-1] & (words[more:] != 0)
            if known is not None and len(known):
                at = np.minimum(np.searchsorted(known, shorter), len(known) - 1)
                whole = whole & (known[at] == shorter)
            starts = np.flatnonzero(whole[:-1] & whole[1:])
            prefix, following = shorter[starts], words[starts + length - 1]
            del shorter, whole, starts  # a task's memory is bounded by the arrays it holds at once
            order = np.lexsort((following, prefix))
            prefix, following = prefix[order], following[order]
            del order
            new = np.append(True, (prefix[1:] != prefix[:-1]) | (following[1:] != following[:-1]))[: len(prefix)]
            firsts = np.flatnonzero(new)
            a = np.diff(np.append(firsts, len(prefix)))
            prefix, following = prefix[firsts], following[firsts]
            stripes = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1])[: len(prefix)])
            offsets = pa.array(np.append(stripes, len(prefix)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.view(np.int64))) for x in (following, a.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(prefix[stripes].view(np.int64)), *lists], ["prefix", "next", "a"])

    return counted


CUTS = "array<struct<k:int,first:long,rest:long>>"


def _cuts(words: pa.Array) -> pa.Array:
    """The numbers of both parts for every place where a sequence can be cut; the last entry holds the whole."""
    made = []
    for sequence in words.to_pylist():
        numbers = np.array(sequence, np.int64).view(np.uint64)
        part = lambda a, b: _number(numbers[a:b])
        made.append([{"k": k, "first": part(0, k), "rest": part(k, len(numbers)) if k < len(numbers) else None} for k in range(1, len(numbers) + 1)])
    return pa.array(made, pa.list_(pa.struct([("k", pa.int32()), ("first", pa.int64()), ("rest", pa.int64())])))


def _number(words: np.ndarray) -> int:
    whole = words[:1]
    for i in range(1, len(words)):
        whole = _extended(whole, words[i : i + 1])
    return int(whole.view(np.int64)[0])


def _sent(spark: SparkSession, frequent: DataFrame, column: str):
    """The frequent sequences' numbers as a broadcast, or None if they are too many."""
    if frequent.count() > MAX_SENT:
        return None
    numbers = frequent.select(column).toArrow().column(0).to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(np.sort(numbers))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` sequences of 2 to 5 words, best first.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    ends; sequences do not cross pieces.  With ``a`` occurrences of a
    sequence, ``n`` words in the language and ``l`` and ``r`` occurrences of
    the two parts of a cut, the score is floor(1000 * a * n / (l * r)) for the
    cut that makes it lowest, the earliest one on ties.  Sequences that never
    occur outside a longer frequent one are left out.  Equal scores are ranked
    by ``a``, then by the words.  Missing texts are empty, missing languages
    count as ``und``.

    Returns (lang, rank, phrase, a, l, r, n, score).
    """
    spark = docs.sparkSession
    stage = StageWriter(spark, "collocations")
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    words = stage(
        texts.mapInArrow(_words, "lang string, number long, word string, a long").groupBy("lang", "number", "word").agg(F.sum("a").alias("a"))
    )
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.filter(F.col("a") >= min_count)
    found = words.select(F.array("number").alias("words"), F.col("number").alias("id"), "a", "lang")
    levels = [found]
    frequent = _sent(spark, found, "id")
    encoded = stage(texts.mapInArrow(_encoded(frequent), "words array<long>"))
    for length in range(2, MAX_WORDS + 1):
        if length > 2:
            frequent = _sent(spark, levels[-1], "id")
        if frequent and not len(frequent.value):
            break
        # the encoded texts hold frequent words only
        stripes = encoded.mapInArrow(_stripes(length, frequent if length > 2 else None), "prefix long, next array<long>, a array<long>")
        merged = stripes.select("prefix", F.inline(F.arrays_zip("next", "a"))).groupBy("prefix", "next").agg(F.sum("a").alias("a"))
        merged = merged.filter(F.col("a") >= min_count)
        before = levels[-1].select(F.col("id").alias("prefix"), "words", "lang")
        longer = merged.join(before, "prefix").select(F.array_append("words", F.col("next")).alias("words"), "a", "lang")
        longer = longer.withColumn("cuts", F.arrow_udf(_cuts, CUTS)("words"))
        levels.append(stage(longer.select("words", F.element_at("cuts", -1)["first"].alias("id"), "a", "lang", "cuts")))
    stage.drop(1)
    counts = levels[0].select("id", "a")
    for level in levels[1:]:
        counts = counts.union(level.select("id", "a"))
    if len(levels) == 1:
        levels.append(levels[0].filter("false").withColumn("cuts", F.lit(None).cast(CUTS)))
    sequences = levels[1]
    for level in levels[2:]:
        sequences = sequences.union(level)

    # A longer sequence's first and last cut leave the two that are one word shorter.
    inside = sequences.select(F.explode(F.array(F.element_at("cuts", -2)["first"], F.col("cuts")[0]["rest"])).alias("id"), "a")
    inside = inside.groupBy("id").agg(F.max("a").alias("most"))
    free = sequences.join(inside, "id", "left").filter(F.coalesce("most", F.lit(0)) < F.col("a"))
    cuts = free.select("id", "lang", "words", "a", F.inline("cuts")).filter("rest is not null")
    part = lambda on, name: counts.select(F.col("id").alias(on), F.col("a").alias(name))
    cuts = cuts.join(part("first", "l"), "first").join(part("rest", "r"), "rest").join(totals, "lang")
    score = F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(15,0)) * cast(n as decimal(17,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    lowest = cuts.withColumn("score", score).groupBy("id", "lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = stage(lowest.select("id", "lang", "words", "a", "n", "cut.score", "cut.l", "cut.r"))

    best = [F.desc("score"), F.desc("a")]
    salted = Window.partitionBy("lang", F.pmod("id", F.lit(SALTS))).orderBy(*best)
    first = scored.withColumn("place", F.rank().over(salted)).filter(F.col("place") <= top)
    first = first.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("place") <= top)
    spelled = first.select("id", F.posexplode("words").alias("at", "number")).join(words.select("number", "word"), "number")
    spelled = spelled.groupBy("id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    ranked = first.join(spelled, "id").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")))
    return ranked.filter(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of every language in the stored documents."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")))
