"""Quality rules whose limits follow the corpus.

Fixed limits on symbols or repetition suit one language and one source.
Here each measure's limit comes from its distribution among documents of the
same language and source, held in a quantile sketch.  Sketches merge, so a
source with few documents of a language borrows the limits of that language
as a whole, and a rare language those of the whole corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import StageWriter
from shelfmark.sources.tables import table_path

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Documents with fewer words, or with a larger share of repeated words, fail whatever the corpus looks like.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Rates that have an upper limit: one measure divided by another; how far the limit lies above the group's HIGH
#: quantile, in distances from its median to there; and how many faults a document of median length may always have.
RATES = {
    "symbol_rate": ("n_symbols", "n_words", 8, 20),
    "dup_line_rate": ("n_dup_lines", "n_lines", 8, 3),
    "repeat_rate": ("n_repeat_words", "n_words", 20, 20),
    "word_length": ("word_chars", "n_words", 8, 0),
}
#: Fewer than one document in ten that passes the base limits may have a fault for the limit to ignore it.
HIGH = 0.9
#: Documents that a language and source need for limits of their own.
MIN_GROUP = 1000
#: Size parameter of the sketches; ranks are off by about 0.2 %.
SKETCH_K = 2048


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; a missing text has no words.

    Repeated words are those inside a window of three words that occurs at
    least twice in the text, its first occurrence included.
    """
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        hits = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(len(words), bool)
        for i in range(WINDOW):
            covered[i : i + len(hits)] |= hits
        repeated = int(covered.sum())
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
    )


def measures(text: str) -> Column:
    """``measure`` of a text column, as a struct."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], MEASURES)

    return measured(text)


def rate(name: str) -> Column:
    part, whole, *_ = RATES[name]
    return F.try_divide(part, whole)


def limits(measured: DataFrame) -> DataFrame:
    """One row per language and source: ``lang``, ``source`` and the struct ``limit`` with a limit per rate.

    ``measured`` has ``lang``, ``source`` and the measures as columns.
    Missing languages and sources are groups of their own.  Documents that
    fail the base limits anyway do not count towards the others.
    """
    lengths = sorted({whole for _, whole, *_ in RATES.values()})
    sketched = [*RATES, *lengths]
    rated = measured.select(
        "lang", "source", (~base_failed()).alias("sound"), *[rate(name).alias(name) for name in RATES], *[F.col(c).cast("double") for c in lengths]
    )
    own = rated.groupBy("lang", "source").agg(
        F.count_if("sound").alias("n"), *[F.kll_sketch_agg_double(F.when(F.col("sound"), F.col(name)), SKETCH_K).alias(name) for name in sketched]
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in sketched]]
    by_lang = own.groupBy("lang").agg(*merged)
    overall = own.agg(*merged)

    def fences(sketches: DataFrame) -> Column:
        q = lambda name, rank: F.kll_sketch_get_quantile_double(name, F.lit(rank))
        above = lambda name, fence: q(name, HIGH) + fence * (q(name, HIGH) - q(name, 0.5))
        return F.struct(
            *[F.greatest(above(name, fence), few / q(whole, 0.5)).alias(name) for name, (_, whole, fence, few) in RATES.items()]
        )

    enough = F.col("n") >= MIN_GROUP
    own = own.select("lang", "source", F.when(enough, fences(own)).alias("own"))
    by_lang = by_lang.select(F.col("lang").alias("of"), F.when(enough, fences(by_lang)).alias("by_lang"))
    overall = overall.filter(F.col("n") > 0).select(fences(overall).alias("overall"))
    return (
        own.join(by_lang, own["lang"].eqNullSafe(by_lang["of"]), "left")
        .select("lang", "source", F.coalesce("own", "by_lang", overall.scalar()).alias("limit"))
    )


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that have ``lang``, ``source`` and the measures as columns.

    The limits are written as a small table first: every row is held against
    the same ones, and Spark knows their size when it plans the join.
    """
    found = StageWriter(measured.sparkSession, "quality")(limits(measured))
    found = found.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limit")
    same = measured["lang"].eqNullSafe(found["_lang"]) & measured["source"].eqNullSafe(found["_source"])
    within = F.lit(True)
    for name in RATES:
        within &= rate(name) <= F.col("limit")[name]
    return (
        measured.join(found, same, "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
        .drop("_lang", "_source", "limit")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns. Needs ``text``, ``lang`` and ``source``."""
    rows = docs.select(F.struct("*").alias("row"), "lang", "source", measures("text").alias("m"))
    return judge(rows.select("row", "lang", "source", "m.*")).filter("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures, whether it fails the base limits, and whether it is kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    measured = StageWriter(spark, "quality")(
        docs.select("doc_id", "lang", "source", measures("text").alias("m")).select("doc_id", "lang", "source", "m.*")
    )
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
