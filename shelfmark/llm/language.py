"""Language identification by string kernels.

Two texts are alike if they have many of the same character n-grams, of every
length up to three: the blended-spectrum kernel on presence.  A kernel machine
would compare every text with every training text; here a few landmark texts
stand in for them (Nystroem's approximation), and kernel ridge regression of
each language against the rest is solved on the landmarks.  The kernel is a
dot product, so the landmarks' share folds into one matrix and a batch of texts
is scored by one matrix product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.sources.tables import table_path

LONGEST = 3
#: N-grams of each length are hashed to this many slots.
SLOTS = 1 << 13
#: Training texts per language, chosen by hash, and how many of each language's serve as landmarks.
SAMPLE = 400
LANDMARKS = 60
RIDGE = 0.1
UNKNOWN = "und"

SPACE = np.uint32(32)
_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For every code point, whether it is a letter; made once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def grams(text: str | None) -> np.ndarray | None:
    """Which n-grams a text has, case and all but letters aside; None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    is_letter = letters()[codes]
    if not is_letter.any():
        return None
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]  # of a run of other characters, the first stands for all
    codes = np.concatenate([[SPACE], np.where(is_letter, codes, SPACE)[keep], [SPACE]]).astype(np.uint32)
    present = np.zeros((LONGEST, SLOTS), bool)
    mixed = np.zeros(len(codes), np.uint32)
    for n in range(LONGEST):
        mixed = (mixed[: len(codes) - n] + codes[n:]) * np.uint32(0x9E3779B1)
        present[n, mixed >> np.uint32(32 - 13)] = True
    return present.ravel()


class Model(NamedTuple):
    languages: list[str]
    #: One column per language: what each n-gram adds to its score.
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """One row per row of n-gram presences, one column per language, from 0 to 1."""
        lengths = np.sqrt(present.sum(axis=1, keepdims=True))
        return np.clip((present.astype(np.float32) @ self.weights / lengths + 1) / 2, 0, 1)


def fit(present: np.ndarray, langs: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> Model:
    """Kernel ridge regression of each language against the rest, on ``landmarks`` texts per language."""
    names = sorted(set(langs))
    own = np.array([names.index(x) for x in langs])
    unit = present / np.sqrt(present.sum(axis=1, keepdims=True))
    chosen = unit[np.concatenate([np.flatnonzero(own == i)[:landmarks] for i in range(len(names))])]
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    solid = values > 1e-6 * values[-1]
    to_features = chosen.T @ (vectors[:, solid] / np.sqrt(values[solid]))
    features = unit @ to_features
    targets = np.where(own[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Each language counts the same, however many texts it has.
    share = (1 / np.bincount(own))[own][:, None]
    inner = features.T @ (share * features) + ridge / len(own) * np.eye(features.shape[1])
    return Model(names, (to_features @ np.linalg.solve(inner, features.T @ (share * targets))).astype(np.float32))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model | None:
    """Learn from up to ``sample`` different texts per language of a labelled table, or None if it has none.

    They are the texts with the lowest hashes, so copies of a text count once and
    every language is learned.  The driver holds their n-grams, three kilobytes a
    text, whatever their length.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text, F.lit("sample")).alias("order")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    lowest = rows.select("lang", "order").distinct().withColumn("place", place).filter(F.col("place") <= sample)
    limits = lowest.groupBy("lang").agg(F.max("order").alias("limit")).collect()
    if not limits:
        return None
    limit = F.create_map(*[F.lit(x) for r in limits for x in (r["lang"], r["limit"])])

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        found = (grams(t.as_py()) for t in texts)
        return pa.array([None if g is None else np.packbits(g).tobytes() for g in found], pa.binary())

    chosen = rows.filter(F.col("order") <= limit[F.col("lang")]).groupBy("lang", "order").agg(F.first("text").alias("text"))
    found = sorted((r for r in chosen.select("order", "lang", packed("text").alias("g")).collect() if r["g"]), key=tuple)
    if not found:
        return None
    present = np.unpackbits(np.frombuffer(b"".join(r["g"] for r in found), np.uint8).reshape(len(found), -1), axis=1)
    return fit(present.astype(np.float32), [r["lang"] for r in found])


def identify(text: str, model: Model | None) -> Column:
    """(lang, score) of a text column: the best language, or ``und`` with score 0 for a text without letters."""

    @F.arrow_udf("lang string, score double")
    def best(texts: pa.Array) -> pa.Array:
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for at in range(0, len(texts), 256):
            found = {i: g for i, t in enumerate(texts.slice(at, 256), at) if (g := grams(t.as_py())) is not None}
            if found and model:
                rows = model.scores(np.array(list(found.values())))
                for i, number, score in zip(found, rows.argmax(axis=1), rows.max(axis=1)):
                    langs[i], scores[i] = model.languages[number], score
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return best(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify("text", model).alias("best"))
    return found.select("doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score")
