"""Byte-level BPE encoding through a distinct-word table, and decoding through a piece table.

Text repeats its words, so encoding each distinct word once saves most of the
merging.  Spark splits the corpus into words and counts them; the frequent
ones form a table that is encoded once and sent to every task, where ids are
put back by the words' positions.  At most ``table_size`` words can each make
up more than ``1 / table_size`` of all words, so the table has a fixed bound
however large the corpus is.  The many rare words beyond it are encoded where
they first occur in a task.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import StageWriter
from shelfmark.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary's tokenizer cuts text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after white space may belong to the run before it, so such texts are not cut at spaces.
SPACE_RUN = re.compile(r"\s ")
#: Words that a task remembers besides the shared table.
MEMORY = 400_000
TABLE_SIZE = 100_000


def vocabulary(folder: str | None = None) -> tuple[dict[bytes, int], dict[str, int]]:
    """Pieces with their ids and special tokens with theirs; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return ranks, {END_OF_TEXT: len(ranks)}


class WordEncoder:
    """Encodes texts to token ids, held as little-endian unsigned 32-bit integers.

    ``known`` maps words, as cut by ``str.split(" ")``, to the ids of a space
    followed by the word.
    """

    def __init__(self, folder: str | None = None, known: dict[str, bytes] | None = None):
        ranks, special = vocabulary(folder)
        self.bpe = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.known = known or {}
        self.seen = dict(self.known)

    def whole(self, text: str) -> bytes:
        return self.bpe.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a missing or empty one."""
        if not text:
            return b""
        if END_OF_TEXT in text or SPACE_RUN.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        seen = self.seen
        try:
            rest = b"".join([seen[word] for word in words])
        except KeyError:
            if len(seen) > len(self.known) + MEMORY:
                seen = self.seen = dict(self.known)
            for word in words:
                if word not in seen:
                    seen[word] = self.whole(" " + word)
            rest = b"".join([seen[word] for word in words])
        return self.whole(first) + rest


def frequent_words(docs: DataFrame, text: str = "text", table_size: int = TABLE_SIZE) -> DataFrame:
    """Words that each make up at least ``1 / table_size`` of all words: at most ``table_size`` rows (word, n)."""
    words = docs.select(F.explode(F.split(text, " ")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") * table_size >= counts.agg(F.sum("n")).scalar())


def encoded_words(words: DataFrame, folder: str | None = None) -> DataFrame:
    """(word, ids) of distinct words: each is encoded once, with the space before it."""

    @F.arrow_udf("binary")
    def ids(column: pa.Array) -> pa.Array:
        encoder = WordEncoder(folder)
        return pa.array([encoder.whole(" " + word) for word in column.to_pylist()], pa.binary())

    return words.select("word", ids("word").alias("ids"))


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """(key, ids): every text's token ids as little-endian unsigned 32-bit integers, one row per input row."""
    table = StageWriter(docs.sparkSession, "words")(encoded_words(frequent_words(docs, text), folder))
    known = docs.sparkSession.sparkContext.broadcast({word: bytes(ids) for word, ids in table.toLocalIterator()})

    def by_position(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(folder, known.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = pa.array([encoder.encode(t.as_py()) for t in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], [key, "ids"])

    rows = docs.select(F.col(key), F.col(text))
    return rows.mapInArrow(by_position, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def decode(ids: str, folder: str | None = None):
    """The text of a column of ids, each id looked up in the vocabulary's piece table.

    Bytes that are not valid UTF-8, as a cut sequence may hold, become U+FFFD.
    """

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        ranks, special = vocabulary(folder)
        pieces = {i: p for p, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        return pa.array(
            [b"".join([pieces[i] for i in memoryview(x.as_py()).cast("I")]).decode("utf-8", "replace") for x in column],
            pa.string(),
        )

    return text(ids)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens and the hashes of its ids and of the text decoded from them."""
    encoded = encode(spark.read.parquet(table_path(tables_dir, "documents")))
    return encoded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids").cast("binary"), 256).alias("decoded_sha256"),
    )
