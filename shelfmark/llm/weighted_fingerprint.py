"""Document fingerprints whose rate of agreement is the generalised Jaccard similarity.

Consistent weighted sampling draws one of a text's words for each position of
the fingerprint, each word as likely as its weight (how often it occurs).  The
draw depends only on gamma and uniform variates hashed from the word and the
position, so two texts draw the same word at the same weight level with
probability sum(min(weights)) / sum(max(weights)).

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIONS = 48
#: Positions worked out per row: few enough for the JVM to compile the generated code.
AT_ONCE = 2
WHITE_SPACE = "\t\n\x0b\f\r"


def _uniform(bits: str, part: int) -> Column:
    """One of three uniform variates between 0 and 1 that a hash holds, twenty bits each."""
    twenty = F.shiftrightunsigned(bits, 20 * part).bitwiseAND(F.lit((1 << 20) - 1).cast("long"))
    return (twenty + F.lit(0.5)) * F.lit(1 / (1 << 20))


def _gamma(bits: str) -> Column:
    """A gamma variate of shape 2 and scale 1."""
    return -F.log(_uniform(bits, 0) * _uniform(bits, 1))


def _draw(log_weight: str, n: int) -> Column:
    """The logarithm of a word's draw at its weight: the word with a text's smallest draw is sampled.

    The draw keeps its exact value over a whole interval of weights, so it
    stands for the sampled word and weight level.
    """
    r, c, b = F.col(f"r{n}"), F.col(f"c{n}"), F.col(f"b{n}")
    return c - r * (F.floor(F.col(log_weight) / r + b) - b + 1)


def fingerprints(docs: DataFrame, key: str, texts: list[str], positions: int = POSITIONS) -> DataFrame:
    """One row per key with a fingerprint (an array of ``positions`` shorts) under each name in ``texts``.

    Words are cut at white space.  Missing and empty texts are alike, and
    alike only to each other.  Texts of rows that share a key count as one.
    Give ``docs`` partitioned by ``key``: then nothing else is moved.
    """
    spaced = [F.split(F.translate(F.coalesce(t, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE)), " ") for t in texts]
    ends = [sum((F.size(words) for words in spaced[: i + 1]), F.lit(0)) for i in range(len(texts))]
    numbered = docs.select(F.col(key).alias("key"), F.array(*ends).alias("ends"), F.concat(*spaced).alias("words"))
    words = numbered.select("key", "ends", F.posexplode("words").alias("at", "word"))
    starts = lambda i: F.col("ends")[i - 1] if i else F.lit(0)
    of_text = lambda i: (F.col("at") >= starts(i)) & (F.col("at") < F.col("ends")[i])
    words = words.select("key", F.xxhash64("word").alias("term"), *[of_text(i).alias(f"in{i}") for i in range(len(texts))])
    weighed = words.groupBy("key", "term").agg(*[F.log(F.count_if(f"in{i}")).alias(f"w{i}") for i in range(len(texts))])
    # Stepwise columns, so that all weights of a word share its variates.
    nth, every = range(AT_ONCE), range(len(texts))
    block = F.explode(F.sequence(F.lit(0), F.lit(positions - 1), F.lit(AT_ONCE))).alias("block")
    drawn = weighed.select("*", block)
    drawn = drawn.select("*", *[F.xxhash64("term", F.col("block") + n).alias(f"h{n}") for n in nth])
    drawn = drawn.select("*", *[F.xxhash64(f"h{n}").alias(f"g{n}") for n in nth])
    drawn = drawn.select("*", *[_gamma(f"h{n}").alias(f"r{n}") for n in nth], *[F.log(_gamma(f"g{n}")).alias(f"c{n}") for n in nth])
    drawn = drawn.select("*", *[_uniform(f"h{n}", 2).alias(f"b{n}") for n in nth])
    drawn = drawn.select("key", "block", *[_draw(f"w{i}", n).alias(f"d{i}_{n}") for i in every for n in nth])
    least = [F.min(f"d{i}_{n}").alias(f"d{i}_{n}") for i in every for n in nth]
    blocks = drawn.groupBy("key", "block").agg(*least)
    short = lambda draw: F.xxhash64(draw).bitwiseAND(F.lit(0x7FFF).cast("long")).cast("short")
    held = F.struct("block", *[F.array(*[short(f"d{i}_{n}") for n in range(AT_ONCE)]).alias(f"p{i}") for i in range(len(texts))])
    rows = blocks.groupBy("key").agg(F.array_sort(F.collect_list(held)).alias("held"))
    return rows.select(F.col("key").alias(key), *[F.flatten(F.col(f"held.p{i}")).alias(t) for i, t in enumerate(texts)])


def likeness(one: Column, other: Column) -> Column:
    """The share of positions at which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.size(one)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text, four hex digits a position."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda p: F.lpad(F.hex(p), 4, "0")), ""))
