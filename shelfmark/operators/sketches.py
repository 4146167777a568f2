"""Approximate operators: one pass, bounded state, mergeable across partitions.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
  whose per-partition sketches merge in the shuffle, so a hot key costs one
  sketch per map task;
* quantiles use ``percentile_approx`` (a mergeable quantile summary);
* heavy hitters use per-partition Misra-Gries summaries: each partition keeps
  at most ``k`` counters, then the summaries are summed per name.
"""

from __future__ import annotations

import sys

import math

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.session import StageWriter

# Python task code here ships to executors by value, so they need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HyperLogLog++ relative standard deviation used for distinct counts.
DISTINCT_RSD = 0.01


def approx_distinct(df: DataFrame, key: str, value: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per ``key``, as double."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles of ``value`` per ``key``.

    Each quartile is a value of the group whose rank is within count/accuracy
    of the target rank.
    """
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(key, "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


_SUMMARY = T.StructType([T.StructField("item", T.StringType()), T.StructField("c", T.LongType())])


def _misra_gries(k: int):
    def summarize(batches):
        counts, total = pd.Series(dtype="int64"), 0
        for b in batches:
            total += int(b["item"].count())
            counts = counts.add(b["item"].value_counts(), fill_value=0)
            if len(counts) > k:  # lowers over k counters at once, so all cuts together stay below total / k
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"item": counts.index.astype(object), "c": counts.values.astype("int64")})
        # the partition's total occurrences travel on a row with a NULL item
        yield pd.concat([out, pd.DataFrame({"item": [None], "c": [total]})], ignore_index=True)

    return summarize


def heavy_hitters(items: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Items occurring at least ``support`` * N times, N being the number of rows.

    Every item with true count >= support*N is returned; none with count below
    (support - error)*N; the estimate is at most error*N below the true count.
    ``items`` has one column ``item``.  Each partition sends at most
    ceil(1/error) + 1 rows to the shuffle, however skewed the items are.  The
    summaries are written, as both the counts and N come from them.
    """
    k = math.ceil(1 / error)
    summaries = items.select(F.col("item").cast("string")).mapInPandas(_misra_gries(k), _SUMMARY)
    summaries, seen = StageWriter(items.sparkSession, "heavy-hitters").observed(
        summaries, total=F.sum(F.when(F.col("item").isNull(), F.col("c")))
    )
    merged = summaries.groupBy("item").agg(F.sum("c").alias("c"))
    return (
        merged.filter(F.col("item").isNotNull())
        .filter(F.col("c") >= F.lit((support - error) * (seen["total"] or 0)))
        .select("item", F.col("c").cast("double").alias("approx_count"))
    )
