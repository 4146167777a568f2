"""Exact-size stratified random sampling.

From a stratum of n rows the sample holds exactly ceil(fraction * n) rows:
those with the smallest pseudo-random keys (a 64-bit hash of the row key and
the seed), so for a random seed every subset of that size is equally likely
and a seed always gives the same rows.

Ranking a whole stratum would put it in one task.  Instead, as in the
scalable simple random sampling scheme (Meng, ICML 2013), two per-stratum
thresholds split keys three ways: keys below the low threshold are accepted
outright, keys above the high one rejected, and only the narrow wait-list in
between is ranked.  With failure probability ``delta`` the thresholds are
too tight; such a stratum is ranked in full, so the result is always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(2**53)


def uniform_key(key: str, seed: int) -> Column:
    """A pseudo-random double in [0, 1) from a row key and a seed."""
    return (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(2**53 - 1)) / F.lit(_UNIT)).alias("_u")


def stratified_sample(
    df: DataFrame, stratum: str, key: str, fraction: float, seed: int, delta: float = 1e-5
) -> DataFrame:
    """Exactly ceil(fraction * n) distinct rows of every stratum (rows unique by ``key``)."""
    keyed = df.withColumn("_u", uniform_key(key, seed))
    log_d = -math.log(delta)
    sizes = keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n").cast("double")
    g1 = F.lit(log_d) / n
    g2 = F.lit(2 * log_d / 3) / n
    p = F.lit(fraction)
    bounds = sizes.select(
        stratum,
        F.ceil(p * n).cast("bigint").alias("_k"),
        F.least(F.lit(1.0), p + g1 + F.sqrt(g1 * g1 + 2 * g1 * p)).alias("_hi"),
        F.greatest(F.lit(0.0), p + g2 - F.sqrt(g2 * g2 + 3 * g2 * p)).alias("_lo"),
    )
    tagged = keyed.join(bounds, keyed[stratum].eqNullSafe(bounds[stratum])).drop(bounds[stratum])
    counts = tagged.groupBy(stratum).agg(
        F.count_if(F.col("_u") < F.col("_lo")).alias("_a"),
        F.count_if((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))).alias("_w"),
    )
    checked = tagged.join(counts, tagged[stratum].eqNullSafe(counts[stratum])).drop(counts[stratum])
    safe = (F.col("_a") <= F.col("_k")) & (F.col("_a") + F.col("_w") >= F.col("_k"))
    accepted = checked.filter(safe & (F.col("_u") < F.col("_lo")))
    waiting = checked.filter(
        (safe & (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))) | ~safe
    )
    need = F.when(safe, F.col("_k") - F.col("_a")).otherwise(F.col("_k"))
    ranked = waiting.withColumn(
        "_r", F.row_number().over(Window.partitionBy(stratum).orderBy("_u", key))
    ).filter(F.col("_r") <= need)
    cols = df.columns
    return accepted.select(*cols).unionByName(ranked.select(*cols))
