"""Top-k and uniform samples per group.

Both are ``row_number() <= k`` over a window.  Spark plans such a filter as a
group limit that also runs before the shuffle, so each map task sends at
most k rows per group and a hot group costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (make it total to be deterministic)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def sample_per_group(
    df: DataFrame, group: Sequence[str], identity: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Uniform sample without replacement of ``min(k, n)`` rows per group.

    Each row gets a pseudo-random priority from a 64-bit hash of the seed and
    its identity columns; keeping the k smallest priorities gives every
    k-subset the same chance, and the same seed gives the same rows however
    the data is partitioned.
    """
    priority = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    ranked = top_k(df.withColumn("_priority", priority), group, [F.col("_priority"), *[F.col(c) for c in identity]], k, "_pick")
    return ranked.drop("_priority", "_pick")
