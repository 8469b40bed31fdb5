"""Exact order statistics per group without gathering a group in one task.

``percentile``-style aggregates keep every distinct value of a group in one
buffer.  Here the k-th smallest value is found in two passes of partial
aggregates instead: counts per coarse bucket locate the bucket holding rank
k, then counts per distinct value inside that bucket only pick the value.
Both passes combine map-side, so a hot group costs one counter per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.enrich import attach_dimension


def kth_smallest(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    rank: Column,
    bucket_width: float = 1.0,
    out: str = "kth",
) -> DataFrame:
    """Per group, the value whose 1-based rank in ascending order is ``rank``.

    ``rank`` is an expression over the group's row count ``n`` (for example
    ``ceil(n / 2)`` for the lower median).  Null values are ignored.
    Output: group columns and ``out``.
    """
    group = list(group)
    rows = df.where(F.col(value).isNotNull()).withColumn("_bucket", F.floor(F.col(value) / bucket_width))
    per_bucket = rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(*group).orderBy("_bucket")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_bucket = (
        per_bucket.withColumn("n", F.sum("_c").over(whole))
        .withColumn("_through", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_k", rank.cast("long"))
    )
    target = per_bucket.where((F.col("_through") >= F.col("_k")) & (F.col("_through") - F.col("_c") < F.col("_k")))
    target = target.select(*group, "_bucket", (F.col("_k") - (F.col("_through") - F.col("_c"))).alias("_k_in"))
    inside = attach_dimension(rows, target, [*group, "_bucket"])
    per_value = inside.groupBy(*group, value, "_k_in").agg(F.count(F.lit(1)).alias("_c"))
    within = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    per_value = per_value.withColumn("_through", F.sum("_c").over(within))
    hit = per_value.where((F.col("_through") >= F.col("_k_in")) & (F.col("_through") - F.col("_c") < F.col("_k_in")))
    return hit.select(*group, F.col(value).alias(out))
