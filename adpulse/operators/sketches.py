"""Fixed-memory approximate aggregates.

These map to Spark's built-in sketches (HyperLogLog for distinct counts,
Greenwald-Khanna for quantiles, Misra-Gries counters for frequent items), which
merge partial sketches across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count sketch as a power of two.  A group starts with a few bytes, which hold
# the exact answer, and grows to at most 8 KiB with a relative standard deviation of 0.9 %.
DISTINCT_LOG_SIZE = 13

# Rank accuracy of quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Counters of a frequency sketch: it overestimates an item by at most 3.5 / 1024 of all rows.
FREQUENCY_COUNTERS = 768


def approx_distinct(col: str, log_size: int = DISTINCT_LOG_SIZE) -> Column:
    # The sketch passes over empty texts, but not over their hashes.
    item = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(item, log_size))


def approx_quantiles(col: str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles; each is a value taken from the column."""
    return F.percentile_approx(col, list(probabilities), accuracy)


def frequent_items(df: DataFrame, keys: Sequence[str], item: str, share: float, out: str = "count") -> DataFrame:
    """Rows (keys, item, out): items that make up at least about ``share`` of a group's rows, null items aside.

    Memory is bounded for each group, however many items it has.  ``out`` is never
    below an item's true count, and above it by at most 0.35 % of the group's rows.
    """
    top = F.call_function("approx_top_k", F.col(item), F.lit(math.ceil(1 / share)), F.lit(FREQUENCY_COUNTERS))
    grouped = df.where(F.col(item).isNotNull()).groupBy(*keys).agg(top.alias("_top"), F.count("*").alias("_rows"))
    return (
        grouped.select(*keys, "_rows", F.inline("_top").alias(item, out))
        .where(F.col(out) >= F.col("_rows") * share)
        .select(*keys, item, out)
    )
