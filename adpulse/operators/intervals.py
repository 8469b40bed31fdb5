"""Views as intervals: how many are open at once, and for how long in each minute.

A view is open during the seconds [start, end), both cut to whole seconds, so one
that ends at a second and one that starts there are not open together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timecols import epoch_seconds

#: Seconds of one slice of time; a task sees at most so many changes of a key at once.
SLICE = 3600


def _rise(changes: Column) -> Column:
    """Of one slice's changes (second, change) in order: their sum, and the highest running sum with its earliest second."""
    start = F.struct(
        F.lit(0).cast("long").alias("total"), F.lit(None).cast("long").alias("highest"), F.lit(None).cast("long").alias("at")
    )

    def step(seen: Column, now: Column) -> Column:
        total = seen["total"] + now["change"]
        higher = seen["highest"].isNull() | (total > seen["highest"])
        return F.struct(
            total.alias("total"),
            F.when(higher, total).otherwise(seen["highest"]).alias("highest"),
            F.when(higher, now["second"]).otherwise(seen["at"]).alias("at"),
        )

    return F.aggregate(changes, start, step)


def most_open(views: DataFrame, key: str, start: str = "start_timestamp", end: str = "end_timestamp") -> DataFrame:
    """Rows (key, peak, peak_second): the most intervals of a key open in one second, and the earliest such second.

    Every start adds one and every end takes one away.  These changes are summed per
    second before they are shuffled.  A busy key's time is cut into slices, each of
    which is worked through on its own; what is open when a slice begins follows from
    the sums of the earlier ones.  Intervals without length are never open, and keys
    that have no others are left out.
    """
    seconds = views.select(key, epoch_seconds(start).alias("first"), epoch_seconds(end).alias("past")).where("past > first")
    change = F.explode(
        F.array(
            F.struct(F.col("first").alias("second"), F.lit(1).alias("change")),
            F.struct(F.col("past").alias("second"), F.lit(-1).alias("change")),
        )
    )
    changes = seconds.select(key, change.alias("_c")).select(key, "_c.*")
    slices = (
        changes.groupBy(key, "second")
        .agg(F.sum("change").alias("change"))
        .groupBy(key, F.floor(F.col("second") / SLICE).alias("slice"))
        .agg(_rise(F.array_sort(F.collect_list(F.struct("second", "change")))).alias("rise"))
    )
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum("rise.total").over(earlier), F.lit(0))
    peaks = slices.select(key, (opening + F.col("rise.highest")).alias("open"), F.col("rise.at").alias("at"))
    best = F.max(F.struct("open", (-F.col("at")).alias("back")))
    return peaks.groupBy(key).agg(best.alias("best")).select(
        key, F.col("best.open").alias("peak"), (-F.col("best.back")).alias("peak_second")
    )


def open_time(
    views: DataFrame, keys: Sequence[str], seconds: int = 60, start: str = "start_timestamp", end: str = "end_timestamp"
) -> DataFrame:
    """Rows (keys, window_start, open_views, exposure_s): each interval's seconds, split over the windows that it spans.

    An interval becomes one row for each window, so its length must be bounded.
    """
    spans = views.select(*keys, epoch_seconds(start).alias("first"), epoch_seconds(end).alias("past")).where("past > first")
    begins = F.explode(F.sequence(*[at - F.pmod(at, F.lit(seconds)) for at in (F.col("first"), F.col("past") - 1)], F.lit(seconds)))
    parts = spans.withColumn("window", begins)
    inside = F.least("past", F.col("window") + seconds) - F.greatest("first", "window")
    return parts.groupBy(*keys, F.timestamp_seconds("window").alias("window_start")).agg(
        F.count("*").alias("open_views"), F.sum(inside).alias("exposure_s")
    )
