"""A batch model of the report stream's micro-batch timing.

The stream takes one micro-batch per arrival minute holding records.  With
M(b) the largest kept end time in batches up to b and D the watermark delay:

* batch b drops (as late) kept rows whose window ends at or before M(b-2) - D,
  the watermark of the previous batch;
* a window is emitted once its end is at or before the watermark, and by the
  end of the stream (after one no-data batch) every window ending at or
  before M(last) - D is out.

Expressing this over a table gives exact late counts and emitted windows for
any delay without running the stream: one small per-batch table (one row per
minute, bounded by the time span) carries M(b), and each row is compared with
its batch's value through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timecols import bucket_end, bucket_start
from adpulse.operators.enrich import attach_dimension


def number_batches(records: DataFrame, time_col: str = "kafka_time", seconds: int = 60) -> DataFrame:
    """The batches: one per bucket of ``time_col`` holding records, numbered from 0.

    Output: batch_id, batch_start.  One row per minute, so a single ordered
    window over it is cheap.
    """
    starts = records.select(bucket_start(time_col, seconds).alias("batch_start")).distinct()
    return starts.select(F.row_number().over(Window.orderBy("batch_start")).cast("long") - 1, "batch_start").toDF(
        "batch_id", "batch_start"
    )


def with_batch(records: DataFrame, batches: DataFrame, time_col: str = "kafka_time", seconds: int = 60) -> DataFrame:
    """Attach batch_id to each record by its arrival bucket."""
    keyed = records.withColumn("batch_start", bucket_start(time_col, seconds))
    return attach_dimension(keyed, batches, "batch_start")


def batch_maxima(kept: DataFrame, batches: DataFrame, time_col: str = "end_timestamp") -> DataFrame:
    """Per batch: its own max event time, M(b), M(b-1), M(b-2) and the final M.

    Batches without kept rows carry M forward.  The table has one row per
    batch, so its ordered windows run in one small task.
    """
    own = kept.groupBy("batch_id").agg(F.max(time_col).alias("batch_max"))
    per = batches.join(own, "batch_id", "left")
    order = Window.orderBy("batch_id")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per = per.withColumn("m", F.max("batch_max").over(upto)).withColumn("final_m", F.max("batch_max").over(whole))
    return per.withColumn("m_prev", F.lag("m", 1).over(order)).withColumn("m_prev2", F.lag("m", 2).over(order))


def _whole_seconds_between(later: str, earlier: str):
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")


def lateness(
    kept: DataFrame,
    batches: DataFrame,
    delay_s: int = 10,
    window_s: int = 60,
    time_col: str = "end_timestamp",
) -> tuple[DataFrame, DataFrame]:
    """Mark each kept row late or emitted; return (rows, per-batch table).

    Rows gain window_start, window_end and, in whole seconds,
    ``slack_s`` = floor(M(b-2) - window_end): the row is late for every delay
    D <= slack_s (null: nothing is late yet), and ``room_s`` =
    floor(M(last) - window_end): its window is closed by the end for every
    D <= room_s.  For ``delay_s`` they also get late_watermark, ``late`` and
    ``emitted`` (accepted and closed).
    """
    per = batch_maxima(kept, batches, time_col)
    rows = kept.withColumn("window_start", bucket_start(time_col, window_s)).withColumn(
        "window_end", bucket_end(time_col, window_s)
    )
    rows = attach_dimension(rows, per.select("batch_id", "m_prev2", "final_m"), "batch_id")
    rows = rows.withColumn("slack_s", _whole_seconds_between("m_prev2", "window_end")).withColumn(
        "room_s", _whole_seconds_between("final_m", "window_end")
    )
    late = F.coalesce(F.col("slack_s") >= delay_s, F.lit(False))
    rows = (
        rows.withColumn("late_watermark", F.col("m_prev2") - F.make_dt_interval(secs=F.lit(delay_s)))
        .withColumn("late", late)
        .withColumn("emitted", ~late & (F.col("room_s") >= delay_s))
    )
    return rows, per
