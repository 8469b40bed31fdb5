"""Late-data analytics of the report stream, computed exactly in batch.

All jobs here use the micro-batch model of ``adpulse.operators.microbatch``:
one batch per arrival minute holding records, first-arrival deduplication
across the topic, rows without end time or campaign ignored, and the report
stream's late rule.  They answer capacity and tuning questions (how much a
delay loses, which delay is enough, how the watermark and dedup state move)
without running the stream once per candidate setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.dedup import first_arrival
from adpulse.operators.enrich import attach_dimension
from adpulse.operators.microbatch import batch_maxima, lateness, number_batches, with_batch
from adpulse.plans.views import decoded_records

DEFAULT_DELAYS = (10, 60, 300, 1800, 7200)


def batched_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(records with batch_id, batch table) for the topic in ``folder``."""
    records = decoded_records(spark, folder)
    batches = number_batches(records)
    return with_batch(records, batches), batches


def kept_rows(records: DataFrame) -> DataFrame:
    """First deliveries that carry an end time and a campaign."""
    firsts = first_arrival(records.drop("topic"), key="view_id")
    return firsts.where(F.col("end_timestamp").isNotNull() & F.col("campaign_id").isNotNull())


def late_loss_by_delay(spark: SparkSession, folder: str, delays=DEFAULT_DELAYS) -> DataFrame:
    """Kept, late, emitted and still-open rows of the report stream per watermark delay."""
    records, batches = batched_records(spark, folder)
    rows, _ = lateness(kept_rows(records), batches)
    aggs = [F.count(F.lit(1)).alias("kept_rows")]
    for d in delays:
        late = F.coalesce(F.col("slack_s") >= d, F.lit(False))
        aggs.append(F.count(F.when(late, True)).alias(f"late_{d}"))
        aggs.append(F.count(F.when(~late & (F.col("room_s") >= d), True)).alias(f"emitted_{d}"))
    wide = rows.agg(*aggs)
    per_delay = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).cast("int").alias("delay_s"),
                    F.col(f"late_{d}").alias("late_rows"),
                    F.col(f"emitted_{d}").alias("emitted_rows"),
                )
                for d in delays
            ]
        )
    )
    out = wide.select("kept_rows", per_delay.alias("d")).select("d.delay_s", "kept_rows", "d.late_rows", "d.emitted_rows")
    return out.select(
        "delay_s",
        "kept_rows",
        "late_rows",
        "emitted_rows",
        (F.col("kept_rows") - F.col("late_rows") - F.col("emitted_rows")).alias("open_rows"),
        F.when(F.col("kept_rows") > 0, F.col("late_rows") / F.col("kept_rows")).alias("late_share"),
    )


def minimal_watermark_delay(
    spark: SparkSession, folder: str, max_loss: float = 0.01, max_delay_s: int = 86_400
) -> DataFrame:
    """Smallest whole-second delay whose late share is at most ``max_loss``.

    A row is late for every delay up to its slack, so the loss at delay D is
    the number of rows with slack >= D.  The answer is one more than the
    (T+1)-th largest slack, T = floor(max_loss x kept rows), read off the
    slack histogram (one row per slack second in range) with running sums.
    """
    records, batches = batched_records(spark, folder)
    rows, _ = lateness(kept_rows(records), batches)
    # Only delays 0..max_delay_s are searched, so slack outside that range is
    # clamped: the histogram has at most max_delay_s + 3 rows however long
    # the data spans, and its ordered windows stay small.
    clamped = F.least(F.greatest(F.col("slack_s"), F.lit(-1)), F.lit(max_delay_s + 1))
    hist = rows.select(clamped.alias("slack_s")).groupBy("slack_s").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.orderBy("slack_s").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    desc = Window.orderBy(F.col("slack_s").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("kept_rows", F.sum("n").over(whole)).withColumn("at_least", F.sum("n").over(desc))
    allowed = F.floor(F.col("kept_rows") * F.lit(max_loss))
    is_pivot = F.col("slack_s").isNotNull() & (F.col("at_least") > allowed)
    hist = hist.withColumn("_pivot", F.max(F.when(is_pivot, F.col("slack_s"))).over(whole))
    best = F.greatest(F.coalesce(F.col("_pivot") + 1, F.lit(0)), F.lit(0))
    hist = hist.withColumn("_best", best).withColumn(
        "_at", F.when(F.col("_best") <= max_delay_s, F.col("_best")).otherwise(F.lit(max_delay_s))
    )
    out = hist.agg(
        F.max(F.when(F.col("_best") <= max_delay_s, F.col("_best"))).cast("int").alias("delay_s"),
        F.coalesce(F.max("kept_rows"), F.lit(0)).cast("long").alias("kept_rows"),
        F.coalesce(F.sum(F.when(F.col("slack_s") >= F.col("_at"), F.col("n"))), F.lit(0)).cast("long").alias(
            "late_rows"
        ),
    )
    return out.select(F.coalesce("delay_s", F.when(F.col("kept_rows") == 0, F.lit(0))).cast("int").alias("delay_s"), "kept_rows", "late_rows")


def modeled_progress(spark: SparkSession, folder: str, delay_s: int = 10) -> DataFrame:
    """Per micro-batch: rows in and kept, event-time max, watermark, late rows, windows closed.

    A window closes in the first batch whose watermark reaches its end
    (watermarks never go down).  Window ends and batch watermarks are merged
    into one time-ordered table, one row per minute or batch, and each window
    end takes the next batch at or after it.
    """
    records, batches = batched_records(spark, folder)
    rows, per = lateness(kept_rows(records), batches, delay_s)
    per = per.withColumn("watermark", F.col("m_prev") - F.make_dt_interval(secs=F.lit(delay_s)))
    counts_in = records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_in"))
    counts_kept = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_kept"), F.count(F.when(F.col("late"), True)).alias("rows_late")
    )
    ends = (
        rows.where(~F.col("late"))
        .select("campaign_id", "window_end")
        .distinct()
        .groupBy("window_end")
        .agg(F.count(F.lit(1)).alias("groups"))
    )
    timeline = ends.select(
        F.col("window_end").alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("batch_id"), "groups"
    ).unionByName(
        per.where(F.col("watermark").isNotNull()).select(
            F.col("watermark").alias("t"), F.lit(1).alias("kind"), "batch_id", F.lit(0).cast("long").alias("groups")
        )
    )
    # Read backwards, the next batch is the last one seen: a running frame, linear in the timeline.
    backwards = Window.orderBy(F.desc("t"), F.desc("kind"), F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, 0)
    timeline = timeline.withColumn("closing_batch", F.last("batch_id", ignorenulls=True).over(backwards))
    closed = (
        timeline.where((F.col("kind") == 0) & F.col("closing_batch").isNotNull())
        .groupBy(F.col("closing_batch").alias("batch_id"))
        .agg(F.sum("groups").alias("windows_closed"))
    )
    out = (
        per.join(counts_in, "batch_id", "left")
        .join(counts_kept, "batch_id", "left")
        .join(closed, "batch_id", "left")
        .fillna(0, ["rows_in", "rows_kept", "rows_late", "windows_closed"])
    )
    return out.select(
        "batch_start",
        "rows_in",
        "rows_kept",
        F.col("m").alias("max_end"),
        "watermark",
        "rows_late",
        F.col("windows_closed").cast("long"),
    )


def late_views_quarantine(spark: SparkSession, folder: str, delay_s: int = 10) -> DataFrame:
    """Kept rows the report stream drops as late, with their batch and watermark."""
    records, batches = batched_records(spark, folder)
    rows, _ = lateness(kept_rows(records), batches, delay_s)
    return rows.where(F.col("late")).select(
        "kafka_partition",
        "kafka_offset",
        "view_id",
        "campaign_id",
        "end_timestamp",
        "window_start",
        "batch_start",
        F.col("late_watermark").alias("watermark"),
    )


def dedup_key_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: records, new keys, repeats and keys held by unbounded dedup state."""
    records, batches = batched_records(spark, folder)
    firsts = first_arrival(records.drop("topic"), key="view_id")
    per_in = records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
    per_new = firsts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_keys"))
    out = batches.join(per_in, "batch_id", "left").join(per_new, "batch_id", "left").fillna(0, ["records", "new_keys"])
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "batch_start",
        "records",
        "new_keys",
        (F.col("records") - F.col("new_keys")).alias("repeats"),
        F.sum("new_keys").over(upto).alias("keys_held"),
    )


def modeled_stream_report(spark: SparkSession, folder: str, delay_s: int = 10) -> DataFrame:
    """What the continuous report writes by the end of the replay, computed in batch.

    Accepted (not late) kept rows, grouped per campaign and minute, for the
    windows closed by the end, joined to the dimension.
    """
    from adpulse.functions.timecols import label
    from adpulse.operators.windows import finish_metrics, metric_aggregates, with_duration
    from adpulse.plans.views import campaigns

    records, batches = batched_records(spark, folder)
    rows, _ = lateness(kept_rows(records), batches, delay_s)
    emitted = with_duration(rows.where(F.col("emitted")))
    metrics = finish_metrics(
        emitted.groupBy("campaign_id", "window_start").agg(*metric_aggregates()), ["campaign_id", "window_start"]
    )
    joined = attach_dimension(metrics, campaigns(spark, folder).select("campaign_id", "network_id"), "campaign_id")
    return joined.select(
        "campaign_id", "network_id", label("window_start").alias("minute_timestamp"), "avg_duration", "total_count"
    )
