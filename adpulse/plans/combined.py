"""Jobs that span sources or look ahead: the combined report and the traffic forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.timecols import bucket_start
from adpulse.operators.dedup import first_arrival
from adpulse.plans.report import campaign_report
from adpulse.plans.views import campaigns, complete, decoded_records, unique_views
from adpulse.schemas import REPORT_COLUMNS, VIEW_FIELDS
from adpulse.session import use_utc
from adpulse.sources.tables import read_table
from adpulse.streaming.ingest import classify_lines

ARRIVAL = ("arrival", "source_rank", "kafka_partition", "kafka_offset", "file_path", "line_number")


def landed_views(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded views from landed files (a file listed twice counted once), with file_time."""
    lines = read_table(spark, folder, "payload_lines").dropDuplicates(["file_path", "line_number"])
    views = classify_lines(lines.select("file_path", "line_number", "line"))
    times = lines.groupBy("file_path").agg(F.min("file_time").alias("file_time"))
    return views.where(F.col("status") == "view").join(times, "file_path")


def combined_views(spark: SparkSession, folder: str) -> DataFrame:
    """One view per view_id across the broker and the landed files, the earliest arrival.

    Ties in arrival time go to the broker, then to the smaller coordinates.
    """
    broker = decoded_records(spark, folder).select(
        *VIEW_FIELDS,
        F.col("kafka_time").alias("arrival"),
        F.lit(0).alias("source_rank"),
        "kafka_partition",
        "kafka_offset",
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("long").alias("line_number"),
    )
    files = landed_views(spark, folder).select(
        *VIEW_FIELDS,
        F.col("file_time").alias("arrival"),
        F.lit(1).alias("source_rank"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("long").alias("kafka_offset"),
        "file_path",
        "line_number",
    )
    return first_arrival(broker.unionByName(files), "view_id", ARRIVAL)


def combined_source_report(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign report over views from both sources, each view counted once."""
    return campaign_report(combined_views(spark, folder), campaigns(spark, folder), 60).select(*REPORT_COLUMNS)


def _minutes(lo: dt.datetime, hi: dt.datetime):
    return F.sequence(
        F.lit(lo).cast("timestamp"), F.lit(hi - dt.timedelta(minutes=1)).cast("timestamp"), F.expr("INTERVAL 1 MINUTE")
    )


def campaign_traffic_forecast(
    spark: SparkSession,
    folder: str,
    train_start: dt.datetime = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc),
    train_end: dt.datetime = dt.datetime(2026, 3, 2, 11, 0, tzinfo=dt.timezone.utc),
    horizon_minutes: int = 30,
    level_minutes: int = 60,
) -> DataFrame:
    """Per-campaign views per minute for the half hour after the training window.

    The forecast is each campaign's median minute count over the last
    ``level_minutes`` of training (quiet minutes count 0).  The median is
    the constant that minimises absolute error, and the recent window follows
    the traffic's drift; campaigns with any training view are forecast.
    """
    use_utc(spark)
    views = complete(unique_views(spark, folder), "view_id", "campaign_id", "end_timestamp")
    lo, hi = F.lit(train_start).cast("timestamp"), F.lit(train_end).cast("timestamp")
    train = views.where((F.col("end_timestamp") >= lo) & (F.col("end_timestamp") < hi))
    counts = train.groupBy("campaign_id", bucket_start("end_timestamp", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("views")
    )
    active = counts.select("campaign_id").distinct()
    level_from = train_end - dt.timedelta(minutes=level_minutes)
    grid = active.select("campaign_id", F.explode(_minutes(level_from, train_end)).alias("minute_start"))
    recent = grid.join(counts, ["campaign_id", "minute_start"], "left").fillna(0, ["views"])
    level = recent.groupBy("campaign_id").agg(F.median("views").alias("predicted_views"))
    ahead = train_end + dt.timedelta(minutes=horizon_minutes)
    out = level.select("campaign_id", "predicted_views", F.explode(_minutes(train_end, ahead)).alias("minute_start"))
    return out.select("campaign_id", "minute_start", F.greatest(F.col("predicted_views").cast("double"), F.lit(0.0)).alias("predicted_views"))
