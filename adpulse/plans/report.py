"""The campaign report and the steps it is made of, as batch jobs.

The report: decode broker payloads, keep the first delivery of each view,
compute per campaign and epoch-aligned window the rounded mean view duration
and the view count, then attach each campaign's network from the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.stats import rounded_mean
from adpulse.functions.timecols import PAYLOAD_TIME_FORMAT, bucket_end, bucket_start, duration_seconds, label
from adpulse.operators.enrich import attach_dimension
from adpulse.operators.windows import sliding_window_metrics, window_metrics
from adpulse.plans.views import campaigns, decoded_records, unique_views
from adpulse.schemas import REPORT_COLUMNS


def campaign_report(views: DataFrame, dim: DataFrame, seconds: int = 60) -> DataFrame:
    """Report rows from deduplicated views and the campaign dimension.

    Aggregates first (one row per campaign and window), then joins: the join
    sees a few rows per campaign instead of every view.
    """
    metrics = window_metrics(views, ("campaign_id",), "end_timestamp", seconds)
    joined = attach_dimension(metrics, dim.select("campaign_id", "network_id"), "campaign_id")
    return joined.select(
        "campaign_id",
        "network_id",
        label("window_start").alias("minute_timestamp"),
        "avg_duration",
        "total_count",
    )


def campaign_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and minute: rounded mean duration and views, with network."""
    return campaign_report(unique_views(spark, folder), campaigns(spark, folder), 60).select(*REPORT_COLUMNS)


def campaign_hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign report over one-hour windows (label column keeps its name)."""
    return campaign_report(unique_views(spark, folder), campaigns(spark, folder), 3600).select(*REPORT_COLUMNS)


def json_decode_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker record with its five decoded view fields."""
    return decoded_records(spark, folder).drop("kafka_time")


def deduplicate_views(spark: SparkSession, folder: str) -> DataFrame:
    """One row per view_id: the earliest delivery with its coordinates."""
    return unique_views(spark, folder).select(
        "view_id", "kafka_partition", "kafka_offset", "start_timestamp", "end_timestamp", "banner_id", "campaign_id"
    )


def view_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's duration in whole seconds (endpoints truncated first)."""
    return decoded_records(spark, folder).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "view_id",
        duration_seconds("start_timestamp", "end_timestamp").alias("view_duration"),
    )


def tumbling_window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with an end time, assigned to its one-minute window and label."""
    rows = decoded_records(spark, folder).where(F.col("end_timestamp").isNotNull())
    return rows.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        bucket_start("end_timestamp", 60).alias("window_start"),
        bucket_end("end_timestamp", 60).alias("window_end"),
        label(bucket_start("end_timestamp", 60)).alias("minute_timestamp"),
    )


def window_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign (null included) and minute metrics, before the dimension join."""
    return window_metrics(unique_views(spark, folder), ("campaign_id",), "end_timestamp", 60)


def broadcast_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each unique view with its campaign's network and name (inner join)."""
    views = unique_views(spark, folder).select("view_id", "campaign_id", "end_timestamp")
    joined = attach_dimension(views, campaigns(spark, folder), "campaign_id")
    return joined.select("view_id", "campaign_id", "end_timestamp", "network_id", "campaign_name")


def network_minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per network and minute: distinct campaigns, mean duration and views."""
    views = unique_views(spark, folder).where(F.col("end_timestamp").isNotNull())
    joined = attach_dimension(views, campaigns(spark, folder).select("campaign_id", "network_id"), "campaign_id")
    joined = joined.withColumn("view_duration", duration_seconds("start_timestamp", "end_timestamp"))
    grouped = joined.groupBy("network_id", bucket_start("end_timestamp", 60).alias("window_start")).agg(
        F.countDistinct("campaign_id").alias("campaigns"),
        F.sum("view_duration").alias("_dur_sum"),
        F.count("view_duration").alias("_dur_n"),
        F.count("view_id").alias("total_count"),
    )
    return grouped.select(
        "network_id",
        label("window_start").alias("minute_timestamp"),
        "campaigns",
        rounded_mean("_dur_sum", "_dur_n").alias("avg_duration"),
        "total_count",
    )


def network_campaign_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly views and mean duration per campaign, per network and overall.

    One ``rollup`` aggregation; ``grouping_id`` tells a subtotal apart from a
    group whose network is null.
    """
    views = unique_views(spark, folder).where(F.col("end_timestamp").isNotNull())
    joined = attach_dimension(views, campaigns(spark, folder).select("campaign_id", "network_id"), "campaign_id")
    joined = joined.withColumn("view_duration", duration_seconds("start_timestamp", "end_timestamp")).withColumn(
        "hour_start", bucket_start("end_timestamp", 3600)
    )
    grouped = joined.rollup("hour_start", "network_id", "campaign_id").agg(
        F.grouping("network_id").alias("_net_total"),
        F.grouping("campaign_id").alias("_campaign_total"),
        F.grouping("hour_start").alias("_all_hours"),
        F.sum("view_duration").alias("_dur_sum"),
        F.count("view_duration").alias("_dur_n"),
        F.count("view_id").alias("total_count"),
    )
    level = (
        F.when(F.col("_campaign_total") == 0, "campaign").when(F.col("_net_total") == 0, "network").otherwise("all")
    )
    return grouped.where(F.col("_all_hours") == 0).select(
        "hour_start",
        level.alias("rollup_level"),
        "network_id",
        "campaign_id",
        rounded_mean("_dur_sum", "_dur_n").alias("avg_duration"),
        "total_count",
    )


def campaign_report_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign report over five-minute windows sliding every minute."""
    metrics = sliding_window_metrics(unique_views(spark, folder), ("campaign_id",), "end_timestamp", "5 minutes", "1 minute")
    joined = attach_dimension(metrics, campaigns(spark, folder).select("campaign_id", "network_id"), "campaign_id")
    return joined.select("campaign_id", "network_id", "window_start", "window_end", "avg_duration", "total_count")


def encode_view(view_id="view_id", start="start_timestamp", end="end_timestamp", banner="banner_id", campaign="campaign_id"):
    """JSON payload text of a view in the producer's wire format.

    Fields in order, nulls omitted, timestamps as zone-less ISO seconds (UTC),
    ids as numbers.
    """
    return F.to_json(
        F.struct(
            F.col(view_id).alias("view_id"),
            F.col(start).alias("start_timestamp"),
            F.col(end).alias("end_timestamp"),
            F.col(banner).alias("banner_id"),
            F.col(campaign).alias("campaign_id"),
        ),
        {"timestampFormat": PAYLOAD_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"},
    )


def json_encode_views(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a view id, re-encoded as producer payload text."""
    rows = decoded_records(spark, folder).where(F.col("view_id").isNotNull())
    return rows.select("topic", "kafka_partition", "kafka_offset", encode_view().alias("payload"))
