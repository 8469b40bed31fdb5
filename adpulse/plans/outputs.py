"""Report folders and topic slices: write, read back, compact, backfill, merge, audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.payload import readable_text
from adpulse.operators.enrich import attach_dimension, broadcast_small
from adpulse.plans.report import campaign_report_batch, encode_view
from adpulse.plans.streams import continuous_report_folder, finished_run, restarted_report_folder
from adpulse.plans.views import campaigns, complete, unique_views
from adpulse.schemas import REPORT_COLUMNS
from adpulse.session import new_work_dir, use_utc
from adpulse.sinks.files import folder_bytes
from adpulse.sinks.parquet import (
    compact_report,
    merge_report,
    with_replaced_partitions,
    read_hour,
    read_report,
    write_partitioned,
)
from adpulse.sinks.topic import publish
from adpulse.sources.broker import read_broker_records
from adpulse.sources.campaigns import read_campaign_csv, write_campaign_csv

BACKFILL_FROM = "2026-03-02_09-00-00"
BACKFILL_TO = "2026-03-02_09-59-00"
SINK_COLUMNS = ["campaign_id", "avg_duration", "total_count", "network_id", "minute_timestamp"]


def _write_batch_report(spark: SparkSession, folder: str) -> str:
    out = new_work_dir(spark, "report-sink")
    write_partitioned(campaign_report_batch(spark, folder), out)
    return out


def batch_report_folder(spark: SparkSession, folder: str, anew: bool = False) -> str:
    """Folder holding the batch report written as gzip Parquet partitions."""
    return finished_run(spark, "batch", folder, _write_batch_report, anew)


def partitioned_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The batch report written partitioned by network and minute label, read back."""
    return read_report(spark, batch_report_folder(spark, folder, anew=True)).select(*SINK_COLUMNS)


def _nine_o_clock(spark: SparkSession, folder: str, campaign_id: int) -> DataFrame:
    """The batch report's rows for 09:00-09:59 of the smallest network listing ``campaign_id``."""
    use_utc(spark)
    network = campaigns(spark, folder).where(F.col("campaign_id") == campaign_id).agg(F.min("network_id")).first()[0]
    return read_hour(spark, batch_report_folder(spark, folder), network, BACKFILL_FROM[:13])


def report_partition_read(spark: SparkSession, folder: str, campaign_id: int = 70) -> DataFrame:
    """One network's report rows for 09:00-09:59; no other partition folder is listed or read.

    The network is the smallest one listing ``campaign_id``.
    """
    return _nine_o_clock(spark, folder, campaign_id).select(*REPORT_COLUMNS)


def report_partition_read_plan(spark: SparkSession, folder: str, campaign_id: int = 70) -> DataFrame:
    """The partition folders whose files ``report_partition_read`` scans, as its scan lists them."""
    files = _nine_o_clock(spark, folder, campaign_id).inputFiles()
    folders = sorted({"/".join(file.split("/")[-3:-1]) for file in files})
    return spark.createDataFrame([(f,) for f in folders], "folder string")


def report_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed report rewritten with one gzip file per partition folder, read back."""
    out = new_work_dir(spark, "compacted")
    return compact_report(spark, continuous_report_folder(spark, folder), out).select(*REPORT_COLUMNS)


def report_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report windows written more often than the dimension's listings justify."""
    written = (
        read_report(spark, restarted_report_folder(spark, folder))
        .groupBy("campaign_id", "network_id", "minute_timestamp")
        .agg(F.count(F.lit(1)).alias("rows_written"))
    )
    listed = campaigns(spark, folder).groupBy("campaign_id", "network_id").agg(F.count(F.lit(1)).alias("rows_expected"))
    cond = written["campaign_id"].eqNullSafe(listed["campaign_id"]) & written["network_id"].eqNullSafe(
        listed["network_id"]
    )
    joined = written.join(listed, cond, "left")
    expected = F.coalesce(F.col("rows_expected"), F.lit(0)).cast("long")
    return joined.where(F.col("rows_written") > expected).select(
        written["campaign_id"], written["network_id"], "minute_timestamp", "rows_written", expected.alias("rows_expected")
    )


def _in_hour(df: DataFrame) -> DataFrame:
    return df.where(F.col("minute_timestamp").between(BACKFILL_FROM, BACKFILL_TO))


def report_backfill_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed report with 09:00-09:59 replaced by the batch report's rows.

    Works on a copy of the streamed folder; only that hour's partition folders
    are overwritten (dynamic partition overwrite), and hour folders the batch
    lacks are removed.
    """
    streamed = continuous_report_folder(spark, folder)
    batch = _in_hour(campaign_report_batch(spark, folder)).checkpoint(eager=True)
    existing = _in_hour(read_report(spark, streamed)).select("network_id", "minute_timestamp").distinct()
    keep = batch.select("network_id", "minute_timestamp").distinct()
    cond = existing["network_id"].eqNullSafe(keep["network_id"]) & (
        existing["minute_timestamp"] == keep["minute_timestamp"]
    )
    stale = existing.join(keep, cond, "left_anti").checkpoint(eager=True)
    return read_report(spark, with_replaced_partitions(spark, streamed, batch, stale)).select(*REPORT_COLUMNS)


def report_late_correction_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed report after merging in the batch values; equals the batch report."""
    streamed = continuous_report_folder(spark, folder)
    merged = merge_report(spark, streamed, campaign_report_batch(spark, folder).checkpoint(eager=True))
    return read_report(spark, merged).select(*REPORT_COLUMNS)


def stream_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch-report window: batch and streamed counts and means, and views lost."""
    b = campaign_report_batch(spark, folder).distinct()
    s = read_report(spark, continuous_report_folder(spark, folder)).distinct()
    cond = (
        (b["campaign_id"] == s["campaign_id"])
        & b["network_id"].eqNullSafe(s["network_id"])
        & (b["minute_timestamp"] == s["minute_timestamp"])
    )
    joined = b.join(s, cond, "left")
    stream_count = F.coalesce(s["total_count"], F.lit(0))
    return joined.select(
        b["campaign_id"],
        b["network_id"],
        b["minute_timestamp"],
        b["total_count"].alias("batch_count"),
        stream_count.alias("stream_count"),
        (b["total_count"] - stream_count).alias("lost"),
        b["avg_duration"].alias("batch_avg"),
        s["avg_duration"].alias("stream_avg"),
    )


def campaign_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension written as one CSV with a header, read back with inferred types."""
    out = new_work_dir(spark, "campaigns-csv")
    write_campaign_csv(campaigns(spark, folder), out)
    loaded = read_campaign_csv(spark, out).select(
        F.col("network_id").cast("int"), F.col("campaign_id").cast("int"), F.col("campaign_name").cast("string")
    )
    return broadcast_small(loaded, folder_bytes(spark, out))


def topic_offset_range_read(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 3, 2, 11, 0, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Records between per-partition start and end offsets, as a batch.

    The offsets are the first offset at or after ``start`` and ``end`` in each
    partition (or one past the last offset); gaps inside are tolerated.
    """
    use_utc(spark)
    rec = read_broker_records(spark, folder)
    t0, t1 = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    bounds = rec.groupBy("topic", "kafka_partition").agg(
        F.min(F.when(F.col("kafka_time") >= t0, F.col("kafka_offset"))).alias("start_offset"),
        F.min(F.when(F.col("kafka_time") >= t1, F.col("kafka_offset"))).alias("_end"),
        (F.max("kafka_offset") + 1).alias("_past_last"),
    )
    bounds = bounds.where(F.col("start_offset").isNotNull()).select(
        "topic", "kafka_partition", "start_offset", F.coalesce("_end", "_past_last").alias("end_offset")
    )
    sliced = attach_dimension(rec, bounds, ["topic", "kafka_partition"])
    sliced = sliced.where((F.col("kafka_offset") >= F.col("start_offset")) & (F.col("kafka_offset") < F.col("end_offset")))
    return sliced.select("topic", "kafka_partition", "kafka_offset", "kafka_time", "msg_key", "msg_value")


def clean_view_republish(spark: SparkSession, folder: str, topic: str = "view_log_clean") -> DataFrame:
    """Complete unique views published to a clean topic, read back from it."""
    views = complete(unique_views(spark, folder))
    messages = views.select(F.lit(topic).alias("topic"), "view_id", encode_view().alias("value"))
    out = new_work_dir(spark, "topic")
    publish(messages, value="value", topic_col="topic", path=out)
    landed = spark.read.parquet(out).where(F.col("topic") == topic)
    return landed.select("view_id", readable_text("msg_value").alias("value"))
