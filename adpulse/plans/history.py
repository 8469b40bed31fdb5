"""Ageing a stored report: old minutes become hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.plans.streams import continuous_report_folder
from adpulse.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from adpulse.session import new_work_dir
from adpulse.sinks.parquet import PARTITION_COLUMNS, read_report, write_partitioned

AGED_SCHEMA = T.StructType([T.StructField("span", T.StringType()), *REPORT_SCHEMA.fields])


def rolled_up(report: DataFrame, before: str) -> DataFrame:
    """``report`` with a column ``span``: one hourly row in place of the minute rows before ``before``.

    ``before`` is the label of a full hour.  Equal old rows count once.  An hour's mean
    weighs each minute by its views.  Newer minutes and rows that are hourly already
    stay as they are, so a second run changes nothing.
    """
    rows = report if "span" in report.columns else report.withColumn("span", F.lit("minute"))
    rows = rows.select("span", *REPORT_COLUMNS)
    old = (F.col("span") == "minute") & (F.col("minute_timestamp") < before)
    hour = F.concat(F.substring("minute_timestamp", 1, len("yyyy-MM-dd_HH")), F.lit("-00-00"))
    timed = F.when(F.col("avg_duration").isNotNull(), F.col("total_count"))
    hours = (
        rows.where(old)
        .distinct()
        .groupBy("campaign_id", "network_id", hour.alias("minute_timestamp"))
        .agg(
            F.sum(F.col("avg_duration") * F.col("total_count")).alias("_seconds"),
            F.sum(timed).alias("_timed"),
            F.sum("total_count").alias("total_count"),
        )
        .withColumn("avg_duration", F.when(F.col("_timed") > 0, F.col("_seconds") / F.col("_timed")))
    )
    return rows.where(~old).unionByName(hours.select(F.lit("hour").alias("span"), *REPORT_COLUMNS))


def report_history_rollup(spark: SparkSession, folder: str, before: str = "2026-03-02_10-00-00") -> DataFrame:
    """The streamed report with its minutes before ``before`` rolled up, in a new folder that readers switch to.

    Old minute folders are not carried over; the streamed folder stays until its owner removes it.
    """
    out = new_work_dir(spark, "aged-report")
    report = read_report(spark, continuous_report_folder(spark, folder))
    write_partitioned(rolled_up(report, before), out, ("span", *PARTITION_COLUMNS))
    return read_report(spark, out, AGED_SCHEMA).select(*AGED_SCHEMA.names)
