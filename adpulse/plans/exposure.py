"""How long ads were on screen, and how many at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.timecols import duration_seconds
from adpulse.operators.intervals import most_open, open_time
from adpulse.plans.views import complete, unique_views
from adpulse.session import new_work_dir

#: Longest view, in seconds, that a producer sends; longer ones are clock errors.
LONGEST_VIEW = 1800


def _timed_views(spark: SparkSession, folder: str) -> DataFrame:
    fields = ("view_id", "campaign_id", "start_timestamp", "end_timestamp")
    return complete(unique_views(spark, folder), *fields).select(*fields)


def peak_concurrent_views(spark: SparkSession, folder: str) -> DataFrame:
    """The most views of each campaign open in one second, and the earliest such second."""
    return most_open(_timed_views(spark, folder), "campaign_id").select(
        "campaign_id", F.col("peak").alias("peak_views"), F.timestamp_seconds("peak_second").alias("peak_start")
    )


def write_exposure_views(views: DataFrame, path: str) -> None:
    """Write ``views`` with their duration, split into folders ``counted=true`` and ``counted=false``.

    Views of no or negative length and those longer than ``LONGEST_VIEW`` do not count.
    """
    length = duration_seconds("start_timestamp", "end_timestamp")
    split = views.withColumn("view_duration", length).withColumn("counted", length.between(1, LONGEST_VIEW))
    split.write.partitionBy("counted").parquet(path)


def campaign_exposure_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds of exposure of each campaign in each minute; the table of excluded views is stored beside it."""
    path = new_work_dir(spark, "exposure-views")
    views = _timed_views(spark, folder)
    write_exposure_views(views, path)
    schema = T.StructType([*views.schema.fields, T.StructField("counted", T.BooleanType())])
    counted = spark.read.schema(schema).parquet(path).where("counted")
    return open_time(counted, ["campaign_id"]).withColumnRenamed("window_start", "minute_start")
