"""Shared first steps of the jobs: decoded records and first-arrival views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.dedup import first_arrival
from adpulse.schemas import VIEW_FIELDS
from adpulse.session import use_utc
from adpulse.sources.broker import decode_records, read_broker_records
from adpulse.sources.campaigns import read_campaign_table


def decoded_records(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every broker record with its coordinates, arrival time and decoded fields."""
    use_utc(spark)
    records = read_broker_records(spark, folder)
    keep = ["topic", "kafka_partition", "kafka_offset", "kafka_time", *extra]
    return decode_records(records, keep=keep)


def unique_views(spark: SparkSession, folder: str) -> DataFrame:
    """One decoded view per view_id (null ids as one), the earliest delivery."""
    return first_arrival(decoded_records(spark, folder).drop("topic"), key="view_id")


def campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return read_campaign_table(spark, folder)


def complete(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every named column is non-null."""
    cond = F.lit(True)
    for c in cols or VIEW_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
