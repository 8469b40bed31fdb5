"""Broker records: the Kafka source, landed record tables, decoding.

A broker record carries the topic coordinates and the raw payload bytes.  The
same column names are used whether records come live from Kafka or from a
landed table, so every downstream operator serves both.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.payload import decode_view, raw_text, view_columns
from adpulse.sources.tables import read_table

# Kafka source column -> landed record column.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_time",
    "timestampType": "timestamp_type",
    "key": "msg_key",
    "value": "msg_value",
}

RECORD_COLUMNS = list(KAFKA_COLUMNS.values())
COORDINATES = ["topic", "kafka_partition", "kafka_offset"]


def read_broker_records(spark: SparkSession, folder: str, name: str = "view_messages") -> DataFrame:
    """Landed broker records of one topic log as a table."""
    return read_table(spark, folder, name)


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename a Kafka source DataFrame to the landed record columns."""
    return df.select(*[F.col(k).alias(v) for k, v in KAFKA_COLUMNS.items()])


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str = "view_log",
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    *,
    stream: bool = True,
    ending_offsets: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream (or read a slice as a batch).

    ``starting_offsets`` is ``earliest``, ``latest`` or a per-partition JSON
    map; ``ending_offsets`` applies to batch reads only.  Needs the
    ``spark-sql-kafka-0-10`` package on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower())
    )
    if ending_offsets is not None and not stream:
        reader = reader.option("endingOffsets", ending_offsets)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka_columns(reader.load())


def offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """Per-partition offsets in the form the Kafka source expects."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def decode_records(records: DataFrame, value_col: str = "msg_value", keep: list[str] | None = None) -> DataFrame:
    """Append the five decoded view fields to each record.

    ``keep`` lists the record columns to carry along (default: all of them).
    Works on tables and streams; one JVM expression per row.
    """
    keep = list(records.columns) if keep is None else keep
    return records.select(*keep, decode_view(raw_text(value_col)).alias("_view")).select(
        *keep, *view_columns("_view")
    )
