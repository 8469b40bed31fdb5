"""Broker record shapes: Kafka columns in, Kafka messages out, landed topic tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

from adpulse.sinks.topic import PRODUCER_OPTIONS, kafka_messages, publish
from adpulse.sources.broker import RECORD_COLUMNS, from_kafka_columns, offsets_json


def test_kafka_columns_map_to_record_columns(spark):
    kafka_like = spark.createDataFrame(
        [(b"k", b"{}", "view_log", 3, 42, dt.datetime(2026, 3, 2, 9, 0), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    records = from_kafka_columns(kafka_like)
    assert records.columns == RECORD_COLUMNS
    row = records.first()
    assert (row["kafka_partition"], row["kafka_offset"], bytes(row["msg_value"])) == (3, 42, b"{}")


def test_offsets_json():
    assert json.loads(offsets_json("view_log", {1: 7, 0: 3})) == {"view_log": {"0": 3, "1": 7}}


def test_messages_are_unkeyed_utf8(spark):
    df = spark.createDataFrame([("t1", "é")], "topic string, value string")
    msg = kafka_messages(df, "value", "topic")
    assert msg.columns == ["value", "key", "topic"]
    row = msg.first()
    assert row["key"] is None and bytes(row["value"]).decode("utf-8") == "é"
    assert PRODUCER_OPTIONS == {"kafka.acks": "all", "kafka.linger.ms": "5", "kafka.batch.size": "16384"}


def test_landed_topic_table(spark, tmp_path):
    df = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "topic string, value string, run_id int")
    publish(df, value="value", topic_col="topic", path=str(tmp_path / "topics"))
    back = spark.read.parquet(str(tmp_path / "topics"))
    got = sorted((r["topic"], bytes(r["msg_value"]).decode(), r["run_id"], r["msg_key"]) for r in back.collect())
    assert got == [("a", "x", 1, None), ("b", "y", 2, None)]
    assert back.where(F.col("topic") == "a").count() == 1


def test_messages_of_a_few_topics_are_not_sorted(spark, tmp_path):
    df = spark.range(100).selectExpr("concat('topic-', id % 3) AS topic", "cast(id AS string) AS value")
    publish(df, path=str(tmp_path / "topics"))
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = runs.last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert spark.read.parquet(str(tmp_path / "topics")).groupBy("topic").count().count() == 3
