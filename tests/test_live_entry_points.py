"""Options of the jobs that run on a live topic; a recorded reader and writer stand in for the broker."""

import datetime as dt
import json

import pytest
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from adpulse.sinks.topic import start_publish_stream

KAFKA_DDL = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
ONCE = {"availableNow": True}


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    """Made-up records served in place of the topic; returns the options the reader was given."""
    def view(offset, view_id, minute):
        end = f"2026-03-02T09:{minute:02d}:30"
        text = json.dumps({"view_id": view_id, "start_timestamp": end[:-2] + "10", "end_timestamp": end, "campaign_id": 70})
        return None, text.encode(), "view_log", 0, offset, dt.datetime(2026, 3, 2, 9, minute, 40), 0

    rows = [view(0, "a", 0), view(1, "a", 0), view(2, "b", 0), view(3, "c", 5)]
    source = str(tmp_path / "records")
    spark.createDataFrame(rows, KAFKA_DDL).coalesce(1).write.parquet(source)
    served = spark.readStream.schema(KAFKA_DDL).parquet(source)
    seen = {}
    option = DataStreamReader.option

    def record(self, key, value):
        seen[key] = value
        return option(self, key, value)

    monkeypatch.setattr(DataStreamReader, "option", record)
    monkeypatch.setattr(DataStreamReader, "load", lambda self: served)
    return seen


def test_publish_stream_options(spark, monkeypatch):
    seen = {}
    option = DataStreamWriter.option

    def record(self, key, value):
        seen[key] = value
        return option(self, key, value)

    monkeypatch.setattr(DataStreamWriter, "option", record)
    monkeypatch.setattr(DataStreamWriter, "start", lambda self: "started")
    payloads = spark.readStream.format("rate").load().selectExpr("cast(value as string) as value")
    assert start_publish_stream(payloads, "broker:9092", "/checkpoints/publish", topic="view_log") == "started"
    assert seen == {
        "kafka.bootstrap.servers": "broker:9092",
        "checkpointLocation": "/checkpoints/publish",
        "topic": "view_log",
        "kafka.acks": "all",
        "kafka.linger.ms": "5",
        "kafka.batch.size": "16384",
    }
