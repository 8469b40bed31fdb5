"""Publishing payloads to a topic.

With broker servers the rows go to Kafka (``acks=all``, 5 ms linger, 16 KiB
batches; delivery is at-least-once, which first-arrival dedup absorbs
downstream).  Without servers they are appended to a landed topic table with
the broker record columns, which is also how tests and backfills read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import session_conf

PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.linger.ms": "5", "kafka.batch.size": "16384"}

#: A task writes to the files of this many topics side by side.  Only with more topics does it sort its
#: messages by topic first, which takes disk space and time for all of them.
TOPICS_AT_ONCE = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def kafka_messages(df: DataFrame, value: str = "value", topic: str | None = None, key: str | None = None) -> DataFrame:
    """Rows in the Kafka sink's shape: optional key, UTF-8 value, optional topic column."""
    cols = [F.col(value).cast("binary").alias("value")]
    cols.append((F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"))
    if topic:
        cols.append(F.col(topic).alias("topic"))
    return df.select(*cols)


def publish(
    df: DataFrame,
    *,
    value: str = "value",
    topic_col: str = "topic",
    servers: str | None = None,
    path: str | None = None,
    options: dict | None = None,
) -> None:
    """Publish one unkeyed message per row to the topic named in ``topic_col``."""
    if servers:
        writer = kafka_messages(df, value, topic_col).write.format("kafka").option("kafka.bootstrap.servers", servers)
        for k, v in {**PRODUCER_OPTIONS, **(options or {})}.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("give broker servers or a topic table path")
    messages = df.select(
        F.col(topic_col).alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col(value).cast("binary").alias("msg_value"),
        *[c for c in df.columns if c not in (topic_col, value)],
    )
    with session_conf(df.sparkSession, TOPICS_AT_ONCE):
        messages.write.mode("append").partitionBy("topic").parquet(path)


def start_publish_stream(
    df: DataFrame,
    servers: str,
    checkpoint: str,
    *,
    value: str = "value",
    topic: str | None = None,
    topic_col: str | None = None,
    trigger: dict | None = None,
    options: dict | None = None,
):
    """Publish a stream of payloads to Kafka, one unkeyed message per row.

    Either ``topic`` names one topic for every row, or ``topic_col`` holds it
    per row.  Returns the running ``StreamingQuery``.
    """
    messages = kafka_messages(df, value, topic_col)
    writer = (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "0 seconds"}))
    )
    if topic:
        writer = writer.option("topic", topic)
    for k, v in {**PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(k, v)
    return writer.start()
