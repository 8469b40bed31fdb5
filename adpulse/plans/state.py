"""What a stream remembers, read back from its checkpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans.streams import AVAILABLE_NOW, RESTART_AT, run_to_end
from adpulse.session import new_work_dir, stored, use_utc
from adpulse.sources.broker import decode_records, read_broker_records
from adpulse.streaming.dedup import first_arrival_stream
from adpulse.streaming.ingest import start_parquet_append
from adpulse.streaming.replay import minute_stream, stage_minutes


def remembered_keys(spark: SparkSession, checkpoint: str, key: str = "view_id") -> DataFrame:
    """The keys that a deduplicating stream holds after its last finished micro-batch."""
    return spark.read.format("statestore").load(checkpoint).select(F.col(f"key.{key}").alias(key))


def restart_state_audit(spark: SparkSession, folder: str, stop_before: dt.datetime = RESTART_AT) -> DataFrame:
    """The view ids that the deduplicating stream remembers when it is stopped, and at its end after a restart.

    Both come from the checkpoint alone.  All null ids share one remembered key.
    """
    use_utc(spark)
    work = new_work_dir(spark, "state-audit")
    checkpoint = f"{work}/checkpoint"
    replay = stage_minutes(spark, read_broker_records(spark, folder), work)
    stopping = replay.land(spark, until=int(stop_before.replace(tzinfo=dt.timezone.utc).timestamp() // 60))
    decoded = decode_records(minute_stream(spark, replay), keep=["kafka_time", "kafka_partition", "kafka_offset"])
    firsts = first_arrival_stream(decoded)

    def start():
        return start_parquet_append(firsts, f"{work}/output", checkpoint, AVAILABLE_NOW)

    stopped = spark.createDataFrame([], "view_id string")
    if stopping:
        run_to_end(spark, replay, start, idle_batches=False)
        stopped = stored(remembered_keys(spark, checkpoint), "ids-at-stop")
    replay.land(spark)
    run_to_end(spark, replay, start)
    ended = remembered_keys(spark, checkpoint)
    seen = stopped.select("view_id", F.lit(True).alias("at_stop"), F.lit(False).alias("at_end")).union(
        ended.select("view_id", F.lit(False), F.lit(True))
    )
    return seen.groupBy("view_id").agg(F.max("at_stop").alias("at_stop"), F.max("at_end").alias("at_end"))
