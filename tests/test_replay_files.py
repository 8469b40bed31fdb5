import datetime as dt

from pyspark.sql import functions as F

from adpulse.schemas import BROKER_RECORD_SCHEMA
from adpulse.streaming.replay import stage_minutes


def test_many_tasks_share_the_rows_of_one_arrival_minute(spark, tmp_path):
    at = F.lit(dt.datetime(2026, 3, 2, 8, 0, 30, tzinfo=dt.timezone.utc)).cast("timestamp")
    text = F.concat(F.sha2(F.col("id").cast("string"), 512), F.sha2(F.col("id").cast("string"), 256)).cast("binary")
    made = {"kafka_offset": F.col("id"), "kafka_time": at, "msg_value": text}
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in BROKER_RECORD_SCHEMA]
    replay = stage_minutes(spark, spark.range(40_000).select(*columns), str(tmp_path / "work"))
    replay.land(spark)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 20)
    try:
        per_task = spark.read.parquet(replay.source).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(per_task) > 3 and max(r["count"] for r in per_task) < 20_000
