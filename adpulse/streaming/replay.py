"""Replaying landed records as a stream, one micro-batch per arrival bucket.

Records are written once, one file per arrival bucket (a minute for broker
records, a file for landed JSON lines), into a staging folder.  Landing then
moves the files into the source folder in arrival order, stamping
increasing modification times.  A file stream over that folder with
``maxFilesPerTrigger=1`` therefore takes exactly one bucket per micro-batch,
in order; with ``availableNow`` it stops after the last file (and one no-data
batch when those are enabled).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schemas import BROKER_RECORD_SCHEMA
from adpulse.sinks.files import data_files, make_folder, publish_file

# Modification time of the first landed file; later files are one second apart.
LANDING_EPOCH_MS = 1_000_000_000_000
# A micro-batch is one file; row groups of this size let many tasks share its rows,
# unless the session sets another.
ROW_GROUP_BYTES = 1 << 20


@dataclass
class Replay:
    """Staged buckets and how many of them have been landed."""

    stage: str
    source: str
    buckets: list = field(default_factory=list)  # bucket values, in arrival order
    landed: int = 0
    records: int = 0

    def land(self, spark: SparkSession, until=None) -> int:
        """Land the next buckets (all, or those before ``until``); return how many."""
        make_folder(spark, self.source)
        count = 0
        while self.landed < len(self.buckets):
            bucket = self.buckets[self.landed]
            if until is not None and bucket >= until:
                break
            for j, src in enumerate(data_files(spark, f"{self.stage}/_bucket={bucket}")):
                name = f"{self.source}/bucket-{self.landed:09d}-{j:03d}.parquet"
                publish_file(spark, src, name, LANDING_EPOCH_MS + 1000 * self.landed)
            self.landed += 1
            count += 1
        return count


def stage_buckets(
    spark: SparkSession,
    rows: DataFrame,
    bucket,
    order,
    work: str,
) -> Replay:
    """Write ``rows`` one file per bucket under ``work``; list the buckets in ``order``.

    ``bucket`` is a column naming each row's bucket and ``order`` a column
    ordering the buckets.  The bucket list holds one entry per bucket (minutes
    or files, not rows).
    """
    stage = f"{work}/stage"
    staged = rows.withColumn("_bucket", bucket).withColumn("_order", order)
    listing = staged.groupBy("_bucket").agg(F.min("_order").alias("_order"), F.count("*").alias("records"))
    listed = listing.orderBy("_order", "_bucket").select("_bucket", "records").collect()
    buckets, records = [r["_bucket"] for r in listed], sum(r["records"] for r in listed)
    # All rows of a bucket hash to one task, so each bucket gets one file
    # whatever the width; the width only sets write parallelism.
    parallel = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    width = max(1, min(len(buckets), parallel))
    spread = staged.drop("_order").repartition(width, "_bucket")
    row_group = spark.conf.get("parquet.block.size", str(ROW_GROUP_BYTES))
    writer = spread.write.option("maxRecordsPerFile", 0).option("parquet.block.size", row_group)
    writer.partitionBy("_bucket").parquet(stage)
    return Replay(stage=stage, source=f"{work}/source", buckets=buckets, records=records)


def stage_minutes(spark: SparkSession, records: DataFrame, work: str, time_col: str = "kafka_time") -> Replay:
    """Stage broker records by arrival minute (epoch minute numbers)."""
    minute = F.floor(F.unix_micros(time_col) / F.lit(60_000_000)).cast("long")
    return stage_buckets(spark, records.select(*BROKER_RECORD_SCHEMA.fieldNames()), minute, minute, work)


def minute_stream(spark: SparkSession, replay: Replay) -> DataFrame:
    """File stream over the landed minutes, one file per micro-batch."""
    return spark.readStream.schema(BROKER_RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(replay.source)
