"""What became of every broker record in the streamed report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.timecols import bucket_end, bucket_start, shift_seconds
from adpulse.operators.enrich import attach_dimension
from adpulse.plans.streams import monitored_report_folder, progress_table
from adpulse.plans.views import campaigns, decoded_records
from adpulse.schemas import ARRIVAL_ORDER
from adpulse.session import new_work_dir
from adpulse.streaming.progress import read_progress


def record_fates(records: DataFrame, progress: DataFrame, dim: DataFrame, delay_s: int = 10, window_s: int = 60) -> DataFrame:
    """``records`` with ``fate``: counted in the report, or the first step that lost them.

    ``records`` are decoded; ``progress`` is the log of the stream that reported them,
    one row for each minute of arrival.  A row is late if its window ended by the
    watermark of the micro-batch before its own, and its window is still open if the
    last watermark has not reached its end.
    """
    # The log has one row a minute, so one task can look back over it.
    log = progress.select(
        F.col("batch_start").alias("_batch"), F.lag("watermark").over(Window.orderBy("batch_start")).alias("_late_before")
    )
    last = progress.agg(shift_seconds(F.max("max_end"), -delay_s)).first()[0]
    listed = dim.where(F.col("campaign_id").isNotNull()).select("campaign_id", F.lit(True).alias("_listed")).distinct()
    # Records without an id are not compared; a key of their own spreads them over all tasks.
    own = F.concat_ws("/", F.lit("\0"), "kafka_partition", "kafka_offset")
    copies = Window.partitionBy(F.coalesce("view_id", own)).orderBy(*ARRIVAL_ORDER)
    rows = records.withColumn("_copy", F.row_number().over(copies)).withColumn("_batch", bucket_start("kafka_time", 60))
    rows = attach_dimension(attach_dimension(rows, log, "_batch", "left"), listed, "campaign_id", "left")
    window_end = bucket_end("end_timestamp", window_s)
    fate = (
        F.when(F.col("view_id").isNull(), "no_id")
        .when(F.col("_copy") > 1, "repeat")
        .when(F.col("end_timestamp").isNull(), "no_end")
        .when(F.col("campaign_id").isNull(), "no_campaign")
        .when(window_end <= F.col("_late_before"), "late")
        .when(F.coalesce(window_end > F.lit(last), F.lit(True)), "open")
        .when(F.col("_listed").isNull(), "unlisted")
        .otherwise("reported")
    )
    return rows.select(*records.columns, fate.alias("fate"))


def view_loss_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Records by hour of arrival and fate; the ledger of single records is stored beside it."""
    progress = read_progress(spark, progress_table(monitored_report_folder(spark, folder)))
    fates = record_fates(decoded_records(spark, folder), progress, campaigns(spark, folder))
    path = new_work_dir(spark, "ledger")
    ledger = fates.select("kafka_partition", "kafka_offset", "kafka_time", "fate")
    ledger.write.parquet(path)
    hours = spark.read.schema(ledger.schema).parquet(path).groupBy(bucket_start("kafka_time", 3600).alias("hour_start"), "fate")
    return hours.agg(F.count("*").alias("records"))
