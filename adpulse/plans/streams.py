"""Streaming jobs replayed over the landed tables.

The broker table is replayed one arrival minute per micro-batch, and landed
JSON-lines files one file per micro-batch (see ``adpulse.streaming.replay``),
through the same streaming code that runs on a live topic.  Runs use
``availableNow`` so they end by themselves: after the last input, one no-data
batch lets the watermark close the remaining windows.

Jobs that start from "the folder the continuous report wrote" take the last
finished run of the process if the input files have not changed since, and
stream again otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.enrich import attach_dimension
from adpulse.functions.timecols import label
from adpulse.schemas import REPORT_COLUMNS
from adpulse.session import PLAIN_LOCAL_FILES, new_work_dir, session_conf, use_utc
from adpulse.sinks.files import files_state
from adpulse.sinks.parquet import read_report
from adpulse.sources.broker import decode_records, read_broker_records
from adpulse.sources.tables import read_table
from adpulse.streaming.dedup import first_arrival_stream
from adpulse.streaming.ingest import classify_lines, start_parquet_append, typed_records
from adpulse.streaming.progress import KEPT_REPORTS, ProgressLog, read_progress
from adpulse.streaming.replay import Replay, minute_stream, stage_buckets, stage_minutes
from adpulse.streaming.report import (
    has_many_networks,
    report_stream,
    start_report_sink,
    unique_stream_views,
    windowed_metrics_stream,
)

AVAILABLE_NOW = {"availableNow": True}
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
PAST_BATCHES = "spark.sql.streaming.numRecentProgressUpdates"

#: Records of a replay for each state partition, until there is a partition for each core.
STATE_RECORDS = 500_000

#: The default state store copies all remembered ids in memory at each micro-batch, so its time and memory
#: grow with the ids of the whole run.  This one keeps them on disk and writes only what a micro-batch changes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

#: Bytes of a micro-batch's file for each task that reads it, at least; larger files are shared by all cores.
SMALLEST_SPLIT = 256 << 10

#: A replay runs hundreds of small micro-batches, and its checkpoint serves that run alone.
#: This file manager starts no shell commands on local disks, and no checksum files are kept.
QUICK_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing"
    ".FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

#: Finished runs: (job, input folder) -> (state of the input files, output folder).
_finished: dict[tuple[str, str], tuple[tuple, str]] = {}


def replay_settings(spark: SparkSession, replay: Replay) -> dict:
    """Session settings under which to start a query over ``replay``.

    State that fits one partition stays in memory, which is faster for few ids.  More
    partitions than cores would only add tasks to each micro-batch.
    """
    partitions = min(1 + replay.records // STATE_RECORDS, spark.sparkContext.defaultParallelism)
    state = STATE_ON_DISK if replay.records >= STATE_RECORDS else {}
    return PLAIN_LOCAL_FILES | QUICK_CHECKPOINTS | state | {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.files.openCostInBytes": SMALLEST_SPLIT,
    }


def run_to_end(spark: SparkSession, replay: Replay, start, *, idle_batches: bool = True, log: ProgressLog | None = None) -> None:
    """Start a query over ``replay`` and wait until it ends, keeping a ``log`` of it; re-raise its failure."""
    settings = replay_settings(spark, replay) | {NO_DATA_BATCHES: str(idle_batches).lower(), PAST_BATCHES: KEPT_REPORTS}
    with session_conf(spark, settings):
        query = start()
        log.follow(query) if log else query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay_report(spark: SparkSession, folder: str, stop_before: dt.datetime | None = None, monitored: bool = False) -> str:
    """Stream the report over the replayed topic; return its output folder.

    If ``monitored``, the metrics of each micro-batch are logged beside it while the stream runs.

    With ``stop_before`` the run stops after the last minute before that
    time (no idle batch), then restarts on the same checkpoint and output for
    the remaining minutes.
    """
    use_utc(spark)
    work = new_work_dir(spark, "report")
    replay = stage_minutes(spark, read_broker_records(spark, folder), work)
    output, checkpoint = f"{work}/output", f"{work}/checkpoint"
    dim_path = f"{folder.rstrip('/')}/campaigns.parquet"

    log = ProgressLog(spark, progress_table(output)) if monitored else None
    many = has_many_networks(spark.read.parquet(dim_path))

    def start():
        report = report_stream(minute_stream(spark, replay), spark.read.parquet(dim_path), monitored=monitored)
        return start_report_sink(report, output, checkpoint, AVAILABLE_NOW, many_folders=many)

    if stop_before is not None:
        cutoff = int(stop_before.replace(tzinfo=dt.timezone.utc).timestamp() // 60)
        replay.land(spark, until=cutoff)
        run_to_end(spark, replay, start, idle_batches=False, log=log)
    replay.land(spark)
    run_to_end(spark, replay, start, log=log)
    return output


def progress_table(output: str) -> str:
    """Where ``replay_report`` logs its micro-batches: beside the report's folder."""
    return f"{output}-progress"


RESTART_AT = dt.datetime(2026, 3, 2, 10, 0)


def finished_run(spark: SparkSession, job: str, folder: str, write, anew: bool = False) -> str:
    """The output folder of ``write(spark, folder)``: a new run's, or the last one's while its input is unchanged."""
    root = folder.rstrip("/")
    state = files_state(spark, f"{root}/view_messages.parquet", f"{root}/campaigns.parquet")
    last_state, output = _finished.get((job, root), (None, ""))
    if anew or last_state != state:
        output = write(spark, folder)
        _finished[job, root] = (state, output)
    return output


def continuous_report_folder(spark: SparkSession, folder: str, anew: bool = False) -> str:
    """Output folder of a finished continuous-report run over ``folder``."""
    return finished_run(spark, "report", folder, replay_report, anew)


def monitored_report_folder(spark: SparkSession, folder: str) -> str:
    """Output folder of a finished report run with a log of its micro-batches beside it."""
    return finished_run(spark, "monitored", folder, lambda s, f: replay_report(s, f, monitored=True))


def restarted_report_folder(spark: SparkSession, folder: str, anew: bool = False) -> str:
    """Output folder of a report run stopped after 09:59 and restarted."""
    return finished_run(spark, "restart", folder, lambda s, f: replay_report(s, f, RESTART_AT), anew)


def continuous_campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed report, one micro-batch per arrival minute, read back."""
    return read_report(spark, continuous_report_folder(spark, folder, anew=True)).select(*REPORT_COLUMNS)


def watermark_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed report's micro-batches as it logged them: rows, newest end, watermark, late rows, closed windows."""
    return read_progress(spark, progress_table(monitored_report_folder(spark, folder)))


def campaign_report_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed report stopped after 09:59 and restarted on its checkpoint, read back."""
    return read_report(spark, restarted_report_folder(spark, folder, anew=True)).select(*REPORT_COLUMNS)


def _replayed_minutes(spark: SparkSession, folder: str, job: str):
    use_utc(spark)
    work = new_work_dir(spark, job)
    replay = stage_minutes(spark, read_broker_records(spark, folder), work)
    replay.land(spark)
    return work, replay, minute_stream(spark, replay)


def stream_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """First deliveries of the replayed stream, appended and read back."""
    work, replay, stream = _replayed_minutes(spark, folder, "dedup")
    decoded = decode_records(stream, keep=["kafka_time", "kafka_partition", "kafka_offset"])
    firsts = first_arrival_stream(decoded, "view_id")
    run_to_end(spark, replay, lambda: start_parquet_append(firsts, f"{work}/output", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/output").select(
        "view_id", "kafka_partition", "kafka_offset", "start_timestamp", "end_timestamp", "banner_id", "campaign_id"
    )


def stream_window_metrics_append(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign one-minute metrics of the replayed stream, append mode, no join."""
    work, replay, stream = _replayed_minutes(spark, folder, "metrics")
    metrics = windowed_metrics_stream(unique_stream_views(stream))
    run_to_end(spark, replay, lambda: start_parquet_append(metrics, f"{work}/output", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/output").select(
        "campaign_id", "window_start", "window_end", "avg_duration", "total_count"
    )


def stream_dedup_within_watermark(
    spark: SparkSession, folder: str, time_col: str = "kafka_time", delay: str = "30 minutes"
) -> DataFrame:
    """Bounded deduplication: an id is forgotten once the watermark passes it.

    The watermark runs on arrival time, so state holds only the ids of the
    last ``delay`` of traffic and no record is dropped as late (arrival time
    only moves forward); a copy arriving more than ``delay`` after the first
    is kept again.  The unbounded ``stream_deduplicate`` never forgets.
    """
    work, replay, stream = _replayed_minutes(spark, folder, "dedup-bounded")
    rows = typed_records(stream)
    bounded = rows.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(["view_id"])
    run_to_end(spark, replay, lambda: start_parquet_append(bounded, f"{work}/output", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/output")


def kafka_view_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker record landed as a typed row by a checkpointed stream, read back."""
    work, replay, stream = _replayed_minutes(spark, folder, "ingest")
    # Ingest is stateless: let each micro-batch take many files.
    wide = stream.sparkSession.readStream.schema(stream.schema).parquet(f"{work}/source")
    run_to_end(spark, replay, lambda: start_parquet_append(typed_records(wide), f"{work}/output", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/output")


class LandedFiles:
    """Landed JSON-lines files replayed as numbered lines, one file per micro-batch.

    Files are landed once per distinct path (a path listed twice is one
    file), in (file_time, file_path) order.  Each line is a row with its path
    and number, so Spark can split a large file over tasks.
    """

    SCHEMA = "file_path string, line_number long, line string"

    def __init__(self, spark: SparkSession, folder: str, work: str):
        lines = read_table(spark, folder, "payload_lines").dropDuplicates(["file_path", "line_number"])
        files = lines.groupBy("file_path").agg(F.min("file_time").alias("file_time"))
        # One row per file: the ordered window over it is small.
        files = files.withColumn(
            "file_index", (F.row_number().over(Window.orderBy("file_time", "file_path")) - 1).cast("long")
        )
        files.write.parquet(f"{work}/files")
        files = spark.read.parquet(f"{work}/files")
        numbered = attach_dimension(lines, files.select("file_path", "file_index"), "file_path")
        line = F.coalesce("line", F.lit("")).alias("line")
        rows = numbered.select("file_path", F.col("line_number").cast("long"), line, "file_index")
        self.replay = stage_buckets(spark, rows, F.col("file_index"), F.col("file_index"), work)

    def land_all(self, spark: SparkSession) -> None:
        self.replay.land(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Numbered lines with their original file path, one file per micro-batch."""
        return spark.readStream.schema(self.SCHEMA).option("maxFilesPerTrigger", 1).parquet(self.replay.source)


def _landed_files(spark: SparkSession, folder: str, job: str) -> tuple[str, LandedFiles]:
    use_utc(spark)
    work = new_work_dir(spark, job)
    landed = LandedFiles(spark, folder, work)
    landed.land_all(spark)
    return work, landed


def payload_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files ingested as a file stream; decodable lines as typed views (read back).

    Unreadable lines go to the quarantine partition of the same output, with
    their path and line number.
    """
    work, landed = _landed_files(spark, folder, "file-ingest")
    classified = classify_lines(landed.stream(spark))
    run_to_end(
        spark,
        landed.replay,
        lambda: start_parquet_append(classified, f"{work}/output", f"{work}/checkpoint", AVAILABLE_NOW, ("status",)),
    )
    views = spark.read.parquet(f"{work}/output").where(F.col("status") == "view")
    return views.select(
        "file_path", "line_number", "view_id", "start_timestamp", "end_timestamp", "banner_id", "campaign_id"
    )


def file_stream_campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign report fed by landed files, one file per micro-batch, read back."""
    work, landed = _landed_files(spark, folder, "file-report")
    views = classify_lines(landed.stream(spark)).where(F.col("status") == "view")
    firsts = first_arrival_stream(
        views.select("view_id", "file_path", "line_number", "start_timestamp", "end_timestamp", "campaign_id"),
        "view_id",
        order=("file_path", "line_number"),
    )
    metrics = windowed_metrics_stream(firsts)
    dim = spark.read.parquet(f"{folder.rstrip('/')}/campaigns.parquet").select("campaign_id", "network_id")
    report = attach_dimension(metrics, dim).select(
        "campaign_id", "network_id", label("window_start").alias("minute_timestamp"), "avg_duration", "total_count"
    )
    output, many = f"{work}/output", has_many_networks(dim)
    run_to_end(
        spark,
        landed.replay,
        lambda: start_report_sink(report, output, f"{work}/checkpoint", AVAILABLE_NOW, many_folders=many),
    )
    return read_report(spark, output).select(*REPORT_COLUMNS)
