"""Metrics of a running report, batch by batch.

The stream counts as it goes: ``observe`` marks make Spark sum up the rows that pass
them in each micro-batch, and the engine reports its watermark and evicted windows.
``ProgressLog`` appends these figures to a table while the query runs.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ARRIVED, KEPT = "arrived_records", "kept_views"
PROGRESS_SCHEMA = (
    "batch_start timestamp, rows_in long, rows_kept long, max_end timestamp, watermark timestamp, rows_late long, windows_closed long"
)

#: Windows that the rows of one micro-batch may fall into for late rows to be counted exactly.
MOST_WINDOWS = 49_152
#: Seconds between two looks at a running query, and how many past micro-batches it keeps for them.
POLL_SECONDS, KEPT_REPORTS = 15, 300

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def observe_arrivals(records: DataFrame, time_col: str = "kafka_time") -> DataFrame:
    return records.observe(ARRIVED, F.min(F.unix_micros(time_col)).alias("first"))


def observe_views(views: DataFrame, time: Column, window_end: Column) -> DataFrame:
    """Count the rows, find the newest ``time``, and count rows by window.

    The counts come from a frequency sketch, which is exact while it has a counter for each item.
    """
    windows = F.call_function("approx_top_k", F.unix_micros(window_end), F.lit(MOST_WINDOWS), F.lit(MOST_WINDOWS))
    return views.observe(
        KEPT, F.count("*").alias("rows"), F.max(F.unix_micros(time)).alias("newest"), F.to_json(windows).alias("windows")
    )


def _time(micros: int | None) -> dt.datetime | None:
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


class ProgressLog:
    """A table of a report's micro-batches at ``path``; it may go on over restarts of the query."""

    def __init__(self, spark: SparkSession, path: str, batch_seconds: int = 60):
        self.spark, self.path, self.batch = spark, path, batch_seconds * 1_000_000
        self.last_batch = -1
        self.newest: int | None = None
        self.watermark = 0

    def _row(self, progress) -> tuple:
        arrived, kept = progress["observedMetrics"][ARRIVED], progress["observedMetrics"][KEPT]
        late_before, before = self.watermark, self.newest
        at = dt.datetime.fromisoformat(progress["eventTime"].get("watermark", EPOCH.isoformat()))
        self.watermark = round((at - EPOCH).total_seconds() * 1000) * 1000
        if kept["newest"] is not None:
            self.newest = max(kept["newest"], before or kept["newest"])
        late = sum(w["count"] for w in json.loads(kept["windows"] or "[]") if w["item"] <= late_before)
        closed = sum(s["numRowsRemoved"] for s in progress["stateOperators"] if s["operatorName"] == "stateStoreSave")
        # The engine's watermark drops what is below a millisecond; the newest time still has it.
        exact = self.watermark + before % 1000 if self.watermark and before is not None else None
        start = arrived["first"] - arrived["first"] % self.batch
        return _time(start), progress["numInputRows"], kept["rows"], _time(self.newest), _time(exact), late, closed

    def take(self, query: StreamingQuery) -> None:
        """Append the micro-batches that ended since the last call; those without input only move the watermark."""
        rows = []
        for progress in query.recentProgress:
            if progress["batchId"] > self.last_batch and progress["numInputRows"]:
                self.last_batch = progress["batchId"]
                rows.append(self._row(progress))
        if rows:
            self.spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def follow(self, query: StreamingQuery) -> None:
        """Log ``query`` until it ends."""
        while not query.awaitTermination(POLL_SECONDS):
            self.take(query)
        self.take(query)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path)
