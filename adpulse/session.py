"""Session-level helpers: time zone and shared scratch folders."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: On local disks, Hadoop adds a checksum file to each file and starts a shell command for both.
#: With these settings only the file itself is written; other file systems are not affected.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times in payloads and report labels are UTC; labels and hour buckets
    are formatted in the session zone, so every job sets it first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables that all machines see.

    This is ``spark.checkpoint.dir``, or the folder set with
    ``SparkContext.setCheckpointDir``.  Only a local session may leave both
    unset: it then gets a fresh temporary folder.  On a cluster that would be
    one machine's own disk, so it is an error there.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-"))
        current = context.getCheckpointDir()
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def session_conf(spark: SparkSession, settings: dict):
    """Apply SQL settings for the duration of a block, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, str(v))
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
