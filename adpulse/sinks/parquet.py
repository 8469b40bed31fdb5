"""Partitioned Parquet report folders: write, read back, compact, backfill, merge.

Report folders are laid out ``network_id=…/minute_timestamp=…`` with gzip
Parquet files inside.  The upkeep operations leave the given
folder alone and return a new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.enrich import attach_dimension
from adpulse.schemas import REPORT_SCHEMA
from adpulse.session import PLAIN_LOCAL_FILES, new_work_dir, session_conf, shared_dir
from adpulse.sinks.files import any_match, folder_exists, local_path, remove_folder
from adpulse.sinks.folders import PartitionFolders

PARTITION_COLUMNS = ("network_id", "minute_timestamp")
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = PARTITION_COLUMNS,
    *,
    mode: str = "errorifexists",
    compression: str = "gzip",
    one_file_per_folder: bool = True,
) -> None:
    """Write ``df`` as Parquet partitioned by ``by``.

    With ``one_file_per_folder`` the rows are first hash-partitioned on the
    partition columns, so each folder's rows sit in one task and one file.
    The width is fixed (not coalesced by adaptive execution) so that many
    small folders are still written by many tasks.  Local and mounted disks
    get the sink for many folders, except to overwrite.
    """
    spark = df.sparkSession
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    out = df.repartition(width, *by) if one_file_per_folder else df
    disk = local_path(spark, path)
    if disk and mode in ("append", "errorifexists"):
        if mode == "errorifexists" and folder_exists(spark, path):
            raise FileExistsError(path)
        spark.dataSource.register(PartitionFolders)
        options = {"path": disk, "by": ",".join(by), "compression": compression}
        out.sortWithinPartitions(*by).write.format(PartitionFolders.name()).options(**options).mode("append").save()
        return
    out.write.mode(mode).options(**PLAIN_LOCAL_FILES).option("compression", compression).partitionBy(*by).parquet(path)


def read_report(spark: SparkSession, path: str, schema=REPORT_SCHEMA) -> DataFrame:
    """Read a report folder with its declared types (labels stay text).

    Its folders are listed by a few tasks for each core, not by a task for each folder.
    """
    with session_conf(spark, {LISTING_TASKS: 4 * spark.sparkContext.defaultParallelism}):
        return spark.read.schema(schema).parquet(path)


def partition_folder(root: str, network_id, minute_timestamp: str) -> str:
    net = "__HIVE_DEFAULT_PARTITION__" if network_id is None else str(network_id)
    return f"{root.rstrip('/')}/network_id={net}/minute_timestamp={minute_timestamp}"


def read_hour(spark: SparkSession, path: str, network_id: int | None, hour: str) -> DataFrame:
    """The report rows of one network and one hour (``yyyy-MM-dd_HH``), from their own folders alone."""
    folders = partition_folder(path, network_id, f"{hour}-*")
    if network_id is None or not any_match(spark, folders):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).option("basePath", path).parquet(folders)


def copy_report(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a report folder, keeping its partition folders."""
    write_partitioned(read_report(spark, src), dst)


def compact_report(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Rewrite a report folder with exactly one file per partition folder.

    The compacted copy goes to a new folder; switching readers to it is one
    atomic step, so no reader ever sees old and new files together.
    """
    write_partitioned(read_report(spark, src), dst, one_file_per_folder=True)
    return read_report(spark, dst)


def with_replaced_partitions(
    spark: SparkSession,
    report: str,
    rows: DataFrame,
    stale: DataFrame | None = None,
) -> str:
    """A copy of the ``report`` folder in which ``rows`` replaces the partition folders it touches.

    ``stale`` lists (network_id, minute_timestamp) folders to drop that
    ``rows`` does not refill.  Uses dynamic partition overwrite on the copy;
    the given folder stays as it is, and the copy's path is returned.
    """
    path = new_work_dir(spark, "report-copy")
    copy_report(spark, report, path)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned(rows.select(*[f.name for f in REPORT_SCHEMA.fields]), path, mode="overwrite")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    if stale is not None:
        # A handful of folder names (partitions, not rows) come to the driver.
        for r in stale.select(*PARTITION_COLUMNS).distinct().toLocalIterator():
            remove_folder(spark, partition_folder(path, r["network_id"], r["minute_timestamp"]))
    return path


def changed_partitions(current: DataFrame, wanted: DataFrame) -> DataFrame:
    """Partition keys whose multiset of rows differs between two reports."""
    cols = [f.name for f in REPORT_SCHEMA.fields]
    a = current.groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    b = wanted.groupBy(*cols).agg(F.count(F.lit(1)).alias("_b"))
    cond = None
    for c in cols:
        term = a[c].eqNullSafe(b[c])
        cond = term if cond is None else cond & term
    joined = a.join(b, cond, "full_outer")
    net = F.coalesce(a["network_id"], b["network_id"])
    minute = F.coalesce(a["minute_timestamp"], b["minute_timestamp"])
    diff = joined.where(~F.coalesce(a["_a"], F.lit(0)).eqNullSafe(F.coalesce(b["_b"], F.lit(0))))
    return diff.select(net.alias("network_id"), minute.alias("minute_timestamp")).distinct()


def _same_partition(left: DataFrame, right: DataFrame):
    return left["network_id"].eqNullSafe(right["network_id"]) & left["minute_timestamp"].eqNullSafe(
        right["minute_timestamp"]
    )


def merge_report(spark: SparkSession, report: str, wanted: DataFrame) -> str:
    """Upsert ``wanted`` into a copy of the ``report`` folder; return the copy's path.

    Partition folders whose rows stay the same are carried over from ``report``, the
    others come from ``wanted``, and each is written once.  The copy holds exactly
    ``wanted``.  The list of changed folders is used twice and checkpointed for that.
    """
    shared_dir(spark)
    current = read_report(spark, report)
    changed = changed_partitions(current, wanted).checkpoint(eager=True)
    kept = current.join(changed, _same_partition(current, changed), "left_anti")
    refill = wanted.join(changed, _same_partition(wanted, changed), "left_semi")
    path = new_work_dir(spark, "report-merged")
    write_partitioned(kept.unionByName(refill.select(*REPORT_SCHEMA.fieldNames())), path)
    return path


def restate_networks(report: DataFrame, campaigns: DataFrame, path: str) -> None:
    """Write the stored ``report`` anew at ``path``, with every window under its campaign's current networks.

    A window has one row for each listing of its campaign, null networks included,
    and none if the campaign is no longer listed.  Its metrics stay as they were
    reported.  The new folder holds only partition folders that have rows; readers
    switch to it in one step, and the old one stays until its owner removes it.
    """
    windows = report.select("campaign_id", "minute_timestamp", "avg_duration", "total_count").distinct()
    restated = attach_dimension(windows, campaigns.select("campaign_id", "network_id"))
    write_partitioned(restated.select(*REPORT_SCHEMA.fieldNames()), path)
