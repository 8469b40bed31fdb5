"""File-system steps on folders a job created itself (any Hadoop file system)."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks open it without Hadoop if it lies on a local or mounted disk, else null."""
    hpath, fs = _fs(spark, path)
    uri = hpath.toUri()
    return uri.getPath() if (uri.getScheme() or fs.getUri().getScheme()) == "file" else None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    hpath, fs = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    hpath, fs = _fs(spark, path)
    fs.mkdirs(hpath)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a path with wildcards matches anything."""
    hpath, fs = _fs(spark, pattern)
    return bool(fs.globStatus(hpath))


def files_state(spark: SparkSession, *paths: str) -> tuple:
    """The number of files under ``paths`` and a checksum of their names, sizes and modification times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    stamp = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(stamp)).first())


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy ``src`` over ``dst``, a file this job created."""
    s, fs = _fs(spark, src)
    d, to = _fs(spark, dst)
    copy = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(fs, s, to, d, False, True, spark.sparkContext._jsc.hadoopConfiguration())


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly inside ``folder`` (hidden and marker files skipped)."""
    hpath, fs = _fs(spark, folder)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def publish_file(spark: SparkSession, src: str, dst: str, modified_ms: int) -> None:
    """Move ``src`` to ``dst`` and stamp its modification time."""
    s, fs = _fs(spark, src)
    d, _ = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")
    fs.setTimes(d, int(modified_ms), -1)
