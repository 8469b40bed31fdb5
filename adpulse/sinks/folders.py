"""A sink for tables of very many small partition folders on local or mounted disks.

On such disks Hadoop starts a shell command for the permissions of each folder and
file that it creates, which takes far longer than the few rows inside.  This sink writes the
same layout, ``column=value`` folders with Parquet files, from the tasks themselves.
Files become visible when all tasks of a write or micro-batch have ended.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
SHORT_NAMES = {"gzip": "gz"}
_SPECIAL = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def folder_name(column: str, value) -> str:
    """``column=value`` as Spark's own writer spells it."""
    text = "" if value is None else _SPECIAL.sub(lambda m: f"%{ord(m[0]):02X}", str(value))
    return f"{column}={text or NO_VALUE}"


class FolderFiles:
    """Writes sorted rows to one hidden file a folder; renaming the files makes them visible."""

    def __init__(self, options: dict):
        self.path, self.by = options["path"], options["by"].split(",")
        self.compression = options["compression"]

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        """Write the rows, which must be sorted by the partition columns; memory holds one batch.

        The message lists the folders written to and the name of the hidden file in each.
        """
        message = WriterCommitMessage()
        message.name, message.folders = f".staged-{uuid.uuid4().hex}", []
        current, file = None, None
        for batch in batches:
            rows, start = batch.drop_columns(self.by), 0
            for values, group in groupby(zip(*(batch.column(c).to_pylist() for c in self.by))):
                if values != current:
                    if file is not None:
                        file.close()
                    folder = "/".join(map(folder_name, self.by, values))
                    os.makedirs(f"{self.path}/{folder}", exist_ok=True)
                    file = pq.ParquetWriter(f"{self.path}/{folder}/{message.name}", rows.schema, compression=self.compression)
                    message.folders.append(folder)
                    current = values
                size = sum(1 for _ in group)
                file.write_batch(rows.slice(start, size))
                start += size
        if file is not None:
            file.close()
        return message

    def publish(self, messages: list, label: str) -> None:
        """Give the files of all tasks their names: their number in the folder, and ``label``."""
        os.makedirs(self.path, exist_ok=True)
        ending = f"{label}.{SHORT_NAMES.get(self.compression, self.compression)}.parquet"
        files = Counter()
        for message in messages:
            for folder in message.folders:
                place = f"{self.path}/{folder}"
                os.replace(f"{place}/{message.name}", f"{place}/part-{files[folder]:05d}-{ending}")
                files[folder] += 1

    def discard(self, messages: list) -> None:
        """Remove the hidden files of the tasks that ended; those of failed tasks stay hidden."""
        for message in filter(None, messages):
            for folder in message.folders:
                os.remove(f"{self.path}/{folder}/{message.name}")


class TableWriter(FolderFiles, DataSourceArrowWriter):
    def commit(self, messages: list) -> None:
        self.publish(messages, uuid.uuid4().hex)

    def abort(self, messages: list) -> None:
        self.discard(messages)


class StreamWriter(FolderFiles, DataSourceStreamArrowWriter):
    """Files are named after their micro-batch, so one that is committed again after a failure replaces them."""

    def commit(self, messages: list, batchId: int) -> None:
        self.publish(messages, f"batch-{batchId:09d}")

    def abort(self, messages: list, batchId: int) -> None:
        self.discard(messages)


class PartitionFolders(DataSource):
    """Options: ``path``, ``by`` (partition columns, comma-separated) and ``compression``; rows are appended."""

    @classmethod
    def name(cls) -> str:
        return "partition_folders"

    def writer(self, schema, overwrite: bool) -> TableWriter:
        if overwrite:
            raise ValueError("this sink only appends")
        return TableWriter(self.options)

    def streamWriter(self, schema, overwrite: bool) -> StreamWriter:
        return StreamWriter(self.options)
