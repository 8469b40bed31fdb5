"""First-arrival deduplication for streams.

Spark's streaming ``dropDuplicates`` remembers every key across micro-batches
and keeps the first copy it meets.  The report needs the earliest delivery, so
each micro-batch is first spread over tasks by key and sorted there by arrival;
the deduplication reads it in that order without another shuffle.  The sort
spills to disk, and times of any size pass through it.

Null keys share one group, which one task reads; limit the records of a
micro-batch where a topic may send very many of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adpulse.schemas import ARRIVAL_ORDER
from adpulse.session import session_conf

#: Spark refuses any sort in a stream, since a whole stream cannot be sorted.
#: Here only the rows of one task within one micro-batch are.
ALLOW_SORTED_BATCHES = {"spark.sql.streaming.unsupportedOperationCheck": "false"}


def first_arrival_stream(df: DataFrame, key: str = "view_id", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Emit each key's earliest row once, across all micro-batches (append mode).

    Start the query with ``start_sorted``.
    """
    return df.repartition(key).sortWithinPartitions(*order).dropDuplicates([key])


def start_sorted(df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query over ``df`` that may hold a ``first_arrival_stream``."""
    with session_conf(df.sparkSession, ALLOW_SORTED_BATCHES):
        return writer.start()
