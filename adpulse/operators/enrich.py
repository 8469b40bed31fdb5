"""Joining facts to the campaign dimension and other lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup table, in bytes as stored, that is marked for broadcast.
BROADCAST_BYTES = 32 << 20


def attach_dimension(facts: DataFrame, dim: DataFrame, on: str | Sequence[str] = "campaign_id", how: str = "inner") -> DataFrame:
    """Equi-join ``facts`` to ``dim``; each matching dimension row yields one output row.

    Spark broadcasts the dimension if its size in bytes is below the session's
    threshold, at planning or once it is known at run time; otherwise the join
    shuffles and adaptive execution splits a skewed key.  Null keys never match.
    """
    return facts.join(dim, on=on, how=how)


def broadcast_small(dim: DataFrame, size: int, most: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast if its stored ``size`` in bytes is small; otherwise joins choose by themselves."""
    return F.broadcast(dim) if size <= most else dim
