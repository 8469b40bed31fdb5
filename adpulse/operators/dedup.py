"""First-arrival deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.schemas import ARRIVAL_ORDER


def first_arrival(
    df: DataFrame,
    key: str | Sequence[str] = "view_id",
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Keep one whole row per key: the smallest by ``order``.

    Null keys form one group.  Implemented as ``min(struct(order..., rest...))``
    per key, an aggregate with a map-side partial step: copies of a hot key
    (including the shared null key) are combined before the shuffle, so no
    reducer receives more than one row per key from each map task.  The order
    key is unique up to byte-identical copies, so the winner is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*order, *rest)).alias("_first")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]
    )
