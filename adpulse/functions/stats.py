"""Exact arithmetic on aggregated sums and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: str, count: str, digits: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``digits`` places.

    Computed with exact integer division on DECIMAL(38,0), so a mean such as
    0.575 rounds to 0.58 regardless of its binary floating-point form.  Null
    when ``count`` is zero.
    """
    scale = 10**digits
    t = f"CAST(`{total}` AS DECIMAL(38,0))"
    n = f"CAST(`{count}` AS DECIMAL(38,0))"
    magnitude = f"((abs({t}) * {2 * scale} + {n}) div (2 * {n}))"
    return F.expr(
        f"CASE WHEN `{count}` IS NULL OR `{count}` = 0 THEN NULL "
        f"ELSE CAST(sign({t}) * {magnitude} AS DOUBLE) / {scale} END"
    )
