"""Event-time expressions: whole seconds, epoch-aligned buckets and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.payload import as_column

# Folder-safe text form of a window start, used as the report's partition label.
LABEL_FORMAT = "yyyy-MM-dd_HH-mm-ss"

# Text form of a timestamp in producer payloads: ISO-8601 seconds, no zone.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch, fraction dropped (floor)."""
    return F.unix_seconds(as_column(ts))


def duration_seconds(start, end) -> Column:
    """end minus start in whole seconds, each endpoint truncated first."""
    return epoch_seconds(end) - epoch_seconds(start)


def bucket_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``.

    Buckets are [s, s + length); a time on a boundary opens the later bucket.
    Pure integer arithmetic, independent of the session time zone.
    """
    micros = F.unix_micros(as_column(ts))
    length = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(length)))


def bucket_end(ts, seconds: int) -> Column:
    return bucket_start(ts, seconds) + F.expr(f"INTERVAL {seconds} SECONDS")


def label(ts) -> Column:
    """Window start as ``yyyy-MM-dd_HH-mm-ss`` (session zone; jobs pin UTC)."""
    return F.date_format(as_column(ts), LABEL_FORMAT)


def shift_seconds(ts, seconds) -> Column:
    """Timestamp moved by a whole number of seconds (may be a column)."""
    micros = F.unix_micros(as_column(ts))
    delta = as_column(seconds) if not isinstance(seconds, (int, float)) else F.lit(seconds)
    return F.timestamp_micros(micros + delta.cast("long") * 1_000_000)


def seconds_between(later, earlier) -> Column:
    """later minus earlier in seconds with the fraction kept (double)."""
    return (F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))) / 1_000_000.0
