"""Helpers that keep a caller's columns apart from an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` minus the columns that an operator is about to add under these names."""
    taken = {n.lower() for n in names}
    return df.select(*[quoted(c) for c in df.columns if c.lower() not in taken])


def whole_row(df: DataFrame) -> Column:
    """All columns of a row in one struct, so that added names cannot clash with them."""
    return F.struct(*[quoted(c) for c in df.columns])


def row_key(*columns: Column) -> Column:
    """A 64-bit key of some columns; equal rows share it, and nulls count as values."""
    return F.xxhash64(*[x for c in columns for x in (c.isNull(), c)])


def stratum(source: Column) -> Column:
    """A source's name as a non-null grouping key; a null source is a stratum of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
