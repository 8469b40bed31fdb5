"""Shards that all hold the same mixture of sources.

Documents are shuffled within their source by a seeded hash and given their
fractional rank there: document r of n stands at (r - 1/2) / n.  Sorted by that
fraction, the sources interleave in proportion to their sizes, so any contiguous
cut of the sequence holds the mixture of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.rows import row_key, stratum, whole_row, without

#: A source, and the interleaved sequence, are ranked in 2**BAND_BITS pieces, so
#: that no task sorts more than a 4096th of the largest source.
BAND_BITS = 12


def interleaved_shards(
    docs: DataFrame,
    shards: int = 8,
    seed: int = 11,
    key: str = "doc_id",
    source: str = "source",
    band_bits: int = BAND_BITS,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shards differ by at most one row, and each source's rows spread over them in
    proportion.  The result depends only on the rows, the seed and the number of
    shards.  A null source is a source of its own; null keys and repeated rows
    are placed like any others; an empty table gives an empty table.  Columns
    named ``shard`` or ``slot`` in the input are replaced.
    """
    bands = 1 << band_bits
    docs = without(docs, "shard", "slot")
    draw = F.xxhash64(F.lit(seed), F.col(key))
    piece = F.shiftrightunsigned("draw", 64 - band_bits)
    hashable = [F.col(f"`{n}`") for n, kind in docs.dtypes if kind in ("string", "bigint", "int")]
    rows = docs.select(
        whole_row(docs).alias("row"), stratum(F.col(source)).alias("stratum"), draw.alias("draw"), row_key(*hashable).alias("tie")
    ).withColumn("piece", piece)

    # How many rows of the source precede each piece of its shuffled order.
    by_source = Window.partitionBy("stratum")
    pieces = (
        docs.select(stratum(F.col(source)).alias("stratum"), draw.alias("draw"))
        .groupBy("stratum", piece.alias("piece"))
        .agg(F.count("*").alias("rows"))
        .select(
            "stratum",
            "piece",
            (F.sum("rows").over(by_source.orderBy("piece")) - F.col("rows")).alias("before"),
            F.sum("rows").over(by_source).alias("total"),
        )
    )
    in_piece = Window.partitionBy("stratum", "piece").orderBy("draw", "tie")
    ranked = rows.join(pieces, ["stratum", "piece"]).select(
        "row", "stratum", "tie", "total", (F.col("before") + F.row_number().over(in_piece)).alias("rank")
    )

    # The band of the interleaved sequence that holds rank r of n, and, from the
    # sources' sizes alone, how many rows precede each band.
    band = F.expr(f"(2 * rank - 1) * {bands} div (2 * total)")
    starts = (
        pieces.groupBy("stratum")
        .agg(F.first("total").alias("total"))
        .select(
            "total",
            F.explode(F.expr(f"if(total <= {bands}, sequence(1L, total), sequence(1L, {bands}L))")).alias("rank"),
        )
        .select(
            F.expr(f"if(total <= {bands}, (2 * rank - 1) * {bands} div (2 * total), rank - 1)").alias("band"),
            F.expr(
                f"if(total <= {bands}, 1, (2 * rank * total + {bands - 1}) div {2 * bands}"
                f" - (2 * (rank - 1) * total + {bands - 1}) div {2 * bands})"
            ).alias("rows"),
        )
        .groupBy("band")
        .agg(F.sum("rows").alias("rows"))
        .select(
            "band",
            (F.sum("rows").over(Window.orderBy("band")) - F.col("rows")).alias("start"),
            F.sum("rows").over(Window.partitionBy()).alias("all_rows"),
        )
    )
    in_band = Window.partitionBy("band").orderBy(F.expr("(rank - 0.5D) / total"), F.xxhash64("stratum"), "stratum", "rank")
    return (
        ranked.withColumn("band", band)
        .join(F.broadcast(starts), "band")  # at most 2**band_bits rows
        .withColumn("place", F.col("start") + F.row_number().over(in_band) - 1)
        .withColumn("shard", F.expr(f"place * {shards} div all_rows").cast("int"))
        .select("row.*", "shard", (F.expr(f"place - (shard * all_rows + {shards - 1}) div {shards}")).alias("slot"))
    )
