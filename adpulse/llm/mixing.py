"""A training mixture: each source repeated or thinned to its target share.

A source whose target is e times its size expects e copies of each document.
The expected copies are summed along the source, one random offset is added, and
a document is emitted once per whole number that its step of the sum crosses
(systematic sampling).  Documents run from long to short.  The few that each hold
a noticeable part of their source are settled first: after each of them, the next
ones expect what is left of the target.  So the taken words end near the target
even where one document outweighs most others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.rows import row_key, stratum, whole_row, without
from adpulse.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one length class (an eighth of a doubling) are summed in so many
#: pieces, so that a source with one hot length still spreads over tasks.
PIECE_BITS = 6
#: A document with more than one part in so many of its source's words is settled
#: before the others, so there are fewer of them than this in any source.
LARGE_PART = 500


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """Target words per source, for rows (stratum, source_size).

    Sources sorted by code point, null last, take the weights in turn and split
    ``share`` times all words by them.  No target passes ``most`` times its
    source; what is cut off goes to the others by weight.  That is one common
    level L with target = min(most * size, L * weight): walking the sources by
    the level at which they fill, L is fixed by the first that does not.
    """
    in_turn = Window.orderBy(F.col("stratum") == "", "stratum")
    filled = Window.orderBy("fills_at", "stratum").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    )
    turn = F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(weights))) + 1
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .select("stratum", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))
    )


def _crossed(before: Column, expected: Column, offset: Column) -> Column:
    """Whole numbers crossed by a step of ``expected`` copies from the sum ``before`` it."""
    return (F.floor(before + expected + offset) - F.floor(before + offset)).cast("int")


def _settled(large: Column, target: Column, source_size: Column, offset: Column, most: float) -> Column:
    """Copies of a source's large documents in turn, and the copies that each of the rest then expects."""

    def expected(state: Column) -> Column:
        share = F.when(state["words"] > 0, state["wanted"] / state["words"]).otherwise(0.0)
        return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), share))

    def settle(state: Column, size: Column) -> Column:
        copies = _crossed(state["total"], expected(state), offset)
        return F.struct(
            (state["wanted"] - copies * size).alias("wanted"),
            (state["words"] - size).alias("words"),
            (state["total"] + expected(state)).alias("total"),
            F.concat(state["copies"], F.array(copies)).alias("copies"),
        )

    start = F.struct(
        target.alias("wanted"), source_size.alias("words"), F.lit(0.0).alias("total"), F.array().cast("array<int>").alias("copies")
    )
    return F.aggregate(large, start, settle, lambda s: F.struct(s["copies"].alias("copies"), expected(s).alias("expected")))


def _counted(
    docs: DataFrame,
    share: float = 1.5,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 2.0,
    seed: int = 23,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Each document as one struct ``row``, with size, source_size, target and copies."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col(key))
    placed = [
        stratum(F.col(source)).alias("stratum"),
        size.alias("size"),
        (-F.floor(F.log2(size + 1) * 8)).alias("shortness"),
        F.shiftrightunsigned(draw, 64 - PIECE_BITS).alias("piece"),
        draw.alias("draw"),
        row_key(F.col(key), F.col(text)).alias("tie"),
    ]
    at = ["stratum", "shortness", "piece"]
    places = stored(docs.select(*placed), "document-sizes")
    cells = places.groupBy(*at).agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    along = Window.partitionBy("stratum").orderBy("shortness", "piece")
    before = cells.select(*at, (F.sum("rows").over(along) - F.col("rows")).alias("before"))
    targets = source_targets(cells.groupBy("stratum").agg(F.sum("size").alias("source_size")), share, weights, most)

    least_size = F.pow(F.lit(2.0), -F.col("shortness") / 8) - 1  # of any document in the cell
    sized = cells.select(*at, F.sum("size").over(Window.partitionBy("stratum")).alias("source_size"))
    in_turn = F.array_sort(F.collect_list(F.struct("shortness", "piece", "draw", "tie", "size")))
    large = (
        places.join(sized.where(least_size * LARGE_PART > F.col("source_size")), at, "left_semi")
        .groupBy("stratum")
        .agg(in_turn["size"].alias("large"))  # fewer than LARGE_PART numbers
    )
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 48) / float(1 << 16)
    sizes = F.coalesce("large", F.array().cast("array<long>"))
    plans = targets.join(large, "stratum", "left").select(
        "stratum",
        "source_size",
        "target",
        offset.alias("offset"),
        _settled(sizes, F.col("target"), F.col("source_size"), offset, most).alias("settled"),
    )

    in_cell = Window.partitionBy(*at).orderBy("draw", "tie")
    ahead = F.size("settled.copies")
    # The rest of a source expect equally many copies, so their sum up to rank r is r times that.
    expected = F.col("settled.expected")
    of_rest = _crossed((F.col("rank") - ahead - 1) * expected, expected, F.col("offset"))
    return (
        docs.select(whole_row(docs).alias("row"), *placed)
        .join(before, at)
        .withColumn("rank", (F.col("before") + F.row_number().over(in_cell)))
        .join(plans, "stratum")
        .withColumn("copies", F.when(F.col("rank") > ahead, of_rest).otherwise(F.get("settled.copies", (F.col("rank") - 1).cast("int"))))
        .select("row", "size", "source_size", "target", "copies")
    )


def mixture_copies(docs: DataFrame, **settings) -> DataFrame:
    """Add ``size`` (words), the source's ``source_size`` and ``target``, and ``copies``.

    ``copies`` says how often the mixture takes the document: at most ``most``
    times, rounded up.  A null text has no words; a source without words has
    target 0 and gives no copies; a null source is a source of its own; repeated
    rows are separate documents.  An empty table gives an empty table.  Reruns
    agree.  Input columns with the four names are replaced.

    Settings: ``share`` of all words to take, ``weights`` that the sources take
    in turn, ``most`` copies of a source, ``seed``, and the names of the ``key``,
    ``text`` and ``source`` columns.
    """
    own = ("size", "source_size", "target", "copies")
    return _counted(without(docs, *own), **settings).select("row.*", *own)


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mixture itself: each row of ``docs`` repeated ``copies`` times, columns unchanged."""
    return (
        _counted(docs, **settings)
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("row.*")
    )
