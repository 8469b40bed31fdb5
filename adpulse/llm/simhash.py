"""Near-duplicates by SimHash: fingerprints that differ in few bits.

A text's 64-bit fingerprint takes each bit by majority over the hashes of its
word shingles.  To find close fingerprints without comparing all, each is cut
into 32 segments of two bits and mapped to the segments' bit counts.  The
Manhattan distance of two such points never exceeds the number of differing
bits, so points within the bit limit meet in a cell of a coarse grid; there the
Manhattan distance sorts out most pairs and the bits decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import connected, forest
from adpulse.llm.rows import row_key, without
from adpulse.session import stored

#: Fingerprints in one grid cell that a single task compares with one another.
CELL_BLOCK = 20_000
#: The grid joins 64 / 2 coordinates into so many groups.
GROUPS = 6
#: Links gathered before they are thinned to a spanning forest.
LINKS_AT_ONCE = 2_000_000


def text_fingerprint(text: bytes, words: int) -> int:
    """The SimHash of one text, as a signed 64-bit number; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words, len(tokens))
    first, last = starts[: len(tokens) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(first), 1 << 16):
        hashes = [digest(joined[a:b], 42) for a, b in zip(first[at : at + (1 << 16)], last[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(first)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash over ``words``-word shingles; a null text has no words."""

    @F.arrow_udf("long")
    def computed(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t or b"", words) for t in texts.to_pylist()], pa.int64())

    return computed(text.cast("binary"))


def segment_counts(bits: Column) -> Column:
    """The number of set bits in each two-bit segment, in place of the segment."""
    upper, low = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555)
    one, two = bits.bitwiseXOR(upper).bitwiseAND(low), bits.bitwiseAND(upper).bitwiseAND(low)
    return one.bitwiseOR(F.shiftleft(two, 1))


def grid_cells(fingerprints: DataFrame, most_bits: int, groups: int = GROUPS) -> DataFrame:
    """Rows (cell, bits): every cell of the grid that a fingerprint falls into.

    Points at Manhattan distance d differ in at most d coordinates, hence agree
    on all but d groups of coordinates.  A cell fixes all but ``most_bits`` of the
    groups, and a point lies in one cell for each choice of them.
    """
    groups = max(groups, most_bits + 1)
    masks = [sum(3 << (2 * s) for s in range(32) if s * groups // 32 == g) for g in range(groups)]
    kept = [sum(masks[g] for g in choice) for choice in combinations(range(groups), groups - most_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in kept]
    cells = F.array(*[F.xxhash64(F.lit(n), F.col("point").bitwiseAND(F.lit(m))) for n, m in enumerate(signed)])
    return fingerprints.select("bits", segment_counts(F.col("bits")).alias("point")).select("bits", F.explode(cells).alias("cell"))


def split_cells(cells: DataFrame, block: int) -> DataFrame:
    """Deal cells of more than ``block`` fingerprints out as pairs of blocks, so that none falls to one task."""
    crowded = cells.groupBy("cell").agg(F.count("*").alias("members")).where(F.col("members") > block)
    parts = F.coalesce(F.ceil(F.col("members") / block), F.lit(1))
    own = F.pmod(F.xxhash64("bits"), F.col("parts"))
    return (
        cells.join(crowded, "cell", "left")
        .withColumn("parts", parts)
        .select("cell", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "bits")
    )


def _manhattan_table() -> np.ndarray:
    """Distance between two bytes of four segment counts each."""
    values = np.arange(256)
    fields = np.stack([(values >> s) & 3 for s in (0, 2, 4, 6)], axis=1)
    return np.abs(fields[:, None, :] - fields[None, :, :]).sum(axis=2).astype(np.uint8)


def close_pairs(cell: np.ndarray, bits: np.ndarray, most_bits: int) -> np.ndarray:
    """Links (larger, smaller) that join what lies within ``most_bits``, cell by cell; ``cell`` is sorted."""
    table = _manhattan_table()
    point = (bits - ((bits >> np.uint64(1)) & np.uint64(0x5555555555555555))).view(np.uint8).reshape(-1, 8)
    links, waiting = [np.empty((0, 2), np.uint64)], 0
    here, step = np.arange(len(cell)), 1
    while True:
        here = here[: np.searchsorted(here, len(cell) - step)]
        here = here[cell[here] == cell[here + step]]
        if not len(here):
            return forest(np.concatenate(links))
        near = here[table[point[here], point[here + step]].sum(axis=1) <= most_bits]
        a, b = bits[near], bits[near + step]
        linked = np.bitwise_count(a ^ b) <= most_bits
        links.append(np.stack([a[linked], b[linked]], axis=1))
        waiting += int(linked.sum())
        if waiting > LINKS_AT_ONCE:
            links = [forest(np.concatenate(links))]
            waiting = 0
        step += 1


def links(fingerprints: DataFrame, most_bits: int = 3, block: int = CELL_BLOCK) -> DataFrame:
    """Rows (a, b) that connect all distinct ``bits`` lying within ``most_bits`` of each other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cell, held_bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held_cell = np.concatenate([held_cell, batch["cell"].to_numpy(zero_copy_only=False)])
                held_bits = np.concatenate([held_bits, batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64)])
            if not len(held_cell):
                continue
            # The last cell may go on in the next batch.
            whole = len(held_cell) if batch is None else int(np.searchsorted(held_cell, held_cell[-1]))
            found = close_pairs(held_cell[:whole], held_bits[:whole], most_bits).view(np.int64)
            held_cell, held_bits = held_cell[whole:], held_bits[whole:]
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

    cells = split_cells(grid_cells(fingerprints, most_bits), block)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, words: int = 3, most_bits: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows (doc_id, row_key, bits, component_id, leader), one for each row of ``docs``.

    Rows whose fingerprints differ in up to ``most_bits`` bits are linked, and
    chains of links form a component; its id is the smallest ``key`` in it (null
    only if all are null).  ``leader`` marks one row of the component: the one of
    that key; identical rows are all marked and share ``row_key``, a hash of key
    and text.  Texts without words all have fingerprint 0 and are linked.
    """
    prints = stored(
        docs.select(
            F.col(key).alias("doc_id"), row_key(F.col(key), F.col(text)).alias("row_key"), fingerprint(F.col(text), words).alias("bits")
        ),
        "simhash",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    distinct = prints.groupBy("bits").agg(first)
    roots = connected(links(distinct.select("bits"), most_bits))
    rooted = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    component = rooted.select("bits", "root").join(groups, "root").select("bits", "first")
    return prints.join(component, "bits").select(
        "doc_id",
        "row_key",
        "bits",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.row_key") == F.col("row_key")).alias("leader"),
    )


def without_near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, columns unchanged."""
    leaders = near_duplicate_groups(docs, words, most_bits, key, text).where("leader").select(F.col("row_key").alias("_leader")).distinct()
    marked = without(docs, "_leader").withColumn("_leader", row_key(F.col(key), F.col(text)))
    return marked.join(leaders, "_leader", "left_semi").dropDuplicates(["_leader"]).drop("_leader")
