"""A Merkle manifest of a dataset, with a proof for every row.

Each row's digest is a leaf.  Within a source the leaves stand in key order, and
every three neighbours are hashed to one node of the next level until one node,
the source's root, remains; the sources' roots are joined to the root of the
dataset in the same way.

A node's proof lists the siblings on its way to the root.  Nodes first hold the
siblings below their parent only.  Then the table of nodes is joined with itself:
each node takes over what its ancestor holds, which doubles the distance covered,
until all reach the root.  The joins grow with the logarithm of the tree's height.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.rows import quoted, stratum
from adpulse.session import stored

#: Neighbours that are hashed together.
BRANCHES = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:binary,after:binary>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 in hex over the columns' texts, each led by its length in bytes; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(_hex(step["before"]), node, _hex(step["after"])), 256))


def sibling_digests(path: Column) -> Column:
    """All siblings of a path from leaf to root, left to right, as one hex text."""
    return F.array_join(F.transform(path, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), "")


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place`` (from 0, within the node's tree) and ``left``, the number of nodes in the tree.

    One shuffle by ranges sorts all trees at once; a large tree spreads over many
    tasks.  The sorted rows are stored, since their places depend on the ranges.
    """
    sort = ("tree", *order)
    ranges = nodes.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("at", F.monotonically_increasing_id())
    ranges = stored(ranges, "manifest-leaves")
    piece = F.shiftright("at", 33).alias("piece")  # the task that numbered the row
    whole = Window.partitionBy("tree")
    pieces = (
        ranges.groupBy("tree", piece)
        .agg(F.min("at").alias("first"), F.count("*").alias("rows"))
        .select(
            "tree",
            "piece",
            (F.sum("rows").over(whole.orderBy("piece")) - F.col("rows") - F.col("first")).alias("shift"),
            F.sum("rows").over(whole).alias("left"),
        )
    )
    return ranges.withColumn("piece", piece).join(pieces, ["tree", "piece"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "piece", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above the leaves, one stored table for each level, with the ``members`` hashed to each node."""
    most = leaves.agg(F.max("left")).first()[0] or 0
    levels: list[DataFrame] = []
    below = leaves.withColumn("level", F.lit(0))
    while most > 1:
        most = -(-most // BRANCHES)
        in_order = F.array_sort(F.collect_list(F.struct("place", "digest", "row")), lambda a, b: (a["place"] - b["place"]).cast("int"))
        joined = F.array_join(F.transform("members", lambda m: _hex(m["digest"])), "")
        nodes = (
            below.where("left > 1")
            .groupBy("tree", F.expr(f"place div {BRANCHES}").alias("place"))
            .agg(in_order.alias("members"), F.first("left").alias("left"))
            .select(
                "tree",
                F.lit(len(levels) + 1).alias("level"),
                "place",
                F.expr(f"(left + {BRANCHES - 1}) div {BRANCHES}").alias("left"),
                F.unhex(F.sha2(joined, 256)).alias("digest"),
                "members",
            )
        )
        levels.append(stored(nodes, "manifest-nodes"))
        below = levels[-1].withColumn("row", F.lit(0))
    return levels


def _members(nodes: DataFrame, *keep: str) -> DataFrame:
    """One row for each member of ``nodes``: the member, and its siblings as a path of one step."""

    def side(digests: Column) -> Column:
        return F.aggregate(digests, F.lit(b""), lambda joined, m: F.concat(joined, m["digest"]))

    before = side(F.slice("members", F.lit(1), F.col("nth")))
    after = side(F.slice("members", F.col("nth") + 2, F.lit(BRANCHES)))
    path = F.array(F.struct(before.alias("before"), after.alias("after"))).cast(STEPS)
    return nodes.select("*", F.posexplode("members").alias("nth", "member")).select(*keep, "member", path.alias("step"))


def _paths(levels: Sequence[DataFrame]) -> DataFrame:
    """Rows (tree, level, place, path): the way to its tree's root for each node above the leaves and below a root."""
    hops = [
        _members(nodes, "tree", "level", "place").select(
            "tree",
            (F.col("level") - 1).alias("level"),
            F.col("member.place").alias("place"),
            F.col("level").alias("up_level"),
            F.col("place").alias("up_place"),
            F.col("step").alias("path"),
        )
        for nodes in levels[1:]
    ]
    known = reduce(DataFrame.union, hops)
    distance = 1
    while distance < len(levels) - 1:
        further = known.where(F.col("level") > distance).select(
            "tree",
            F.col("level").alias("up_level"),
            F.col("place").alias("up_place"),
            F.struct("up_level", "up_place", "path").alias("rest"),
        )
        known = stored(
            known.join(further, ["tree", "up_level", "up_place"], "left").select(
                "tree",
                "level",
                "place",
                F.coalesce("rest.up_level", "up_level").alias("up_level"),
                F.coalesce("rest.up_place", "up_place").alias("up_place"),
                F.concat("path", F.coalesce("rest.path", F.array().cast(STEPS))).alias("path"),
            ),
            "manifest-paths",
        )
        distance *= 2
    return known.select("tree", "level", "place", "path")


def _grown(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (row, digest, tree, path) for ``leaves`` (tree, place, left, digest, row), and the trees' roots (tree, top)."""
    none = F.array().cast(STEPS)
    grown = leaves.where("left = 1").select("row", "digest", "tree", none.alias("path"))
    levels = _levels(leaves)
    tops = [nodes.where("left = 1").select("tree", F.col("digest").alias("top")) for nodes in (leaves, *levels)]
    if levels:
        parents = levels[0].withColumn("path", none)
        if len(levels) > 1:
            above = _paths(levels).where("level = 1").select("tree", "place", "path")
            parents = levels[0].join(above, ["tree", "place"], "left")
        steps = _members(parents, "tree", "path")
        grown = grown.union(
            steps.select("member.row", "member.digest", "tree", F.concat("step", F.coalesce("path", none)).alias("path"))
        )
    return grown, reduce(DataFrame.union, tops)


def with_proofs(
    docs: DataFrame, key: str = "doc_id", source: str = "source", fields: Sequence[str] = FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Rows (key, *keep, leaf, subroot, root, path), one for each row of ``docs``.

    ``leaf`` is the digest of ``fields``, ``subroot`` the root of the row's source
    and ``root`` that of the dataset, all as hex text; ``path`` lists the digests
    that stand before and after the row's own on each step to the root.  A null
    source is a source of its own and comes first; null keys come first in their
    source, and rows of one key follow in the order of their digests.  Null and
    empty texts have different digests.  An empty table gives an empty table.
    Other columns of ``docs`` are left out.
    """
    carried = F.struct(*[quoted(c) for c in dict.fromkeys((key, *keep))])
    rows = docs.select(
        stratum(F.col(source)).alias("tree"),
        quoted(key).alias("key"),
        F.unhex(row_digest(*[quoted(f) for f in fields])).alias("digest"),
        carried.alias("row"),
    )
    grown, tops = _grown(_placed(rows, "key", "digest").drop("key"))
    sources = _placed(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("row"), F.col("top").alias("digest")), "row")
    joined, whole = _grown(sources)
    last = joined.select(F.col("row").alias("tree"), F.col("digest").alias("top"), F.col("path").alias("last_steps"))
    root = whole.select(_hex(F.col("top"))).first()
    return grown.join(last, "tree").select(
        "row.*",
        _hex(F.col("digest")).alias("leaf"),
        _hex(F.col("top")).alias("subroot"),
        F.lit(root and root[0]).cast("string").alias("root"),
        F.concat("path", "last_steps").alias("path"),
    )
