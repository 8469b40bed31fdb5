"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import stored


def forest(links: np.ndarray) -> np.ndarray:
    """Links (node, smallest node of its component) that connect what ``links`` connects."""
    if not len(links):
        return links
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while True:
        lowest = np.minimum(root[a], root[b])
        lower = root.copy()
        np.minimum.at(lower, root[a], lowest)
        np.minimum.at(lower, root[b], lowest)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    moved = root != np.arange(len(nodes))
    return np.stack([nodes[moved], nodes[root[moved]]], axis=1)


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, root) for each node of ``links`` (a, b) that is not the smallest of its component.

    Large and small stars in turn: every node's larger neighbours are hung on its
    smallest one, then the smaller ones, until all hang on the component's
    smallest node.  The rounds grow with the logarithm of the longest chain.
    Each round is stored in the shared folder, so a lost executor costs one round.
    """
    up, down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = stored(links.where("a <> b").select(up, down).distinct(), "components")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(low, "a")
            .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("link"))
            .select("link.a", F.col("link.low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        current = stored(small, "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
