"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sinks.workspace import cut_lineage


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges(src, dst)`` can reach, in either direction.

    Returns ``id`` and ``component`` for all nodes but the smallest of each
    component. Each round hangs neighbours below the smallest node around
    them, first for larger neighbours and then for smaller ones, until the
    edges stay as they are. Long chains shrink geometrically, so rounds grow
    with the logarithm of the graph's size, not with its diameter.
    """
    larger, smaller = F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("up")
    tree = cut_lineage(edges.where("src != dst").select(larger, smaller).distinct())
    before = None
    while (state := _state(tree)) != before:
        before = state
        both = tree.select("id", "up").unionByName(tree.select(F.col("up").alias("id"), F.col("id").alias("up")))
        least = both.groupBy("id").agg(F.min("up").alias("least"))
        hung = (
            both.join(least, "id")
            .where(F.col("up") > F.col("id"))
            .select(F.col("up").alias("id"), F.least("id", "least").alias("up"))
            .distinct()
        )
        least = hung.groupBy("id").agg(F.min("up").alias("least"))
        moved = hung.join(least, "id").where(F.col("up") != F.col("least")).select(F.col("up").alias("id"), F.col("least").alias("up"))
        tree = cut_lineage(moved.unionByName(least.withColumnRenamed("least", "up")).distinct())
    return tree.select("id", F.col("up").alias("component"))


def _state(tree: DataFrame) -> tuple:
    """The number of edges and a checksum that does not depend on their order."""
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "up"))).first())
