"""Compare the members of groups with a few of them instead of with each other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.sinks.workspace import cut_lineage

GROWTH = 8  # leaders of a round per leader of the round before


def matches_with_leaders(members: DataFrame, matching: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Matching pairs ``(leader, item)`` that join up the members of each group.

    ``members`` has ``key`` (the group), ``item``, ``rank`` and any columns
    that ``matching`` reads. First the member of least ``rank`` leads its
    group and all others are compared with it. Those that match are done in
    this group. The rest go on with the next leaders, ``GROWTH`` times as many in
    each round, until every member has matched or met all before it. So a group of
    copies takes one round of one comparison each, whatever its size, and only
    members unlike each other are compared more often.

    ``matching`` gets pairs as ``key``, ``leader`` and ``item`` (structs of
    ``rank``, ``item`` and the other columns) and returns the distinct ``leader``
    and ``item`` ids that match.
    """
    columns = ["rank", "item", *(c for c in members.columns if c not in ("key", "item", "rank"))]
    rest = members.select("key", F.struct(*columns).alias("item"))
    found, n_leaders = None, 1
    while True:
        if n_leaders == 1:
            leaders = rest.groupBy("key").agg(F.min("item").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
        else:
            place = F.row_number().over(Window.partitionBy("key").orderBy("item"))
            leaders = rest.select("key", F.col("item").alias("leader"), place.alias("place")).where(F.col("place") <= n_leaders)
            leaders = leaders.drop("place")
        before = (F.col("leader.rank") < F.col("item.rank")) | (
            (F.col("leader.rank") == F.col("item.rank")) & (F.col("leader.item") < F.col("item.item"))
        )
        pairs = cut_lineage(rest.join(leaders, "key").where(before))
        if pairs.isEmpty():
            return found if found is not None else pairs.select("leader.item", "item.item").toDF("leader", "item")
        matched = cut_lineage(matching(pairs))
        found = matched if found is None else found.unionByName(matched)
        done = matched.select(F.col("leader").alias("matched_leader"), F.col("item").alias("matched_item"))
        same = (F.col("leader.item") == F.col("matched_leader")) & (F.col("item.item") == F.col("matched_item"))
        settled = pairs.join(done, same, "left_semi").select("key", F.col("item.item").alias("settled"))
        led = leaders.select("key", F.col("leader.item").alias("settled"))
        settled = settled.unionByName(led).distinct()
        settled = settled.withColumnRenamed("key", "settled_key")
        same = (F.col("key") == F.col("settled_key")) & (F.col("item.item") == F.col("settled"))
        rest = cut_lineage(pairs.select("key", "item").distinct().join(settled, same, "left_anti"))
        n_leaders *= GROWTH
