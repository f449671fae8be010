"""Give each document the text of the one that follows it by id, with one shuffle of the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.enrich import maybe_broadcast
from ridelake.sinks.workspace import cut_lineage

BLOCK_IDS = 1024


def with_next_text(docs: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``docs(doc_id, text)`` with ``next_text``, the text of the next smaller id; the smallest is followed by the largest.

    Ids must be whole numbers, unique and not NULL. A NULL text counts as empty. Documents meet in blocks of
    ``block_ids`` ids; only the first text of each block is sent again, to the end of the block before it.
    """
    block = F.floor(F.col("doc_id") / block_ids).alias("block")
    texts = docs.select(block, "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    firsts = texts.groupBy("block").agg(F.max("doc_id").alias("first"))
    following = F.lead("first").over(Window.orderBy(F.desc("block")))  # a row for each block
    firsts = cut_lineage(firsts.select("block", F.coalesce(following, F.max("first").over(Window.partitionBy())).alias("next_id")))
    heads = texts.select(F.col("doc_id").alias("next_id"), F.col("text").alias("head"))
    heads = heads.join(maybe_broadcast(firsts), "next_id").select("block", "head")
    within = F.lead("text").over(Window.partitionBy("block").orderBy(F.desc("doc_id")))
    met = texts.withColumn("next_text", within).join(heads, "block")
    return met.select("doc_id", "text", F.coalesce("next_text", "head").alias("next_text"))
