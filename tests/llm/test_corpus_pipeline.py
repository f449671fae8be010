"""The stages hand on documents and end in sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from ridelake.sources.tables import read_table


def test_stages(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_tables).checkpoint()
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns, name
        if name == "near_dedup":
            assert docs.select("doc_id").distinct().count() == counts[-1]
    assert counts[1] > 0.95 * counts[0] and counts[3] <= counts[2] <= counts[1]
    assert {"doc_id", "tokens", "sequence_id"} <= set(docs.columns) and counts[-1] > 0


def test_stages_hand_on_columns_of_any_name(spark, small_tables):
    documents = read_table(spark, small_tables, "documents")
    odd = documents.limit(3)
    odd = odd.withColumn("text", F.lit(None).cast("string")).unionByName(odd.withColumn("source", F.lit(None).cast("string"))).unionByName(odd)
    names = ["target", "size", "found", "gone_id", "row", "copies", "class_id"]
    docs = documents.unionByName(odd).select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, small_tables).checkpoint()
        assert docs.columns == columns and docs.count() > 100, name
        changed = [F.col(x) != F.concat(F.lit(x), "doc_id") for x in names]
        assert docs.where(F.greatest(*changed)).isEmpty(), name
    assert corpus_pipeline.pack_sequences(spark, docs, small_tables).count() > 0


def test_no_documents(spark, small_tables):
    docs = read_table(spark, small_tables, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_tables).count() == 0, name


def test_languages_are_predicted_once(spark, small_tables):
    kept = corpus_pipeline.keep_known_languages(spark, read_table(spark, small_tables, "documents"), small_tables)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
