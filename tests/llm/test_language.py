"""Language identification on held-out documents and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import language


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = language.identify_document_languages(spark, folder).join(truth, "doc_id").collect()
    judged = [r for r in rows if r.held_out and r.lang]
    assert len(judged) > 250
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in rows)


def test_kernel_counts_shared_grams():
    a, b = (language.present_grams(t) for t in ("Ab, ab", "abc"))
    assert a.sum() == len({"a", "b", " ", "ab", "b ", "  ", " a", "ab ", "b  ", "  a", " ab"})
    both = language.unit(np.array([a, b]))
    assert np.isclose(both[0] @ both[1], 3 / np.sqrt(11 * 6))


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(i, f"the cat and the dog number {i}", "en", "x") for i in range(20)]
    rows += [(100 + i, f"der hund und die katze nummer {i}", "de", "x") for i in range(20)]
    rows += [(200, None, "en", "x"), (201, "", None, "x"), (202, "12 !", "de", "x"), (None, "the dog", "en", "x"), (3, "the the", "en", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.fit_languages(df)
    got = {r.doc_id: r.p for r in df.select("*", language.predicted_language(F.col("text"), model).alias("p")).collect()}
    assert {got[i].lang for i in (200, 201, 202)} == {"und"}
    assert got[0].lang == "en" and got[100].lang == "de" and got[None].lang == "en"
    empty = language.fit_languages(df.where("false"))
    assert {r.p.lang for r in df.select(language.predicted_language(F.col("text"), empty).alias("p")).collect()} == {"und"}
