"""Token counts equal those of the tokenizer library."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)

# Texts made up for the test.
ODD = ["", " ", "   ", "\n\n", " a", "a ", "a  b   c    d", "tab\tand\r\nnewline", "<s> </s> <unk> <0x0A>", "\u2581x\u2581\u2581y",
       "naïve façade — 東京 🚕🚕", "e\u0301", "x" * 5000, "ab" * 3000 + " " + "1" * 700, "\x00\x01", "\u00a0nbsp\u3000wide"]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_odd_texts(text):
    assert token_counts.piece_counter(MODEL).count(text) == len(LIBRARY.encode(text))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("the andiong  \n.,'\"0123éß東"), max_size=60) | st.text(max_size=30))
def test_any_text(text):
    text = text.encode("utf-8", "ignore").decode()
    assert token_counts.piece_counter(MODEL).count(text) == len(LIBRARY.encode(text))


def test_documents(spark, small_tables):
    rows = token_counts.count_document_tokens(spark, small_tables).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        n = len(LIBRARY.encode(texts[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 4096)


def test_nulls_extra_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "a b", 6), (2, "a b", 6)], "doc_id long, text string, n_tokens long")
    counted = df.select("*", token_counts.token_count(F.col("text"), MODEL).alias("n"))
    assert sorted(r.n for r in counted.collect()) == [0, 2, 2]
    assert counted.where("false").count() == 0
