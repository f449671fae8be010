"""Following texts, on documents made up for the tests."""

from __future__ import annotations

import pytest

from ridelake.llm.neighbours import with_next_text


@pytest.mark.parametrize("ids", [[5], [0, 1], [-3, 0, 2, 3, 4, 9, 10, 11, 400], list(range(40))])
def test_each_text_is_followed_by_that_of_the_next_smaller_id(spark, ids):
    texts = {i: None if i % 4 == 3 else f"text {i}" for i in ids}
    rows = with_next_text(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), block_ids=4).collect()
    order = sorted(ids, reverse=True)
    wanted = {(i, texts[i] or "", texts[order[(n + 1) % len(order)]] or "") for n, i in enumerate(order)}
    assert len(rows) == len(ids) and {tuple(r) for r in rows} == wanted


def test_no_documents(spark):
    assert with_next_text(spark.createDataFrame([], "doc_id long, text string")).collect() == []
