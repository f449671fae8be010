"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from ridelake.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit_apart(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 2 * n:
            forms[word] = best
        rows[word] = len(near)
    result = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        result.add((word, form, root, n, rows[word], counts.get(form)))
    return result


def variants(spark, texts):
    return {tuple(row) for row in spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(11)
    words = {"".join(pick.choice("aabé") for _ in range(pick.randint(5, 7))): pick.randint(3, 40) for _ in range(160)}
    words |= {"aaaaa": 90, "aaaaaa": 30, "z" * 300: 3, "z" * 299: 7}
    texts = [f"{word} " * n for word, n in words.items()]
    assert variants(spark, texts) == by_all_pairs(words)


def test_forms_lead_to_a_root(spark):
    texts = ["through " * 12, "Throuh throuh THROUH throuh", None, "", "1throug2 throug-throug x×"]
    rows = {row[0]: row for row in variants(spark, texts)}
    assert rows["throuh"] == ("throuh", "through", "through", 4, 2, 12)
    assert rows["throug"][1:3] == ("through", "through")
    assert rows["through"] == ("through", None, "through", 12, 2, None)


def test_rare_and_short_words_and_empty_tables(spark):
    assert variants(spark, ["once upon upon upon twice twice"]) == set()
    assert variants(spark, []) == set()
