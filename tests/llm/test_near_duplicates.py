"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ridelake.llm import near_duplicates as n


def variants(rng: random.Random) -> list[tuple[int, str]]:
    """Texts of random words, made up for the test, with lightly edited copies."""
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    docs = []
    for group in range(25):
        base = rng.choices(vocabulary, k=rng.choice([60, 200, 700]))
        docs.append(" ".join(base))
        for _ in range(group % 6):
            copy = list(base)
            for _ in range(max(1, len(base) // 90)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(" ".join(copy))
    rng.shuffle(docs)
    return list(enumerate(docs))


def all_pairs(docs: list[tuple[int, str]], weights: np.ndarray) -> dict[int, int]:
    sets = {i: n.weighted_shingles(t, weights) for i, t in docs}
    label = {i: i for i, _ in docs}
    for a in sets:
        for b in sets:
            if a < b and n.likeness(sets[a], sets[b]) >= n.SIMILARITY and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return label


@pytest.mark.parametrize("cell_chars", [n.CELL_CHARS, 3000])
def test_classes(spark, monkeypatch, cell_chars):
    monkeypatch.setattr(n, "CELL_CHARS", cell_chars)
    docs = variants(random.Random(5))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    weights = n.document_weights(n.document_counts(df), len(docs))
    expected = all_pairs(docs, weights)
    got = {r.doc_id: r.class_id for r in n.near_duplicate_classes(df).collect()}
    assert got.keys() == expected.keys()
    wrong = [i for i in got if got[i] != expected[i]]
    assert len(wrong) <= 2  # sampling may miss a pair in some hundreds
    assert len(set(expected.values())) < len(docs) - 30


def test_large_group(spark):
    rng = random.Random(3)  # texts made up for the test: a third are copies with a few words changed
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    base = rng.choices(vocabulary, k=500)
    docs = [" ".join(base)]
    for _ in range(99):
        copy = list(base)
        for i in range(9):
            copy[20 + 50 * i] = rng.choice(vocabulary)
        docs.append(" ".join(copy))
    docs += [" ".join(rng.choices(vocabulary, k=500)) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    weights = n.document_weights(n.document_counts(df), len(docs))
    first, second = (n.weighted_shingles(text, weights) for text in docs[:2])
    assert n.weighted_jaccard(first, second) < n.SIMILARITY <= n.likeness(first, second)
    got = {r.doc_id: r.class_id for r in n.near_duplicate_classes(df).collect()}
    assert sum(got[i] != 0 for i in range(100)) <= 2  # sampling may miss a few
    assert all(got[i] == i for i in range(100, 300))


def test_links_join_all_classes_with_a_similar_pair():
    rng = random.Random(8)
    docs = variants(rng)
    weights = np.ones(1 << 16, np.float32)
    sets = [n.weighted_shingles(text, weights) for _, text in docs]
    classes = [rng.randrange(60) for _ in docs]
    label = {c: c for c in classes}
    for a in range(len(docs)):
        for b in range(a):
            if n.likeness(sets[a], sets[b]) >= n.SIMILARITY:
                old, new = label[classes[a]], label[classes[b]]
                label = {c: new if x == old else x for c, x in label.items()}
    links = n.links_between(list(range(len(docs))), classes, sets, n.SIMILARITY)
    assert all(n.likeness(sets[a], sets[b]) >= n.SIMILARITY for a, b in links)
    assert len(links) == len(label) - len(set(label.values()))


def test_samples_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(1)
    shared = agreed = 0.0
    for _ in range(200):
        found = np.unique(rng.integers(1, 1 << 62, 300).astype(np.uint64))
        a, b = (rng.uniform(1, 5, len(found)).astype(np.float32) for _ in range(2))
        shared += n.weighted_jaccard((found, a), (found, b))
        agreed += (n.weighted_samples(found, a) == n.weighted_samples(found, b)).mean()
    assert abs(shared - agreed) / 200 < 0.02


def test_odd_rows(spark):
    # Texts made up for the test.
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(5, text, 0), (3, text.upper() + "!", 0), (9, None, 0), (8, "", 0), (7, "...", 0), (None, text, 0), (2, "a b", 0), (4, "a  b", 0),
            (6, text, 0), (6, text, 0), (10, (text + " ") * 3000, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    got = sorted((r.doc_id or 0, r.class_id) for r in n.near_duplicate_classes(df).collect())
    assert got == [(0, None), (2, 2), (3, 3), (4, 2), (5, 3), (6, 3), (6, 3), (7, 7), (8, 8), (9, 9), (10, 10)]
    assert n.near_duplicate_classes(df.where("false")).count() == 0
