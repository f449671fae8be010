"""Repeated lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from ridelake.llm import line_dedup as d


def tokens(line: str) -> frozenset:
    words = line.lower().split()
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset((word, words[:i].count(word)) for i, word in enumerate(words))


def similar(a: frozenset, b: frozenset) -> bool:
    return len(a & b) >= 0.8 * len(a | b)


def check(rows, texts: dict[int, str]) -> int:
    sets = {(i, n): t for i, text in texts.items() for n, line in enumerate(text.split("\n")) if (t := tokens(line))}
    gone = {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in rows}
    assert len(gone) == len(rows)
    label = {line: line for line in sets}
    for a, b in combinations(sorted(sets), 2):
        if label[a] != label[b] and similar(sets[a], sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {x: new if y == old else y for x, y in label.items()}
    assert gone == {line: first for line, first in label.items() if first != line}
    return len(gone)


@pytest.mark.parametrize("crowd", [d.CROWD, 3])
def test_edited_lines(spark, monkeypatch, crowd):
    monkeypatch.setattr(d, "CROWD", crowd)
    rng = random.Random(4)  # lines made up for the test
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    lines = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 6, 12, 40]))) for _ in range(60)]
    for line in list(lines):
        for _ in range(rng.randrange(5)):
            words = line.split()
            words[rng.choice([0, -1, len(words) // 2])] = rng.choice(vocabulary)
            lines.append(" ".join(words))
        lines += [line] * rng.randrange(3)
    rng.shuffle(lines)
    texts = {i: "\n".join(lines[a:b]) for i, (a, b) in enumerate(pairwise(range(0, len(lines), 4)))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert check(d.repeated_lines(docs).collect(), texts) > 60


@pytest.mark.parametrize("crowd", [d.CROWD, 1])
def test_chain_of_lines(spark, monkeypatch, crowd):
    monkeypatch.setattr(d, "CROWD", crowd)
    words = [f"word{i}" for i in range(60)]  # made up for the test: only the middle line matches both others
    texts = {1: " ".join(words[:50]), 2: " ".join(words[5:55]), 3: " ".join(words[10:60])}
    # Their ends are frequent, so all three lines are looked up under the same tokens.
    texts |= {i: " ".join(words[:14]) + "\n" + " ".join(words[46:]) for i in range(4, 10)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert not similar(tokens(texts[1]), tokens(texts[3]))
    assert check(d.repeated_lines(docs).collect(), texts) == 2 + 10


def test_one_word_changed(spark):
    line = "the old boat left the small harbour at dawn and came back"  # made up for the test
    texts = {1: line, 2: line.replace("harbour", "bay"), 3: line.replace("harbour", "bay").replace("old boat", "new ship")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert check(d.repeated_lines(docs).collect(), texts) == 1


def test_documents(spark, small_tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    rows = d.repeated_document_lines(spark, small_tables).collect()
    assert rows and all((r.first_doc_id, r.first_line) < (r.doc_id, r.line) for r in rows)
    for r in rows:
        a, b = (texts[i].split("\n")[n].lower() for i, n in ((r.doc_id, r.line), (r.first_doc_id, r.first_line)))
        assert a == b or len(set(a.split()) & set(b.split())) > 0.3 * len(set(a.split()))


def test_cut_and_odd_rows(spark):
    line = "one two three four five six"  # texts made up for the test
    rows = [(2, f"a\n{line}\n\n{line.upper()}.\nb\n", 1), (1, f"{line}\na", 1), (3, None, 1), (4, "", 1), (None, line, 1), (5, line, 1), (1, f"{line}\na", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    repeated = d.repeated_lines(docs)
    assert sorted((r.doc_id, r.line) for r in repeated.collect()) == [(2, 0), (2, 1), (2, 3), (5, 0)]
    left = d.without_lines(docs, repeated)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.where("text IS NOT NULL").collect()) == [
        (0, line), (1, f"{line}\na"), (1, f"{line}\na"), (2, "\nb\n"), (4, ""), (5, "")]
    assert d.repeated_lines(docs.where("false")).count() == 0
