"""The mix reaches its targets and repeats itself."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ridelake.llm import mixing


def plain_targets(sizes: dict) -> dict:
    """Share all words by weight, cap, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / free for s in names}
        above = {s for s in names if s not in capped and target[s] > 3 * sizes[s]}
        if not above:
            return target
        capped |= above


def check(rows, near: float):
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    for source, expected in plain_targets(sizes).items():
        assert abs(target[source] - expected) < 1e-6 * max(1, expected)
        assert abs(taken[source] - expected) <= near * max(expected, 100), source


def test_targets_are_met(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    units = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.with_copies(units, mixing.mixing_plan(units)).collect()
    assert len(rows) == docs.count()
    check(rows, 0.03)
    again = mixing.with_copies(units.repartition(7), mixing.mixing_plan(units.repartition(3))).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}
    extra = defaultdict(list)
    for r in rows:
        extra[r.size > 500].append(r.copies)
    assert sum(extra[True]) / len(extra[True]) > sum(extra[False]) / len(extra[False])


def test_odd_rows(spark):
    # Sizes made up for the test: a NULL source, a tiny source that is capped, an empty one and repeated rows.
    rows = [(i, "big", 40 + i % 7) for i in range(400)] + [(1000, None, 10), (1001, "none", 0), (1002, "tiny", 1)]
    rows += [(2000, "twice", 5)] * 2 + [(None, "twice", 3)]
    units = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.with_copies(units, mixing.mixing_plan(units)).collect()
    assert len(got) == len(rows)
    check(got, 0.15)
    assert mixing.with_copies(units.where("false"), mixing.mixing_plan(units.where("false"))).count() == 0


def test_word_count(spark):
    texts = [("a  b\tc\n", 3), ("", 0), (None, 0), (" ", 0), ("a b", 1)]
    got = spark.createDataFrame(texts, "text string, n int").select(mixing.word_count(F.col("text")).alias("got"), "n").collect()
    assert all(r.got == r.n for r in got)
