"""Spot signatures against a plain re-statement, and classes against all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ridelake.llm import spot_signatures as s


def chains(text: str) -> set[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    found = set()
    for i, word in enumerate(words):
        if word in s.COMMON_WORDS and (i == 0 or words[i - 1] not in s.COMMON_WORDS):
            following = [w for w in words[i + 1 :] if w not in s.COMMON_WORDS][: s.CHAIN_WORDS]
            if len(following) == s.CHAIN_WORDS:
                found.add(" ".join([word, *following]))
    return found


def test_chains(spark, small_tables):
    # The first texts are made up for the test.
    texts = ["The cat and the dog of my old house slept.", "the of and a", "", None, "no such word here", "Of Of of x y z", "x the a b c d"]
    texts += [r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").orderBy("doc_id").collect()]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = df.select("i", s.spot_signatures(F.col("text")).alias("s")).collect()
    expected = [(r.i, c) for r in rows for c in chains(texts[r.i] or "")]
    hashed = spark.createDataFrame(expected, "i int, c string").groupBy("i").agg(F.array_sort(F.collect_set(F.hash("c"))).alias("s"))
    expected = {r.i: r.s for r in hashed.collect()}
    for r in rows:
        assert r.s == expected.get(r.i, r.s) and (r.i in expected or len(r.s) == 1), texts[r.i]
    assert sum(r.i in expected for r in rows) > 150


def test_no_python_in_the_plan(spark):
    df = spark.createDataFrame([("a", "b")], "a string, b string")
    both = df.select(s.fingerprint_text(s.spot_signatures(F.col("a"))), s.pruned_jaccard(s.spot_signatures(F.col("a")), s.spot_signatures(F.col("b"))))
    assert not re.search("Python|Arrow|Pandas", both._jdf.queryExecution().executedPlan().toString())


def test_classes_are_those_of_all_pairs(spark):
    rng = random.Random(2)
    sets = []  # made up for the test: sets with edited copies
    for _ in range(12):
        base = rng.sample(range(10_000), 40)
        sets.append(base)
        sets += [base[i:] + rng.sample(range(10_000), i) for i in range(rng.randrange(6))]
    sets.append(sets[0])
    sets = [sorted(x) for x in sets]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = set(sets[a]), set(sets[b])
            if len(x & y) / len(x | y) >= 0.8:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if v == old else v for v in label]
    prints = spark.createDataFrame(list(enumerate(sets)), "doc_id long, signatures array<int>")
    got = {r.doc_id: r.class_id for r in s.similar_classes(prints).collect()}
    assert got == dict(enumerate(label))
