"""Group near-duplicate documents by consistent weighted sampling.

A document is its five-word shingles, weighted by how often it has them and
how few documents do (TF-IDF). Improved consistent weighted sampling draws
``DRAWS`` shingles from each document such that two documents draw the
same one with a probability equal to their weighted Jaccard similarity.
Documents that agree on a whole band of draws are compared on all their
shingles, and similar ones form a class. They are similar by weight or by
number of shared shingles: in a large group of copies, what they share is
common and weighs little. Bands overlap, so they can be long:
documents that only share a common passage rarely agree on one.

Each band first has one leader that all others are compared with, which joins
up a group of copies whatever its size. Only where a band still has documents
of different classes are all of those compared, each band in one place.

Documents with the same words are joined first and take part as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.words import counter_of, document_counts, mix, shingles
from ridelake.operators.components import smallest_reachable
from ridelake.sinks.workspace import cut_lineage
from ridelake.sources.tables import read_table

SIMILARITY = 0.8
DRAWS, ROWS = 48, 6
SHUFFLES = 6  # the draws are cut into bands of ROWS this often, in another order each time
COLUMNS = 4096  # shingles sampled at once
CELL_CHARS = 1 << 20  # text compared in one place; longer groups are cut into parts, and each two parts meet


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A seed for each draw, and quantiles of the Gamma(2, 1) distribution and their logarithms."""
    grid = np.linspace(0, 40, 400_001)
    gamma = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + grid) * np.exp(-grid), grid)
    seeds = mix(np.arange(1, DRAWS + 1, dtype=np.uint64))
    return seeds[:, None], gamma.astype(np.float32), np.log(gamma).astype(np.float32)


def document_weights(counts: np.ndarray, documents: int) -> np.ndarray:
    """The inverse document frequency of each shingle counter, at least 1."""
    return (1 + np.log((1 + documents) / (1 + counts))).astype(np.float32)


def weighted_shingles(text: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, in order, and their TF-IDF weights."""
    found, times = np.unique(shingles(text), return_counts=True)
    return found, times.astype(np.float32) * weights[counter_of(found)]


def weighted_samples(found: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One consistently sampled shingle, with its sampled level, for each draw."""
    seeds, gamma, log_gamma = _draws()
    best = np.full(len(seeds), np.inf, np.float32)
    sample = np.zeros(len(seeds), np.uint64)
    every = np.arange(len(seeds))
    for first in range(0, len(found), COLUMNS):
        part, log_weight = found[first : first + COLUMNS], np.log(weight[first : first + COLUMNS])
        bits = (part ^ seeds) * np.uint64(0xC4CEB9FE1A85EC53)
        bits = (bits ^ (bits >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        r = gamma[bits >> np.uint64(48)]
        beta = ((bits >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(1 << 16)
        level = np.floor(log_weight / r + beta)
        value = log_gamma[(bits >> np.uint64(32)) & np.uint64(0xFFFF)] - r * (level - beta + 1)
        at = value.argmin(axis=1)
        lower = value[every, at] < best
        best = np.where(lower, value[every, at], best)
        drawn = mix(part[at] + level[every, at].astype(np.int64).astype(np.uint64))
        sample = np.where(lower, drawn, sample)
    return sample


@lru_cache(maxsize=1)
def _bands() -> np.ndarray:
    """The draws of each band."""
    order = np.random.default_rng(1)
    return np.concatenate([order.permutation(DRAWS).reshape(-1, ROWS) for _ in range(SHUFFLES)])


def bands(sample: np.ndarray) -> np.ndarray:
    """One signed key for each band of samples."""
    rows = sample[_bands()]
    key = np.arange(len(rows), dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key * np.uint64(31) + rows[:, i])
    return key.view(np.int64)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared over total weight of two weighted shingle sets."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][at_a], b[1][at_b]).sum())
    total = float(a[1].sum()) + float(b[1].sum()) - shared
    return shared / total if total else 0.0


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Jaccard similarity of two weighted shingle sets, with or without the weights, whichever is higher."""
    shared = len(np.intersect1d(a[0], b[0], assume_unique=True))
    return max(weighted_jaccard(a, b), shared / max(len(a[0]) + len(b[0]) - shared, 1))


def links_between(items: list[int], classes: list[int], sets: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar items that join up all classes which have such a pair.

    ``sets`` are the weighted shingles of each item. Items of one class are
    not compared, nor are classes once they are joined.
    """
    ends = np.cumsum([len(found) for found, _ in sets])
    starts = np.concatenate([[0], ends[:-1]])
    _, code = np.unique(np.concatenate([found for found, _ in sets]), return_inverse=True)
    weight = np.concatenate([weight for _, weight in sets]).astype(np.float64)
    totals = np.add.reduceat(weight, starts)
    _, kind, sizes = np.unique(classes, return_inverse=True, return_counts=True)
    lengths, own, links = ends - starts, np.zeros(code.max() + 1), []
    for i in np.flatnonzero(kind != sizes.argmax()):
        if (kind == kind[i]).all():
            break
        mine = slice(starts[i], ends[i])
        own[code[mine]] = weight[mine]
        theirs = own[code]
        shared, common = np.add.reduceat(np.minimum(theirs, weight), starts), np.add.reduceat(theirs > 0, starts, dtype=np.int64)
        own[code[mine]] = 0
        alike = (shared >= similarity * (totals + totals[i] - shared)) | (common >= similarity * (lengths + lengths[i] - common))
        for j in np.flatnonzero(alike):
            if kind[j] != kind[i]:
                links.append((items[i], items[j]))
                kind[kind == kind[j]] = kind[i]
    return links


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of each row of ``docs(doc_id, text)``: the smallest id among its near duplicates.

    Returns ``doc_id`` and ``class_id``. A document without words is in a
    class of its own. Rows that repeat an id belong to one document; rows
    with a NULL id have no class.
    """
    ids = docs.select("doc_id")
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    weights = document_weights(document_counts(docs), docs.count())

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found, weight = weighted_shingles(text, weights)
                if len(found):
                    whole = mix(found * np.uint64(3) + mix(weight.view(np.uint32).astype(np.uint64)))
                    content = int(whole.sum(dtype=np.uint64).view(np.int64))
                    total = float(weight.sum(dtype=np.float64))
                    rows.append((doc_id, content, total, len(found), len(text), bands(weighted_samples(found, weight))))
            yield pd.DataFrame(rows, columns=["doc_id", "content", "total", "size", "chars", "bands"])

    texts = docs.where("text IS NOT NULL")
    sketches = cut_lineage(texts.mapInPandas(signed, "doc_id long, content long, total double, size long, chars long, bands array<long>"))
    contents = cut_lineage(sketches.groupBy("content").agg(F.min(F.struct("doc_id", "total", "size", "chars", "bands")).alias("first")).select("content", "first.*"))
    keys = contents.select(F.col("doc_id").alias("item"), "total", "size", "chars", F.explode("bands").alias("key"))
    # Bands with the same documents count as one group.
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("item")).alias("who")).where("n > 1")
    shared = shared.groupBy("who", "n").agg(F.min("key").alias("key"), F.count("*").alias("bands"))
    members = cut_lineage(keys.join(shared.drop("who"), "key"))
    # Whoever shares most bands leads: the original among its variants.
    ranks = members.groupBy("item").agg((-F.sum(F.col("n") * F.col("bands"))).alias("rank"))
    candidates = cut_lineage(texts.join(ranks.select(F.col("item").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    @F.pandas_udf("double")
    def likenesses(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, leader = None, None
        for leaders, items in batches:
            values = []
            for a, b in zip(leaders, items, strict=True):
                if a != last:
                    last, leader = a, weighted_shingles(a, weights)
                values.append(likeness(leader, weighted_shingles(b, weights)))
            yield pd.Series(values, dtype="float64")

    leader = F.struct("rank", F.col("item").alias("leader"), F.col("total").alias("leader_total"), F.col("size").alias("leader_size"))
    leader = F.min(leader).alias("first")
    leaders = members.join(ranks, "item").groupBy("key").agg(leader).select("key", "first.*")
    led = cut_lineage(members.join(leaders, "key").where("item != leader"))
    # Texts that differ too much in both total weight and number of shingles can't be similar.
    like_totals = F.least("total", "leader_total") >= (similarity - 1e-4) * F.greatest("total", "leader_total")
    like_totals |= F.least("size", "leader_size") >= (similarity - 1e-4) * F.greatest("size", "leader_size")
    pairs = led.where(like_totals).select("rank", "leader", "item").distinct()
    pairs = pairs.join(candidates.toDF("item", "item_text"), "item").join(candidates.toDF("leader", "leader_text"), "leader")
    links = cut_lineage(pairs.where(likenesses("leader_text", "item_text") >= similarity).select("rank", "leader", "item"))

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, items, classes, sets = None, [], [], []
        for batch in batches:
            found = []
            for key, cell, item, class_id, text in batch.itertuples(index=False):
                if (key, cell) != place:
                    found += links_between(items, classes, sets, similarity) if items else []
                    place, items, classes, sets = (key, cell), [], [], []
                items.append(item)
                classes.append(class_id)
                sets.append(weighted_shingles(text, weights))
            yield pd.DataFrame(found, columns=["leader", "item"])
        yield pd.DataFrame(links_between(items, classes, sets, similarity) if items else [], columns=["leader", "item"])

    # Items that match the same leader are in one class already.
    joined = links.groupBy("item").agg(F.min(F.struct("rank", "leader"))["leader"].alias("matched"))
    classed = led.where("n > 2").join(joined, "item", "left").select("key", "item", "chars", F.coalesce("matched", "item").alias("class_id"))
    mixed = classed.groupBy("key").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b"), F.sum("chars").alias("chars"))
    mixed = mixed.where("a != b").select("key", F.ceil(F.col("chars") / CELL_CHARS).alias("parts"))
    part, parts = F.pmod(F.xxhash64("item"), "parts"), F.col("parts")
    cells = classed.join(mixed, "key").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    cells = cells.withColumn("cell", F.least("part", "other") * parts + F.greatest("part", "other"))
    cells = cells.select("key", "cell", "item", "class_id").join(candidates.toDF("item", "text"), "item").select("key", "cell", "item", "class_id", "text")
    more = cells.repartition("key", "cell").sortWithinPartitions("key", "cell").mapInPandas(met, "leader long, item long")

    classes = smallest_reachable(links.drop("rank").unionByName(more).toDF("src", "dst"))
    classes = contents.select("content", F.col("doc_id").alias("id")).join(classes, "id", "left")
    named = classes.select("content", F.coalesce("component", "id").alias("class_id"))
    of_document = sketches.select("doc_id", "content").join(named, "content").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return ids.join(of_document, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
