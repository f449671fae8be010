"""Identify languages with a string kernel and ridge regression.

The kernel of two texts is the number of character n-grams (of one to three
letters) that both contain, whatever their counts, divided by the geometric
mean of what each contains. A bounded sample of labelled texts is mapped to
Nystroem features over landmark texts, and one ridge regression per language
separates it from the rest. The map is linear in the n-grams a text contains,
so landmarks and regressions fold into one matrix, and a batch of texts is
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table

ORDERS = (1, 2, 3)
BITS = 15  # n-grams are hashed to 2**BITS columns
PER_LANGUAGE = 400  # labelled texts used for each language
LANDMARKS = 64  # of those, for each language
PENALTY = 0.1
BATCH = 128
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # n-gram column x language
    base: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def present_grams(text: str) -> np.ndarray | None:
    """Which hashed n-grams a whole text contains; ``None`` if it has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))
    present = np.zeros(1 << BITS, bool)
    mixed = np.zeros(len(codes), np.uint32)
    for n in ORDERS:
        mixed = (mixed[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        present[(mixed * np.uint32(0x85EBCA77)) >> np.uint32(32 - BITS)] = True
    return present


def unit(present: np.ndarray) -> np.ndarray:
    """Rows of presence scaled so that their products are kernel values."""
    rows = present.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(grams: np.ndarray, labels: list[str]) -> LanguageModel:
    """Kernel ridge regressions, one per language against the rest.

    ``grams`` has a row of packed presence bits for each label. Only the
    landmarks are ever unpacked together.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0, np.float32))
    which = np.array(labels)
    chosen = np.concatenate([np.flatnonzero(which == x)[:LANDMARKS] for x in languages])
    landmarks = unit(np.unpackbits(grams[chosen], axis=1))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    blocks = (grams[i : i + BATCH] for i in range(0, len(grams), BATCH))
    kernel = np.concatenate([unit(np.unpackbits(block, axis=1)) @ landmarks.T for block in blocks])
    features = kernel.astype(np.float64) @ to_features
    targets = np.where(which[:, None] == np.array(languages), 1.0, -1.0)
    base, middle = targets.mean(axis=0), features.mean(axis=0)
    centred = features - middle
    ridge = centred.T @ centred + PENALTY * np.eye(centred.shape[1])
    found = np.linalg.solve(ridge, centred.T @ (targets - base))
    weights = landmarks.T @ (to_features @ found).astype(np.float32)
    return LanguageModel(languages, weights, (base - middle @ found).astype(np.float32))


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``, at most ``per_language`` texts of each language.

    The texts with the smallest hashed ids are taken. Only the n-grams they
    contain come to the driver: 4 KB for each text.
    """
    labelled = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return fit(np.zeros((0, 1 << (BITS - 3)), np.uint8), [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, (per_language + 50) / n))])
    place = F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id"), 11) / F.lit(float(2**53))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["grams"] = [None if (g := present_grams(text)) is None else np.packbits(g).tobytes() for text in batch["text"]]
            yield batch.loc[batch["grams"].notna(), ["lang", "place", "grams"]]

    sample = labelled.select("lang", place.alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    rows = (
        sample.where(F.col("place") < share[F.col("lang")])
        .mapInPandas(packed, "lang string, place double, grams binary")
        .toPandas()
        .sort_values(["lang", "place", "grams"])
        .groupby("lang")
        .head(per_language)
    )
    grams = np.frombuffer(b"".join(rows["grams"]), np.uint8).reshape(-1, 1 << (BITS - 3))
    return fit(grams, list(rows["lang"]))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score)`` of each whole text.

    The score, 0 to 1, is what the language's regression gives. A text that
    is NULL or has no letter, or any text if nothing was learned, is ``und``
    with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for first in range(0, len(texts) if model.languages else 0, BATCH):
                found = [(i, g) for i, t in enumerate(texts[first : first + BATCH], first) if (g := present_grams(t)) is not None]
                if found:
                    values = unit(np.array([g for _, g in found])) @ model.weights + model.base
                    for (i, _), best, value in zip(found, values.argmax(axis=1), values.max(axis=1), strict=True):
                        langs[i], scores[i] = model.languages[best], min(1.0, max(0.0, (float(value) + 1) / 2))
            yield pd.DataFrame({"lang": langs, "score": scores})

    # Spark would run a deterministic function again for each filter on its result.
    return predicted.asNondeterministic()(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """The third of the documents, by checksum of the id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of two thirds of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    found = documents.select("doc_id", predicted_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
