"""Packed pieces give back every document's tokens, close together."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)

# Texts made up for the test.
ODD = ["", " ", "\n\t ", "It's  NAÏVE — é ́x 東京🚕", "<|endoftext|> a<|startoftext|>b", "a\x1cb\x85c d", "İΣ ΑΣ", "x" * 9000]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_ids_are_those_of_the_library(text):
    got = np.frombuffer(packing.word_ids(FILE).encode(text), "<u4").tolist()
    assert got == LIBRARY.encode(text, add_special_tokens=False).ids


def test_best_fit_matches_a_linear_search():
    rng = random.Random(3)
    sizes = [rng.randint(1, 63) for _ in range(500)]
    places, opened = packing.best_fit_decreasing(sizes, 64)
    rooms, expected = [], []
    for size in sorted(sizes, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if fits:
            rooms[min(fits)[1]] -= size
        else:
            rooms.append(64 - size)
    used = defaultdict(list)
    for size, (window, offset) in zip(sizes, places, strict=True):
        used[window].append((offset, size))
    for pieces in used.values():
        pieces.sort()
        assert pieces[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
        expected.append(64 - sum(n for _, n in pieces))
    assert opened == len(used) and sorted(expected) == sorted(rooms)


def test_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_all_documents(spark, folder).collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert docs.keys() == texts.keys()
    for key, pieces in docs.items():
        ids = np.array([*LIBRARY.encode(texts[key], add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    tokens = sum(n for pieces in sequences.values() for _, n in pieces)
    assert tokens > 0.97 * 2048 * len(sequences)


def test_nulls_repeats_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None, 9), (1, "a", 9), (1, "a", 9), (None, "b", 9)], "doc_id long, text string, offset long")
    rows = packing.pack_documents(df, FILE).collect()
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in rows) == [(0, 2), (1, 1), (1, 2), (1, 2)]
    assert packing.pack_documents(df.where("false"), FILE).count() == 0
