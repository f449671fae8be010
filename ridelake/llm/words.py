"""Hashed words and five-word shingles of texts, computed with numpy.

Words are compared in lower case and without ASCII punctuation. Everything is
computed on arrays over a whole text, in blocks, so a very long text costs
time in proportion to its length and little memory beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BLOCK = 1 << 20
COUNTERS = 1 << 16

_NOT_WORD = bytes(32 if i < 48 or 57 < i < 97 or 122 < i < 128 else i for i in range(256))
_PRIME = np.uint64(0x100000001B3)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all of them."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_PRIME), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(BLOCK, base)]), dtype=np.uint64) for base in (_PRIME, inverse))


def _blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Pieces of at most ``BLOCK`` bytes that end where a word ends, if one does."""
    first = 0
    while first < len(data):
        last = first + BLOCK
        if last < len(data):
            last = data.rfind(b" ", first, last) + 1 or last
        yield first, data[first:last]
        first = last


def line_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of ``text``, and the number of its line."""
    raw = text.lower().encode("utf-8", "replace")
    breaks = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10)
    powers, inverses = _powers()
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, block in _blocks(raw.translate(_NOT_WORD)):
        data = np.frombuffer(block, np.uint8)
        inside = data != 32
        at = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(at):
            summed = np.add.reduceat(np.where(inside, data, 0) * powers[: len(data)], at, dtype=np.uint64)
            hashes.append(mix(summed * inverses[at]))
            starts.append(at + first)
    return np.concatenate(hashes), np.searchsorted(breaks, np.concatenate(starts))


def joined(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words."""
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        runs = runs * _PRIME + words[i : i + len(runs)]
    return mix(runs)


def shingles(text: str) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one shingle, one without words has none."""
    words, _ = line_words(text)
    return joined(words, min(SHINGLE_WORDS, len(words))) if len(words) else words


def line_tokens(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The words of each line, numbered where it repeats one, and their lines, in order.

    All words of a line of fewer than five are one token.
    """
    words, lines = line_words(text)
    starts = np.flatnonzero(np.diff(lines, prepend=-1))
    lengths = np.diff(starts, append=len(words))
    short = lengths < SHINGLE_WORDS
    whole, whole_lines = np.zeros(short.sum(), np.uint64), lines[starts[short]]
    for i in range(SHINGLE_WORDS - 1):
        longer = lengths[short] > i
        whole[longer] = whole[longer] * _PRIME + words[starts[short][longer] + i]

    single = np.repeat(~short, lengths)
    words, lines = words[single], lines[single]
    order = np.argsort((lines.astype(np.uint64) << np.uint64(36)) | (words >> np.uint64(28)))
    words, lines = words[order], lines[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (lines[1:] != lines[:-1])
    first = np.flatnonzero(new)
    times = np.arange(len(words)) - np.repeat(first, np.diff(first, append=len(words)))
    at = np.searchsorted(lines, whole_lines)
    return np.insert(words ^ mix(times.astype(np.uint64)), at, mix(whole)), np.insert(lines, at, whole_lines)


def counter_of(shingle: np.ndarray) -> np.ndarray:
    """Which of the ``COUNTERS`` counters a shingle shares."""
    return (shingle >> np.uint64(48)).astype(np.int64)


def document_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many documents have a shingle of each counter, over all rows of ``docs``.

    Shingles share a fixed number of counters, so the table has the same size
    for any corpus. A shingle found in over a per cent of the documents stands
    out; rarer ones look alike.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for content in batch["text"]:
                found = np.zeros(COUNTERS, bool)
                found[counter_of(shingles(content))] = True
                counts += found
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": used, "n": counts[used]})

    texts = docs.select(F.col(text).alias("text")).where("text IS NOT NULL")
    rows = texts.mapInPandas(counted, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["counter"]] = rows["n"]
    return counts
