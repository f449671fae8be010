"""Pack tokenized documents into fixed-length sequences with little padding.

A document longer than a sequence is first cut into full windows. The pieces
that remain are packed by best-fit decreasing: from the longest to the
shortest, each goes into the open window with the least room that still holds
it, which a segment tree over the room finds. Pieces are packed in groups of
bounded size inside each task, so nothing is shuffled and memory stays
bounded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
GROUP = 16384  # pieces packed together
EMITTED = 4096  # pieces per batch of output
REMEMBERED_WORDS = 500_000
ID_BYTES = 4


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, filled as words are met.

    Suits tokenizers that drop white space, where a text's ids are those of
    its words one after the other.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, without added special tokens."""
        words = text.replace("\n", " ").split(" ")
        new = list({word for word in words if word not in self})
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
            new = list(set(words) - {""})
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[word] = np.array(found.ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return WordIds(tokenizer_file)


class OpenWindows:
    """Windows that still have room, found by the least room of at least a given size."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)  # windows below each node
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest window for ``size`` and its room."""
        node = self.leaves + size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room

    def _count(self, room: int, n: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += n
            node >>= 1


def best_fit_decreasing(sizes: list[int], length: int) -> tuple[list[tuple[int, int]], int]:
    """The window and offset of each piece, and the number of windows."""
    windows, opened, places = OpenWindows(length), 0, [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        found = windows.take(sizes[i])
        if found is None:
            found, opened = (opened, length), opened + 1
        window, room = found
        places[i] = (window, length - room)
        if room > sizes[i]:
            windows.add(window, room - sizes[i])
    return places, opened


def pack_documents(
    docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pieces of documents with their place in a sequence of at most ``length`` tokens.

    Every row of ``docs`` counts as a document, repeated ids too. Its tokens
    are those of the text (none for NULL) and one end token. Returns per
    piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``tokens`` (little-endian 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset``.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, tokens binary, doc_tokens long, sequence_id long, offset long"

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = word_ids(tokenizer_file)
        end, window_bytes = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little"), length * ID_BYTES
        next_id = TaskContext.get().partitionId() << 33
        rest, out = [], []

        def frame(rows: list) -> pd.DataFrame:
            columns = ["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"]
            return pd.DataFrame(rows, columns=columns).astype({"doc_id": object})

        def place() -> list:
            nonlocal next_id
            places, opened = best_fit_decreasing([len(p[2]) // ID_BYTES for p in rest], length)
            rows = [(*p, next_id + window, offset) for p, (window, offset) in zip(rest, places, strict=True)]
            next_id += opened
            rest.clear()
            return rows

        for batch in batches:
            for key, content in zip(batch.iloc[:, 0].to_numpy(object), batch.iloc[:, 1], strict=True):
                tokens = ids.encode(content) + end
                key, n = None if pd.isna(key) else key, len(tokens) // ID_BYTES
                for first in range(0, len(tokens), window_bytes):
                    piece = (key, first // ID_BYTES, tokens[first : first + window_bytes], n)
                    if len(piece[2]) == window_bytes:
                        out.append((*piece, next_id, 0))
                        next_id += 1
                    else:
                        rest.append(piece)
                    if len(out) >= EMITTED:
                        yield frame(out)
                        out = []
                if len(rest) >= GROUP:
                    rows = place()
                    for i in range(0, len(rows), EMITTED):
                        yield frame(rows[i : i + EMITTED])
        out += place()
        for i in range(0, len(out), EMITTED):
            yield frame(out[i : i + EMITTED])

    return docs.select(F.col(doc_id), F.coalesce(F.col(text), F.lit(""))).mapInPandas(packed, schema)


def pack_all_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids.

    The tokenizer defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file)
    return pieces.select(
        "doc_id", "start", (F.octet_length("tokens") / ID_BYTES).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
