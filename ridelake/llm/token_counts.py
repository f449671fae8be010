"""Count the tokens of texts under a byte-pair vocabulary of word pieces.

A text starts as one symbol per character. The adjacent pair with the best
merge rank is joined again and again until no pair is in the vocabulary.
Pairs wait in a heap; symbols are linked to their neighbours by their
lengths. The count is the number of initial symbols minus the number of
merges, so token ids are never made.

Spaces start pieces and never follow another character inside one, so words
are merged on their own. Each Python worker remembers the counts of words it
has seen, up to a fixed number.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table

SPACE = "\u2581"
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 48
TOKEN_LIMIT = 4096


def merged_count(word: str, ranks: dict[str, float]) -> int:
    """The number of pieces of ``word`` after all merges.

    ``ranks`` maps each piece to its merge rank, lowest first; of equal ranks
    the leftmost pair merges first. A character outside the vocabulary counts
    as its UTF-8 bytes.
    """
    n = len(word)
    count = sum(1 if c in ranks else len(c.encode("utf-8", "surrogatepass")) for c in word)
    size = [1] * n  # of the symbol that starts here, 0 once merged into the left one
    before = list(range(-1, n - 1))
    heap = [(ranks[pair], i, 2) for i in range(n - 1) if (pair := word[i : i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, length = heapq.heappop(heap)
        right = left + size[left]
        if not size[left] or right >= n or size[left] + size[right] != length:
            continue  # one of the two symbols has merged with another since
        size[left], size[right] = length, 0
        count -= 1
        after = left + length
        if after < n:
            before[after] = left
            if (pair := word[left : after + size[after]]) in ranks:
                heapq.heappush(heap, (ranks[pair], left, len(pair)))
        if left:
            first = before[left]
            if (pair := word[first:after]) in ranks:
                heapq.heappush(heap, (ranks[pair], first, len(pair)))
    return count


class PieceCounter(dict):
    """Piece counts by word, filled as words are met."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        longer = [piece for piece in ranks if len(piece) > 1]
        words = not any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in longer)
        self.cut = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if words else r"(?s:.+)").findall

    def __missing__(self, word: str) -> int:
        count = merged_count(word, self.ranks)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text, without begin or end tokens."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.cut(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    """The counter of a SentencePiece BPE model that leaves its input unnormalised."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = (i for i in range(model.vocab_size()) if not any(f(i) for f in special))
    return PieceCounter({model.id_to_piece(i): -model.get_score(i) for i in ids})


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of each text under the model in ``model_file``; NULL counts as empty.

    Every machine must find the model under that path.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = piece_counter(model_file)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def count_document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT``.

    One row per row of ``documents``; NULL and empty texts have 0 of both.
    The model defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return (
        documents.select("doc_id", n_bytes.alias("n_bytes"), token_count(F.col("text"), model_file).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
    )
