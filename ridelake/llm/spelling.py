"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Every word is cut at each place, with and without skipping the
letter there, and what is left on both sides is named by two integers: the node
of its beginning in a trie of all words, and that of its ending in a trie of all
reversed words. Words with the same pair of nodes are near, so an equality join on
integers finds exactly the near words. All words of a pair differ in one
letter, so there are at most as many as the alphabet has letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sinks.workspace import cut_lineage

LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
FORM_RATIO = 2  # how much more frequent a word's form must be

HEAD = 3  # letters by which a trie is dealt out; nodes above them are numbered by their letters
HELD_WORDS = 1 << 16  # different words counted before they are handed on


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each ``word`` occurs in ``docs(text)``: runs of Latin letters with A to Z in lower case."""
    word = re.compile(r"[a-zÀ-ÿ]{%d,}" % least_letters)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(word.findall(text.as_py().encode().lower().decode()))
                if len(found) > HELD_WORDS:
                    yield pa.record_batch({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    texts = docs.select("text").where("text IS NOT NULL")
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def trie_nodes(words: DataFrame, name: str) -> DataFrame:
    """The trie nodes on the way to each of ``words(id, word)``, from the root on, as the array ``name``.

    Words with the same first letters are numbered in one task, in order, so a
    node gets its number when the first word below it comes. The numbers
    depend on nothing else, so a task that runs again gives the same.
    """

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path, free = "", [-1], TaskContext.get().partitionId() << 40
        for batch in batches:
            nodes = []
            for word in batch.column(1).to_pylist():
                shared = len(commonprefix([last, word]))
                path = path[: shared + 1]
                for depth in range(shared + 1, len(word) + 1):
                    if depth < HEAD:
                        path.append(-1 - sum(ord(letter) << 21 * i for i, letter in enumerate(word[:depth])))
                    else:
                        path.append(free)
                        free += 1
                last = word
                nodes.append(path)
            yield pa.record_batch([batch.column(0), pa.array(nodes, pa.list_(pa.int64()))], ["id", name])

    dealt = words.select("id", "word").repartition(F.substring("word", 1, HEAD)).sortWithinPartitions("word")
    return dealt.mapInArrow(numbered, f"id long, {name} array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words(id, word, n)`` that has near ones: how many, and the most frequent of them.

    Ids follow the order of the words. Returns ``id``, ``n_near`` and
    ``nearest``, a struct of that word's ``n`` and its negated id, which puts the
    first of equally frequent words on top.
    """
    tries = trie_nodes(words, "begins").join(trie_nodes(words.withColumn("word", F.reverse("word")), "ends"), "id")
    cut = words.join(tries, "id").withColumn("letters", F.length("word"))
    at, rest = F.col("at"), F.col("letters") - F.col("at")
    places = cut.select("*", F.explode(F.sequence(F.lit(0), "letters")).alias("at"))
    # Skipping any of several equal letters in a row gives the same, so only the first is matched with a shorter word.
    first = (at == 0) | (F.substring("word", at, F.lit(1)) != F.substring("word", at + 1, F.lit(1)))
    whole = F.struct(F.get("ends", rest).alias("end"), F.lit(False).alias("skips"), F.lit(True).alias("first"))
    skipped = F.struct(F.get("ends", rest - 1).alias("end"), F.lit(True).alias("skips"), first.alias("first"))
    # Both come from one pass over the tries, as another pass may number them otherwise.
    cuts = F.inline(F.when(rest > 0, F.array(whole, skipped)).otherwise(F.array(whole)))
    pairs = places.select(F.get("begins", at).alias("begin"), "id", "n", cuts)
    members = F.collect_list(F.struct("id", "n", "skips", "first"))
    met = pairs.groupBy("begin", "end").agg(members.alias("members")).where(F.size("members") > 1)
    each = met.select("members", F.explode("members").alias("word"))
    word = F.col("word")
    near = F.filter(
        "members",
        lambda other: (other["id"] != word["id"])
        & ((other["skips"] & word["skips"]) | ((other["skips"] != word["skips"]) & other["first"] & word["first"])),
    )
    best = F.array_max(F.transform("near", lambda other: F.struct(other["n"].alias("n"), (-other["id"]).alias("order"))))
    found = each.select(word["id"].alias("id"), near.alias("near")).where(F.size("near") > 0)
    return found.groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), F.max(best).alias("nearest"))


def followed(links: DataFrame) -> DataFrame:
    """The last node that each ``id`` of ``links(id, up)`` leads to, as ``up``; links must not form circles.

    Each round doubles how far all links reach.
    """
    while True:
        further = links.select(F.col("id").alias("up"), F.col("up").alias("next"))
        reached = cut_lineage(links.join(further, "up", "left").select("id", F.coalesce("next", "up").alias("up"), "next"))
        links = reached.select("id", "up")
        if reached.where("next IS NOT NULL").isEmpty():
            return links


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """Every frequent enough word of ``docs(text)`` with the word it may be a variant of.

    ``form`` is the most frequent near word (of equals, the first), if it has at least twice the
    word's occurrences ``n``, else NULL; ``root`` is the last word that forms lead to, or the
    word itself. ``n_near`` counts near words, ``form_n`` is the form's ``n``. NULL and empty
    texts have no words; repeated rows count again; other columns are ignored.
    """
    counts = word_counts(docs, least_letters).where(F.col("n") >= least_occurrences)
    words = cut_lineage(counts.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    near = cut_lineage(words.join(near_words(words), "id", "left"))
    forms = near.where(F.col("nearest.n") >= FORM_RATIO * F.col("n")).select("id", (-F.col("nearest.order")).alias("up"))
    roots = followed(forms)
    named = words.select(F.col("id").alias("up"), F.col("word").alias("name"), F.col("n").alias("name_n"))
    form = forms.join(named, "up").select("id", F.col("name").alias("form"), F.col("name_n").alias("form_n"))
    root = roots.join(named, "up").select("id", F.col("name").alias("root"))
    all_words = near.join(form, "id", "left").join(root, "id", "left")
    return all_words.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
