"""Fingerprint documents by the content words that follow common words.

Wherever a common word (an anchor) stands, it and the next content words form
a signature; the set of signatures is the fingerprint. Navigation, tables and
other text without running prose hardly add to it. Fingerprints are compared
by Jaccard similarity, which is pruned where the sizes of the sets already
rule it out.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.groups import matches_with_leaders
from ridelake.operators.components import smallest_reachable

CHAIN_WORDS = 3
SIMILARITY = 0.8

# The most common words of English, German, French and Spanish.
COMMON_WORDS = (
    "a", "and", "for", "in", "is", "of", "that", "the", "to", "was", "with",
    "das", "der", "die", "ein", "ist", "mit", "und", "von", "zu",
    "au", "de", "des", "du", "est", "et", "la", "le", "les", "un", "une",
    "el", "en", "es", "las", "los", "por", "que", "se", "y",
)


def spot_signatures(text: Column, common: tuple[str, ...] = COMMON_WORDS, chain: int = CHAIN_WORDS) -> Column:
    """The fingerprint of a whole text: a sorted set of 32-bit signature hashes.

    A text too short or without a common word has one signature, made of all
    its words. NULL counts as empty, and empty texts are alike.
    """
    by_letter = {c: [w[1:] for w in common if w[0] == c] for c in sorted({w[0] for w in common})}
    words = "|".join(f"{c}(?:{'|'.join(rest)})" for c, rest in by_letter.items())  # quicker than word by word
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    # Of common words in a row, the first stays as the anchor and is marked.
    marked = F.regexp_replace(plain, rf" ({words}) (?: (?:{words}) )*+", " *$1 ")
    content = r"(?: +\*[^ ]+)* +[^ *]+"
    spots = F.regexp_extract_all(marked, F.lit(rf"\*(?=([^ ]+(?:{content}){{{chain}}}))"), F.lit(1))
    chains = F.transform(spots, lambda spot: F.hash(F.regexp_replace(spot, r"(?: +\*[^ ]+)* +", " ")))
    # As the element of an array, the chains are worked out once for both uses.
    found = F.transform(F.array(chains), lambda c: F.when(F.size(c) > 0, c).otherwise(F.array(F.hash(plain))))[0]
    return F.array_sort(F.array_distinct(found))


def fingerprint_text(signatures: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature."""
    unsigned = F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(unsigned, ""))


def pruned_jaccard(a: Column, b: Column, least: float = 0.05) -> Column:
    """Jaccard similarity of two fingerprints; 0 if their sizes keep it below ``least``."""
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(bound >= least, shared / (F.size(a) + F.size(b) - shared)).otherwise(F.lit(0.0))


def similar_classes(prints: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of similar fingerprints in ``prints(doc_id, signatures)``.

    Two sets of that similarity share one of their first signatures and
    differ in length by less than one partition, so each set is looked up
    under those signatures in its own length partition and the next. Equal
    sets take part as one. Returns ``doc_id`` and ``class_id``, the smallest
    id of the class.
    """
    size = F.size("signatures")
    sets = prints.groupBy("signatures").agg(F.min("doc_id").alias("item"))
    first = (size - F.ceil(F.lit(similarity) * size - 1e-9) + 1).cast("int")
    part = F.floor(F.log(size.cast("double")) / -math.log(similarity))
    members = sets.select(
        "item", "signatures", F.col("item").alias("rank"), F.explode(F.slice("signatures", 1, first)).alias("signature"), part.alias("part")
    ).withColumn("part", F.explode(F.array(F.col("part"), F.col("part") + 1)))

    def similar(pairs: DataFrame) -> DataFrame:
        likeness = pruned_jaccard(F.col("leader.signatures"), F.col("item.signatures"), similarity)
        return pairs.where(likeness >= similarity).select(F.col("leader.item").alias("leader"), F.col("item.item").alias("item")).distinct()

    keyed = members.select(F.struct("part", "signature").alias("key"), "item", "rank", "signatures")
    classes = smallest_reachable(matches_with_leaders(keyed, similar).toDF("src", "dst")).toDF("item", "component")
    named = sets.join(classes, "item", "left").select("signatures", F.coalesce("component", "item").alias("class_id"))
    return prints.select("doc_id", "signatures").join(named, "signatures").select("doc_id", "class_id")
