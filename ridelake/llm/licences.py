"""Find known licences by a digest of their canonical text.

Case, punctuation, copyright lines and equivalent spellings are normalised
away, and the digest of the entire text is joined with those of the known
licences. A document can be a licence as a whole, or hold a notice on a line
of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.licence_digests import LICENCE_DIGESTS
from ridelake.sources.tables import read_table

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Licence identifiers and texts: full licences, then the notices that name one.
KNOWN_LICENCES = (
    ("MIT", MIT),
    ("MIT", "MIT License\n\n" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License\n\n" + ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
)

# Spellings that mean the same in a licence, as (pattern, canonical form).
EQUIVALENT_SPELLINGS = (
    ("licenc", "licens"),
    (r"sub[ -]licens", "sublicens"),
    (r"non[ -]infringement", "noninfringement"),
    (r"copyright owner", "copyright holder"),
    (r"&", " and "),
    ("https://", "http://"),
    (r"(?m)^[^\w\n]*all rights reserved[^\w\n]*$", ""),
    # BSD licences name their holder here.
    (r"neither the names? of [^.;]{1,200}? nor the names", "neither the name of the copyright holder nor the names"),
)


def canonical(text: Column) -> Column:
    """``text`` in lower case, one word form each, without copyright lines or punctuation; lines remain."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\w\n]*(copyright\s*)?(\(c\)|©|copyright(?= \d))[^\n]*$", "")
    for pattern, form in EQUIVALENT_SPELLINGS:
        text = F.regexp_replace(text, pattern, form)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def whole_digest(canonical_text: Column) -> Column:
    """SHA-256 of a canonical text with its lines run together."""
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"\s+", " ")), 256)


def known_digests(spark: SparkSession, licences: tuple[tuple[str, str], ...] = KNOWN_LICENCES) -> DataFrame:
    """One row per known canonical text, those of ``licences`` and the stored ones: its digest and licence."""
    texts = spark.createDataFrame(list(licences), "licence string, text string")
    stored = spark.createDataFrame([(d, name) for name, digests in LICENCE_DIGESTS.items() for d in digests], "digest string, licence string")
    texts = texts.select(whole_digest(canonical(F.col("text"))).alias("digest"), "licence")
    return texts.unionByName(stored).dropDuplicates(["digest"])


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of ``docs(doc_id, text)``, one row for each document and licence found.

    ``scope`` is ``document`` if the entire text is the licence, else
    ``line``; ``n`` counts the lines (for repeated ids, over all their rows).
    NULL and empty texts have no licence. ``known`` must fit in memory.
    """
    def part(scope: str, digest: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), digest.alias("digest"))

    lines = docs.select("doc_id", canonical(F.col("text")).alias("text")).select(
        "doc_id",
        F.explode(
            F.concat(
                F.array(part("document", whole_digest(F.col("text")))),
                F.transform(F.split("text", "\n"), lambda x: part("line", F.sha2(F.trim(x), 256))),
            )
        ).alias("part"),
    )
    found = lines.select("doc_id", "part.*").join(F.broadcast(known), "digest")
    return found.groupBy("doc_id", "licence").agg(F.min("scope").alias("scope"), F.count_if(F.col("scope") == "line").alias("n"))


def scan_document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that is a known licence or holds the notice of one."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licences(documents, known_digests(spark))
