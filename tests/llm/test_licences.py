"""Licences are found by entire texts, however they are set."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridelake.llm import licences


def test_spellings_and_lines(spark):
    # Texts made up for the test.
    mit = "Copyright (c) 2001 Some One\n\n" + licences.MIT.replace("sublicense", "sub-licence").upper()
    texts = [
        (1, mit, [("MIT", "document", 0)]),
        (2, "Some prose.\n* released UNDER the MIT licence!\nMore.\nReleased under the MIT License", [("MIT", "line", 2)]),
        (3, "We were released under the MIT License.", []),
        (4, None, []),
        (5, "", []),
        (6, "Licensed under CC BY-NC 4.0.", [("CC-BY-NC-4.0", "document", 1)]),
        (7, licences.MIT + "\nand one more condition", []),
        (8, "© 2020 A\n" + licences.ISC, [("ISC", "document", 0)]),
    ]
    df = spark.createDataFrame([(a, b, "x") for a, b, _ in texts], "doc_id long, text string, licence string")
    rows = licences.find_licences(df, licences.known_digests(spark)).collect()
    assert sorted((r.doc_id, r.licence, r.scope, r.n) for r in rows) == [(i, *x) for i, _, found in texts for x in found]


def test_full_texts(spark):
    folder = Path("/usr/share/common-licenses")
    if not folder.is_dir():
        pytest.skip("no licence texts on this machine")
    names = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    texts = [(i, (folder / name).read_text()) for i, name in enumerate(names)]
    apache = texts[0][1]
    texts += [(7, apache[: apache.index("APPENDIX")].replace("http:", "https:")), (8, apache + "\nand one more condition")]
    rows = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string"), licences.known_digests(spark)).collect()
    found = {r.doc_id: r.licence for r in rows if r.scope == "document"}
    assert found == dict(enumerate([*names.values(), "Apache-2.0"]))


def test_documents_against_a_search(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    notice = docs.where(F.col("text").rlike(r"(?m)^(Released under the MIT License|Licensed under (CC BY-NC 4.0|the Apache License, Version 2.0)|This work is licensed under the GNU General Public License, version 3)\.$"))
    found = licences.scan_document_licences(spark, small_tables)
    assert {r.doc_id for r in found.collect()} == {r.doc_id for r in notice.select("doc_id").collect()} != set()
