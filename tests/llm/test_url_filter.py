"""URL parts, site rules and vocabulary against a plain re-statement."""

from __future__ import annotations

import re

from ridelake.llm import url_filter as u

# URLs made up for the test: url, host, path, rule, verdict.
CASES = [
    ("https://a.example.org/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://EXAMPLE.org/en/12?x", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2#t", "example.org", "/en/2", "org/", "allow"),
    ("http://casino.org/", "casino.org", "/", "org/", "allow"),
    ("http://casino.org", "casino.org", "", None, "block"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("http://x.com/fr/1", "x.com", "/fr/1", "com/fr/", "allow"),
    ("http://x.com/de/1", "x.com", "/de/1", "com/de/", "block"),
    ("http://free-bets.example.net/en", "free-bets.example.net", "/en", None, "block"),
    ("http://free-free.example.net/en", "free-free.example.net", "/en", None, "allow"),
    ("http://alphabets.freedom.net/", "alphabets.freedom.net", "/", None, "allow"),
    ("http://ads-track.example.net/en", "ads-track.example.net", "/en", None, "block"),
    ("http://x.net/gratis/GEWINNSPIEL", "x.net", "/gratis/GEWINNSPIEL", None, "block"),
    ("http://x.net/citas/premio", "x.net", "/citas/premio", None, "block"),
    ("http://x.net/machines-a-sous", "x.net", "/machines-a-sous", None, "block"),
    ("http://x.net/rencontre", "x.net", "/rencontre", None, "allow"),
    ("no scheme casino", "", "", None, "block"),
    ("a://b://c/d", "b:", "//c/d", None, "allow"),
    ("http://É.net/É\n?q", "É.net", "/É\n", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_cases(spark):
    df = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(CASES)] * 2, "page_id long, url string, rule string")
    got = u.judge_urls(df, u.PAGE_RULES).collect()
    assert len(got) == 2 * len(CASES)
    for r in got:
        assert (r.url, r.host, r.path, r.rule, r.verdict) == CASES[r.page_id]


def test_terms_against_a_pattern():
    for host in ("spam-farm", "adult-x", "win-free-win", "xxx1", "a.porn.b", "casinos"):
        words = set(re.findall(r"[a-z0-9]+", host))
        assert u.term_hits(host, u.STRICT_TERMS, u.SOFT_TERMS) == (len(words & {*u.STRICT_TERMS}), len(words & {*u.SOFT_TERMS}))


def test_every_page_is_judged(spark, small_tables):
    pages = spark.read.parquet(f"{small_tables}/pages.parquet")
    assert u.judge_page_urls(spark, small_tables).count() == pages.count()
    assert u.judge_urls(pages.where("false"), u.PAGE_RULES).count() == 0
