"""Judge URLs by host and path rules, then by the words they contain.

An allow or block rule decides wherever one fits. Any other URL is searched
for a weighted vocabulary in one Aho-Corasick pass: one strict term, or
several distinct soft terms, block it. A term counts only where no letter or
digit touches it, so ``bets`` is not found in ``alphabets``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Terms that block a URL on their own: English, then German, Spanish and French ones.
STRICT_TERMS = (
    "adult", "camgirl", "camgirls", "casino", "casinos", "escort", "escorts", "hentai", "malware", "milf", "nsfw",
    "phishing", "porn", "porno", "pornos", "sexcam", "sexcams", "sexshop", "slots", "spam", "viagra", "xxx",
    "erotik", "glücksspiel", "gluecksspiel", "hure", "huren", "spielautomaten", "spielcasino", "spielothek",
    "apuestas", "casas-de-apuestas", "putas", "tragamonedas", "tragaperras",
    "putes", "machines-a-sous", "paris-sportifs", "salope", "salopes",
)
# Terms that block a URL together, in the same order.
SOFT_TERMS = (
    "ad", "ads", "adserver", "banner", "banners", "bet", "bets", "betting", "bonus", "cheap", "click", "clicks", "crack",
    "cracked", "dating", "farm", "free", "gamble", "gambling", "hot", "jackpot", "keygen", "loan", "loans", "payday",
    "pills", "poker", "popup", "promo", "serial", "sex", "sexy", "torrent", "track", "tracker", "tracking", "warez", "win",
    "billig", "gewinn", "gewinnspiel", "gratis", "kostenlos", "kredit", "nackt", "rabatt", "werbung", "wetten",
    "barato", "baratos", "citas", "clic", "desnudas", "ganar", "premio", "prestamo", "prestamos", "publicidad", "sorteo",
    "cadeau", "credit", "gagner", "gratuit", "nue", "nues", "pari", "publicite", "rencontre", "rencontres",
)
SOFT_HITS = 2


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


# Site rules of the page corpus.
PAGE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path from its slash up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule for the host or a parent domain whose path starts the URL's, as a struct."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))).otherwise(chosen)
    return chosen


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def term_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many distinct strict and soft terms stand alone in ``url``, whatever their case."""
    url, hits = url.lower(), (set(), set())
    for last, (term, is_strict) in _automaton(strict, soft).iter(url):
        first = last + 1 - len(term)
        if not url[first - 1 : first].isalnum() and not url[last + 1 : last + 2].isalnum():
            hits[not is_strict].add(term)
    return len(hits[0]), len(hits[1])


def vocabulary_verdict(
    url: Column, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, soft_hits: int = SOFT_HITS
) -> Column:
    """``block`` on one strict or ``soft_hits`` distinct soft terms, else ``allow``; NULL is allowed."""

    @F.pandas_udf("string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            hits = (term_hits(url, strict, soft) for url in urls)
            yield pd.Series(["block" if a or b >= soft_hits else "allow" for a, b in hits], dtype="object")

    return judged(F.coalesce(url, F.lit("")))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of those names are replaced."""
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    chosen = fitting_rule(F.col("host"), F.col("path"), rules)
    return parts.select(
        "*",
        chosen["rule"].alias("rule"),
        F.coalesce(chosen["verdict"], vocabulary_verdict(F.col(url))).alias("verdict"),
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
