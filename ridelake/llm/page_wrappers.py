"""Extract the main text of web pages with wrappers inferred from pages of the same host.

A wrapper is a union-free regular expression over page elements and text slots. It starts
as the layout of one page. Each further page of the host is aligned with it:
where they differ, the elements that only one of them has become optional, elements that
follow their like become a repeated group, and a slot whose text differs becomes variable.
The wrapper then tells which of its slots hold the main text: those in the article,
or else those around most of the text that changes from page to page.

Each task condenses its pages to one wrapper per host before wrappers are merged, so a host with a
large share of all pages costs no more than another.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridelake.operators.enrich import maybe_broadcast
from ridelake.sinks.workspace import cut_lineage
from ridelake.sources.tables import read_table

# Elements without an end tag, and those that do not break a text into blocks.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
# Start tags that end an open paragraph, and those that end an open element of their own kind.
ENDS_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDERS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}

LANDMARKS = ("article", "main")
BOILERPLATE = set("aside button dialog footer form head iframe menu nav noscript script select style svg template".split())
# Words in the class, id or role of an element that set it apart from the main text.
ASIDE_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promotion
    related replies reply respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
HELD_HOSTS = 1000
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_WORD = re.compile(r"[a-z]+")
_CUT_TAG = re.compile(r"<[A-Za-z/!?][^>]*\Z")


class PageReader(HTMLParser):
    """Read one page: its text blocks with the elements around them, and its layout."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, list]] = []  # tag, label, layout
        self.layout: list = []
        self.blocks: list[tuple[str, str]] = []
        self.text: list[str] = []
        cut = html.rfind("<")  # a page that ends within a tag ends before it
        self.feed(html[:cut] if cut >= 0 and _CUT_TAG.match(html, cut) else html)
        self.close()
        self._end_block()
        while self.open:
            self._leave()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.text.append(" ")
            return
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        names = sorted(set(_WORD.findall(named))) if tag not in ("html", "body", "main") else []
        if tag in INLINE and not ASIDE_WORDS.intersection(names):
            return
        self._end_block()
        if tag in ENDS_PARAGRAPH:
            self._close(("p",), ("table", "button"))
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], HOLDERS[tag])
        self.open.append((tag, ".".join([tag, *names]), []))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and not any(tag == other for other, _, _ in self.open):
            return
        self._end_block()
        self._close((tag,), ())

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        """Leave the outermost open element of ``tags`` inside the nearest of ``within``, or the innermost if none is given."""
        found = None
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.open[depth][0]
            if tag in within:
                break
            if tag in tags:
                found = depth
                if not within:
                    break
        while found is not None and len(self.open) > found:
            self._leave()

    def _leave(self) -> None:
        _, label, inner = self.open.pop()
        add_item(self.open[-1][2] if self.open else self.layout, [label, "", inner])

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip(" ")
        self.text = []
        if text:
            self.blocks.append(("/".join(label for _, label, _ in self.open), text))
            add_item(self.open[-1][2] if self.open else self.layout, ["#", "", []])


# ---------------------------------------------------------------- layouts
#
# A layout is a list of items [label, mark, inner layout]. The label is an
# element's, "#" for a text slot or "" for a group; the mark is "", "?", "+" or "*".


def _both(a: str, b: str, repeated: bool = False) -> str:
    optional = (a in ("?", "*") and b in ("?", "*")) if repeated else (a in ("?", "*") or b in ("?", "*"))
    many = repeated or a in ("+", "*") or b in ("+", "*")
    return {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[optional, many]


def _kind(item: list) -> tuple:
    return (item[0], *(inner[0] for inner in item[2])) if item[0] == "" else (item[0],)


def add_item(layout: list, item: list) -> None:
    """Append ``item``; items at the end that now follow their like become one repeated group."""
    layout.append(item)
    size = 1
    while size < len(layout):
        tail = layout[-size:]
        labels, before = [x[0] for x in tail], layout[-size - 1]
        if size > 1 and before[0] == "" and [x[0] for x in before[2]] == labels:
            layout[-size - 1 :] = [["", _both(before[1], "", True), [_merged(a, b) for a, b in zip(before[2], tail, strict=True)]]]
            return
        if [x[0] for x in layout[-2 * size : -size]] == labels:
            both = [_merged(a, b) for a, b in zip(layout[-2 * size : -size], tail, strict=True)]
            if size == 1:
                both[0][1] = _both(before[1], item[1], True)
            layout[-2 * size :] = both if size == 1 else [["", "+", both]]
            return
        size += 1


def _merged(a: list, b: list) -> list:
    return a if a == b else [a[0], _both(a[1], b[1]), aligned(a[2], b[2])]


def aligned(a: list, b: list) -> list:
    """One layout that fits whatever ``a`` or ``b`` fits."""
    if a == b:
        return a
    out: list = []
    i = j = 0

    def optional(items: list) -> None:
        for label, mark, inner in items:
            add_item(out, [label, _both(mark, "?"), inner])

    while i < len(a) and j < len(b):
        if _kind(a[i]) != _kind(b[j]):
            in_b = next((k for k in range(j, len(b)) if _kind(b[k]) == _kind(a[i])), None)
            in_a = next((k for k in range(i, len(a)) if _kind(a[k]) == _kind(b[j])), None)
            if in_b is not None and (in_a is None or in_b - j <= in_a - i):
                optional(b[j:in_b])
                j = in_b
            elif in_a is not None:
                optional(a[i:in_a])
                i = in_a
            else:
                optional([a[i], b[j]])
                i, j = i + 1, j + 1
            continue
        add_item(out, _merged(a[i], b[j]))
        i, j = i + 1, j + 1
    optional(a[i:] + b[j:])
    return out


def expression(layout: list) -> str:
    """The layout as a regular expression over elements and text slots."""
    parts = []
    for label, mark, inner in layout:
        text = "#" if label == "#" else expression(inner) if label == "" else f"<{label}>{expression(inner)}</{label}>"
        parts.append(f"({text}){mark}" if mark else text)
    return "".join(parts)


# --------------------------------------------------------------- wrappers


def page_wrapper(page: PageReader) -> dict:
    """The wrapper that fits just this page; ``slots`` has a digest of each slot's text and its length."""
    slots: dict[str, list] = {}
    for path, text in page.blocks:
        digest, chars = slots.get(path, (0, 0))
        slots[path] = [zlib.crc32(text.encode("utf-8", "replace"), digest), chars + len(text)]
    return {"pages": 1, "layout": page.layout, "slots": slots}


def merged_wrappers(a: dict, b: dict) -> dict:
    """One wrapper for all pages of both. The digest of a slot is None once its text varies."""
    slots = dict(a["slots"])
    for path, (digest, chars) in b["slots"].items():
        known, before = slots.get(path, (digest, 0))
        slots[path] = [digest if digest == known else None, before + chars]
    return {"pages": a["pages"] + b["pages"], "layout": aligned(a["layout"], b["layout"]), "slots": slots}


def landmark(paths: Iterable[str]) -> str:
    """The element that marks the main text of a page with such slots, if it has one."""
    tags = {label.split(".")[0] for path in paths for label in path.split("/")}
    return next((tag for tag in LANDMARKS if tag in tags), "")


def set_apart(path: str) -> bool:
    """Whether a slot lies in a menu, notice, advert or other part beside the main text."""
    labels = [label.split(".") for label in path.split("/")]
    tags = [label[0] for label in labels]
    if BOILERPLATE.intersection(tags) or any(ASIDE_WORDS.intersection(label[1:]) for label in labels):
        return True
    return "header" in tags and not set(LANDMARKS).intersection(tags[: tags.index("header")])


def main_slots(wrapper: dict) -> list[str]:
    """The slots that hold the main text."""
    slots = {path: slot for path, slot in wrapper["slots"].items() if not set_apart(path)}
    mark = landmark(slots)
    if mark:
        return sorted(path for path in slots if mark in [label.split(".")[0] for label in path.split("/")])
    varied = {path: chars for path, (digest, chars) in slots.items() if digest is None}
    weights = varied or {path: chars for path, (_, chars) in slots.items()}
    around: Counter[str] = Counter()
    for path, chars in weights.items():
        holders = path.split("/")[:-1]
        for depth in range(1, len(holders) + 1):
            around["/".join(holders[:depth])] += chars
    half = sum(weights.values()) / 2
    inside = max((holder for holder, chars in around.items() if chars > half), key=lambda holder: holder.count("/"), default="")
    return sorted(path for path in weights if not inside or path.startswith(inside + "/"))


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1)), F.lit(""))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host of ``pages(url, html)``, by the landmark of its pages.

    Returns ``host``, ``landmark`` and ``wrapper`` as JSON.
    """
    schema = "host string, landmark string, wrapper string"

    def batch(found: dict) -> pa.RecordBatch:
        rows = [(*key, json.dumps(wrapper)) for key, wrapper in found.items()]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.record_batch([pa.array(c, pa.string()) for c in columns], ["host", "landmark", "wrapper"])

    def inferred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, dict] = {}
        for rows in batches:
            for name, html in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                wrapper = page_wrapper(PageReader(html.as_py()))
                key = (name, landmark(wrapper["slots"]))
                found[key] = merged_wrappers(found[key], wrapper) if key in found else wrapper
                if len(found) > HELD_HOSTS:
                    yield batch(found)
                    found = {}
        yield batch(found)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, wrapper = None, {}
        for rows in batches:
            done = {}
            for name, mark, text in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                if (name, mark) == last:
                    wrapper = merged_wrappers(wrapper, json.loads(text))
                    continue
                if last:
                    done[last] = wrapper
                last, wrapper = (name, mark), json.loads(text)
            yield batch(done)
        yield batch({last: wrapper} if last else {})

    read = pages.select(host(F.col("url")).alias("host"), "html").where("html IS NOT NULL")
    parts = read.mapInArrow(inferred, schema).repartition("host", "landmark")
    return parts.sortWithinPartitions("host", "landmark", "wrapper").mapInArrow(merged, schema)


@F.pandas_udf(StringType())
def _main_slots(wrappers: pd.Series) -> pd.Series:
    return wrappers.map(lambda wrapper: "\n".join(main_slots(json.loads(wrapper))))


@lru_cache(maxsize=1024)
def _slots(text: str) -> frozenset[str]:
    return frozenset(text.split("\n"))


@F.pandas_udf(StringType())
def _main_text(html: pd.Series, slots: pd.Series) -> pd.Series:
    texts = []
    for content, by_landmark in zip(html, slots, strict=True):
        blocks = PageReader(content).blocks if content else []
        wanted = _slots((by_landmark or {}).get(landmark(path for path, _ in blocks)) or "") if blocks else ()
        texts.append("\n".join(text for path, text in blocks if path in wanted))
    return pd.Series(texts, dtype="object")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages(page_id, url, html)``.

    Blocks of text come in page order, one per line, with character references decoded and white space
    joined. A page that is NULL, empty or without main text has an empty text. Pages without a
    host share one wrapper. Repeated rows are kept; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    slots = host_wrappers(pages).select("host", "landmark", _main_slots("wrapper").alias("slots"))
    by_landmark = F.map_from_entries(F.collect_list(F.struct("landmark", "slots"))).alias("slots")
    slots = cut_lineage(slots.groupBy("host").agg(by_landmark))
    known = pages.withColumn("host", host(F.col("url"))).join(maybe_broadcast(slots), "host", "left")
    return known.select("page_id", "url", _main_text("html", "slots").alias("text"))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
