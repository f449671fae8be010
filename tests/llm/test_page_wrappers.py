"""Main text of web pages; all pages but those of the test tables are made up here."""

from __future__ import annotations

import html
import re

import pytest

from ridelake.llm import page_wrappers as W
from ridelake.sources.tables import read_table


def texts(spark, pages):
    rows = spark.createDataFrame([(i, url, page, 1) for i, (url, page) in enumerate(pages)], "page_id long, url string, html string, host int")
    return [row.text for row in W.extract_main_text(rows).orderBy("page_id").collect()]


def layout(page):
    return W.PageReader(page).layout


def test_mismatches_become_optional_and_repeated_groups():
    a = layout("<ul><li>a<li>b</ul><h2>x</h2><p>y<h2>x</h2><p>y")
    assert W.expression(a) == "<ul>(<li>#</li>)+</ul>(<h2>#</h2><p>#</p>)+"
    b = layout("<ul><li>a</ul><table><tr><td>1</table><h2>x</h2><p>y")
    assert W.expression(W.aligned(a, layout("<ul><li>a</ul>"))) == "<ul>(<li>#</li>)+</ul>(<h2>#</h2><p>#</p>)*"
    assert "(<table><tr><td>#</td></tr></table>)?" in W.expression(W.aligned(a, b))


def test_only_the_article_is_left(spark):
    page = """<!doctype html><html><head><title>T</title><script>var a = "</p><p>no";</script></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie-notice">Accept?</div>
      <article><header><h1>Fish &amp;  chips</h1></header><p>One<br>two <b>three</b>.<p>Caf&eacute; &lt;4&gt;
      <div class="ad">Buy</div><form><label>Mail</label></form><ul><li>first<li>second</ul><footer>By me</footer>
      <section id="comments"><p>Nice!</section></article><aside>More</aside><footer>&copy;</footer></body>"""
    assert texts(spark, [("http://a.example/1", page)]) == ["Fish & chips\nOne two three.\nCafé <4>\nfirst\nsecond"]


def test_the_part_that_varies_is_found_without_an_article(spark):
    shape = "<body><div><span>Daily news</span></div><div id=x{0}><div><h2>Title {0}</h2><p>Long text number {0}, of this page.</p></div></div><div>Imprint and terms, the same everywhere.</div>"
    pages = [(f"https://News.example/{i}", shape.format(i)) for i in range(4)]
    assert texts(spark, pages) == [f"Title {i}\nLong text number {i}, of this page." for i in range(4)]


def test_odd_pages(spark):
    pages = [(None, None), ("", ""), ("x", "<p"), (None, "no markup"), ("http://b.example", "<!-- open"), ("http://b.example", "<article></article>")]
    assert texts(spark, pages) == ["", "", "", "no markup", "", ""]
    assert texts(spark, []) == []
    long = "<article>" + "<p>word &amp; word</p>" * 20_000
    assert texts(spark, [("http://c.example", long)] * 2) == ["\n".join(["word & word"] * 20_000)] * 2


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_articles_of_all_pages_are_whole(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    found = {row.page_id: row.text for row in W.main_text_of_pages(spark, folder).collect()}
    pages = read_table(spark, folder, "pages").collect()
    assert len(found) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = [html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in re.split("<p>|</p>|</?h1>", article)]
        assert found[page.page_id].split("\n") == [" ".join(block) for block in blocks if block]
