"""Main texts of web pages, on pages made up here."""

import random
import time
from html.parser import HTMLParser

import pytest

from sparsefeat.config import write_table
from sparsefeat.llm import pages, queries


def text(page):
    return "\n".join(t for t, _ in pages.parse(page))


LEGAL = "<p>" + "Legal notice " * 40 + "</p>"


@pytest.mark.parametrize("page, expected", [
    (f"<div class='has-sidebar'><article><p>News</p></article></div>{LEGAL}", "News"),
    (f"<div class='sidebar'><article><h1>News</h1></article></div>{LEGAL}", "News"),
    ("<div class='sidebar'><article>News</article></div><div>More</div>", "News\nMore"),
    ("<p>Story</p><div class='sidebar'><article><h1>Teaser</h1></article></div>", "Story"),
    ("<form><h1>Story</h1><p>Text</p></form>", "Story\nText"),
    ("<p>Story</p><form><p>Your name</p></form>", "Story"),
])
def test_structure_decides_and_not_length(page, expected):
    assert text(page) == expected


def test_sections_of_an_article_stay():
    assert text("<article><h2 id='related-work'>Related work</h2><h2 class=header id=comments>Comments</h2>"
                "<div class='social-policy'>Policy</div><p data-role='header' title='class=ad'>Head</p>"
                "<table><tr class='header'><td>Yes<td>No</table></article>"
                ) == "Related work\nComments\nPolicy\nHead\nYes\nNo"


@pytest.mark.parametrize("names", ["class=ad", "class='wide ad'", "id='ad-300x250'", "class=comment-list", "id=comments",
                                   "class='site-header'", "role=navigation", "CLASS=Cookie-Banner"])
def test_named_parts_are_left_out(names):
    assert text(f"<article><p>Story</p><div {names}><p>other</p></div></article>") == "Story"


@pytest.mark.parametrize("page, expected", [
    ("5 < 6 & a <b", "5 < 6 & a <b"), ("a <!-- <p>x --> b<!-->c", "a bc"), ("<p title='a > b'>x", "x"),
    ("<p title='a>x</p><p>y", "x\ny"), ("<SCRIPT>'<p>no'</Script >yes", "yes"), ("<script>never closed", ""),
    ("a&nbsp;&amp;&#233;<br>b", "a &é b"), ("</div></p>x</i>", "x"),
])
def test_odd_markup(page, expected):
    assert text(page) == expected


@pytest.mark.parametrize("page", [
    "<div>" * 100_000 + "x", "<div class=ad>" * 100_000, "<article>" * 100_000 + "x", "<div>a" * 100_000,
    '<a x="' * 100_001 + ">", "<a x=\"' " * 50_001 + "y", "<a " * 100_000, "<!" * 100_000, "<!--" * 100_000,
    "<div>" * 50_000 + "</p></span></section>" * 50_000, "<script>" + "</script " * 100_000,
    "<form>" * 50_000 + "<h1>a</h1>" * 50_000, "<div " + "a" * 300_000 + " b=c>",
], ids=range(13))
def test_time_grows_with_the_length(page):
    started = time.perf_counter()
    pages.parse(page)
    assert time.perf_counter() - started < 20


class Plain(HTMLParser):
    """The text of the page's only article, read with the standard parser."""

    def __init__(self):
        super().__init__()
        self.inside, self.out, self.blocks = False, 0, [""]

    def handle_starttag(self, tag, attributes):
        self.inside |= tag == "article"
        if tag in ("nav", "aside"):
            self.out += 1
        if tag in ("p", "h1", "li", "div", "article"):
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        if tag in ("nav", "aside"):
            self.out -= 1
        if tag in ("p", "h1", "li", "div", "article"):
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside and not self.out:
            self.blocks[-1] += data


def restated(page):
    parser = Plain()
    parser.feed(page or "")
    parser.close()
    return "\n".join(" ".join(b.split()) for b in parser.blocks if b.strip())


def test_registered_query_against_the_standard_parser(spark, scratch):
    rng = random.Random(5)

    def part(depth):
        word = f"w{rng.randrange(10**6)}"
        inner = part(depth - 1) if depth else word
        return rng.choice([f"<p>{word} <b>{word}</b>x</p>", f"<h1>{word} &amp; é</h1>", f"<div>{inner}</div>", f"<ul><li>{word}</ul>",
                           f"<nav>{word}</nav>", f"<aside><p>{word}</p></aside>", f"<p>a\n {word}<br> b</p>", f"<div>{word}{inner}</div>"])

    rows = [(i, f"http://a.com/{i}", "<body><nav>menu</nav><article>" + "".join(part(4) for _ in range(rng.randrange(1, 9)))
             + "</article><footer>f</footer>", "x", "y") for i in range(200)]
    rows += [rows[0], (None, None, None, None, None), (201, "x", "", "x", "y")]
    schema = "page_id long, url string, html string, text string, tree string"
    write_table(spark.createDataFrame(rows, schema), f"{scratch}/pages.parquet")
    found = sorted(map(tuple, queries.page_texts(spark, scratch).collect()), key=str)
    assert found == sorted(((i, url, restated(html), len(restated(html))) for i, url, html, *_ in rows), key=str)


def test_no_pages(spark):
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
