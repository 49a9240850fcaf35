"""Extract the main text of web pages and remove what a site repeats on its pages.

The text of a page is the article without the parts that HTML itself marks as
something else: menus, footers, forms and so on.  Subtrees of elements are hashed and
counted for each host; one that recurs on many pages of its host is a template of the
site and is deleted wherever it stands.  A plain block of text is never a template:
an article may well quote what others say.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefeat.config import run_dir, write_table
from sparsefeat.llm.common import salted_join
from sparsefeat.llm.urls import host_and_path

#: Elements whose content isn't text of the article.
LEFT_OUT = set("nav header footer aside form button select option textarea dialog template iframe object "
               "svg canvas audio video map menu".split())
#: Elements whose content isn't markup; it is skipped up to their end tag.
RAW = set("script style noscript title xmp noembed noframes".split())
#: Class names, ids and roles that say the same.
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar comment comments disqus respond footer header masthead related "
    "share sharing social newsletter subscribe signup popup modal widget complementary contentinfo".split())
#: Words that may stand beside those in a compound name, such as ``site-header`` or ``comment-list``.
NEUTRAL_WORDS = set(
    "area bar block bottom box button buttons container global group inner item items left link links list main "
    "outer page right section site slot top unit wrap wrapper".split())
#: Elements that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose names tell how text looks, such as ``<tr class="header">``, not whether it belongs.
UNNAMED = HEADINGS | set("html body article main table thead tbody tfoot tr td th caption figcaption pre "
                         "blockquote dl dt dd".split())
#: Plain blocks of text; the other block elements can be templates.
TEXT_BLOCKS = UNNAMED - {"table", "dl"} | {"p", "li", "address"}

_OPEN = re.compile(r"<(?:(!--)|([!?])|(/?)([a-z][a-z0-9:-]*))", re.I)
_QUOTE_OR_END = re.compile(r"""=\s*+(["'])|>""")
_ATTRIBUTE = re.compile(r"""(?<![^\s/"'])([^\s=/"'>]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_RAW_ENDS = {tag: re.compile(rf"</{tag}(?![a-z0-9:-])", re.I) for tag in RAW}

#: A subtree is a template if it is on so many different pages of its host, however large the host is.
TEMPLATE_PAGES = 10


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """All markup as ``(start, end, closing, tag, attributes)``, without a tag where it is a comment or raw.

    Every character is passed a bounded number of times.  Where a quoted value never ends,
    quotes are ignored from there on, and a last ``<`` without a ``>`` is text.
    """
    at, quotes = 0, True
    while found := _OPEN.search(page, at):
        start, tag = found.start(), (found[4] or "").lower()
        if found[1]:
            end = page.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, False, "", ""
            continue
        end = found.end()
        while tag and quotes and (mark := _QUOTE_OR_END.search(page, end)) and mark[1]:
            end = page.find(mark[1], mark.end()) + 1
            quotes = end > 0
        if tag and quotes and not mark:
            quotes = False
        end = page.find(">", end if quotes else found.end())
        if end < 0:
            return
        at = end + 1
        if tag in RAW:
            if not found[3]:
                closed = _RAW_ENDS[tag].search(page, at)
                at = closed.start() if closed else len(page)
            tag = ""
        yield start, at, bool(found[3]), tag, page[found.end():end]


def _names(tag: str, attributes: str) -> set[str]:
    """The classes and roles of an element, and its id unless that is an anchor in the text."""
    read = ("class", "role") if tag in TEXT_BLOCKS else ("class", "role", "id")
    return {name for key, *value in _ATTRIBUTE.findall(attributes) if key.lower() in read
            for name in "".join(value).lower().split()}


def _is_left_out(name: str) -> bool:
    """Whether a whole name says so: ``site-header`` does, ``has-sidebar`` and ``social-policy`` don't."""
    words = set(re.findall("[a-z]{2,}", name))
    return bool(words & LEFT_OUT_NAMES) and words <= LEFT_OUT_NAMES | NEUTRAL_WORDS


@dataclass
class _Element:
    tag: str
    out: int                   # the innermost left-out element that it stands in or is, or -1
    article: int               # which of the page's articles or main elements it is part of, or -1
    holds_article: bool = False
    digest: "hashlib._Hash" = field(default_factory=lambda: hashlib.blake2b(digest_size=8))
    blocks: list[int] = field(default_factory=list)   # those that no smaller possible template holds


@dataclass
class _LeftOut:
    kind: str                  # "tag", "name" or "form"
    above: int                 # the next left-out element around it, or -1
    surrounds: bool = False    # whether it is merely laid around the page's text


@dataclass
class _Block:
    text: str
    tag: str
    article: int
    out: int
    tree: int | None = None    # hash of the smallest possible template around it


def _main_text(blocks: list[_Block], left_out: list[_LeftOut]) -> list[_Block]:
    """Choose the blocks by where they stand, never by their length.

    The articles and main elements outside left-out elements are the text.  If there are
    none, an article in an element left out by its name still counts if no other heading
    or paragraph precedes it; unless it has the page's heading, text outside is kept too.
    """
    def free() -> list[bool]:
        inside = [False] * len(left_out)
        for i, element in enumerate(left_out):
            inside[i] = element.surrounds and (element.above < 0 or inside[element.above])
        return [b.out < 0 or inside[b.out] for b in blocks]

    text = list(compress(blocks, free()))
    articles = [b for b in text if b.article >= 0]
    if articles or len(text) == len(blocks):
        return articles or text
    sure = [False] * len(left_out)
    for i, element in enumerate(left_out):
        sure[i] = element.kind == "tag" or element.above >= 0 and sure[element.above]
    for block, outside in zip(blocks, free()):
        if outside and (block.tag == "p" or block.tag in HEADINGS):
            return text
        if block.article >= 0 and not outside and not sure[block.out]:
            break
    else:
        return text
    around = block.out
    while around >= 0:
        left_out[around].surrounds, around = True, left_out[around].above
    text = list(compress(blocks, free()))
    articles = [b for b in text if b.article >= 0]
    return articles if any(b.tag == "h1" for b in articles) else text


def parse(page: str) -> list[tuple[str, int | None]]:
    """The blocks of the main text in page order, each with the hash of the smallest subtree around it.

    Only subtrees that could be templates of the site count.  If a larger one recurs, so does
    the smallest in it, so that one hash is enough.  The time taken grows with the page's length.
    """
    stack = [_Element("", -1, -1, True)]
    opened: Counter[str] = Counter()
    left_out: list[_LeftOut] = []
    blocks: list[_Block] = []
    line: list[str] = []
    articles = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            top = stack[-1]
            top.digest.update(text.encode("utf-8", "surrogatepass") + b"\n")
            top.blocks.append(len(blocks))
            blocks.append(_Block(text, top.tag, top.article, top.out))

    def leave(depth: int) -> None:
        end_block()
        while len(stack) > depth:
            element = stack.pop()
            opened[element.tag] -= 1
            digest = element.digest.digest()
            stack[-1].digest.update(element.tag.encode() + b"<" + digest)
            if element.holds_article:
                stack[-1].holds_article = True  # it is no template, even if whole pages recur
            elif element.tag in TEXT_BLOCKS:
                if len(stack[-1].blocks) < len(element.blocks):
                    stack[-1].blocks, element.blocks = element.blocks, stack[-1].blocks
                stack[-1].blocks += element.blocks
            else:
                for i in element.blocks:
                    blocks[i].tree = int.from_bytes(digest, "big", signed=True)

    at = 0
    for start, end, closing, tag, attributes in _tags(page):
        line.append(page[at:start])
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                line.append(" ")
            continue
        if closing:
            if opened[tag]:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            else:
                end_block()
            continue
        end_block()
        if tag in VOID:
            continue
        if stack[-1].tag == "p" or stack[-1].tag in HEADINGS or stack[-1].tag == tag in ("li", "dt", "dd", "td", "th",
                                                                                         "tr"):
            leave(len(stack) - 1)  # these end where the next block begins
        names = _names(tag, attributes) if "=" in attributes else set()
        out, article = stack[-1].out, stack[-1].article
        own = tag in ("article", "main") or "main" in names
        if tag == "main":
            out = -1
        elif tag in LEFT_OUT or tag not in UNNAMED and not own and any(map(_is_left_out, names)):
            left_out.append(_LeftOut("form" if tag == "form" else "tag" if tag in LEFT_OUT else "name", out))
            out = len(left_out) - 1
        if own:
            article, articles = articles, articles + 1
        if own or tag == "h1":
            form = out
            while form >= 0 and left_out[form].kind == "form" and not left_out[form].surrounds:
                left_out[form].surrounds, form = True, left_out[form].above
        opened[tag] += 1
        stack.append(_Element(tag, out, article, tag in ("article", "main")))
    line.append(page[at:])
    leave(1)
    return [(b.text, b.tree) for b in _main_text(blocks, left_out)]


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` as ``(page_id, url, text)``.

    Blocks are joined by one newline.  A null or empty page has an empty text.  Pages
    without an address share one nameless host.  Rows that are repeated are each
    returned; other columns are ignored.
    """
    spark = pages.sparkSession
    schema = "page_id long, url string, texts array<string>, trees array<long>"

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [parse(page or "") for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"),
                     pa.array([[t for t, _ in blocks] for blocks in found], pa.list_(pa.string())),
                     pa.array([[tree for _, tree in blocks] for blocks in found], pa.list_(pa.int64()))],
                    ["page_id", "url", "texts", "trees"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(parsed, schema)
    stored = write_table(rows.withColumn("row", F.monotonically_increasing_id())
                         .withColumn("host", host_and_path(F.col("url"))[0]),
                         f"{run_dir(spark, 'pages')}/blocks")
    # Copies of a page count once, so that what they hold doesn't pass for a template.
    trees = stored.select("row", "host", F.xxhash64("texts").alias("page"),
                          F.explode(F.array_distinct(F.array_compact("trees"))).alias("tree"))
    templates = (trees.select("host", "tree", "page").distinct().groupBy("host", "tree").agg(F.count("*").alias("n"))
                 .filter(F.col("n") >= TEMPLATE_PAGES).select("host", "tree"))
    repeated = (salted_join(trees, templates, ["host", "tree"], "row", "inner")
                .groupBy("row").agg(F.collect_set("tree").alias("templates")))
    # Most pages have no element in their text that could be a template; they need no join.
    inner = F.size(F.array_compact("trees")) > 0
    kept = F.transform(
        F.filter(F.arrays_zip("texts", "trees"), lambda b: b["trees"].isNull() | ~F.array_contains("templates", b["trees"])),
        lambda b: b["texts"])
    plain = stored.filter(~inner).select("page_id", "url", "texts")
    rest = (stored.filter(inner).join(repeated, "row", "left")
            .withColumn("templates", F.coalesce("templates", F.array().cast("array<long>")))
            .select("page_id", "url", kept.alias("texts")))
    return plain.unionByName(rest).select("page_id", "url", F.array_join("texts", "\n").alias("text"))
