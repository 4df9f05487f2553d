"""The main text of web pages.

A page is cut into blocks at its block-level tags. Menus, headers, footers,
sidebars, forms, adverts, notices and reader comments are told by their elements
or by what their class or id calls them. The other blocks are judged twice:

1. By themselves. Blocks that are mostly links are boilerplate; long ones with
   many function words are prose. What is short, or shows neither, stays open.
2. By their surroundings. An open block takes the label of the nearest decided
   block, a heading that of the block it introduces.

Where a page marks its article, only blocks inside it count and the article's
edges speak for the text, so that its short, unusual or foreign paragraphs stay.
Without such a mark the page's edges speak against it.

Every page is handled by itself: no shuffle, and memory follows the largest
page. Defined results: null and empty pages, and pages without an article, give
an empty text; broken pages are read to their end, as a browser would.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LONG = 70
"""Characters from which a block is judged by its words."""

DENSE = 0.12
"""Share of function words from which a long block is prose; the lists below are short."""

LINKED = 0.5
"""Share of characters inside links from which a block is navigation."""

# Function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i if in is it its not of on or
she that the their them they this to was we were which who will with would you
aber als am an auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es
für hat ich im in ist mit nach nicht noch oder sich sie sind so über um und von vor war was wie wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou
par pas plus pour qu que qui sa se ses son sont sur un une vous à
al como con de del el ella en entre era es esta este fue ha la las lo los más me no nos o para pero por que se
si sin sobre su sus también un una y ya
""".split())

# Elements whose text is never shown, or is never part of an article.
UNSEEN = frozenset("head title script style noscript template svg canvas iframe object select textarea button".split())
APART = frozenset("nav aside footer form dialog menu".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
BLOCKS = APART | ARTICLES | HEADINGS | frozenset(
    """address blockquote body caption center dd details div dl dt fieldset figcaption figure header hgroup hr html
    legend li ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# Elements whose content is no markup.
RAW = frozenset("script style title textarea iframe noscript".split())

# What pages call, in classes, ids and roles, the parts that are no article, and those that are.
OTHER_PARTS = frozenset("""
ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo
cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager
pagination popup promo promotion recommended related search share sharing sidebar signup social sponsor sponsored
subscribe subscription toolbar topbar widget
""".split())
ARTICLE_PARTS = frozenset("article articlebody content entry main post story".split())

_MARK = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORDS = re.compile(r"\w+")
_COMMENTS = re.compile(r"(\d+ )?(reader |user )?(comments?|kommentare?|commentaires?|comentarios?)( ?\(?\d+\)?)?:?", re.IGNORECASE)


@dataclass
class Block:
    """A block of text; ``inside`` tells how surely it lies in an article: 2 by element, 1 by name, 0 not."""

    text: str
    linked: int
    heading: bool
    item: bool
    apart: bool
    inside: int


@dataclass
class _Open:
    tag: str
    apart: bool
    inside: int


class _Page:
    """Cuts a page into blocks and notes what part of the page each lies in."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open = [_Open("", False, 0)]
        self.unseen, self.links = "", 0
        self.texts: list[str] = []
        self.linked = 0

    def read(self, html: str) -> None:
        """Reads markup once from the left; what never ends hides the rest, as in a browser."""
        at = 0
        while mark := _MARK.search(html, at):
            self._text(html[at : mark.start()])
            if mark[0] == "<!--":
                at = html.find("-->", mark.start() + 2) + 3
            elif mark[0] in ("<!", "<?"):
                at = html.find(">", mark.end()) + 1
            else:
                tag = _TAG.match(html, mark.start())
                if not tag:
                    return
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self._end(name)
                else:
                    self._start(name, tag[3])
                    if name in RAW:
                        end = re.compile(f"</{name}(?![^\\s/>])", re.IGNORECASE).search(html, at)
                        if not end:
                            return
                        at = end.start()
            if at <= mark.start():
                return
        self._text(html[at:])

    def _start(self, tag: str, attrs: str) -> None:
        if self.unseen and not (self.unseen == "head" and tag in BLOCKS):
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.texts.append(" ")
        elif tag in BLOCKS:
            self.unseen = ""
            self.end_block()
            if tag != "hr":
                self.open.append(self._part(tag, {a[1].lower(): a[2] or a[3] or a[4] or "" for a in _ATTRIBUTE.finditer(attrs)}))

    def _part(self, tag: str, attrs: dict[str, str]) -> _Open:
        while tag in ("p", "li", "td", "th", "tr", "dd", "dt") and self.open[-1].tag in ("p", tag):
            self.open.pop()
        around = self.open[-1]
        named = " ".join(attrs.get(a, "") for a in ("class", "id", "role"))
        names = {n.lower() for n in _NAMES.findall(named)}
        hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", "")
        if tag in ARTICLES or tag in ("html", "body"):
            # These may mention their parts by name; single comments can be articles.
            other = "comment" in named.split()
        else:
            other = bool(names & OTHER_PARTS) or any(n.startswith("comment") for n in names)
        apart = tag in APART or hidden or other
        apart = apart or (not around.inside and (tag == "header" or (tag == "div" and "header" in names)))
        inside = 2 if tag in ARTICLES else 1 if tag in ("div", "section", "td") and names & ARTICLE_PARTS else 0
        return _Open(tag, around.apart or apart, max(around.inside, inside))

    def _end(self, tag: str) -> None:
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.end_block()
            at = next((i for i in range(len(self.open) - 1, max(0, len(self.open) - 200), -1) if self.open[i].tag == tag), 0)
            if at:
                del self.open[at:]

    def _text(self, data: str) -> None:
        if data and not self.unseen:
            data = unescape(data)
            self.texts.append(data)
            self.linked += self.links * len(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            part = self.open[-1]
            heading = part.tag in HEADINGS
            if heading and _COMMENTS.fullmatch(text) and len(self.open) > 2:
                part.apart = self.open[-2].apart = True  # all that follows in the same part, too
            self.blocks.append(Block(text, self.linked, heading, any(o.tag == "li" for o in self.open[-3:]), part.apart, part.inside))
        self.texts, self.linked = [], 0


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in its order."""
    page = _Page()
    page.read(html)
    page.end_block()
    return page.blocks


def _label(block: Block) -> bool | None:
    """Whether a block is text by itself, or None where that is open."""
    if block.apart:
        return False
    if block.linked >= LINKED * len(block.text):
        return False if block.item or not block.inside else None
    if len(block.text) < LONG:
        return None
    words = _WORDS.findall(block.text.lower())
    if sum(w in FUNCTION_WORDS for w in words) >= DENSE * len(words):
        return True
    return None if block.inside else False


def text_blocks(blocks: list[Block]) -> Iterator[Block]:
    """The blocks that make up the main text."""
    level = max((b.inside for b in blocks if not b.apart), default=0)
    blocks = [b for b in blocks if not level or (b.inside >= level and not b.apart)]
    labels = [_label(b) for b in blocks]
    n, edge = len(blocks), level > 0
    # The nearest decided block on each side, with its distance.
    after, last = [(edge, 0)] * n, (edge, n)
    for i in range(n - 1, -1, -1):
        after[i] = last[0], last[1] - i
        last = last if labels[i] is None else (labels[i], i)
    last = (edge, -1)
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            before, (next_label, distance) = (last[0], i - last[1]), after[i]
            nearer = before[0] if before[1] < distance else next_label if distance < before[1] else edge
            label = next_label if block.heading or before[0] == next_label else nearer
        else:
            last = (label, i)
        if label:
            yield block


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(lambda html: "\n".join(b.text for b in text_blocks(page_blocks(html))) if html else "")


def main_text(html: str | Column) -> Column:
    """The main text of a column of pages, one line for each block."""
    return _main_text(html)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text and its length for every page under ``location``."""
    pages = spark.read.parquet(f"{location}/pages.parquet")
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("bigint"))
