"""Main text of web pages by two passes over their blocks.

The first pass decides what it can from each block alone: the share of stop words, the length and the share of
link text. The second gives the short blocks in doubt the label of the nearest decided neighbours. Elements that
name their purpose, such as ``nav`` or ``article``, decide for the blocks inside.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnlens.llm.words import each_text

#: The most frequent words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he in is it its not of on or she that the their they this to was were
which will with you
aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht noch oder
sich sie sind und von war wie wird zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils la le les leur mais ne nous ou par pas plus pour qui que sa se
ses son sont sur un une
al como con del el ella entre era esta este ha hay las lo los más muy no para pero por se sin sobre su sus un una y ya
che della di gli i nel per sono
ao da do dos em mais não o os são uma
dat een het niet ook te van voor zijn
""".split())

#: Elements without main text, whatever they hold.
SKIPPED = {"aside", "button", "canvas", "dialog", "footer", "form", "iframe", "menu", "nav", "noscript", "object", "script",
           "select", "style", "svg", "template", "textarea", "title"}
#: Elements that stand within a line; all others start a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "ruby", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var"}
#: Elements that hold nothing.
EMPTY = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in the class, id or role of an element that mark it as not part of the article.
PURPOSE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
           "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "gdpr", "menu",
           "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion",
           "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
           "sponsored", "subscribe", "toolbar"}
#: Beside such a word they tell how a page is laid out, as in ``with-sidebar``.
LAYOUT = {"has", "layout", "left", "no", "open", "right", "with", "without"}

#: Characters of a block that is short, and of one that is long enough to be decided by its stop words.
SHORT, LONG = 60, 140
STOP_SHARE = 0.25
LINK_SHARE = 0.5
#: Elements whose text runs up to their own end tag, whatever marks it holds.
_RAW = {name: re.compile(f"</{name}", re.I) for name in ("iframe", "script", "style", "textarea", "title")}
#: Possessive, so that an unfinished tag is read once only.
_TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PURPOSE_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of each page in place of its markup, as columns text and n_chars.

    Character references are decoded, white space in a block becomes one space and blocks are joined by line ends in
    page order. The text is empty where a page has none or is null; n_chars counts its characters. Existing
    columns text and n_chars are replaced; repeated rows are treated alike.
    """
    others = [F.col(f"`{name}`") for name in pages.columns if name not in (html_col, "text", "n_chars")]
    return pages.select(*others, _extracted(F.col(html_col).cast("string")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


@F.arrow_udf(StringType())
def _extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([page_text(html) for html in each_text(batch)], pa.string())


def page_text(html: str | None) -> str:
    """The main text of one page."""
    page = _Blocks()
    page.read(html or "")
    return "\n".join(block.text for block, keep in zip(page.blocks, _kept_blocks(page.blocks)) if keep)


class Block(NamedTuple):
    text: str
    linked: bool  # most of it is link text
    article: bool  # lies in an element for the main text


class _Blocks:
    """The blocks of a page outside elements that hold no main text. Reading takes time in proportion to the page."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements: list[tuple[str, bool, bool]] = []  # open ones: name, whether left out, whether in an article
        self.names: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.links = self.breaks = 0

    def read(self, html: str) -> None:
        """Take in a whole page. A tag, comment or script that doesn't end takes the rest of the page with it."""
        at, quotes = 0, True
        while 0 <= at < len(html):
            start = html.find("<", at)
            if start != at:
                self.add_text(unescape(html[at:start] if start > 0 else html[at:]))
            if start < 0:
                break
            mark = html[start + 1 : start + 3].lstrip("/")[:1]
            if html.startswith("<!--", start):
                at = html.find("-->", start + 4) + 3
                at = at if at > 2 else -1
            elif mark.isascii() and mark.isalpha():
                found = _TAG.match(html, start) if quotes else None
                if not found:  # a quote without an end: tags end at the next bracket from here on
                    quotes, end = False, html.find(">", start)
                    if end < 0:
                        break
                    found = _TAG.match(re.sub("[\"']", " ", html[start : end + 1]))
                    at = end + 1
                else:
                    at = found.end()
                tag = found[1].lower()
                if html[start + 1] == "/":
                    self.end_tag(tag)
                elif tag in _RAW:
                    end = _RAW[tag].search(html, at)
                    at = end.start() if end else -1
                else:
                    self.start_tag(tag, found[2])
            elif html[start + 1 : start + 2] in ("!", "?", "/") and html[start + 1 : start + 2]:
                at = html.find(">", start) + 1 or -1
            else:
                self.add_text("<")
                at = start + 1
        self.end_block()

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":  # one is white space, two in a row start a new block
            self.breaks += 1
            self.parts.append(" ")
        if tag not in INLINE and tag != "br" or self.breaks > 1:
            self.end_block()
        if tag == "a":
            self.links = 1
        if tag in EMPTY or tag == "br":
            return
        if self.elements and self.elements[-1][0] in ("p", tag) and tag not in INLINE and tag in ("p", "li", "td", "tr", "dt", "dd"):
            self.close_element()
        _, left_out, article = self.elements[-1] if self.elements else ("", False, False)
        names = {part.lower() for value in _PURPOSE_NAMES.findall(attributes) for part in _NAME_PARTS.findall(value)}
        marked = tag not in ("html", "body") and names & PURPOSE and not names & LAYOUT
        if marked or tag in SKIPPED or tag == "header" and not article:
            left_out = True
        if tag not in INLINE or marked:
            self.elements.append((tag, left_out, article or tag in ("article", "main")))
            self.names[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag == "a":
            self.links = 0
        if self.names[tag]:
            while self.close_element() != tag:
                pass

    def close_element(self) -> str:
        tag = self.elements.pop()[0]
        self.names[tag] -= 1
        return tag

    def add_text(self, data: str) -> None:
        if self.elements and self.elements[-1][1]:
            return
        self.parts.append(data)
        if not data.isspace():
            self.breaks = 0
            self.linked += self.links * len(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked > LINK_SHARE * len(text), bool(self.elements and self.elements[-1][2])))
        self.parts, self.linked, self.breaks = [], 0, 0


def _kept_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks are main text. Where a page marks its article, that is all of it but lists of links."""
    if any(block.article for block in blocks):
        linked = [False, *(block.linked for block in blocks), False]
        return [block.article and not (block.linked and (linked[n] or linked[n + 2])) for n, block in enumerate(blocks)]
    stops = [_stop_share(block.text) for block in blocks]
    size = sum(len(block.text) for block in blocks)
    # A page with hardly any stop word is in a language without a list: there length alone decides.
    known = sum(share * len(block.text) for share, block in zip(stops, blocks)) > 0.05 * size
    return _settled([_label(block, share, known) for block, share in zip(blocks, stops)])


def _stop_share(text: str) -> float:
    words = [word.strip(".,;:!?\"'()") for word in text.lower().split()]
    return sum(word in STOP_WORDS for word in words) / len(words)


def _label(block: Block, stops: float, known: bool) -> bool | None:
    """Whether a block alone shows that it is main text; None if in doubt."""
    if block.linked:
        return False
    if len(block.text) >= LONG:
        return stops >= STOP_SHARE or not known
    return True if len(block.text) > SHORT and known and stops >= STOP_SHARE else None


def _settled(labels: list[bool | None]) -> list[bool]:
    """Blocks in doubt take the label of the nearest decided one, of two as near the later; without any they stay."""
    decided = [n for n, label in enumerate(labels) if label is not None]
    if not decided:
        return [True] * len(labels)
    out, at = [], 0
    for n in range(len(labels)):
        while at + 1 < len(decided) and abs(decided[at + 1] - n) <= abs(decided[at] - n):
            at += 1
        out.append(bool(labels[decided[at]]))
    return out
