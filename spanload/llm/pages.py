"""Main text of web pages by a decision tree over flat text blocks.

A page is cut into blocks at its block-level tags. How many words a block has, how many of
them are links, the same of its neighbours and where it stands tell main text from menus,
adverts and the like. The tree that decides is trained on the labelled blocks below. It asks
for words and links first, and for the names of the parts of a page where those don't settle it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tags that begin a new block.
BLOCK_TAGS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
#: Tags whose text is never shown as text.
HIDDEN_TAGS = set("head script style noscript template iframe object svg canvas audio video select textarea button datalist title".split())
ASIDE_TAGS = set("nav aside footer form menu dialog header".split())
#: Tags whose start ends an element of the second list that was left open, but not beyond one of the third.
IMPLIED_ENDS = [
    (BLOCK_TAGS, {"p"}, {"table", "button"}),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th"}, {"table", "tr"}),
    ({"tr"}, {"tr"}, {"table"}),
    ({"tbody", "tfoot", "thead"}, {"tbody", "tfoot", "thead"}, {"table"}),
    ({"a"}, {"a"}, {"table"}),
]
#: Where a part stands and what it is made of, as words that class names join to its own name.
_PLACE = r"(?:(?:site|main|global|top|bottom|left|right|primary|secondary|mobile|google)[-_]+)*"
_OWNER = r"(?:(?:page|post|entry|article)[-_]+)?"
_FORM = r"(?:[-_]+(?:buttons?|links?|bars?|box|lists?|items?|menus?|containers?|wrappers?|areas?|sections?|blocks?|posts?|articles?|banners?|forms?|top|bottom|left|right|widgets?|\d+))*"
HEADER_NAMES = re.compile(rf"{_PLACE}(?:headers?|masthead){_FORM}", re.I)
#: Whole names in a class, id or role that stand for a part beside the main text.
ASIDE_NAMES = re.compile(
    rf"{_PLACE}{_OWNER}(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|banners?|nav|navbar|navigation|menus?|breadcrumbs?|"
    r"sidebars?|footers?|cookies?|consent|gdpr|notices?|popups?|modal|share|sharing|social|"
    rf"related|recommended|newsletter|subscribe|signup|login|search|pagination|pager|toolbar|widgets?|complementary|contentinfo){_FORM}",
    re.I,
)
#: The same for what readers wrote, which stands in elements of any kind.
COMMENT_NAMES = re.compile(rf"{_PLACE}{_OWNER}(?:user[-_]+|reader[-_]+)?(?:comments?|replies|reply|disqus)(?:[-_]+(?:body|content|text|thread|respond))?{_FORM}", re.I)
BLANKS = re.compile(r"[\s\x1c-\x1f]+")

FEATURES = ("beside", "article", "heading", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Words and links of typical neighbours: none, a menu entry, a short line, a paragraph.
NEIGHBOURS = ((0, 0.0), (2, 1.0), (6, 0.0), (60, 0.0))

#: Blocks that are judged alike whatever their neighbours: the first five features, and 1 for main text.
SURE = (
    # menus, adverts, headers, footers, notices, forms and comments in marked parts of a page
    (1, 0, 0, 2, 1.0, 0), (1, 0, 0, 9, 0.0, 0), (1, 0, 1, 2, 0.0, 0), (1, 0, 0, 45, 0.1, 0), (1, 0, 0, 120, 0.0, 0),
    (1, 1, 0, 3, 1.0, 0), (1, 1, 0, 12, 0.0, 0), (1, 1, 1, 1, 0.0, 0), (1, 1, 0, 45, 0.0, 0), (1, 1, 0, 150, 0.02, 0),
    # headings and paragraphs of any length within an article
    (0, 1, 1, 1, 0.0, 1), (0, 1, 1, 9, 0.0, 1), (0, 1, 0, 1, 0.0, 1), (0, 1, 0, 1, 1.0, 1), (0, 1, 0, 5, 1.0, 1), (0, 1, 0, 25, 0.9, 1), (0, 1, 0, 12, 0.0, 1),
    (0, 1, 0, 3, 0.0, 1), (0, 1, 0, 4, 0.3, 1), (0, 1, 0, 6, 0.0, 1), (0, 1, 1, 3, 0.0, 1),
    (0, 1, 0, 30, 0.4, 1), (0, 1, 0, 60, 0.0, 1), (0, 1, 0, 140, 0.05, 1),
    # pages without marked parts: paragraphs, and lists of links
    (0, 0, 0, 18, 0.0, 1), (0, 0, 0, 40, 0.2, 1), (0, 0, 0, 90, 0.1, 1),
    (0, 0, 0, 1, 1.0, 0), (0, 0, 0, 4, 0.8, 0), (0, 0, 0, 20, 0.9, 0), (0, 0, 0, 40, 0.8, 0),
)

#: Short lines outside marked parts, which their neighbours decide: all features, and 1 for main text.
UNSURE = (
    (0, 0, 1, 3, 0.0, 2, 1.0, 60, 0.0, 1), (0, 0, 1, 6, 0.0, 60, 0.0, 60, 0.0, 1), (0, 0, 1, 4, 0.0, 6, 0.0, 60, 0.0, 1),
    (0, 0, 1, 3, 0.0, 0, 0.0, 60, 0.0, 1), (0, 0, 0, 1, 0.0, 60, 0.0, 60, 0.0, 1), (0, 0, 0, 6, 0.0, 60, 0.0, 60, 0.0, 1),
    (0, 0, 0, 1, 0.0, 40, 0.0, 30, 0.1, 1), (0, 0, 1, 2, 0.0, 60, 0.0, 2, 1.0, 0), (0, 0, 1, 2, 0.0, 2, 1.0, 2, 1.0, 0),
    (0, 0, 0, 4, 0.0, 2, 1.0, 2, 1.0, 0), (0, 0, 0, 5, 0.0, 60, 0.0, 0, 0.0, 0), (0, 0, 0, 3, 0.0, 0, 0.0, 2, 1.0, 0),
    (0, 0, 0, 6, 0.0, 2, 1.0, 6, 0.0, 0), (0, 0, 0, 5, 0.2, 60, 0.0, 2, 1.0, 0), (0, 0, 0, 2, 0.0, 6, 0.0, 0, 0.0, 0),
    (0, 0, 0, 1, 0.0, 2, 1.0, 2, 1.0, 0), (0, 0, 0, 1, 0.0, 60, 0.0, 0, 0.0, 0), (0, 0, 1, 1, 0.0, 2, 1.0, 6, 0.0, 0),
)
LABELLED = [(*x[:5], *before, *after, x[5]) for x in SURE for before in NEIGHBOURS for after in NEIGHBOURS] + list(UNSURE)


class Node(NamedTuple):
    """A question (feature at most value: left, else right), or an answer if there is no feature."""

    feature: int | None
    value: float
    left: Node | None = None
    right: Node | None = None


#: How much purer than by words or links the labels must get for the tree to ask for a mark.
MARKS, MARK_FACTOR = 2, 10


def grow(rows: np.ndarray, labels: np.ndarray) -> Node:
    """A decision tree that splits where the labels get purest, until each leaf has one label."""
    share = labels.mean()
    whole = labels.size * share * (1 - share)
    best, where = 0.0, None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for v in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= v
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            gain = (whole - impurity) / (MARK_FACTOR if f < MARKS else 1)
            if gain > best + 1e-12:
                best, where = gain, (f, float(v), low)
    if share in (0, 1) or where is None:
        return Node(None, float(share))
    f, v, low = where
    return Node(f, v, grow(rows[low], labels[low]), grow(rows[~low], labels[~low]))


def train(labelled: list[tuple] = LABELLED) -> Node:
    table = np.array(labelled, float)
    return grow(table[:, :-1], table[:, -1])


def is_main(tree: Node, features: tuple) -> bool:
    while tree.feature is not None:
        tree = tree.left if features[tree.feature] <= tree.value else tree.right
    return tree.value >= 0.5


class Block(NamedTuple):
    text: str
    words: int
    links: float
    beside: bool
    article: bool
    heading: bool
    named: bool


class Blocks(HTMLParser):
    """Collects the text blocks of a page, however badly its tags are nested or cut off."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []  # tag, and what it makes of its text
        self.count: Counter = Counter()  # open elements by tag
        self.parts: list[str] = []
        self.link_words = 0
        self.marks = [0]  # the open elements beside the main text, by number
        self.around = {0: 0}  # the marked element around each
        self.inner: list[int] = []  # the innermost marked element of each block
        self.articles: list[list[int]] = []  # the marked element around each article, and its words
        self.open_articles: list[int] = []
        self.within = dict.fromkeys(("hidden", "beside", "named", "comment", "article", "heading", "link"), 0)
        self.feed(html)
        self.close()
        self.end_block()
        self.clear_marks_around_article()

    def clear_marks_around_article(self) -> None:
        """What contains the article isn't beside it: one with more words than all unmarked text."""
        mark, words = max((a for a in self.articles if a[0]), key=lambda a: a[1], default=(0, 0))
        if words > sum(b.words * (1 - b.links) for b in self.blocks if not b.beside):
            clear = set()
            while mark:
                clear.add(mark)
                mark = self.around[mark]
            self.blocks = [b._replace(beside=b.beside and m not in clear) for b, m in zip(self.blocks, self.inner)]

    def end_block(self) -> None:
        if self.parts:
            text = BLANKS.sub(" ", "".join(self.parts)).strip()
            if text:
                words = text.count(" ") + 1
                self.blocks.append(Block(text, words, min(1.0, self.link_words / words), *self.standing()))
                self.inner.append(self.marks[-1])
                if self.open_articles and self.articles[self.open_articles[-1]][0] == self.marks[-1]:
                    self.articles[self.open_articles[-1]][1] += words
        self.parts, self.link_words = [], 0

    def standing(self) -> tuple[bool, bool, bool, bool]:
        """Whether text here is beside the main text, in an article, a heading, and beside it by names alone."""
        sure = self.within["beside"] + self.within["comment"] > 0
        named = self.within["named"] > 0
        return sure or named, self.within["article"] > 0, self.within["heading"] > 0, named and not sure

    def role(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in HIDDEN_TAGS:
            return "hidden"
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()] if tag not in ("html", "body") else []
        if any(map(COMMENT_NAMES.fullmatch, names)):
            return "comment"
        if tag in ("article", "main"):
            return "" if self.within["comment"] else "article"
        if tag == "header" and self.within["article"]:
            return ""
        if tag in ASIDE_TAGS:
            return "beside"
        if any(ASIDE_NAMES.fullmatch(n) or not self.within["article"] and HEADER_NAMES.fullmatch(n) for n in names):
            return "named"
        return "heading" if re.fullmatch("h[1-6]", tag) else "link" if tag == "a" else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for starts, ends, limits in IMPLIED_ENDS:
            if tag in starts and any(self.count[t] for t in ends):
                self.end_implied(ends, limits)
        if tag == "br":
            self.parts.append(" ")
        if tag == "body":  # a head that was left open ends here
            while self.open and self.open[-1][0] != "html":
                self.pop()
        if tag not in VOID_TAGS:
            role = self.role(tag, attrs)
            self.open.append((tag, role))
            self.count[tag] += 1
            if role:
                self.within[role] += 1
            if role in ("beside", "named", "comment"):
                self.around[len(self.around)] = self.marks[-1]
                self.marks.append(len(self.around) - 1)
            elif role == "article":
                self.open_articles.append(len(self.articles))
                self.articles.append([self.marks[-1], 0])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def end_implied(self, ends: set[str], limits: set[str]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.open[depth][0]
            if tag in limits:
                return
            if tag in ends:
                while len(self.open) > depth:
                    self.pop()
                return

    def pop(self) -> str:
        tag, role = self.open.pop()
        self.count[tag] -= 1
        if role:
            self.within[role] -= 1
        if role in ("beside", "named", "comment"):
            self.marks.pop()
        elif role == "article":
            self.open_articles.pop()
        return tag

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.count[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.within["hidden"]:
            self.parts.append(data)
            if self.within["link"]:
                self.link_words += len(data.split())


def chosen(blocks: list[Block], tree: Node) -> list[str]:
    around = [(0, 0.0), *((b.words, b.links) for b in blocks), (0, 0.0)]
    return [
        b.text for i, b in enumerate(blocks) if is_main(tree, (b.beside, b.article, b.heading, b.words, b.links, *around[i], *around[i + 2]))
    ]


def main_text(html: str | None, tree: Node) -> str:
    """The blocks of main text in page order, joined by single blanks. If names set all of it
    aside, they mislead, and words and links alone decide."""
    blocks = Blocks(html).blocks if html else []
    found = chosen(blocks, tree)
    if not found and any(b.named for b in blocks):
        found = chosen([b._replace(beside=b.beside and not b.named) for b in blocks], tree)
    return " ".join(found)


def extract(html: Column) -> Column:
    """The main text of each whole page; empty for a null, an empty page or one without main text."""
    tree = train()

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p, tree) for p in pages], dtype="object")

    return texts(html)
