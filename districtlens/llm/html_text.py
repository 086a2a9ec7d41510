"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is cut into flat blocks of text. Each block is described by its own word count and link density,
those of the blocks before and after it, and where it stands (inside an article, inside an element that
is marked as something else). A decision tree fitted on a small labelled table of blocks then tells
article text from the rest. Word counts alone can't tell a one-sentence advert from a one-sentence
paragraph, which is why the place is among the features.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that browsers read as raw text, up to the end of the page if they aren't closed.
RAW = "script|style|title|textarea|noscript|iframe"
# Elements with markup that isn't shown. Without an end tag they hide nothing.
HIDDEN = "template|annotation-xml|annotation"
# Page elements that can't stand in a drawing, so that an unclosed one ends before them.
PAGE = (
    "html|body|article|main|section|header|footer|nav|aside|div|p|h[1-6]|ul|ol|li|dl|dt|dd|table|thead|tbody|tfoot|tr|td|th"
    "|blockquote|pre|figure|figcaption|form|button|label|span|b|i|em|strong|code|small|sub|sup|u|br|hr|img"
)
ATTRIBUTES = r"(?:[^>\"'/]++|\"[^\"]*\"|'[^']*'|/(?!>))*+"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])(?:.*?</\1(?=[\s/>])[^>]*>|.*\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?:{HIDDEN})(?=[\s>]){ATTRIBUTES}>.*?</(?:{HIDDEN})\s*>"
    rf"|<svg(?=[\s/>]){ATTRIBUTES}(?:/>|>(?:[^<]++|<(?!/svg\b|/?(?:{PAGE})[\s/>]))*+(?:</svg\s*>)?)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle "
    "mpadded mphantom mtable mtr mtd".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OPTIONAL_END = frozenset("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6".split())
CONTENT = frozenset(("article", "main"))
OTHER = frozenset("nav aside footer form button select dialog menu".split())
HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Words in class names and the like that say what an element holds. The first count anywhere in a name, the second
# where the name ends in them ("post-comments", not "comment-culture"), as do the third, which only make it likely.
ALWAYS_OTHER = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo disqus cookie cookies consent newsletter "
    "complementary contentinfo".split()
)
NAMED_OTHER = frozenset(
    "banner sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments reply replies notice popup modal "
    "subscribe subscription footer".split()
)
LIKELY_OTHER = frozenset("share sharing social related widget login signup search".split())
# Words for the shape of an element, which say nothing about what it holds.
SHAPES = frozenset(
    "area bar block body bottom box button buttons card column container content group inner item items left link links "
    "list outer overlay panel right row section slot text title top wrap wrapper".split()
)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "content", "marked")

# Blocks labelled by hand, in the order of FEATURES, and 1 for article text. "content" is 1 inside an article
# element, 0 outside one, and 0.5 on pages that have none. "marked" is 1 in an element for something else and 0.5 in
# one whose name makes that likely.
LABELLED_BLOCKS = (
    (9, 0.0, 12, 0.0, 60, 0.0, 1.0, 0, 1),
    (60, 0.0, 9, 0.0, 45, 0.0, 1.0, 0, 1),
    (45, 0.1, 60, 0.0, 2, 0.0, 1.0, 0, 1),
    (1, 0.0, 45, 0.0, 8, 0.0, 1.0, 0, 1),
    (3, 1.0, 50, 0.0, 40, 0.0, 1.0, 0, 1),
    (2, 0.0, 3, 0.0, 5, 0.0, 1.0, 0, 1),
    (400, 0.0, 9, 0.0, 8, 0.0, 1.0, 0, 1),
    (12, 0.5, 30, 0.2, 25, 0.0, 1.0, 0, 1),
    (5, 1.0, 20, 0.0, 10, 0.0, 1.0, 0, 1),
    (24, 0.8, 12, 0.0, 12, 0.1, 1.0, 0, 1),
    (2, 1.0, 6, 0.0, 1, 0.0, 1.0, 0, 1),
    (4, 1.0, 5, 1.0, 4, 1.0, 1.0, 0, 0),
    (3, 1.0, 4, 1.0, 6, 1.0, 1.0, 0, 0),
    (25, 0.0, 12, 0.5, 9, 0.0, 1.0, 1, 0),
    (3, 1.0, 25, 0.0, 4, 1.0, 1.0, 1, 0),
    (80, 0.0, 40, 0.0, 60, 0.0, 1.0, 1, 0),
    (15, 0.0, 60, 0.0, 15, 0.0, 1.0, 1, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 0.0, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0.0, 1, 0),
    (1, 1.0, 1, 1.0, 9, 0.0, 0.0, 1, 0),
    (8, 0.0, 1, 1.0, 10, 0.0, 0.0, 1, 0),
    (12, 0.0, 300, 0.0, 0, 0.0, 0.0, 1, 0),
    (90, 0.0, 12, 0.0, 70, 0.0, 0.0, 1, 0),
    (40, 0.0, 4, 1.0, 9, 0.0, 0.0, 0, 0),
    (5, 0.0, 1, 1.0, 10, 0.0, 0.0, 0, 0),
    (7, 0.9, 300, 0.0, 6, 1.0, 0.0, 0, 0),
    (14, 0.1, 200, 0.0, 0, 0.0, 0.0, 0, 0),
    (1, 1.0, 0, 0.0, 2, 1.0, 0.5, 0, 0),
    (2, 1.0, 1, 1.0, 2, 1.0, 0.5, 0, 0),
    (2, 1.0, 2, 1.0, 8, 0.0, 0.5, 0, 0),
    (6, 0.8, 40, 0.0, 5, 0.9, 0.5, 0, 0),
    (12, 0.9, 8, 1.0, 14, 0.9, 0.5, 0, 0),
    (30, 0.7, 9, 0.9, 25, 0.8, 0.5, 0, 0),
    (8, 0.0, 2, 1.0, 55, 0.0, 0.5, 0, 1),
    (55, 0.0, 8, 0.0, 70, 0.1, 0.5, 0, 1),
    (70, 0.1, 55, 0.0, 30, 0.0, 0.5, 0, 1),
    (30, 0.0, 70, 0.1, 6, 0.9, 0.5, 0, 1),
    (18, 0.2, 35, 0.0, 22, 0.0, 0.5, 0, 1),
    (5, 0.0, 60, 0.0, 50, 0.0, 0.5, 0, 1),
    (3, 0.0, 40, 0.0, 45, 0.0, 0.5, 0, 1),
    (50, 0.0, 0, 0.0, 0, 0.0, 0.5, 0, 1),
    (4, 0.0, 0, 0.0, 0, 0.0, 0.5, 0, 1),
    (36, 0.0, 2, 1.0, 0, 0.0, 0.5, 0, 1),
    (20, 0.0, 1, 1.0, 30, 0.0, 0.5, 0, 1),
    (30, 0.0, 4, 1.0, 20, 0.0, 1.0, 0, 1),
    (9, 0.0, 2, 1.0, 3, 1.0, 1.0, 0, 1),
    (2, 1.0, 60, 0.0, 2, 1.0, 0.5, 0, 0),
    (3, 1.0, 30, 0.0, 1, 1.0, 0.5, 0, 0),
    (80, 0.0, 40, 0.0, 60, 0.0, 0.5, 1, 0),
    (10, 0.0, 60, 0.0, 12, 0.0, 0.5, 1, 0),
    (2, 1.0, 3, 0.5, 2, 1.0, 0.5, 1, 0),
    (3, 1.0, 60, 0.0, 3, 1.0, 1.0, 0.5, 0),
    (1, 1.0, 3, 1.0, 1, 1.0, 0.5, 0.5, 0),
    (4, 0.0, 30, 0.0, 2, 1.0, 1.0, 0.5, 0),
    (13, 0.0, 50, 0.0, 40, 0.0, 1.0, 0.5, 0),
    (8, 1.0, 7, 1.0, 9, 1.0, 1.0, 0.5, 0),
    (2, 0.0, 50, 0.0, 6, 0.9, 0.5, 0.5, 0),
    (45, 0.0, 12, 0.0, 38, 0.0, 1.0, 0.5, 1),
    (30, 0.05, 60, 0.0, 4, 0.0, 1.0, 0.5, 1),
    (60, 0.0, 20, 0.1, 50, 0.0, 0.5, 0.5, 1),
    (28, 0.0, 3, 0.0, 5, 0.0, 0.5, 0.5, 1),
    (9, 1.0, 11, 1.0, 8, 1.0, 1.0, 0, 1),
    (12, 1.0, 1, 0.0, 9, 1.0, 1.0, 0, 1),
    (8, 1.0, 10, 1.0, 0, 0.0, 1.0, 0, 1),
    (1, 0.0, 25, 0.0, 11, 1.0, 1.0, 0, 1),
    (2, 0.0, 40, 0.0, 7, 1.0, 1.0, 0, 1),
    (6, 0.0, 55, 0.0, 12, 1.0, 1.0, 0, 1),
    (70, 0.0, 8, 0.0, 1, 1.0, 1.0, 0, 1),
    (20, 0.0, 35, 0.0, 2, 1.0, 0.5, 0, 1),
    (45, 0.05, 30, 0.0, 3, 1.0, 0.5, 0, 1),
    (1, 0.0, 1, 0.0, 22, 0.0, 1.0, 0, 1),
    (2, 0.0, 1, 0.0, 30, 0.0, 0.5, 0, 1),
    (2, 0.0, 2, 0.0, 15, 0.1, 0.5, 0, 1),
    (2, 1.0, 3, 1.0, 25, 0.0, 0.5, 0, 0),
    (1, 1.0, 2, 1.0, 4, 0.0, 0.5, 0, 0),
    (2, 1.0, 30, 0.0, 3, 1.0, 1.0, 0, 0),
    (3, 1.0, 2, 1.0, 40, 0.0, 1.0, 0, 0),
    (1, 1.0, 2, 1.0, 2, 1.0, 1.0, 0, 0),
    (14, 1.0, 9, 1.0, 16, 1.0, 1.0, 0, 1),
    (10, 0.9, 13, 1.0, 35, 0.0, 1.0, 0, 1),
)


class Block(NamedTuple):
    text: str
    words: int
    links: float
    inside: bool
    marked: float


def _marked(tag: str, attributes: str, inside: bool) -> float:
    """How surely an element says that it holds something other than article text: 0, 0.5 or 1."""
    if tag in OTHER or tag == "header" and not inside:
        return 1.0
    if tag in CONTENT or tag in ("html", "body") or "=" not in attributes:
        return 0.0
    grade = 0.0
    for double, single, bare in HINT.findall(attributes):
        for name in (double or single or bare).lower().split():
            words = re.findall("[a-z]+", name)
            subject = next((word for word in reversed(words) if word not in SHAPES), "")
            if subject in NAMED_OTHER or not ALWAYS_OTHER.isdisjoint(words):
                return 1.0
            if subject in LIKELY_OTHER:
                grade = 0.5
    return grade


def text_blocks(page: str) -> list[Block]:
    """Flat blocks of text in page order, white space collapsed and character references decoded.

    Inline elements don't end a block. Unclosed elements end with the element around them.
    """
    blocks: list[Block] = []
    open_elements = [("", False, 0.0)]  # tag, inside an article, marked as something else
    pieces: list[str] = []
    linked: list[str] = []
    in_link = False
    end = 0

    def add(piece: str) -> None:
        if piece:
            pieces.append(piece)
            if in_link:
                linked.append(piece)

    def close_block() -> None:
        words = html.unescape("".join(pieces)).split() if pieces else []
        if words:
            links = len(html.unescape(" ".join(linked)).split()) if linked else 0
            blocks.append(Block(" ".join(words), len(words), min(1.0, links / len(words)), *open_elements[-1][1:]))
        pieces.clear()
        linked.clear()

    for found in MARKUP.finditer(page):
        add(page[end : found.start()])
        end = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        elif tag == "br":
            pieces.append(" ")
        if not tag or tag == "br":
            continue
        closing = bool(found[2])
        _, inside, marked = open_elements[-1]
        if tag in INLINE:
            if tag in VOID or tag == "a":
                continue
            opens_marked = not closing and _marked(tag, found[4], inside) > marked
            if not opens_marked and not (closing and open_elements[-1][0] == tag):
                continue
        close_block()
        if tag not in INLINE:
            in_link = False
        if closing:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == tag), 0)
            if depth:
                del open_elements[depth:]
        elif tag not in VOID:
            if tag in OPTIONAL_END and open_elements[-1][0] == tag:
                open_elements.pop()
                _, inside, marked = open_elements[-1]
            open_elements.append((tag, inside or tag in CONTENT, max(marked, _marked(tag, found[4], inside))))
    add(page[end:])
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` per block."""
    own = np.array([(b.words, b.links) for b in blocks], float).reshape(-1, 2)
    padded = np.pad(own, ((1, 1), (0, 0)))
    has_content = any(b.inside for b in blocks)
    place = np.array([(b.inside if has_content else 0.5, b.marked) for b in blocks], float).reshape(-1, 2)
    return np.hstack([own, padded[:-2], padded[2:], place])


class Node(NamedTuple):
    """A leaf has no feature; otherwise rows with ``row[feature] <= limit`` go to ``low``."""

    label: int
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """Decision tree by least Gini impurity; splits lie halfway between neighbouring values."""
    label = int(2 * labels.sum() >= len(labels))
    if depth == 0 or labels.min() == labels.max():
        return Node(label)
    best = (np.inf, -1, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = labels[rows[:, feature] <= limit]
            high = labels[rows[:, feature] > limit]
            impurity = sum(len(x) * x.mean() * (1 - x.mean()) for x in (low, high))
            best = min(best, (impurity, feature, limit))
    if best[1] < 0:
        return Node(label)
    goes_low = rows[:, best[1]] <= best[2]
    parts = (fit_tree(rows[side], labels[side], depth - 1) for side in (goes_low, ~goes_low))
    return Node(label, best[1], best[2], *parts)


def classify(tree: Node, rows: np.ndarray) -> np.ndarray:
    """Label of every row."""
    if tree.feature < 0 or not len(rows):
        return np.full(len(rows), tree.label)
    goes_low = rows[:, tree.feature] <= tree.limit
    labels = np.empty(len(rows), int)
    labels[goes_low] = classify(tree.low, rows[goes_low])
    labels[~goes_low] = classify(tree.high, rows[~goes_low])
    return labels


@lru_cache(maxsize=4)
def train_block_tree(labelled: tuple[tuple[float, ...], ...] = LABELLED_BLOCKS) -> Node:
    table = np.array(labelled, float)
    return fit_tree(table[:, :-1], table[:, -1])


def main_text(page: str | None, tree: Node) -> str:
    """Article text of one page, its blocks joined by one space; empty for a null or empty page."""
    blocks = text_blocks(page or "")
    labels = classify(tree, block_features(blocks))
    return " ".join(block.text for block, keep in zip(blocks, labels, strict=True) if keep)


def extract_text(pages: DataFrame, labelled: Iterable[tuple[float, ...]] = LABELLED_BLOCKS) -> DataFrame:
    """Add ``text``, the main text of every ``html``, and ``n_chars``, its length in code points.

    A null or empty page, or one without article text, has an empty text. Input columns with these names
    are replaced.
    """
    tree = train_block_tree(tuple(labelled))

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, tree) for page in column], dtype=object)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("long"))
