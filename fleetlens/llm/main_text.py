"""The main text of web pages, cut from their boilerplate by a minimum cut.

A page is a row of text blocks. Each block has a cost of being called content
and one of being called boilerplate, and neighbours have a cost of being called
different things, which is higher the closer they are in the page's tree. So do
blocks of one element that others stand between. The costs are the capacities of a flow network, and its minimum cut is the cheapest
labelling.

A block's costs come from a logistic classifier of its text and links, and from
elements and class names around it that say what they hold. Such a sign weighs
about as much as a long paragraph or a list of links does, so text, links and
neighbours together can overrule it. The classifier is trained on blocks with
signs.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that run within a block of text, and those that never end.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page, and those that hold its furniture or its content.
UNSEEN = set("head script style noscript template svg math iframe object canvas audio video title".split())
FURNITURE = set("nav footer aside form menu dialog button select textarea".split())
CONTENT = {"article", "main"}
# Words in class names, ids and roles that mark furniture, unless they say what the element stands beside ("has-sidebar").
FURNITURE_NAMES = re.compile(
    r"(?:^|[^a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|recommend\w*|related|replies|respond|search|share|sharing|sidebar"
    r"|signup|site-header|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])")
ELEMENT, NAMED = 3.0, 2.5  # costs of going against an element and against a name
HIDDEN = float("-inf")
LEAST_FLOW = 1e-9  # what rounding can leave of a capacity
SMOOTH = 1.0    # cost of a change of label between blocks of the same parent
Weights = tuple[float, ...]


class Block(NamedTuple):
    text: str
    path: tuple[int, ...]   # the elements around it, outermost first
    mark: float             # cost of going against the sign around it: positive in content, negative in furniture, 0 if nothing tells
    linked: int             # characters in links


class _Blocks(HTMLParser):
    """Collects the text blocks of a page in order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, float]] = []  # name, number, mark
        self.count = self.linked = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag not in INLINE:
                self.flush()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.flush()
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and self.open and self.open[-1][0] == tag:
                self.open.pop()
        above = self.open[-1][2] if self.open else 0
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        named = tag not in ("html", "body") and FURNITURE_NAMES.search(names)
        mark = above
        if tag in UNSEEN or above == HIDDEN:
            mark = HIDDEN
        elif tag in CONTENT:
            # A wrapper's name says less than an article in it, but articles inside content, or named like furniture, are asides.
            if above == 0 or above == -NAMED and not named and all(m <= 0 for *_, m in self.open):
                mark = ELEMENT
        elif above > -ELEMENT and tag in FURNITURE or tag == "header" and above == 0:
            mark = -ELEMENT
        elif above >= 0 and named:
            mark = -NAMED
        self.count += 1
        self.open.append((tag, self.count, mark))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # an unknown declaration; the library's own way is an error

    def handle_data(self, data):
        if not self.open or self.open[-1][2] != HIDDEN:
            self.parts.append(data)
            if any(name == "a" for name, *_ in self.open[-3:]):
                self.linked += len(data)

    def flush(self):
        text = " ".join("".join(self.parts).split())
        if text:
            around = [(n, m) for name, n, m in self.open if name not in INLINE]
            self.blocks.append(Block(text, tuple(n for n, _ in around), around[-1][1] if around else 0, self.linked))
        self.parts, self.linked = [], 0


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of a page in order. Broken markup never stops it: what cannot be read as markup is skipped or text."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def _features(block: Block) -> list[float]:
    n = len(block.text)
    return [1.0, np.log1p(n) / 5, min(block.linked / n, 1.0), min(sum(map(block.text.count, ".,;:!?")) / n * 20, 2.0)]


def fit(pages: list[str], steps: int = 300) -> Weights:
    """Logistic regression of marked blocks' features; positive for content."""
    marked = [b for page in pages for b in blocks_of(page) if b.mark]
    x, y = np.array([_features(b) for b in marked]).reshape(-1, 4), np.array([b.mark > 0 for b in marked], float)
    weights = np.zeros(4)
    for _ in range(steps if len(marked) else 0):
        weights -= x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y) + 1e-3 * weights
    return tuple(map(float, weights))


def minimum_cut(content: list[float], other: list[float], ties: list[float],
                links: list[tuple[int, int, float]] | None = None) -> list[bool]:
    """The cheapest labels, True for content, of blocks in a row.

    Calling block i content costs ``content[i]`` and otherwise ``other[i]``;
    neighbours i and i + 1 with different labels cost ``ties[i]``, and so do the
    blocks of each further link (i, j, cost). The source feeds each block with
    its cost of not being content and the sink takes its cost of being content.
    Blocks are put in layers by their distance from the source, and flow is
    pushed from layer to layer until none gets through, then layers are drawn
    anew. In the end, blocks that the source still reaches are content.
    """
    spare = [max(b - a, 0.0) for a, b in zip(content, other)]  # from the source
    drain = [max(a - b, 0.0) for a, b in zip(content, other)]  # to the sink
    # Edges come in pairs, one for each way: the other way of edge e is e ^ 1.
    ends, room, edges = [], [], [[] for _ in content]
    for a, b, cost in [*((i, i + 1, tie) for i, tie in enumerate(ties)), *(links or [])]:
        edges[a].append(len(ends))
        edges[b].append(len(ends) + 1)
        ends += b, a
        room += cost, cost
    while True:
        layer = {i: 0 for i, flow in enumerate(spare) if flow > LEAST_FLOW}
        queue, sources, open_end = deque(layer), list(layer), False
        while queue:
            i = queue.popleft()
            open_end |= drain[i] > LEAST_FLOW
            for e in edges[i]:
                if room[e] > LEAST_FLOW and ends[e] not in layer:
                    layer[ends[e]] = layer[i] + 1
                    queue.append(ends[e])
        if not open_end:
            return [i in layer for i in range(len(content))]
        tried = [0] * len(content)  # edges of each block that lead nowhere in these layers
        for source in sources:
            path, at = [], source
            while spare[source] > LEAST_FLOW:
                if drain[at] > LEAST_FLOW:
                    flow = min(spare[source], drain[at], *(room[e] for e in path))
                    spare[source] -= flow
                    drain[at] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    full = next((k for k, e in enumerate(path) if room[e] <= LEAST_FLOW), len(path))
                    at = ends[path[full] ^ 1] if full < len(path) else at
                    del path[full:]
                elif tried[at] < len(edges[at]):
                    e = edges[at][tried[at]]
                    if room[e] > LEAST_FLOW and layer.get(ends[e]) == layer[at] + 1:
                        path.append(e)
                        at = ends[e]
                    else:
                        tried[at] += 1
                elif path:
                    at = ends[path.pop() ^ 1]
                    tried[at] += 1
                else:
                    break


def sibling_links(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Links between each block and the one before it in the same element, where others stand between them."""
    latest, found = {}, []
    for i, block in enumerate(blocks):
        parent = block.path[-1] if block.path else None
        if latest.get(parent, i - 1) < i - 1:
            found.append((latest[parent], i, SMOOTH))
        latest[parent] = i
    return found


def text_of(html: str | None, weights: Weights) -> str:
    """The content blocks of a page in order, one to a line."""
    blocks = blocks_of(html)
    scores = [b.mark + float(np.dot(_features(b), weights)) for b in blocks]
    ties = []
    for a, b in zip(blocks, blocks[1:]):
        shared = sum(x == y for x, y in zip(a.path, b.path))
        ties.append(SMOOTH / (1 + max(len(a.path), len(b.path)) - shared))
    labels = minimum_cut([max(-s, 0.0) for s in scores], [max(s, 0.0) for s in scores], ties, sibling_links(blocks))
    return "\n".join(b.text for b, content in zip(blocks, labels) if content)


def train(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", rows: int = 300) -> Weights:
    """``fit`` on at most ``rows`` pages, drawn by a hash of their ids.

    The ids are drawn first, so only the chosen pages move; rows with a NULL id are never chosen.
    """
    order = [F.xxhash64("id"), "id"]
    named = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).where(F.col("id").isNotNull())
    drawn = named.select("id").orderBy(*order).limit(rows)
    chosen = named.join(F.broadcast(drawn), "id", "left_semi")  # at most ``rows`` different ids
    return fit([r[0] or "" for r in chosen.orderBy(*order, "html").limit(rows).select("html").collect()])


def main_text(html: Column, weights: Weights) -> Column:
    """The main text of each page: white space inside a block is one space, blocks are lines; empty for NULL."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([text_of(p, weights) for p in pages], dtype=object)

    return extract(html)
