"""Main text of web pages by minimum-cut labelling.

A page's text is cut into blocks at its block-level tags. A classifier prices each
block twice, as content and as boilerplate, from the elements around it, its class and
id words, its length and its share of link text. These prices are the capacities to the
two terminals of a graph. Neighbouring blocks are joined by edges, stronger when they
share a parent element. The minimum cut, found by maximum flow, labels all blocks of a
page at the least total price.

Null and empty pages give an empty text. Scripts, styles, comments and the page's head
hold no text. Unclosed and misnested tags are accepted: an end tag closes what was
opened since its start tag, and is ignored without one. Repeated rows stay.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tables import arrow_map

# In a tag, quotes count only after "=", and the first ">" outside them ends it.
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg\b(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*?/>"""
    rf"|<(script|style|noscript|template|title|svg|textarea|select|iframe|object)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# tags that stay inside a block; every other tag ends one
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE_TAGS = set("nav header footer aside form menu button dialog".split())
_CONTENT_TAGS = {"article", "main"}
# words in class, id or role that name page furniture
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo "
    "cookie cookies copyright discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promoted recommended related replies reply responses search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split())
_CONTENT_NAMES = set("article body content entry main post story text".split())


class Block:
    __slots__ = ("text", "parent", "linked", "furniture", "content", "heading")

    def __init__(self, text: str, parent: int, linked: int, furniture: bool, content: bool, heading: bool):
        self.text, self.parent, self.linked = text, parent, linked
        self.furniture, self.content, self.heading = furniture, content, heading


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order, with what surrounds them."""
    out: list[Block] = []
    # open elements: tag, number, in content
    stack = [("", 0, False)]
    # by element number: the one around it, and whether its tag or names are those of page furniture
    around, furnishes, articles = [0], [False], []
    pieces: list[str] = []
    linked = links = at = 0
    in_head = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            tag, number, content = stack[-1]
            out.append(Block(text, number, linked, False, content, tag in ("h1", "h2", "h3")))
        pieces.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        if m.start() > at and not in_head:
            pieces.append(page[at:m.start()])
            linked += (m.start() - at) if links else 0
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "head":
            in_head = not m[2]
        elif tag == "body":
            in_head = False
        if tag == "a":
            links = 0 if m[2] else 1
        if tag in _INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        close()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in _EMPTY:
            continue
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack[-1][0] == tag:
            stack.pop()  # these end the one before them
        _, parent, content = stack[-1]
        names = {w for found in _NAMES.findall(m[4]) for w in re.split(r"[^a-z]+", "".join(found).lower())} if m[4] else set()
        own = tag in _BOILERPLATE_TAGS or bool(names & _BOILERPLATE_NAMES) or bool(m[4] and _HIDDEN.search(m[4]))
        if own and tag in ("header", "body", "html", "main") and (content or tag != "header"):
            own = False  # an article's own header, or classes of the whole page
        if tag in _CONTENT_TAGS:
            articles.append(len(around))
        stack.append((tag, len(around), content or tag in _CONTENT_TAGS or bool(names & _CONTENT_NAMES)))
        around.append(parent), furnishes.append(own)
    if not in_head:
        pieces.append(page[at:])
    close()
    _mark_furniture(out, around, furnishes, articles)
    return out


def _mark_furniture(blocks: list[Block], around: list[int], furnishes: list[bool], articles: list[int]) -> None:
    """Mark blocks inside page furniture.

    The page's longest ``article`` or ``main``, and what it lies in, is no furniture whatever
    its classes say: ``has-sidebar`` is a layout around the article, not a sidebar.
    """
    size = [0] * len(around)
    for block in blocks:
        size[block.parent] += len(block.text)
    for i in range(len(around) - 1, 0, -1):
        size[around[i]] += size[i]
    element = max(articles, key=lambda i: size[i], default=0)
    while element:
        furnishes[element] = False
        element = around[element]
    for i in range(1, len(around)):
        furnishes[i] = furnishes[i] or furnishes[around[i]]
    for block in blocks:
        block.furniture = furnishes[block.parent]


def prices(block: Block) -> tuple[float, float]:
    """What it costs to call the block boilerplate, and to call it content."""
    keep, drop = min(len(block.text) / 100, 3.0), 1.0
    if block.content:
        keep += 6.0
    if block.heading:
        keep += 1.0
    if block.furniture:
        drop += 30.0
    if block.linked > len(block.text) / 2:
        drop += 3.0
    return keep, drop


def minimum_cut(source: list[float], sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the terminals are cut apart at the least capacity.

    Flow is sent along shortest ways only, all of one length at a time, so long pages take
    few searches of the whole graph.
    """
    n = len(source)
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    ways = [list(r) for r in room]
    excess = [a - b for a, b in zip(source, sink)]  # flow straight from source through a node to sink
    while True:
        level = [0 if e > 1e-9 else -1 for e in excess]
        queue, reached = deque(i for i in range(n) if not level[i]), False
        while queue:
            i = queue.popleft()
            reached = reached or excess[i] < -1e-9
            for j in ways[i]:
                if level[j] < 0 and room[i][j] > 1e-9:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not reached:
            return [at >= 0 for at in level]
        tried = [0] * n
        for start in range(n):
            path = [start]
            while path and not level[start] and excess[start] > 1e-9:
                i = path[-1]
                if excess[i] < -1e-9:
                    flow = min(-excess[i], excess[start], *(room[a][b] for a, b in zip(path, path[1:])))
                    excess[i] += flow
                    excess[start] -= flow
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= flow
                        room[b][a] += flow
                    path = [start]
                elif tried[i] == len(ways[i]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    j = ways[i][tried[i]]
                    if level[j] == level[i] + 1 and room[i][j] > 1e-9:
                        path.append(j)
                    else:
                        tried[i] += 1


def main_text(page: str | None) -> str:
    """Content blocks in page order, an empty line between them."""
    blocks = blocks_of(page or "")
    near = [(i, i + 1, 1.0 if a.parent == b.parent else 0.4) for i, (a, b) in enumerate(zip(blocks, blocks[1:]))]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last and last[block.parent] < i - 1:
            near.append((last[block.parent], i, 0.6))
        last[block.parent] = i
    priced = [prices(b) for b in blocks]
    content = minimum_cut([p[0] for p in priced], [p[1] for p in priced], near)
    return "\n\n".join(b.text for b, kept in zip(blocks, content) if kept)


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages' other columns as the struct ``row``, and their main ``text``."""
    others = [F.col(f"`{c}`") for c in pages.columns if c != html_col]
    rows = pages.select(F.struct(*others).alias("row"), F.col(html_col).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = pa.array([main_text(page.as_py()) for page in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), texts], names=["row", "text"])

    return arrow_map(rows, extract, rows.select("row", F.col("html").alias("text")).schema)
