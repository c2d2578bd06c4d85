"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text.  A linear classifier scores each block from its
elements, class names, links and length; as the cost of either label, its score becomes
the capacity towards the content or the boilerplate terminal.  Neighbouring blocks, and
blocks under the same element, are joined by edges that make it costly to label them
differently.  The minimum cut gives the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.arrow import map_arrow, rows_to_batch

#: Comments, scripts and styles, which run to the end of the page if nothing closes them.
_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)", re.S | re.I)
#: Other elements whose text is never shown as part of the page.
HIDDEN = "noscript|template|title|svg|math|iframe|object|select|button|textarea|canvas|audio|video"
_HIDDEN_TAG = re.compile(rf"""<(/?)({HIDDEN})(?=[\s/>])((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*+)>""", re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>""")
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that hold other blocks.
CONTAINERS = set(
    "html head body div section article main nav aside header footer form ul ol dl table thead tbody tr blockquote"
    " figure fieldset details menu dialog address center".split()
)
#: Elements that only begin a new block.
BLOCKS = set("p li dt dd td th h1 h2 h3 h4 h5 h6 pre hr figcaption caption legend summary".split())
_BLOCK_TAG = re.compile(rf"</?(?:{'|'.join(sorted(CONTAINERS | BLOCKS))})(?=[\s/>])", re.I)
BOILERPLATE_ELEMENTS = set("nav aside footer menu dialog".split())
#: Class names and ids of boilerplate, alone or as the first or last part of a longer name.
BOILERPLATE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr"
    " nav navbar navigation breadcrumb breadcrumbs comment comments disqus reply replies".split()
)
#: Names of boilerplate that some pages also give to what holds their main text.
DOUBTFUL_NAMES = set(
    "menu masthead footer share sharing social related recommended subscribe subscription newsletter signup login"
    " search pagination pager tags toolbar copyright contentinfo complementary".split()
)
#: An element with a doubtful name holds the main text if it has this share, and this number, of the unlinked words.
MAIN_SHARE, MAIN_WORDS = 0.5, 30
#: Names that mostly stand for boilerplate, but also for what some pages wrap around their text.
AMBIGUOUS_NAMES = set("widget header sidebar notice alert banner form popup modal overlay dialog".split())
CONTENT_NAMES = set("article articlebody content post entry story main".split())
#: Parts that turn a name into a remark about the layout, as in ``has-sidebar``.
LAYOUT_PARTS = set("has with no without is".split())

BOILERPLATE_SCORE, CONTENT_SCORE = -9.0, 4.0
#: Long text without links outweighs an ambiguous name.  With a content name around or inside, its own look decides.
AMBIGUOUS_SCORE, MIXED_SCORE = -0.75, 0.25
SAME_PARENT_EDGE, NEIGHBOUR_EDGE = 1.0, 0.3


class Block(NamedTuple):
    text: str
    parent: int
    score: float


class Element(NamedTuple):
    """An open container: what it and those around it say, and the innermost doubtful one of them."""

    tag: str
    number: int
    context: float
    doubtful: int
    in_article: bool


def _without_hidden(page: str) -> str:
    """``page`` without what is never shown.

    A hidden element that nothing closes ends at the next block, so that it can't take the
    rest of the page with it.
    """
    page = _RAW.sub(" ", page)
    spans: list[tuple[int, int]] = []
    unclosed: dict[str, list[tuple[int, int]]] = {}
    for tag in _HIDDEN_TAG.finditer(page):
        name = tag[2].lower()
        if not tag[1]:
            if name not in ("svg", "math") or not tag[3].endswith("/"):
                unclosed.setdefault(name, []).append(tag.span())
        elif unclosed.get(name):
            spans.append((unclosed[name].pop()[0], tag.end()))
    block = -1
    for start, end in sorted(span for left in unclosed.values() for span in left):
        if end > block:
            found = _BLOCK_TAG.search(page, end)
            block = found.start() if found else len(page)
        spans.append((start, block))
    shown, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            shown.append(page[at : max(at, start)])
            at = end
    return " ".join([*shown, page[at:]])


def _context(tag: str, attributes: str, in_article: bool) -> tuple[float, bool]:
    """What an element says about the text inside it, and whether it has a doubtful name."""
    if tag in ("html", "body"):
        return 0.0, False
    if tag in BOILERPLATE_ELEMENTS or tag == "header" and not in_article:
        return BOILERPLATE_SCORE, False
    content, ambiguous, doubtful = tag in ("article", "main"), tag == "form", False
    for found in _NAMES.finditer(attributes) if attributes else ():
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            parts = re.split("[-_]+", name)
            ends = {parts[0], parts[-1]}
            if LAYOUT_PARTS.isdisjoint(parts):
                if ends & BOILERPLATE_NAMES:
                    return BOILERPLATE_SCORE, False
                doubtful |= bool(ends & DOUBTFUL_NAMES)
                # The header of an article holds its title.
                ambiguous |= bool(ends & AMBIGUOUS_NAMES - ({"header"} if in_article else set()))
            content |= bool(ends & CONTENT_NAMES)
    return _combined(CONTENT_SCORE if content else 0.0, AMBIGUOUS_SCORE if ambiguous else 0.0), doubtful


def _combined(around: float, own: float) -> float:
    """What two contexts say together: boilerplate wins, and others that differ are mixed."""
    if BOILERPLATE_SCORE in (around, own):
        return BOILERPLATE_SCORE
    return MIXED_SCORE if around and own and around != own else around or own


def _hold_main_text(around: list[int], words: list[int], total: int) -> list[bool]:
    """Which elements with doubtful names hold the main text, as all such elements around them do.

    ``around`` has the next doubtful element outside each one, and ``words`` the unlinked
    words that belong to no doubtful element further inside.  Element 0 is the page.
    """
    words = list(words)
    for i in range(len(words) - 1, 0, -1):
        words[around[i]] += words[i]
    main = [True]
    for i in range(1, len(words)):
        main.append(main[around[i]] and words[i] >= max(MAIN_SHARE * total, MAIN_WORDS))
    return main


def page_blocks(page: str) -> list[Block]:
    """The shown text blocks of a page in order, each with its parent element and score."""
    blocks: list[Block] = []
    # For each block its innermost element with a doubtful name; for each of these the next one outside and its words.
    doubts: list[int] = []
    around, unlinked = [0], [0]
    open_ = [Element("", 0, 0.0, 0, False)]
    text: list[str] = []
    linked = opened = 0
    in_link = False

    def close(own: float = 0.0) -> None:
        nonlocal text, linked
        words = html.unescape("".join(text)).split()
        if words:
            joined = " ".join(words)
            length = min(len(words) / 20, 2.0) + (0.5 if joined[-1] in ".!?…:;\"”»" else 0.0)
            in_links = min(linked / len(joined), 1.0)
            inside = open_[-1]
            blocks.append(Block(joined, inside.number, inside.context + own - 0.5 + length - 5.0 * in_links))
            doubts.append(inside.doubtful)
            if BOILERPLATE_SCORE not in (inside.context, own):
                unlinked[inside.doubtful] += round(len(words) * (1 - in_links))
        text, linked = [], 0

    page = _without_hidden(page)
    at = 0
    block_context = 0.0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            text.append(page[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in CONTAINERS:
            close(block_context)
            block_context = 0.0
            if tag[1]:
                depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == name), 0)
                if depth:
                    del open_[depth:]
            else:
                opened += 1
                outer = open_[-1]
                context, doubtful = _context(name, tag[3], outer.in_article)
                if doubtful:
                    around.append(outer.doubtful)
                    unlinked.append(0)
                open_.append(
                    Element(
                        name,
                        opened,
                        _combined(outer.context, context),
                        len(around) - 1 if doubtful else outer.doubtful,
                        outer.in_article or name in ("article", "main"),
                    )
                )
        elif name in BLOCKS:
            close(block_context)
            context, doubtful = (0.0, False) if tag[1] else _context(name, tag[3], open_[-1].in_article)
            block_context = BOILERPLATE_SCORE if doubtful else min(context, 0.0)
        elif name == "a":
            in_link = not tag[1]
        elif name in ("br", "img", "input", "wbr"):
            text.append(" " if name == "br" else "")
    text.append(page[at:])
    close(block_context)
    main = _hold_main_text(around, unlinked, sum(unlinked))
    return [b if main[i] else b._replace(score=b.score + BOILERPLATE_SCORE - CONTENT_SCORE) for b, i in zip(blocks, doubts)]


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the content terminal when the cheapest cut is made.

    A node's capacities to the two terminals differ by its score, so the flow straight
    through a node is taken out beforehand, and what is left of it is excess or demand.
    Excess flows along shortest paths, one node at a time.  Where it finds no more demand,
    all nodes it can still reach belong to the content side: no later flow gets out of them,
    so they are never searched again and long pages cost little more than their length.
    """
    excess = list(scores)
    around: list[list[int]] = [[] for _ in scores]
    to: list[int] = []
    room: list[float] = []
    for a, b, capacity in edges:
        for x, y in ((a, b), (b, a)):
            around[x].append(len(to))
            to.append(y)
            room.append(capacity)
    content = [False] * len(scores)
    for source in range(len(scores)):
        while excess[source] > 1e-9 and not content[source]:
            came, queue, end = {source: -1}, deque([source]), -1
            while queue and end < 0:
                for edge in around[queue.popleft()]:
                    node = to[edge]
                    if room[edge] > 1e-9 and node not in came and not content[node]:
                        came[node] = edge
                        if excess[node] < -1e-9:
                            end = node
                            break
                        queue.append(node)
            if end < 0:
                for node in came:
                    content[node] = True
                break
            path, node = [], end
            while came[node] >= 0:
                path.append(came[node])
                node = to[came[node] ^ 1]
            flow = min(excess[source], -excess[end], *(room[edge] for edge in path))
            excess[source] -= flow
            excess[end] += flow
            for edge in path:
                room[edge] -= flow
                room[edge ^ 1] += flow
    return content


def extract(page: str | None) -> str:
    """The main text of a page: its content blocks in order, one per line."""
    blocks = page_blocks(page or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOUR_EDGE))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT_EDGE))
        last[block.parent] = i
    content = minimum_cut([b.score for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, content) if kept)


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Character references are decoded and white space inside a block becomes one space.  A
    null or empty page has an empty text.  Columns besides page_id, url and html are
    ignored; repeated rows come back repeated.
    """
    schema = "page_id bigint, url string, text string, n_chars bigint"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page.as_py()) for page in batch.column(2)]
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, map(len, texts))
            yield rows_to_batch(rows, schema)

    columns = [F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")]
    return map_arrow(pages.select(*columns), read, schema)
