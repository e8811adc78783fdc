"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A page is read into blocks of text.  A small classifier gives every block the
cost of calling it boilerplate and the cost of calling it content; these are
its capacities to the two terminals.  Blocks that follow each other are joined
by an edge, which is stronger when they share a parent element, and so are
neighbouring blocks of one parent that other blocks separate.  The maximum
flow from the content terminal to the boilerplate terminal yields the cut of
least total cost, and the blocks on the content side are the page's text.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.arrow_text import map_texts

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>|<[!?][^>]*>|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select"}
#: Those of them that run to the end of the page if they are never closed.
UNCLOSED = {"script", "style", "textarea", "title"}
VOID = {"br", "img", "hr", "meta", "link", "input", "source", "wbr", "area", "base", "col", "embed", "track"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "button", "caption", "center", "dd", "details", "dialog",
          "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "head", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that hold what surrounds an article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "button", "dialog", "fieldset"}
#: Words in class, id or role names of such elements.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related",
    "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget"}
ARTICLE_NAMES = {"article", "content", "entry", "main", "post", "story"}
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A run of text that no block element interrupts, and what surrounds it."""

    text: str
    parent: int
    inside_article: bool
    aside: bool
    named_aside: bool
    heading: bool
    linked: int = 0


@dataclass
class _Open:
    """An element that has not ended yet."""

    tag: str
    number: int
    article: bool
    aside: bool
    named_aside: bool


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def end_block(self, stack: list[_Open]) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            top = stack[-1]
            # A paragraph's surroundings are those of the element that holds it.
            holder = next((e for e in reversed(stack) if e.tag not in ("p", "li")), top)
            self.blocks.append(Block(text, holder.number, top.article, top.aside, top.named_aside, top.tag in ("h1", "h2", "h3"), self.linked))
        self.parts, self.linked = [], 0


def _hints(attributes: str) -> tuple[bool, bool]:
    """Whether some name of an element is that of an article, and whether some name is that of what surrounds one."""
    names = [{w.lower() for w in _WORDS.findall(name)} for found in _NAMES.findall(attributes) for name in " ".join(found).split()]
    return any(n & ARTICLE_NAMES and not n & ASIDE_NAMES for n in names), any(n & ASIDE_NAMES for n in names)


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; elements left open end with the element around them."""
    reader, stack, count = _Reader(), [_Open("", 0, False, False, False)], 0
    at, links = 0, 0
    unclosed: set[str] = set()
    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            if page[token.start()] != "<" or len(token[0]) == 1:
                reader.parts.append(token[0])
                reader.linked += len(token[0]) * bool(links)
            continue
        tag = tag.lower()
        if token[1]:
            links -= tag == "a" and links > 0
            if tag in BLOCKS:
                reader.end_block(stack)
                place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if place:
                    del stack[place:]
            continue
        if tag in RAW:
            if tag == "svg" and token[3].endswith("/"):
                continue
            close = None if tag in unclosed else re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if close is None:
                unclosed.add(tag)  # none follows further on either
            at = close.end() if close else len(page) if tag in UNCLOSED else at
            continue
        if tag == "br":
            reader.parts.append(" ")
        links += tag == "a"
        if tag in BLOCKS and tag not in VOID:
            reader.end_block(stack)
            if stack[-1].tag == "p" or tag == "li" == stack[-1].tag:
                stack.pop()
            count += 1
            top, (like_article, like_aside) = stack[-1], _hints(token[3])
            like_aside = like_aside and tag not in ("body", "html", "article", "main")
            # Names that contradict each other say nothing.
            beside = like_aside and not like_article
            article = tag in ("article", "main") or like_article and not like_aside or top.article and not beside
            aside = top.aside or tag in ASIDE or tag == "header" and not top.article or tag == "head" or bool(_HIDDEN.search(token[3]))
            stack.append(_Open(tag, count, article, aside, top.named_aside or beside))
        elif tag == "hr":
            reader.end_block(stack)
    reader.end_block(stack)
    return reader.blocks


def _costs(block: Block, has_article: bool) -> tuple[float, float]:
    """(cost of calling the block boilerplate, cost of calling it content)."""
    if block.aside:
        return 0.0, 100.0
    words = block.text.count(" ") + 1
    links = min(1.0, block.linked / max(1, len(block.text)))
    score = min(3.0, 1.2 * math.log1p(words) - 2.0 + 1.5 * block.heading + 0.8 * (block.text[-1] in ".!?:\"'")) - 2.5 * links
    # Each hint weighs about as much as the edges of a block, so that its text and its neighbours can overrule one.
    if block.named_aside:
        score -= 1.75
    if block.inside_article and not block.named_aside:
        score += 4.0
    elif has_article:
        score -= 1.75
    return max(score, 0.0), max(-score, 0.0)


def minimum_cut(costs: list[tuple[float, float]], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Whether each node lies on the source side of a minimum cut.

    ``costs`` are the capacities from the source and to the sink, ``edges``
    those between nodes, in both directions.  Each node's supply is pushed along
    shortest augmenting paths until it is used up or nothing can take it.  What
    a failed search has visited can never reach the sink again and is left out
    of later ones, so that a search stays near its node however long the page is.
    """
    spare = [a - b for a, b in costs]  # what both terminals share flows straight through
    rest: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), capacity in edges.items():
        rest[a][b] = rest[a].get(b, 0.0) + capacity
        rest[b][a] = rest[b].get(a, 0.0) + capacity
    cut_off = [False] * len(costs)
    for start in range(len(costs)):
        while spare[start] > 1e-9 and not cut_off[start]:
            came = {start: start}
            queue, end = deque(came), None
            while queue and end is None:
                a = queue.popleft()
                for b, capacity in rest[a].items():
                    if capacity > 1e-9 and b not in came and not cut_off[b]:
                        came[b] = a
                        if spare[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for a in came:
                    cut_off[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(spare[start], -spare[end], *(rest[a][b] for b, a in zip(path, path[1:])))
            spare[start] -= flow
            spare[end] += flow
            for b, a in zip(path, path[1:]):
                rest[a][b] -= flow
                rest[b][a] += flow
    return cut_off


def main_text(page: str) -> str:
    """The page's article, one line for each block; empty if it has none."""
    blocks = read_blocks(page)
    has_article = any(b.inside_article and not b.aside and not b.named_aside for b in blocks)
    costs = [_costs(b, has_article) for b in blocks]
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = 0.4
        before = last.get(block.parent)
        if before is not None:
            edges[before, i] = edges.get((before, i), 0.0) + 0.8
        last[block.parent] = i
    return "\n".join(b.text for b, content in zip(blocks, minimum_cut(costs, edges)) if content)


def extract_text(pages: DataFrame, html_column: str = "html", output: str = "text") -> DataFrame:
    """``pages`` without their markup and with the main text of each.

    White space inside a block becomes one space, and blocks are joined in page
    order by line breaks.  A null or empty page and one without an article have
    an empty text.  Broken markup is read as far as it goes.  Repeated rows are
    read each; a column named like ``output`` is replaced.
    """
    return map_texts(pages, html_column, f"`{output}` string",
                     lambda: lambda texts: [pa.array(map(main_text, texts.to_pylist()), pa.string())])


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: its main text and the number of characters in it."""
    return extract_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
