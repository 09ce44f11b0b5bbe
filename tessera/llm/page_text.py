"""Main text of web pages by minimum-cut labelling.

A page is read as blocks of text. A classifier says for each block how much it would cost to call it
content or boilerplate; neighbouring blocks, and more so blocks under one parent element, cost extra
if they are labelled differently. The cheapest labelling is a minimum cut between content and
boilerplate, found by maximum flow. Short paragraphs so follow the text around them.

The name of an element can say that it is boilerplate, but also that it has some: "has-sidebar" is often
around a whole page, and so is a form. So names and forms don't count for elements around the longest article,
nor for those that hold most of its text, or of the page's if there is none.

Each page is handled on its own, in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|textarea|title|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*)({_ATTRIBUTES})>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
#: Elements inside a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind.
SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

CONTENT, BOILERPLATE, COMMENTS = 1, 2, 4
ELEMENTS = dict.fromkeys(("article", "main"), CONTENT) | dict.fromkeys(
    "nav footer aside header menu dialog template select svg object button".split(), BOILERPLATE
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Headings and sections have ids made from their words, which say nothing about their place.
WORDED_ID = re.compile(r"""\bid\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|complementary|contentinfo|cookies?|consent|copyright|disclaimer|footer|header|login|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?![a-z])"
)
#: Without names like "has-comments" and "comments-open", which posts have.
COMMENTS_NAME = re.compile(r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?:comments?|disqus|replies|respond)(?![a-z]|-(?:open|closed|enabled|disabled)\b)")

#: Extra cost of different labels for neighbours, and for neighbours under one parent.
ADJACENT, SAME_PARENT = 0.6, 1.2


@dataclass
class Block:
    text: str
    place: int
    parent: int
    linked: int
    heading: bool
    mark: int
    excused: bool = False


@dataclass
class Mark:
    """An article, or an element with a name that boilerplate has. ``outer`` is the number of the one around it.
    A name is ``excused`` if the element is around the page's main text."""

    outer: int
    article: bool
    named: bool
    excused: bool = False


def _place(tag: str, attributes: str, outer: int) -> tuple[int, bool]:
    """What an element says about the text in it, given what the elements around it said, and whether it may
    be boilerplate by its name or as a form."""
    named = tag == "form"
    own = ELEMENTS.get(tag, 0)
    if tag == "header" and outer & CONTENT:
        own = 0  # an article's own header holds its title
    if "=" in attributes and tag not in ("html", "body"):
        if tag in HEADINGS or tag == "section":
            attributes = WORDED_ID.sub(" ", attributes)
        names = " ".join(m[1].strip("\"'") for m in NAMES.finditer(attributes)).lower()
        if COMMENTS_NAME.search(names):
            own = COMMENTS
        else:
            named |= bool(BOILERPLATE_NAME.search(names))
    if own == CONTENT and outer & (BOILERPLATE | COMMENTS):
        own = 0
    return outer | own, named


def _judge_names(found: list[Block], marks: list[Mark]) -> None:
    """Mark as boilerplate the blocks in elements named so, unless these are around the page's main text."""
    held = [0] * len(marks)
    for block in found:
        if not block.place & (BOILERPLATE | COMMENTS):
            held[block.mark] += len(block.text) - block.linked
    for i in range(len(marks) - 1, 0, -1):
        held[marks[i].outer] += held[i]
    around = max((i for i, mark in enumerate(marks) if mark.article and held[i]), key=held.__getitem__, default=0)
    most = 0.75 * held[around]
    for i in range(around + 1, len(marks)):
        if marks[i].outer == around and held[i] > most:
            around = i
    while around:
        marks[around].named, marks[around].excused = False, marks[around].named
        around = marks[around].outer
    for mark in marks[1:]:
        mark.named |= marks[mark.outer].named
        mark.excused |= marks[mark.outer].excused
    for block in found:
        block.place |= BOILERPLATE * marks[block.mark].named
        block.excused = marks[block.mark].excused


def blocks(html: str) -> list[Block]:
    """The blocks of text of a page, in order, without scripts, styles and the page's head."""
    found: list[Block] = []
    stack: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]
    marks = [Mark(0, False, False)]
    parts: list[str] = []
    linked, in_link, heading, number, at = 0, False, False, 0, 0

    def close():
        nonlocal linked, heading
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, place, parent, mark = stack[-1]
            found.append(Block(text, place, parent, min(linked, len(text)), heading, mark))
        parts.clear()
        linked, heading = 0, False

    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if not m[3]:
            continue
        tag, ends = m[3].lower(), bool(m[2])
        if tag in INLINE:
            if tag == "a":
                in_link = not ends
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        if tag in VOID:
            continue
        if ends or tag in SIBLINGS:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            # A list inside an item doesn't end the item.
            if depth and (ends or len(stack) - depth <= 1):
                del stack[depth:]
        if not ends:
            number += 1
            heading = tag in HEADINGS
            # Paragraphs and items lie side by side in the element around them.
            _, outer, parent, mark = stack[-1]
            place, named = _place(tag, m[4], outer)
            article = ELEMENTS.get(tag) == CONTENT
            if named or article:
                marks.append(Mark(mark, article, named))
                mark = len(marks) - 1
            stack.append((tag, place, parent if heading or tag in SIBLINGS else number, mark))
    parts.append(html[at:])
    close()
    _judge_names(found, marks)
    return found


def content_odds(block: Block, in_article: bool) -> float:
    """The classifier: log-odds that a block is content, from its place, length, links and sentences.

    ``in_article`` says whether the page's main text is in an article; if not, text that nothing speaks
    against counts as content.
    """
    if block.place & COMMENTS:
        return -9.0
    odds = (-1.2 if in_article else 0.8) + 0.8 * block.heading - 1.2 * block.excused
    odds += min(len(block.text), 400) / 200 + 0.4 * min(3, sum(map(block.text.count, ".!?"))) - 4 * block.linked / len(block.text)
    if block.place & BOILERPLATE:
        return odds - 6
    return odds + 3 if block.place & CONTENT else odds


def minimum_cut(odds: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The cheapest labelling: True for nodes on the source's side.

    A node with positive odds is tied to the source with that capacity, one with negative odds to the
    sink. ``edges`` are undirected. Each node in turn sends its flow along shortest paths to the nearest sinks.
    When it finds none, nothing it reaches can pass on any flow, now or later, so that these nodes are done;
    the work hardly grows beyond the length of the page.
    """
    spare = list(odds)
    room: list[dict[int, float]] = [{} for _ in odds]
    for (a, b), capacity in edges.items():
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    content = [False] * len(odds)
    for start in range(len(odds)):
        while spare[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        if spare[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for i in came:
                    content[i] = True
                break
            path, b = [], end
            while b != start:
                path.append((came[b], b))
                b = came[b]
            flow = min(spare[start], -spare[end], *(room[x][y] for x, y in path))
            spare[start] -= flow
            spare[end] += flow
            for x, y in path:
                room[x][y] -= flow
                room[y][x] += flow
    return content


def main_text(html: str | None) -> str:
    """The page's main text: its content blocks, joined by a space."""
    found = blocks(html or "")
    edges = {(i, i + 1): ADJACENT + SAME_PARENT * (a.parent == b.parent) for i, (a, b) in enumerate(zip(found, found[1:], strict=False))}
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if last.get(block.parent, i - 1) != i - 1:
            edges[last[block.parent], i] = SAME_PARENT
        last[block.parent] = i
    in_article = any(b.place & CONTENT and not b.place & (BOILERPLATE | COMMENTS) for b in found)
    content = minimum_cut([content_odds(b, in_article) for b in found], edges)
    return " ".join(b.text for b, kept in zip(found, content, strict=True) if kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``). A page that is null, empty
    or without content has an empty text."""

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page."""
    return page_texts(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
