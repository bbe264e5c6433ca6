"""Main text of web pages by minimum-cut labelling of their blocks.

A page is split into blocks of text. A small linear classifier prices both labels of each block:
what it costs to call it boilerplate, and what to call it content. These prices are the
capacities of edges from a source and to a sink. Blocks that follow each other, and blocks of
one container, are joined by edges that cost something to cut. The minimum cut, found by maximum
flow, is the cheapest labelling of the whole page: a short paragraph between two long ones stays
with them although it looks like a menu entry.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from sitescore.llm.text import chunks, map_arrow

#: Elements whose text never shows on the page, or is no text.
HIDDEN = ("script|style|noscript|template|svg|annotation|annotation-xml|head|title|iframe|object|select"
          "|textarea|button|canvas|audio|video")
#: Elements that don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr input "
    # Formulas.
    "math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder "
    "munderover mmultiscripts mtable mtr mtd mstyle mpadded mphantom menclose mfenced".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can't hold blocks: the next block ends them.
FLAT = frozenset("p h1 h2 h3 h4 h5 h6 dt dd li".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
CONTENT_NAMES = frozenset("article main content post entry story body text".split())
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs header masthead banner footer foot "
    "copyright legal sidebar aside rail widget related recommended promo promotion sponsor sponsored "
    "ad ads adv advert adverts advertisement advertising notice cookie cookies consent gdpr alert popup "
    "modal overlay newsletter subscribe subscription signup login search form share sharing social "
    "comment comments commentlist reply replies respond disqus discussion pagination pager toolbar "
    "contentinfo complementary".split())
#: Boilerplate names that an article's own sections have too. Inside an article they decide nothing.
SECTION_NAMES = frozenset("discussion related search legal notice alert form share sharing social".split())

#: Prices of a label in favour of content: a base, then what a block or its container adds.
BASE_PRICE = -1.0
PER_WORD, MOST_WORDS = 0.08, 30
SENTENCE = 1.0
LINKED = -4.0
CONTENT_CONTAINER = 4.0
BOILERPLATE_CONTAINER = -12.0
#: What it costs to label two neighbours, or two blocks of one container, differently.
ADJACENT, SAME_CONTAINER = 0.5, 1.0

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + HIDDEN + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    linked: int  # characters within links
    container: int
    bias: float  # what the containers say


def _hint(tag: str, attributes: str, outer: float) -> float:
    """A container's bias: its own if it has one, else that of the one around it."""
    names = set()
    if attributes:
        for groups in _NAMES.findall(attributes):
            names.update(_WORD.findall("".join(groups).lower()))
    if outer > 0:
        names -= SECTION_NAMES
    if tag in BOILERPLATE_TAGS:
        # An article's own header holds its title.
        return outer if tag == "header" and outer > 0 else BOILERPLATE_CONTAINER
    if tag in CONTENT_TAGS:
        return outer if outer < 0 and names & BOILERPLATE_NAMES else \
            BOILERPLATE_CONTAINER if names & BOILERPLATE_NAMES - CONTENT_NAMES else CONTENT_CONTAINER
    if tag == "body" or not names or outer < 0:
        return outer
    if names & CONTENT_NAMES:
        return outer if names & BOILERPLATE_NAMES else CONTENT_CONTAINER
    return BOILERPLATE_CONTAINER if names & BOILERPLATE_NAMES else outer


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without markup, white space runs being one blank."""
    found: list[Block] = []
    # Open elements that aren't inline: tag, number, bias.
    opened: list[tuple[str, int, float]] = [("", 0, 0.0)]
    parts: list[str] = []
    number = linked = in_link = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            flat = opened[-1][0] in FLAT and len(opened) > 1
            found.append(Block(text, linked, opened[-2 if flat else -1][1], opened[-1][2]))
        parts.clear()
        linked = 0

    position = 0
    for match in _TAG.finditer(page):
        if match.start() > position:
            parts.append(page[position:match.start()])
            if in_link:
                linked += match.start() - position
        position = match.end()
        if not match[3]:
            continue
        tag, ends = match[3].lower(), bool(match[2])
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if ends else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        in_link = 0 if tag not in FLAT else in_link
        if ends:
            for depth in range(len(opened) - 1, 0, -1):
                if opened[depth][0] == tag:
                    del opened[depth:]
                    break
        elif tag not in VOID:
            if opened[-1][0] in FLAT and (tag == opened[-1][0] or opened[-1][0][0] in "ph"):
                opened.pop()
            number += 1
            opened.append((tag, number, _hint(tag, match[4], opened[-1][2])))
    parts.append(page[position:])
    close()
    return found


def price(block: Block) -> float:
    """What the classifier would pay to call the block content; below 0, boilerplate."""
    words = min(block.text.count(" ") + 1, MOST_WORDS)
    return (BASE_PRICE + PER_WORD * words + SENTENCE * (block.text[-1] in ".!?\"”»…")
            + LINKED * min(1.0, block.linked / len(block.text)) + block.bias)


def cut(prices: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    A node's price is its capacity from the source, or if negative to the sink. ``edges`` have
    one capacity for both directions. Each node pushes its flow to the nearest node that takes
    some. Once none can be reached, all that it does reach is the source's, and is left alone.
    """
    spare = list(prices)
    links: list[dict[int, float]] = [{} for _ in prices]
    for left, right, capacity in edges:
        links[left][right] = links[left].get(right, 0.0) + capacity
        links[right][left] = links[right].get(left, 0.0) + capacity
    kept = [False] * len(prices)
    for source in range(len(prices)):
        while spare[source] > 1e-9 and not kept[source]:
            came, queue, end = {source: -1}, deque([source]), -1
            while queue and end < 0:
                node = queue.popleft()
                for other, capacity in links[node].items():
                    if capacity > 1e-9 and other not in came and not kept[other]:
                        came[other] = node
                        if spare[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end < 0:
                for node in came:
                    kept[node] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min(spare[source], -spare[end], *(links[b][a] for a, b in zip(path, path[1:])))
            spare[source] -= flow
            spare[end] += flow
            for a, b in zip(path, path[1:]):
                links[b][a] -= flow
                links[a][b] += flow
    return kept


def main_text(page: str) -> str:
    """The page's content blocks in order, one to a line; empty if it has none."""
    found = blocks(page)
    edges, last = [], {}
    for at, block in enumerate(found):
        if at:
            edges.append((at - 1, at, ADJACENT))
        if block.container in last:
            edges.append((last[block.container], at, SAME_CONTAINER))
        last[block.container] = at
    kept = cut([price(block) for block in found], edges)
    return "\n".join(block.text for block, content in zip(found, kept) if content)


def _extract_batches(batches):
    for rows, pages in chunks(batches, "html"):
        texts = [main_text(page) for page in pages.to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [rows.column("page_id").cast(pa.int64()), rows.column("url").cast(pa.string()),
             pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every whole page.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code
    points). A null, empty or contentless page has an empty text. Character references are
    decoded, and white space within a block becomes one blank. Other columns are left out.
    """
    return map_arrow(pages.select("page_id", "url", "html"), _extract_batches,
                     "page_id long, url string, text string, n_chars long")
