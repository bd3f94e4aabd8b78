"""The main text of a web page by minimum-cut labelling of its blocks.

A page is cut into blocks of text at block-level tags.  What surrounds a block (tags
and class names), its length and its share of link text say how likely it is content:
these are the capacities towards source and sink.  Edges between neighbouring blocks,
stronger inside one parent, make similar places get the same label.  The minimum cut
separates content from boilerplate.  Tags and class names are evidence, not a verdict:
neighbours can outweigh them, and an article inside an element starts afresh.

Null and empty pages have an empty text.  Unclosed tags end with their parent.
Repeated rows get equal texts.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose inside is never read text.  Only foreign elements such as svg may close themselves.
SILENT = "script|style|template|noscript|iframe|svg|title|textarea|select|button|object"
# Quotes count only behind an equals sign; a stray one is part of a name, and a tag without end takes the rest.
ATTRIBUTES = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+(?:>|$)"
MARKUP = re.compile(
    rf"(?is)<!--.*?(?:-->|$)|<svg\b(?:=\s*\"[^\"]*\"|=\s*'[^']*'|/(?!>)|[^>/])*+/>|<({SILENT})(?=[\s/>]){ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*>|$)"
    rf"|<[!?][^<>]*>|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>{ATTRIBUTES})")
BLOCK_TAGS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
                 "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "header", "menu", "dialog", "fieldset"}
CONTENT_TAGS = {"article", "main"}
NAMES = re.compile(r"(?i)\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
BOILERPLATE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination "
    "popup promo promotion recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
CONTENT_NAMES = set("article content entry main post story".split())
# A class such as has-sidebar or with-banner tells what stands inside the element, not what it is.
HOLDS = re.compile(r"(?:has|have|with|without|no|hide|show)[-_]")
# A name with such a word was made from a heading, and tells the topic of a part of the text.
TOPIC = re.compile(r"[-_](?:a|about|and|at|by|for|from|in|of|on|or|the|to|with)[-_]")
# How much a place speaks for content: inside content, boilerplate, content-like elements of boilerplate, or none of them.
CONTENT, BOILERPLATE, MIXED, UNKNOWN = 2.0, -3.0, -1.0, -0.5


@dataclass
class Block:
    text: str
    parent: int
    place: float
    link_share: float


def place_of(tag: str, attributes: str, around: float) -> float:
    """How much an element speaks for content, given what the element around it says."""
    given = [] if tag in ("html", "body") else [name for found in NAMES.findall(attributes) for name in "".join(found).lower().split()]
    names = {word for name in given if not HOLDS.match(name) and not TOPIC.search(name) for word in re.split(r"[^a-z]+", name)}
    content, boilerplate = bool(names & CONTENT_NAMES), bool(names & BOILERPLATE_NAMES)
    if tag in CONTENT_TAGS:
        return CONTENT if not boilerplate else MIXED if content else BOILERPLATE
    if boilerplate or tag in BOILERPLATE_TAGS and not (tag == "header" and around == CONTENT):
        return BOILERPLATE
    if content:
        return MIXED if around in (BOILERPLATE, MIXED) else CONTENT
    return around


def page_blocks(html: str) -> list[Block]:
    """Non-empty blocks in page order."""
    blocks: list[Block] = []
    open_tags = [("", 0, UNKNOWN)]
    pieces: list[str] = []
    linked, in_link, number, at = 0, False, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            _, parent, place = open_tags[-1]
            blocks.append(Block(text, parent, place, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) if in_link else 0

    for match in MARKUP.finditer(html):
        add(html[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            in_link = not match["end"]
        elif tag == "br":
            add(" ")
        elif tag in BLOCK_TAGS:
            close_block()
            if match["end"]:
                depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
                if depth:
                    del open_tags[depth:]
            elif tag != "hr" and not match["rest"].endswith("/>"):
                if open_tags[-1][0] == "p" or open_tags[-1][0] == tag == "li":
                    open_tags.pop()
                number += 1
                parent = open_tags[-1][1] if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") else number
                open_tags.append((tag, parent, place_of(tag, match["rest"], open_tags[-1][2])))
    add(html[at:])
    close_block()
    return blocks


def capacities(block: Block) -> float:
    """How much more a block belongs to the content than to the boilerplate."""
    links = 1 if block.place == CONTENT else 3
    return block.place + min(len(block.text), 200) / 100 - links * block.link_share


def content_side(lean: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: nodes left with the source, given each node's surplus towards it and symmetric edges.

    Surplus is pushed along shortest paths to nodes that lack some.  Where no path is
    left, everything still reachable lies on the source's side and is never searched again.
    """
    near: list[dict[int, float]] = [{} for _ in lean]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    lean, content = list(lean), [False] * len(lean)
    for start in range(len(lean)):
        while lean[start] > 1e-9 and not content[start]:
            came, queue, goal = {start: start}, deque([start]), None
            while queue and goal is None:
                node = queue.popleft()
                for other, room in near[node].items():
                    if room > 1e-9 and other not in came and not content[other]:
                        came[other] = node
                        queue.append(other)
                        if lean[other] < -1e-9:
                            goal = other
                            break
            if goal is None:
                for node in came:
                    content[node] = True
                break
            path = [goal]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(lean[start], -lean[goal], *(near[b][a] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                near[b][a] -= flow
                near[a][b] += flow
            lean[start] -= flow
            lean[goal] += flow
    return content


def main_text(html: str | None) -> str:
    """The content blocks, one per line."""
    blocks = page_blocks(html or "")
    if all(block.place != CONTENT for block in blocks):
        # Nothing is marked as content: what nothing speaks against may be it, however short.
        for block in blocks:
            block.place = -UNKNOWN if block.place == UNKNOWN else block.place
    edges, last_of = [], {}
    for at, block in enumerate(blocks):
        if at:
            edges.append((at - 1, at, 1.0 if blocks[at - 1].parent == block.parent else 0.25))
        if last_of.get(block.parent, at - 1) < at - 1:
            edges.append((last_of[block.parent], at, 0.5))
        last_of[block.parent] = at
    kept = content_side([capacities(block) for block in blocks], edges)
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def main_text_column(html: Column) -> Column:
    return F.pandas_udf(lambda pages: pd.Series([main_text(page) for page in pages], dtype="object"), "string")(html)
