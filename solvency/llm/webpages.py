"""Extracts the main text of web pages by a minimum cut.

A page is read as a list of text blocks. Each block gets a cost for being
called content and one for being called boilerplate, from its length, link
share and the containers around it; these are the capacities of its edges to
the two terminals. What a container's name says is weighed against the prose in it: a
wrapper that holds nearly all of a page is no sidebar, whatever its class. Neighbouring blocks, and blocks of one container, are tied by
smoothness edges. The maximum flow between the terminals gives the cheapest cut,
which parts content from boilerplate.

Defined results: a null, empty or wholly boilerplate page has an empty text;
unclosed and cut-off markup is read as far as it goes; very long pages are read
whole; repeated rows repeat; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.llm.frames import read_corpus

# Comments, elements whose content is no text, tags, in this order.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|math|iframe|object|select|textarea|button|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)[^>]*(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
MAIN_TAGS = frozenset(("article", "main"))
# Always beside the article; a form can also wrap the whole page.
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog head".split())
# What readers wrote stays out, however long it is.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
# Class, id and role names of containers beside the article.
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promoted promotion recommended related search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription tags toolbar widget".split())
MAIN_NAMES = frozenset("article body content entry main post story text".split())
# A name with one of these tells a state of the page, such as has-sidebar or comments-open.
STATE_WORDS = frozenset("active closed disabled enabled has hide is no not open show toggle with without".split())
# Tags that need no closing tag; what they say holds for the block they open.
LEAVES = frozenset("p li dt dd tr td th h1 h2 h3 h4 h5 h6".split())
HEADINGS = frozenset(("h1", "h2", "h3"))

STRONG, LIKELY, TIE, NEAR = 8.0, 2.0, 1.0, 0.5


@dataclass
class Block:
    text: str
    links: int  # characters inside links
    container: int
    parent: int
    leaf: Evidence | None  # what the block's own tag says
    heading: bool
    leaning: float = 0.0  # what the containers say: above 0 for content

    def prose(self) -> int:
        return len(self.text) - self.links


class Evidence(Enum):
    """What a tag and its attributes say about the text inside."""

    OUT = "never part of the article"
    BESIDE = "beside the article, unless it holds most of the page"
    HEADER = "part of the article only inside it"
    LIKELY = "named like an article"
    MAIN = "marked as the article"
    NONE = "nothing"


def evidence(tag: str, attributes: str) -> Evidence:
    if HIDDEN.search(attributes) or tag in BOILERPLATE_TAGS:
        return Evidence.OUT
    names = {n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}
    parts = [{w for w in re.split("[^a-z]+", n) if w} for n in names]
    if tag in MAIN_TAGS:
        # An article's classes also list its topics, so only whole names count.
        parts = [p for p in parts if len(p) == 1]
    told = {w for p in parts if not p & STATE_WORDS for w in p}
    if tag not in ("body", "html"):
        if told & COMMENT_NAMES:
            return Evidence.OUT
        if tag == "form" or told & BOILERPLATE_NAMES:
            return Evidence.BESIDE
    if tag == "header":
        return Evidence.HEADER
    if tag in MAIN_TAGS:
        return Evidence.MAIN
    return Evidence.LIKELY if told & MAIN_NAMES else Evidence.NONE


def _leaning(found: Evidence, inherited: float) -> float:
    # An article inside a comment section or sidebar stays boilerplate.
    if found in (Evidence.OUT, Evidence.BESIDE) or inherited < 0:
        return -STRONG
    if found is Evidence.HEADER:
        return inherited or -STRONG
    return {Evidence.MAIN: STRONG, Evidence.LIKELY: max(inherited, LIKELY)}.get(found, inherited)


def weigh_containers(blocks: list[Block], parents: list[int], found: list[Evidence]) -> None:
    """Sets each block's leaning from the containers around it, parents first.

    Containers named as standing beside the article are believed if a marked article or
    enough prose lies outside them. While nearly all prose lies in one of them, that
    one is the page itself, and the containers inside it are judged in its place.
    """
    inside, beside, out = [0] * len(parents), [0] * len(parents), [False] * len(parents)
    within: dict[int, list[int]] = {}
    for i in range(1, len(parents)):
        out[i] = out[parents[i]] or found[i] is Evidence.OUT
        beside[i] = i if found[i] is Evidence.BESIDE else beside[parents[i]]
        if beside[i] == i and not out[i]:
            within.setdefault(beside[parents[i]], []).append(i)
    own = [0] * len(parents)
    for block in blocks:
        if not out[block.container] and block.leaf not in (Evidence.OUT, Evidence.BESIDE):
            own[beside[block.container]] += block.prose()
            inside[block.container] += block.prose()
    for i in range(len(parents) - 1, 0, -1):
        inside[parents[i]] += inside[i]
    # Where an article is marked, with any text in it.
    marked = {beside[i] for i, f in enumerate(found) if f is Evidence.MAIN and not out[i] and inside[i]}
    outside, article, found = own[0], 0 in marked, list(found)
    waiting = [(-inside[i], i) for i in within.get(0, [])]
    heapq.heapify(waiting)
    while waiting and not article and -waiting[0][0] > 4 * outside:
        _, i = heapq.heappop(waiting)
        found[i] = Evidence.NONE
        outside, article = outside + own[i], i in marked
        for j in within.get(i, []):
            heapq.heappush(waiting, (-inside[j], j))
    leaning = [0.0] * len(parents)
    for i in range(1, len(parents)):
        leaning[i] = _leaning(found[i], leaning[parents[i]])
    for block in blocks:
        block.leaning = leaning[block.container] if block.leaf is None else _leaning(block.leaf, leaning[block.container])


def read_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, white space folded, references decoded."""
    blocks: list[Block] = []
    stack: list[tuple[str, int]] = [("", 0)]  # tag and number
    parents, found = [0], [Evidence.NONE]
    parts: list[str] = []
    links = in_link = 0
    leaf: Evidence | None = None
    heading = False

    def text(piece: str) -> None:
        nonlocal links
        if piece:
            parts.append(piece)
            if in_link:
                links += len(piece)

    def close_block() -> None:
        nonlocal links, leaf, heading
        folded = " ".join(html.unescape("".join(parts)).split())
        if folded:
            number = stack[-1][1]
            blocks.append(Block(folded, links, number, parents[number], leaf, heading))
        parts.clear()
        links, leaf, heading = 0, None, False

    at = 0
    for match in MARKUP.finditer(page):
        text(page[at: match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if match[2] else 1
            elif tag == "br":
                text(" ")
            continue
        close_block()
        if match[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
                in_link = 0
        elif tag in LEAVES:
            leaf, heading = evidence(tag, match[4]), tag in HEADINGS
        elif tag not in VOID:
            if tag == "body" and stack[-1][0] == "head":
                stack.pop()
            parents.append(stack[-1][1])
            found.append(evidence(tag, match[4]))
            stack.append((tag, len(parents) - 1))
    text(page[at:])
    close_block()
    weigh_containers(blocks, parents, found)
    return blocks


def content_cost(block: Block) -> float:
    """How much dearer it is to call the block boilerplate than content."""
    words = block.text.count(" ") + 1
    prose = 2.5 * min(words / 20, 1.0) + (0.7 if block.text[-1] in ".!?…:;\"”»" else 0.0)
    prose += 0.5 if block.heading else 0.0
    return prose - 1.2 - 4.0 * min(1.0, block.links / len(block.text)) + block.leaning


def minimum_cut(costs: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of the cheapest cut.

    A node of positive cost is tied to the source by that capacity, one of
    negative cost to the sink; ``ties`` join nodes both ways. Flow is pushed along
    shortest paths, level by level.
    """
    n = len(costs)
    source, sink = n, n + 1
    graph: list[list] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        graph[a].append([b, there, len(graph[b])])
        graph[b].append([a, back, len(graph[a]) - 1])

    for node, cost in enumerate(costs):
        if cost > 0:
            join(source, node, cost, 0.0)
        elif cost < 0:
            join(node, sink, -cost, 0.0)
    for a, b, weight in ties:
        join(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for b, left, _ in graph[a]:
                if left > 1e-9 and level[b] < 0:
                    level[b] = level[a] + 1
                    queue.append(b)
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        following = [0] * (n + 2)
        path: list[tuple[int, int]] = []
        a = source
        while True:
            if a == sink:
                flow = min(graph[x][i][1] for x, i in path)
                for x, i in path:
                    edge = graph[x][i]
                    edge[1] -= flow
                    graph[edge[0]][edge[2]][1] += flow
                cut = next(k for k, (x, i) in enumerate(path) if graph[x][i][1] <= 1e-9)
                a = path[cut][0]
                del path[cut:]
                continue
            edges = graph[a]
            while following[a] < len(edges):
                b, left, _ = edges[following[a]]
                if left > 1e-9 and level[b] == level[a] + 1:
                    break
                following[a] += 1
            else:
                if not path:
                    break
                a, _ = path.pop()
                following[a] += 1
                continue
            path.append((a, following[a]))
            a = b


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by an empty line."""
    blocks = read_blocks(page or "")
    ties, last_in = [], {}
    for i, block in enumerate(blocks):
        if i:
            # A border between containers, or beside boilerplate, is a likelier place for the cut.
            last = blocks[i - 1]
            alike = last.container == block.container and (last.leaning < 0) == (block.leaning < 0)
            ties.append((i - 1, i, TIE if alike else TIE / 4))
        for near in {block.container, block.parent}:
            if last_in.get(near, i) < i - 1:
                ties.append((last_in[near], i, NEAR if near == block.container else NEAR / 4))
            last_in[near] = i
    kept = minimum_cut([content_cost(b) for b in blocks], ties)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Every page with its main text."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.iloc[:, :2].assign(text=[main_text(p) for p in batch.iloc[:, 2]])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col), "url", F.col(html_col)).mapInPandas(
        extract, f"{id_col} {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    found = extract_main_text(read_corpus(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
