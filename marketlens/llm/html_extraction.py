"""Main text of web pages by minimum-cut labelling of their blocks.

A page is read into blocks: runs of text between block-level tags. Each block
gets two costs from its markup and wording, one for being called boilerplate
and one for being called content. These are the capacities of its edges to the
source and the sink of a flow network. Blocks that follow each other, and
blocks in the same container, are joined by smoothness edges that are stronger
the closer they lie in the document tree. The minimum cut is the labelling
with the least total cost: a short paragraph inside an article stays, and a
sentence amid links goes.

``CONTAINERS``, ``HINTS`` and ``ROLES`` mark what is boilerplate by
construction. Such evidence outweighs all smoothness edges, so a notice in the
middle of an article is cut out.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Callable
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.common import free_name, from_text

#: Elements whose contents are never text of the page.
SILENT = frozenset("script style noscript template title textarea iframe object svg canvas audio video select".split())
#: Elements that hold navigation, page furniture or controls.
CONTAINERS = frozenset("nav header footer aside form menu button dialog fieldset datalist".split())
#: Elements that hold the article; they end the reach of what lies around them.
ARTICLE = frozenset(("article", "main"))
#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without contents.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class and id attributes of boilerplate.
HINTS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "disclaimer footer gdpr masthead menu nav navbar navigation newsletter notice pager pagination popup promo promoted "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar toolbar form".split())
#: Words that say what a page or its content comes with or without.
LAYOUT = frozenset(("with", "has", "no", "without"))
CERTAIN = 1000.0

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*)(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
SENTENCE = re.compile(r"[.!?…。][\"'”»)]*(?:\s|$)")


class Block:
    """A run of text with its place in the document tree."""

    __slots__ = ("text", "linked", "path", "verdict")

    def __init__(self, text: str, linked: int, path: tuple[int, ...], verdict: str):
        self.text, self.linked, self.path, self.verdict = text, linked, path, verdict


def _hinted(name: str, rest: str) -> bool:
    """Whether an element's class, id or role says boilerplate.

    Words after one of ``LAYOUT`` don't count: ``content-with-left-sidebar`` isn't the sidebar.
    """
    if name in ("html", "body") or "=" not in rest:
        return False
    for kind, *values in NAMES.findall(rest):
        for value in "".join(values).lower().split():
            if kind.lower() == "role":
                if value in ROLES:
                    return True
                continue
            words = re.split(r"[-_:\d]+", value)
            if not HINTS.isdisjoint(takewhile(lambda word: word not in LAYOUT, words)):
                return True
    return False


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order. Unclosed and unmatched tags are taken as browsers do, roughly."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, str]] = []  # name, number, verdict that holds inside
    text: list[str] = []
    linked = link = number = at = 0

    def close() -> None:
        nonlocal linked
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                blocks.append(Block(words, linked, tuple(x[1] for x in stack), stack[-1][2] if stack else ""))
            text.clear()
        linked = 0

    def say(some: str) -> None:
        nonlocal linked
        if some:
            text.append(some)
            linked += len(some) if link else 0

    while True:
        found = PIECE.search(page, at)
        if not found:
            say(page[at:])
            close()
            return blocks
        say(page[at : found.start()])
        at = found.end()
        name = (found["name"] or found["name2"] or "").lower()
        if not name:
            continue
        if found["end"] or found["end2"]:
            if name == "a":
                link = 0
            if name in INLINE:
                continue
            close()
            deep = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if deep is not None:
                del stack[deep:]
            continue
        if name == "br":
            say(" ")
        if name == "a":
            link = 1
        rest = found["rest"] or found["rest2"] or ""
        if name in SILENT:
            if not rest.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            continue
        close()
        if name in VOID:
            continue
        if name in ("p", "li", "td", "tr", "dt", "dd", "option") and stack and stack[-1][0] == name:
            stack.pop()
        around = stack[-1][2] if stack else ""
        if _hinted(name, rest):
            verdict = "boilerplate"
        elif name in ARTICLE:
            verdict = "content"
        elif name in CONTAINERS and not (name == "header" and around == "content"):
            verdict = "boilerplate"
        else:
            verdict = around
        number += 1
        stack.append((name, number, verdict))


def block_costs(block: Block) -> tuple[float, float]:
    """What it costs to call a block boilerplate, and to call it content."""
    if block.verdict == "boilerplate":
        return 0.0, CERTAIN
    length = len(block.text)
    links = min(1.0, block.linked / length)
    sentences = sum(1 for _ in islice(SENTENCE.finditer(block.text), 3))
    content = min(length, 400) / 100 + 1.5 * sentences
    return content * (1 - links) + (CERTAIN if block.verdict == "content" else 0.0), 1.0 + 5 * links


def _smoothness(blocks: list[Block], strength: float) -> list[tuple[int, int, float]]:
    """Edges between neighbours, and between blocks that follow each other within one container."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            a, b = blocks[i - 1].path, block.path
            shared = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            edges.append((i - 1, i, strength / (1 + len(a) + len(b) - 2 * shared)))
        container = block.path[:-1]
        if container in last and last[container] != i - 1:
            edges.append((last[container], i, strength / 3))
        last[container] = i
    return edges


def minimum_cut(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for each node on the source's side of the least cut: by blocking flows along shortest paths.

    Flow that passes a node straight from source to sink is taken off first,
    so a node keeps an edge to one of them only.
    """
    n = len(costs)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, (first, second) in enumerate(costs):
        if first > second:
            join(source, i, first - second, 0.0)
        elif second > first:
            join(i, sink, second - first, 0.0)
    for a, b, strength in edges:
        join(a, b, strength, strength)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried = [0] * (n + 2)
        path: list[int] = []
        a = source
        while True:
            if a == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                keep = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                a = to[path[keep] ^ 1]
                del path[keep:]
                continue
            while tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    break
                tried[a] += 1
            if tried[a] < len(out[a]):
                path.append(e)
                a = to[e]
            elif path:
                a = to[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(page: str, strength: float = 3.0) -> str:
    """The text of the blocks labelled as content, one a line; empty if there are none."""
    blocks = page_blocks(page)
    labels = minimum_cut([block_costs(b) for b in blocks], _smoothness(blocks, strength))
    return "\n".join(b.text for b, content in zip(blocks, labels, strict=True) if content)


def extract_text(pages: DataFrame, html_column: str = "html", strength: float = 3.0) -> DataFrame:
    """``pages`` with the column ``html_column`` replaced by ``text``, the main text of each page.

    Character references are decoded and white space within a block becomes
    one space. A null or empty page gives an empty text. Other columns and
    repeated rows stay as they are; a column of ``pages`` named text is replaced.
    """
    others = [c for c in pages.columns if c.lower() not in ("text", html_column.lower())]

    made = free_name(pages, "main_text")

    def start() -> Callable[[list], dict]:
        return lambda found: {made: [main_text(x or "", strength) for x in found]}

    texts = from_text(pages.select(*others, pages[html_column].alias("text")), {made: pa.string()}, start)
    return texts.withColumnRenamed(made, "text")
