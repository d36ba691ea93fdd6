"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. Each block has a cost for being called content
and one for being called boilerplate, from its place in the page, its names and
its links. Neighbours in the text and under the same parent pay for different
labels. The cheapest labelling is a minimum cut between two terminals, so a
short line inside an article stays and a long advert between menus goes.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|\b(hidden)\b(?!\s*=)""", re.IGNORECASE)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no text of the page.
SILENT = {"script", "style", "title", "template", "noscript", "iframe", "object", "svg", "math", "textarea", "select", "button", "canvas", "audio", "video"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: An element of the key ends when one of the values opens.
ENDED_BY = {"li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}

#: Evidence for content (positive) or boilerplate (negative) from elements around a block.
BOILERPLATE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog"}
BOILERPLATE_NAMES = set("""
ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
copyright disclaimer discussion disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice overlay pager
pagination paywall popup promo promoted promotion recommended related replies reply search share sharing sidebar signup skip social sponsor
sponsored subscribe tags toolbar widget
""".split())
#: What readers wrote stays boilerplate, however much of the text it is.
READER_NAMES = {"comment", "comments", "discussion", "disqus", "replies", "reply"}
CONTENT_ELEMENTS = {"article", "main"}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story", "text"}
#: Words that may stand beside a boilerplate word in one name: ``site-footer`` is boilerplate, ``has-sidebar`` is not.
BESIDE_NAMES = BOILERPLATE_NAMES | CONTENT_NAMES | set("""
area articles bar block body bottom box button buttons center column container div global group header icons info inner item items left link
links list outer page panel policy posts primary right secondary section site slot stories thread top unit widgets wrap wrapper
""".split())
AROUND_BOILERPLATE, AROUND_CONTENT, NAMED_CONTENT, PAGE_TITLE = -900, 300, 100, 100
#: The same where boilerplate elements of one name hold most of the text, and the blocks themselves have to decide.
AROUND_MOST_TEXT = -40
#: Evidence from the block itself: per word up to a limit, and for a text that is all links, outside articles and in them.
NO_WORDS, PER_WORD, MOST_WORDS, ALL_LINKS, ALL_LINKS_IN_ARTICLE = -120, 10, 40, -400, -100
#: Words of a page's longest plain text from which on lengths count in full.
FULL_LENGTH = 24
#: Cost of different labels for blocks that follow each other, and for those under one parent.
NEIGHBOURS, SIBLINGS = 40, 60


@dataclass(slots=True)
class Element:
    tag: str
    number: int
    parent: int
    in_article: bool
    evidence: int = 0  # from this element alone
    if_most_text: int = 0  # the same if it holds most of the text
    is_main: bool = False  # in an article, with no boilerplate element between
    is_free: bool = True  # in no boilerplate element
    name: tuple | None = None  # shared by boilerplate elements that are judged together
    holder: int = 0  # this element, or the innermost one around it that starts a block


@dataclass(slots=True)
class Block:
    text: str
    parent: int  # of the element that holds the block
    evidence: int


def _opened(tag: str, attributes: str, parent: Element, number: int) -> Element:
    element = Element(tag, number, parent.number, parent.in_article or tag in CONTENT_ELEMENTS, is_main=parent.is_main,
                      is_free=parent.is_free, holder=parent.holder if tag in INLINE else number)
    names, hidden = [], False
    if attributes and tag not in ("body", "html"):
        for kind, *values, bare in ATTRIBUTE.findall(attributes):
            value = "".join(values)
            hidden |= bool(bare) or kind.lower() == "style" and "display:none" in value.replace(" ", "").lower()
            if kind.lower() != "style":
                names += [{n.lower() for n in NAME.findall(name)} for name in value.split()]
    whole = set().union(*[name for name in names if name <= BESIDE_NAMES])
    page_header = not element.in_article and (tag == "header" or "header" in whole)
    around = AROUND_CONTENT if tag in CONTENT_ELEMENTS else NAMED_CONTENT if any(name & CONTENT_NAMES for name in names) else 0
    if tag in BOILERPLATE_ELEMENTS or hidden or page_header or whole & BOILERPLATE_NAMES:
        element.evidence = AROUND_BOILERPLATE
        element.if_most_text = AROUND_BOILERPLATE if hidden else AROUND_MOST_TEXT + around
        if element.is_free and not whole & READER_NAMES:
            element.name = tag, *sorted(whole)
        element.is_main = element.is_free = False
    else:
        element.evidence = element.if_most_text = around + PAGE_TITLE * (tag == "h1" and not element.in_article)
        element.is_main |= tag in CONTENT_ELEMENTS
    return element


def _evidence_around(elements: list[Element], plain: list[int]) -> list[int]:
    """Evidence for the blocks of each element from it and all elements around it.

    ``plain`` has the characters outside links that each element holds itself.
    An element holds most of the text if it has over half of the articles'
    text, or of all text where the articles are shorter than the text that
    stands in neither an article nor boilerplate. Boilerplate elements of one
    name count together, if they have over four times the text that stands in
    no boilerplate: a page made of widgets keeps their text.
    """
    main = sum(n for e, n in zip(elements, plain) if e.is_main)
    by_article = main > 0 and main >= sum(n for e, n in zip(elements, plain) if e.is_free and not e.is_main)
    held = [n if e.is_main or not by_article else 0 for e, n in zip(elements, plain)]
    half = sum(held) / 2
    for element in reversed(elements[1:]):
        held[element.parent] += held[element.number]
    free = sum(n for e, n in zip(elements, plain) if e.is_free)
    together: dict[tuple | None, int] = defaultdict(int)
    for element in elements:
        together[element.name] += held[element.number]
    around = [0]
    for element in elements[1:]:
        most = held[element.number] > half or element.name and together[element.name] > max(half, 4 * free)
        around.append(around[element.parent] + (element.if_most_text if most else element.evidence))
    return around


def page_blocks(page: str) -> tuple[list[Block], float]:
    """Blocks of text in page order, each with the evidence for being content, and how much neighbours count."""
    elements = [Element("", 0, 0, False)]
    stack = elements[:]
    plain = [0]
    blocks: list[Block] = []
    holders: list[int] = []
    pieces: list[str] = []
    linked = at = 0
    last = page.rfind(">") + 1  # no tag ends behind it
    open_tags: dict[str, int] = defaultdict(int)
    most_words = 0  # of a block that is neither boilerplate nor links

    def leave(place: int) -> None:
        for element in stack[place:]:
            open_tags[element.tag] -= 1
        del stack[place:]

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            pieces.append(text)
            if any(e.tag == "a" for e in stack[-4:]):
                linked += len(text.strip())

    def end_block() -> None:
        nonlocal linked, most_words
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                inner, n_words = stack[-1], text.count(" ") + 1
                own = PER_WORD * min(n_words, MOST_WORDS) + (ALL_LINKS_IN_ARTICLE if inner.is_main else ALL_LINKS) * linked // len(text)
                blocks.append(Block(text, elements[elements[inner.holder].parent].holder, own))
                if inner.is_free and not linked:
                    most_words = max(most_words, n_words)
                holders.append(stack[-1].number)
                plain[stack[-1].number] += max(0, len(text) - linked)
            pieces.clear()
        linked = 0

    while found := TOKEN.search(page, at, last):
        add(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(page)
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            if open_tags[tag]:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        elif tag in SILENT:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in EMPTY:
            if tag not in INLINE:
                leave(_end_implied(stack, tag))
            stack.append(_opened(tag, attributes, stack[-1], len(elements)))
            open_tags[tag] += 1
            elements.append(stack[-1])
            plain.append(0)
    add(page[at:])
    end_block()
    around = _evidence_around(elements, plain)
    # On a page of short texts a short one says less against itself, and its neighbours less too.
    scale = min(1.0, most_words / FULL_LENGTH) if most_words else 1.0
    for block, holder in zip(blocks, holders):
        block.evidence += int(NO_WORDS * scale) + around[holder]
    return blocks, scale


def _end_implied(stack: list[Element], tag: str) -> int:
    """Where the stack ends when ``tag`` opens: that closes a paragraph, or an item or cell of the same list or table."""
    for place in range(len(stack) - 1, 0, -1):
        open_tag = stack[place].tag
        if open_tag == "p" or tag in ENDED_BY.get(open_tag, ()):
            return place
        if open_tag not in INLINE:
            break
    return len(stack)


def minimum_cut(evidence: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """True for each node on the content side of a minimum cut.

    A node is tied to the content terminal by its positive evidence, or to the
    other terminal by its negative evidence; edges (a, b, cost) tie nodes. Flow
    is pushed along shortest paths, level by level, until none is left.
    """
    n = len(evidence)
    source, sink = n, n + 1
    room: list[dict[int, int]] = [defaultdict(int) for _ in range(n + 2)]
    for node, value in enumerate(evidence):
        if value > 0:
            room[source][node] += value
            room[node][source] += 0
        elif value < 0:
            room[node][sink] += -value
            room[sink][node] += 0
    for a, b, cost in edges:
        room[a][b] += cost
        room[b][a] += cost
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for other, free in room[node].items():
                if free > 0 and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if sink not in level:
            return [node in level for node in range(n)]
        ways = {node: list(room[node]) for node in level}  # the last one is tried first and dropped when it leads nowhere
        path = [source]
        while path:
            node = path[-1]
            if node == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] += flow
                path = path[:1 + next(i for i, (a, b) in enumerate(steps) if not room[a][b])]
                continue
            left = ways[node]
            while left and not (room[node][left[-1]] > 0 and level.get(left[-1]) == level[node] + 1):
                left.pop()
            if left:
                path.append(left[-1])
            else:
                path.pop()
                level[node] = -1


def main_text(page: str | None) -> str:
    """The content blocks of a page, one per line; empty if there are none."""
    blocks, scale = page_blocks(page or "")
    edges, last_under = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, int(NEIGHBOURS * scale)))
        if block.parent in last_under:
            edges.append((last_under[block.parent], i, int(SIBLINGS * scale)))
        last_under[block.parent] = i
    labels = minimum_cut([b.evidence for b in blocks], edges)
    return "\n".join(b.text for b, content in zip(blocks, labels) if content)


def extract_text(page: Column) -> Column:
    """Main text of each page (HTML text) of a column; null and empty pages give an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(main_text, pages.to_pylist()), pa.string())

    return extract(page)
