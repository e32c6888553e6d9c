"""The main text of web pages, by labelling their text blocks with a minimum cut.

A page is cut into blocks of text at block-level tags. A classifier gives each block a cost
for being called content and one for being called boilerplate, from what surrounds it
(articles, menus, forms, adverts by class name), its links and its length. These costs are
the capacities from a source and to a sink. Neighbouring blocks, and blocks close in the
element tree, are tied by edges: separating them costs something. The minimum cut is the
cheapest labelling as a whole, so that a short paragraph inside an article stays with it.

Odd rows: null or empty html gives an empty text, like a page without content; unclosed and
stray tags are tolerated; a page without any markup is one block of text; repeated pages give
equal results.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame

from tallyspark.llm.common import free_name, per_value

NAME = r"</?([a-z][a-z0-9:-]*)"
TAG = re.compile(NAME + r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.I)
#: For pages whose quotes are not all closed.
PLAIN_TAG = re.compile(NAME + r"([^>]*+)>", re.I)
#: Elements whose content is no text of the page, up to their end.
RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "template", "noscript", "svg", "textarea", "title")}
#: Elements that stand within a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open paragraph or list item ends where the next block of these kinds begins.
CLOSES = {"p": frozenset({"p"}), "li": frozenset({"li", "p"}), "dt": frozenset({"dt", "dd", "p"}), "dd": frozenset({"dt", "dd", "p"}), "tr": frozenset({"tr", "td", "th", "p"}), "td": frozenset({"td", "th", "p"}), "th": frozenset({"td", "th", "p"})}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
#: How strongly an element says that its text is content (above 0) or not, in units of the logit.
ARTICLE, MAIN, NAMED_CONTENT, BOILERPLATE = 2.5, 2.0, 1.0, -4.0
ELEMENTS = {"article": ARTICLE, "main": MAIN} | dict.fromkeys("nav footer aside form button select head menu dialog iframe".split(), BOILERPLATE)
CONTENT_NAMES = re.compile(r"\b(?:article|content|entry|main|post|story)(?:[-_]?(?:body|content|text))?\b", re.I)
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|footer|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notices?|pagination|popup|promo\w*|"
    r"related|replies|reply|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Classes that tell what an element has beside it or is filed under, and those of wrappers around the whole page.
DESCRIBES = re.compile(r"(?:has|with|without|no|category|tag)[_-].*|(?:.*[_-])?layout(?:[_-].*)?|content-sidebar-wrap", re.I)
PAGE_WRAPPERS = frozenset({"page", "site"})
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: What it costs to part neighbours on the page, and blocks under one element: together more than a single block's links or length say.
ADJACENT, SAME_PARENT = 0.7, 1.4


@dataclass
class Element:
    tag: str
    parent: Element | None
    evidence: float


@dataclass
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def evidence_of(tag: str, attributes: str, parent: Element) -> float:
    """What an element and those around it say; boilerplate inside an article outweighs the article.

    Names never speak against an article or main element itself, and a page's main element is
    content whatever the elements around it are called.
    """
    if tag == "main":
        return max(ELEMENTS[tag], parent.evidence)
    own = ELEMENTS.get(tag, 0.0)
    if tag == "header" and parent.evidence < MAIN:
        own = BOILERPLATE
    if attributes and tag not in ("html", "body"):
        names = [n for found in NAMES.findall(attributes) for n in "".join(found).split() if not DESCRIBES.fullmatch(n)]
        wraps, names = not PAGE_WRAPPERS.isdisjoint(names), " ".join(names)
        if names and tag != "article" and not wraps and BOILERPLATE_NAMES.search(names):
            own = BOILERPLATE
        elif names and CONTENT_NAMES.search(names):
            own = max(own, NAMED_CONTENT)
    return min(own, parent.evidence) if own < 0 or parent.evidence < 0 else max(own, parent.evidence)


def tags(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it is an end tag, and attributes of each tag; comments and elements without text have no name.

    Takes time in proportion to the page: a tag that never ends costs one look at the rest, after which
    quotes are ignored, and without a ``>`` no further tag can follow.
    """
    start, pattern = html.find("<"), TAG
    while start >= 0:
        end = start + 1
        if html.startswith("<!--", start):
            close = html.find("-->", start)
            end = close + 3 if close >= 0 else len(html)
            yield start, end, "", False, ""
        elif html[end:end + 1] in ("!", "?"):
            close = html.find(">", start)
            if close < 0:
                return
            end = close + 1
            yield start, end, "", False, ""
        elif html[end:end + 1].isalpha() or html[end:end + 1] == "/":
            tag = pattern.match(html, start)
            if not tag and pattern is TAG and html.find(">", start) >= 0 and PLAIN_TAG.match(html, start):
                pattern = PLAIN_TAG
                tag = pattern.match(html, start)
            if tag:
                end, name, closes = tag.end(), tag[1].lower(), html[start + 1] == "/"
                if name in RAW and not closes:
                    close = RAW[name].search(html, end)
                    end, name = close.end() if close else len(html), ""
                yield start, end, name, closes, tag[2]
            elif html.find(">", start) < 0:
                return
        start = html.find("<", end)


def blocks_of(html: str) -> list[Block]:
    """Text blocks in page order, white space made single.

    Boilerplate within a line is a block of its own; the text around it stays one block.
    """
    top = Element("", None, 0.0)
    stack, opened, blocks, link_depth, at = [top], Counter(), [Block(top)], 0, 0
    around, depth = None, 0  # the block that an open inline boilerplate element stands in, and how many of its kind are open

    def add(raw: str) -> None:
        if raw:
            text = unescape(raw) if "&" in raw else raw
            blocks[-1].parts.append(text)
            if link_depth:
                blocks[-1].linked += len(text)

    for start, end, tag, closes, attributes in tags(html):
        add(html[at:start])
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                blocks[-1].parts.append(" ")
            elif tag == "a":
                link_depth = 0 if closes else 1
            elif around:
                if tag == blocks[-1].element.tag:
                    depth += -1 if closes else 1
                    if not depth:
                        blocks.append(around)
                        around = None
            elif not closes and attributes and tag not in VOID and (found := evidence_of(tag, attributes, stack[-1])) < 0 <= stack[-1].evidence:
                around, depth = blocks[-1], 1
                blocks.append(Block(Element(tag, stack[-1], found)))
            continue
        link_depth, around = 0, None
        if closes:
            while opened[tag]:  # an end tag without a start changes nothing
                opened[stack[-1].tag] -= 1
                if stack.pop().tag == tag:
                    break
        else:
            ends = CLOSES.get(tag) or (CLOSES["p"] if tag in ENDS_PARAGRAPH else ())
            while len(stack) > 1 and stack[-1].tag in ends:
                opened[stack.pop().tag] -= 1
            element = Element(tag, stack[-1], evidence_of(tag, attributes, stack[-1]))
            if tag not in VOID and not attributes.endswith("/"):
                stack.append(element)
                opened[tag] += 1
        blocks.append(Block(stack[-1]))
    add(html[at:])
    blocks = list({id(b): b for b in blocks}.values())
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in blocks if b.text]


def content_logit(block: Block) -> float:
    """The classifier: above 0 if a block alone looks like content."""
    size = len(block.text)
    links = min(1.0, block.linked / size)
    heading = block.element.tag in ("h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre")
    return block.element.evidence - 3.0 * links + 0.8 * heading + min(1.5, size / 120) + 0.1


def minimum_cut(content: list[float], boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it is on the source's side of a minimum cut.

    ``content`` and ``boilerplate`` are the capacities from the source and to the sink. What
    can flow straight through a node is cancelled first; the rest moves along ``edges`` by
    shortest augmenting paths, level by level.
    """
    n = len(content)
    supply = [a - b for a, b in zip(content, boilerplate, strict=True)]
    to, room, at = [], [], [[] for _ in range(n)]
    for a, b, capacity in edges:
        at[a].append(len(to))
        at[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    while True:
        level = [0 if s > 1e-9 else -1 for s in supply]
        queue, reached = deque(i for i in range(n) if level[i] == 0), False
        while queue:
            node = queue.popleft()
            reached = reached or supply[node] < -1e-9
            for e in at[node]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if not reached:
            return [x >= 0 for x in level]
        turn = [0] * n
        for start in [i for i in range(n) if level[i] == 0]:
            path, node = [], start
            while supply[start] > 1e-9:
                if supply[node] < -1e-9:
                    flow = min(supply[start], -supply[node], *(room[e] for e in path))
                    supply[start] -= flow
                    supply[node] += flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, node = [], start
                elif turn[node] < len(at[node]):
                    e = at[node][turn[node]]
                    if room[e] > 1e-9 and level[to[e]] == level[node] + 1:
                        path.append(e)
                        node = to[e]
                    else:
                        turn[node] += 1
                elif path:
                    node = to[path.pop() ^ 1]
                    turn[node] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by line breaks."""
    blocks = blocks_of(html or "")
    logits = [content_logit(b) for b in blocks]
    edges, last_in = [], {}
    for i, block in enumerate(blocks):
        outer = block.element.parent or block.element
        if i and (block.element.evidence < 0) == (blocks[i - 1].element.evidence < 0):
            edges.append((i - 1, i, ADJACENT))
        if (before := last_in.get(id(outer))) is not None:
            edges.append((before, i, SAME_PARENT))
        last_in[id(outer)] = i
    kept = minimum_cut([math.log1p(math.exp(x)) for x in logits], [math.log1p(math.exp(-x)) for x in logits], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extracted(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text in a new column, named ``name`` or, if taken, a longer form of it."""
    return pages.withColumn(free_name(pages, name), per_value(main_text, "string", html))
