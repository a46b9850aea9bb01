"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, adjusted for links, so that menus score low
and paragraphs high.  An element's density sum adds the densities of its children; the subtree with
the largest sum holds the article or a part of it.  The sparsest element on the way from there up to
the body sets a threshold: of every other branch at least that dense the best subtree is taken as
well, so an article in several sections stays whole.  Elements that name themselves as something
else (menus, footers, adverts, comments and so on) are left out beforehand, unless they hold the
article or most of the page's text.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from propspark.session import ship_by_value

# Elements that hold no part of an article.
OUTSIDE = set("head title script style noscript template iframe svg nav footer aside form button select textarea menu dialog".split())
# Whole names in a class, id or role that stand for something other than the article.
NAMES = set(
    "ad ads advert advertisement advertising banner sponsor sponsored promo sidebar menu nav navigation navbar breadcrumb breadcrumbs"
    " footer masthead comment comments disqus respond cookie cookies consent notice notification popup modal share sharing social"
    " related recommended newsletter subscribe subscription pagination widget contentinfo complementary search login"
    " main-menu site-header site-footer cookie-notice cookie-banner cookie-consent comments-area comment-list share-buttons social-links related-posts".split()
)
# Names of discussions, which are often longer than the article they belong to.
DISCUSSION = set("comment comments disqus respond comments-area comment-list".split())
# Elements inside a line of text; all others start a block of their own.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_RAW = "script|style|title|textarea|noscript|template|iframe|svg"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*/>|<({_RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass
class Node:
    tag: str
    parent: "Node | None"
    outside: bool = False
    discussion: bool = False
    # Texts and child elements in page order.
    parts: list = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0


def _open(node: Node, tag: str, attributes: str) -> Node:
    """The new element; a paragraph, list item or cell ends an open one of its kind first."""
    if tag not in INLINE and tag != "br":
        ends, at = tag if tag in ("li", "td", "th", "tr", "option", "dt", "dd") else "p", node
        while at.parent and (at.tag in INLINE or at.tag == ends):
            if at.tag == ends:
                node = at.parent
                break
            at = at.parent
    names = set()
    for m in _NAMED.finditer(attributes):
        found = NAMES.intersection((m[2] or m[3] or m[4] or "").lower().split())
        # The ids of headings and sections are mostly link targets named after their subject.
        names |= found & DISCUSSION if m[1].lower() == "id" and tag in HEADINGS | {"section"} else found
    if tag == "article":  # readers' comments are often articles of their own
        names &= DISCUSSION
    outside = tag in OUTSIDE or (tag not in ("html", "body", "main") and bool(names))
    if tag == "header":
        at = node
        while at and at.tag not in ("article", "main"):
            at = at.parent
        outside |= at is None
    child = Node(tag, node, outside, bool(names & DISCUSSION))
    node.parts.append(child)
    return child


def parse(page: str) -> Node:
    """The page's elements; unclosed and misnested ones are closed where their parents end."""
    root = node = Node("body", None)
    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            node.parts.append(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if not token[2]:
            child = _open(node, tag, token[4])
            node = child.parent if tag in VOID else child
            continue
        up = node
        while up.parent and up.tag != tag:
            up = up.parent
        if up.parent:
            node = up.parent
    if at < len(page):
        node.parts.append(html.unescape(page[at:]))
    _readmit(root)
    return root


def _readmit(root: Node) -> None:
    """Take back elements left out that hold every article or main element, or most text outside links."""
    nodes = [root]
    for node in nodes:
        nodes += [p for p in node.parts if isinstance(p, Node)]
    held = {id(n): [n.tag in ("article", "main") and not n.discussion, 0 if n.tag == "a" else sum(len(p.strip()) for p in n.parts if isinstance(p, str))] for n in nodes}
    for node in reversed(nodes[1:]):
        articles, chars = held[id(node)]
        held[id(node.parent)][0] += articles
        held[id(node.parent)][1] += chars * (node.parent.tag != "a")
    articles, chars = held[id(root)]
    for node in nodes:
        if node.outside:
            own = held[id(node)]
            node.outside = not (own[0] == articles > 0 or (not articles and not node.discussion and 2 * own[1] > chars))


def _inner(root: Node) -> list[Node]:
    """The elements that can belong to an article, parents first."""
    nodes = [root]
    for node in nodes:
        nodes += [p for p in node.parts if isinstance(p, Node) and not p.outside]
    return nodes


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars = node.chars
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags + (node.tag == "a")
    body = nodes[0]
    for node in nodes:
        if not node.chars:
            continue
        c, t, lc, lt = node.chars, max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        plain = max(1, c - node.link_chars)
        base = c / plain * lc + body.link_chars / max(1, body.chars) * c + math.e
        node.density = c / t * math.log(max(1.0, c / lc * t / lt)) / math.log(base)


def main_text(page: str | None) -> str:
    """The article of a page as one line; empty for a null or empty page or one without text.

    Character references are decoded, white space becomes single spaces and so do the borders
    between blocks.  Of several article elements side by side, the one with the densest text is the page's article.
    """
    if not page:
        return ""
    nodes = _inner(parse(page))
    _measure(nodes)
    total = lambda node: sum(p.density for p in node.parts if isinstance(p, Node) and not p.outside) or node.density
    # The subtree with the largest sum below each element, itself included.
    top = {id(n): (total(n), n) for n in nodes}
    for node in reversed(nodes[1:]):
        if node.tag not in INLINE and top[id(node)][0] > top[id(node.parent)][0]:
            top[id(node.parent)] = top[id(node)]
    path = [top[id(nodes[0])][1]]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(n.density for n in path)
    # An article element around the densest subtree has its heading and all sections; a main element may hold
    # lists of other stories as well.
    whole = [n for n in path if n.tag == "article"] or [n for n in path if n.tag == "main"]
    if whole and whole[-1].tag == "main":
        for node in _inner(whole[-1])[1:]:
            node.outside = node.tag not in INLINE and node.link_tags >= 3 and 4 * node.link_chars >= 3 * node.chars
    return _text(whole[-1]) if whole else " ".join(filter(None, map(_text, _dense(nodes, top, least))))


def _dense(nodes: list[Node], top: dict[int, tuple[float, Node]], least: float) -> list[Node]:
    """The best subtrees of all branches with at least the density ``least``, and the headings beside them, in page order."""
    kept, holds = set(), set()
    for node in nodes:
        if id(node.parent) in kept:
            kept.add(id(node))
        elif node.chars and node.tag not in INLINE and node.density >= least:
            best = top[id(node)][1]
            kept.add(id(best))
            while best and id(best) not in holds:
                holds.add(id(best))
                best = best.parent
    out, todo = [], [nodes[0]]
    while todo:
        node = todo.pop()
        if id(node) in kept:
            out.append(node)
            continue
        inner = [p for p in node.parts if isinstance(p, Node) and not p.outside]
        for k, part in reversed([*enumerate(inner)]):
            after = next((p for p in inner[k + 1 :] if p.tag not in HEADINGS), None)
            if part.tag in HEADINGS and after and id(after) in holds:
                kept.add(id(part))
            todo.append(part)
    return out


def _text(node: Node) -> str:
    out, todo = [], [node]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.outside:
            if part.tag not in INLINE:
                out.append(" ")
                todo.append(" ")
            todo.extend(reversed(part.parts))
        elif part.tag not in INLINE:
            out.append(" ")
    return " ".join("".join(out).split())


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html)."""
    ship_by_value(__name__)

    @pandas_udf("string")
    def text(page: pd.Series) -> pd.Series:
        return page.map(main_text)

    out = pages.select("page_id", "url", text("html").alias("text"))
    return out.withColumn("n_chars", F.char_length("text").cast("bigint"))
