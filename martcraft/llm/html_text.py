"""Main text of web pages by composite text density.

A page is parsed into a tree.  A node's density is its characters per tag,
lowered where much of its text stands in links.  The subtree whose children have
the largest sum of densities is the core of the article.  The body's density is
the threshold on the path from there to the body: the highest node that reaches
it is the article, and blocks beside it join only if they are as dense.  Parts
that are no article by their element or their class (menus, notices, comments,
...) are left out first.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.llm.tables import read_table

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
SKIPPED = frozenset("nav footer aside form script style noscript template head iframe svg object select button dialog menu "
                    "textarea canvas annotation".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr math semantics mrow mi mn mo ms mtext msup msub msubsup mfrac msqrt mroot "
                   "munder mover munderover mtable mtr mtd".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements that are text of the article wherever they stand; others may be boxes beside it.
PROSE = HEADINGS | {"p", "blockquote", "pre"}
#: Share of a block's text in links above which it is a list of links, not a part of the article.
MAX_LINKED = 0.5
#: Words in a class, role or id that mark a part as no article text.
NOISE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|nav\w*|"
                   r"newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|"
                   r"subscribe|toolbar|widget|contentinfo|search|consent|modal|overlay|complementary)(?:$|[\s_-])", re.I)
#: Start tags that end an open paragraph, and list-like elements that end their own kind.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
                           "h6 header hr main menu nav ol p pre section table ul".split())
ENDS_OWN_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}
_SCOPE = frozenset("ul ol dl table body article section div select".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|"
                    r"<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)", re.S)
_TAG_STOP = re.compile(r">|=\s*[\"']")
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")


class Node:
    __slots__ = ("name", "parts", "noise", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, noise: bool = False):
        self.name, self.parts, self.noise = name, [], noise
        self.density = self.total = 0.0


def _tag_end(page: str, at: int, last: dict[str, int]) -> int:
    """Where a tag's ``>`` ends it; one inside a quoted value doesn't, unless the quote is never closed."""
    while stop := _TAG_STOP.search(page, at):
        at = stop.end()
        if stop[0] == ">":
            return at
        if last[stop[0][-1]] >= at:
            at = page.index(stop[0][-1], at) + 1
    return len(page) + 1


def _is_noise(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element holds no article text; inside an article its id says nothing."""
    if name in SKIPPED or name == "header" and not in_article:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or re.search(
            r"display\s*:\s*none", attributes.get("style", ""), re.I):
        return True
    marks = " ".join(attributes.get(mark, "") for mark in (("class", "role") if in_article else ("class", "role", "id")))
    return name not in HEADINGS | INLINE | {"html", "body", "article", "main"} and bool(NOISE.search(marks))


def parse(page: str) -> Node:
    """The page's tree, in time that grows with its length.

    Missing end tags are implied as browsers do; unknown end tags are ignored.
    """
    root = Node("html")
    stack, opened, at, last = [root], Counter(), 0, {quote: page.rfind(quote) for quote in "\"'"}

    def close(depth: int) -> None:
        opened.subtract(node.name for node in stack[depth:])
        del stack[depth:]

    while at < len(page):
        token = _TOKEN.search(page, at)
        if (token.start() if token else len(page)) > at:
            stack[-1].parts.append(html.unescape(page[at:token.start() if token else len(page)]))
        if not token:
            break
        at = token.end()
        if token["cdata"]:
            stack[-1].parts.append(token["cdata"])
        if not token["name"]:
            continue
        name, at = token["name"].lower(), _tag_end(page, at, last)
        if at > len(page):  # never closed, so it is text
            stack[-1].parts.append(html.unescape(page[token.start():]))
            break
        if token["end"]:
            if opened[name]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].name == name))
            continue
        ended = {"p"} if name in ENDS_PARAGRAPH else ENDS_OWN_KIND.get(name, ())
        if any(opened[other] for other in ended):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name in ended:
                    close(depth)
                    break
                if stack[depth].name in _SCOPE:
                    break
        if name in ("script", "style", "textarea", "title", "noscript", "iframe"):  # raw text up to its own end tag
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        rest = page[token.end():at - 1]
        attributes = {own[1].lower(): own[2] or own[3] or own[4] or "" for own in _ATTRIBUTE.finditer(rest)}
        node = Node(name, _is_noise(name, attributes, opened["article"] > 0))
        stack[-1].parts.append(node)
        if name not in VOID and not rest.endswith("/"):
            stack.append(node)
            opened[name] += 1
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes outside noise, parents before children."""
    nodes = [root]
    for node in nodes:
        nodes.extend(part for part in node.parts if isinstance(part, Node) and not part.noise)
    return nodes


def _measure(nodes: list[Node], body: Node) -> None:
    for node in reversed(nodes):
        inner = [part for part in node.parts if isinstance(part, Node) and not part.noise]
        node.chars = sum(len("".join(part.split())) for part in node.parts if isinstance(part, str)) + sum(n.chars for n in inner)
        node.tags = len(inner) + sum(n.tags for n in inner)
        linked = node.name == "a"
        node.link_chars = node.chars if linked else sum(n.link_chars for n in inner)
        node.link_tags = sum(n.link_tags + (n.name == "a") for n in inner)
    share = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        plain, tags, links = max(node.chars - node.link_chars, 1), max(node.tags, 1), max(node.link_tags, 1)
        base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
        ratio = node.chars / max(node.link_chars, 1) * tags / links
        node.density = node.chars / tags * math.log(ratio) / (1 + math.log(base)) if ratio > 1 else 0.0
        blocks = [part.density for part in node.parts
                  if isinstance(part, Node) and not part.noise and part.name not in INLINE and part.name not in VOID]
        node.total = sum(blocks) if blocks else node.density


def _blocks(node: Node) -> list[str]:
    """Text of the node's blocks in page order, white space made single blanks."""
    blocks, line, work = [], [], [node]
    while work:
        part = work.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None or part.name == "br":
            blocks.append(" ".join("".join(line).split()))
            line = []
        elif not part.noise:
            ends = [] if part.name in INLINE else [None]
            work.extend([*ends, *reversed(part.parts), *ends])
    blocks.append(" ".join("".join(line).split()))
    return [block for block in blocks if block]


def main_text(page: str | None) -> str:
    """The article of a page as plain text; empty for a null page or one without text.

    The article is the highest node, from the one with the largest density sum
    up to the body, that is at least as dense as the body; an article element
    around it is not cut.  Of what stands beside it, headings, paragraphs and
    blocks that are as dense join it, unless most of their text is in links.
    """
    if not page:
        return ""
    nodes = _in_order(parse(page))
    body = next((node for node in nodes if node.name == "body"), nodes[0])
    nodes = _in_order(body)
    _measure(nodes, body)
    parent = {id(part): node for node in nodes for part in node.parts if isinstance(part, Node)}
    path = [max(nodes, key=lambda node: node.total)]
    while path[-1] is not body:
        path.append(parent[id(path[-1])])
    top = max((i for i, node in enumerate(path[:-1]) if node.density >= body.density or node.name == "article"), default=0)
    whole = max((i for i, node in enumerate(path[:top + 1]) if node.name == "article"), default=0)  # everything in it stays
    for level, (below, node) in enumerate(zip(path[whole:], path[whole + 1:]), whole):
        for part in node.parts:
            if isinstance(part, Node) and part is not below and part.name not in INLINE | HEADINGS:
                beside = level >= top and part.name not in PROSE and (part.density < body.density or part.name == "article")
                part.noise |= beside or part.link_chars > MAX_LINKED * part.chars
    return " ".join(_blocks(body))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page: ``key``, ``url``, the article's ``text`` and its length ``n_chars``.

    A repeated row is returned again, and other columns are left out.
    """
    @F.pandas_udf("string")
    def article(source: pd.Series) -> pd.Series:
        return source.map(main_text, na_action=None)

    return (pages.select(key, url, article(F.col(page)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))
