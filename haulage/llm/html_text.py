"""Main text of web pages by composite text density.

A page becomes a tree of elements.  Every element gets a density: its
characters per tag, raised for text outside links and lowered for text inside
them.  The part of the page whose children's densities add up to the most holds
the main text.  The lowest density on its path from the body is the threshold
at which other parts count as text too, and below which menus and notices at
the edges of the text are cut off.

Pages need no telling names for that.  Where elements do say what they are
(menus, adverts, forms, reader comments), their text weighs like link text, and
those inside the main text are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements whose start ends an open element of the second set.
ENDS = {**{tag: frozenset({"p"}) for tag in BLOCKS - {"body", "html", "li", "dd", "dt", "tr", "tbody", "thead", "tfoot"}},
        "li": frozenset({"li", "p"}), "dd": frozenset({"dd", "dt", "p"}), "dt": frozenset({"dd", "dt", "p"}),
        "tr": frozenset({"tr", "td", "th", "p"}), "td": frozenset({"td", "th", "p"}), "th": frozenset({"td", "th", "p"}),
        "option": frozenset({"option"})}
#: Open elements that such a start does not look past.
SCOPES = frozenset("article aside blockquote body div fieldset figure footer form header main nav ol section table td th ul dl".split())
#: Elements that a page never shows as text.
UNSEEN = frozenset("""button canvas datalist embed frame head iframe input math noscript object script select style svg template textarea
    title""".split())
#: Elements that surround the main text by their very tag.
SURROUNDINGS = frozenset("aside dialog footer form label menu nav".split())
#: Words in a class, id or role that mark what is not the main text.
NOISE = frozenset("""ad ads adv advert advertisement advertisements adverts adsense alert banner breadcrumb breadcrumbs byline-share comment
    commentlist comments complementary consent contentinfo cookie cookies disqus disclaimer dialog footer gdpr masthead menu modal nav navbar
    navigation newsletter notice notification pager pagination popup promo promoted promotion recommended recommendations related respond
    replies search share sharing sidebar sidenav signup skip social sponsor sponsored subscribe subscription toast toolbar widget""".split())
#: Words that name the main text, as in ``entry-content``, and words that take back the next one, as in ``with-sidebar``.
TEXT = frozenset("article body content entry main post story text".split())
BESIDE = frozenset("has no with without".split())
#: Elements that can hold a page's main text, unlike its lists, paragraphs and headings.
PAGE_PARTS = frozenset("article body center div main section td".split())
#: Elements that may surround the text at the edges of the chosen part, unlike its paragraphs and headings.
CONTAINERS = frozenset("a center div dl form hr ol section span table ul".split())
#: The share of the best part's density sum from which another part belongs to the main text too.
PART = 0.5


class Element:
    __slots__ = ("children", "link_chars", "link_tags", "chars", "noise", "parent", "sum", "density", "tag", "tags")

    def __init__(self, tag: str, parent: Element | None, noise: bool = False):
        self.tag, self.parent, self.children, self.noise = tag, parent, [], noise
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


def is_noise(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> bool:
    """Whether an element says that it is not the main text, by its tag or by a name in its class, id or role.

    A name of one word, like ``sidebar``, decides.  Otherwise a name made of
    words for the main text, like ``post``, outweighs longer ones like
    ``comments-open``.
    """
    if tag in SURROUNDINGS or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    names: list[list[str]] = []
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            spaced = re.sub(r"([a-z])([A-Z])", r"\1-\2", value).lower()
            names += [re.findall(r"[a-z0-9]+", one) for one in spaced.split()]
            if not inside_article and (["site", "header"] in names or name == "id" and names[-1:] == [["header"]]):
                return True
    if any(len(words) == 1 and words[0] in NOISE for words in names):
        return True
    if any(words and TEXT.issuperset(words) for words in names):
        return False
    return any(word in NOISE and before not in BESIDE for words in names for before, word in zip(["", *words], words, strict=False))


def is_unseen(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    return (tag in UNSEEN or tag in VOID and tag not in ("br", "hr")
            or any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs))


class _Tree(HTMLParser):
    """Builds the tree; what an unseen element holds is read but not kept."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("body", None)
        self.open: list[tuple[str, Element | None]] = [("body", self.root)]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if ends := ENDS.get(tag):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] in ends:
                    del self.open[k:]
                    break
                if self.open[k][0] in SCOPES:
                    break
        at = self.open[-1][1]
        if at is not None and not is_unseen(tag, attrs):
            new = Element(tag, at, at.noise or is_noise(tag, attrs, any(t in ("article", "main") for t, _ in self.open)))
            at.children.append(new)
        else:
            new = None
        if tag not in VOID:
            self.open.append((tag, new))

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if tag not in BLOCKS and self.open[k][0] in BLOCKS:
                return

    def handle_data(self, data):
        if self.open[-1][1] is not None:
            self.open[-1][1].children.append(data)


def _in_order(root: Element) -> list[Element]:
    """All elements, each before what it holds."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting.extend(c for c in reversed(node.children) if isinstance(c, Element))
    return found


def _measure(nodes: list[Element]) -> None:
    """Sets every element's density, and the sum of its children's.

    Text of surroundings counts like link text, and has no density of its own.
    """
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            else:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a" or child.noise)
        if node.tag == "a" or node.noise:
            node.link_chars = node.chars
    body = nodes[0]
    for node in nodes:
        if node.noise or not node.chars:
            continue
        node.density = node.chars / (node.tags or 1)
        if body.link_chars:
            spread = (node.chars / ((node.chars - node.link_chars) or 1)) * node.link_chars + body.link_chars / body.chars * node.chars
            unlinked = (node.chars / (node.link_chars or 1)) * ((node.tags or 1) / (node.link_tags or 1))
            node.density *= math.log(max(unlinked, 1.0)) / math.log(math.log(spread + math.e) + 1)
        if node.parent is not None:
            node.parent.sum += node.density


def _path(node: Element | None) -> list[Element]:
    """An element and all that it lies in, the body last."""
    path = []
    while node is not None:
        path.append(node)
        node = node.parent
    return path


def _main_parts(nodes: list[Element]) -> set[int]:
    """The elements that hold the main text; surroundings at the edges of the chosen one are marked as such."""
    best = max((n for n in nodes if n.tag in PAGE_PARTS), key=lambda n: n.sum)
    path = _path(best)
    threshold = min(n.density for n in path)
    # The page's own article element, if the best part lies in one, is taken whole, and so are others as dense as the threshold.
    if named := next((n for n in path if n.tag in ("article", "main")), None):
        return {id(named), *(id(n) for n in nodes if n.tag in ("article", "main") and n.density and n.density >= threshold)}
    # Text spread over several parts: take what holds all of them.
    above = {id(n) for n in path}
    for node in nodes:
        if id(node) not in above and node.density >= threshold and node.sum >= PART * best.sum:
            around = {id(n) for n in _path(node)}
            path = path[next(k for k, n in enumerate(path) if id(n) in around):]
    whole = [c for c in path[0].children if isinstance(c, Element) or c.strip()]
    for side in (whole, whole[::-1]):
        for child in side:
            if isinstance(child, str) or child.tag not in CONTAINERS or child.density >= threshold:
                break
            child.noise = True
    return {id(path[0])}


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, two newlines between them; empty if there is none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    nodes = _in_order(tree.root)
    _measure(nodes)
    if not tree.root.chars:
        return ""
    chosen, blocks, now = _main_parts(nodes), [], []

    def end_block():
        if text := " ".join("".join(now).split()):
            blocks.append(text)
        now.clear()

    waiting: list[tuple] = [(tree.root, False)]
    while waiting:
        node, taken = waiting.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            if taken:
                now.append(node)
        elif not node.noise:
            taken = taken or id(node) in chosen
            if node.tag in ("br", "td", "th"):
                now.append(" ")
            if node.tag in BLOCKS:
                end_block()
                waiting.append((None, False))
            waiting.extend((child, taken) for child in reversed(node.children))
    end_block()
    return "\n\n".join(blocks)


def _texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in pages:
        yield part.map(main_text)


def extract_text(html: Column) -> Column:
    """The main text of each whole page; a NULL or empty page has an empty text."""
    return F.pandas_udf("string")(_texts)(F.coalesce(html, F.lit("")))
