"""The main text of web pages, found by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.llm.rows import require

TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
QUOTE_OR_END = re.compile(r"""["'>]""")
# Elements without content; whose content isn't page text; that end a line of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea title iframe svg math object".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
# Elements that an equal start tag ends.
SELF_ENDING = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
# Parts of a page that aren't its article.
BOILERPLATE = set("nav footer aside form button select dialog menu".split())
BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?:nav|navbar|navigation|menu|header|masthead|footer|sidebar|aside|ads?|adverts?|advertisements?|banner|promo|sponsor(?:ed)?|cookies?|"
    r"consent|notices?|popup|modal|comments?|respond|disqus|share|social|related|breadcrumbs?|newsletter|subscribe|pagination|widget|toolbar)(?![a-z])"
)
# Names that speak of such a part but belong to what is around it, and those of an article's own heading.
CONTENT_NAME = re.compile(r"^(?:has|with|without|no|is)-|-(?:open|closed|enabled|disabled)$|^(?:entry|post|article|story|content)-header$")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Characters of plain text from which a block counts as a paragraph of prose.
PROSE = 80
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


class Node:
    """An element: its texts and children in page order, and the counts of its subtree."""

    __slots__ = ("tag", "items", "unwanted", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, unwanted: bool = False):
        self.tag, self.items, self.unwanted = tag, [], unwanted
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if HIDDEN.search(attributes):
        return True
    names = (re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower() for value in NAMED.findall(attributes) for name in value.strip("\"'").split())
    return any(BOILERPLATE_NAME.search(name) and not CONTENT_NAME.search(name.replace("_", "-")) for name in names)


class _Tags:
    """The tags of a page, one after the other, in time that grows with its length."""

    def __init__(self, page: str) -> None:
        self._page, self._last, self._quotes = page, page.rfind(">"), True

    def _end(self, at: int) -> int:
        """Where the tag ends whose name ends at ``at``. A ``>`` in quotes doesn't end it, unless a quote stays open."""
        place = at
        while self._quotes:
            found = QUOTE_OR_END.search(self._page, place)
            if found and found[0] == ">":
                return found.start()
            place = self._page.find(found[0], found.end()) + 1 if found else 0
            # From here on quotes can't be relied on.
            self._quotes = place > 0
        return self._page.find(">", at)

    def next(self, at: int) -> tuple[int, int, str, bool, str] | None:
        """Start and end of the next tag from ``at``, its name (empty for comments), whether it is an end tag, and its attributes."""
        found = TAG.search(self._page, at)
        if not found:
            return None
        if found[0] == "<!--":
            end = self._page.find("-->", found.end())
            return found.start(), end + 3 if end >= 0 else len(self._page), "", False, ""
        if found.end() > self._last:
            return None
        end = self._end(found.end()) if found[2] else self._page.find(">", found.end())
        return found.start(), end + 1, (found[2] or "").lower(), bool(found[1]), self._page[found.end() : end]


def parse(page: str) -> Node:
    """The page's elements without scripts, styles and comments; forgives missing and stray end tags.

    Elements that don't look like a part of the article are marked as unwanted.
    """
    root = Node("body")
    stack, tags, at = [root], _Tags(page), 0
    open_tags = Counter(["body"])

    def close(tag: str, within: set[str]) -> None:
        if not open_tags[tag]:
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                open_tags.subtract(node.tag for node in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    while at < len(page):
        found = tags.next(at)
        if text := page[at : found[0] if found else None]:
            stack[-1].items.append(html.unescape(text))
        if not found:
            break
        _, at, tag, ends, attributes = found
        if not tag or tag in ("html", "body"):
            continue
        if ends:
            close(tag, {"article", "main"} - {tag} if tag in INLINE or tag == "p" else set())
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?![^\\s/>])", re.I).search(page, at)
            at = page.find(">", end.end()) + 1 if end else 0
            if not at:
                break
            continue
        if tag in VOID:
            stack[-1].items.append("\n" if tag != "hr" else Node("hr"))
            continue
        if tag not in INLINE:
            close("p", {"td", "th", "table", "button", "object", "article", "main"})
        if tag in SELF_ENDING:
            close(tag, SELF_ENDING[tag])
        node = Node(tag, _unwanted(tag, attributes, open_tags["article"] + open_tags["main"] > 0))
        stack[-1].items.append(node)
        stack.append(node)
        open_tags[tag] += 1
    return root


def _own_text(node: Node) -> int:
    """Characters in the element itself and in its inline elements other than links."""
    count, todo = 0, [node]
    while todo:
        for x in todo.pop().items:
            if isinstance(x, str):
                count += len(" ".join(x.split()))
            elif x.tag in INLINE and x.tag != "a":
                todo.append(x)
    return count


def drop_unwanted(root: Node) -> None:
    """Take unwanted elements out of the tree.

    Some pages have all their content in one, such as a form. If nothing else
    has a heading or a paragraph of prose, the unwanted element with most prose
    is therefore wanted after all, and so on with those in it.
    """

    nodes = _in_order(root)
    if not any(x.unwanted for x in nodes):
        return
    prose = {}  # characters of prose and top headings in each subtree
    for node in reversed(nodes):
        own = _own_text(node) if node.tag not in INLINE else 0
        inside = sum(prose[id(x)] for x in node.items if isinstance(x, Node))
        prose[id(node)] = inside + (own if own >= PROSE or node.tag == "h1" else 0)

    part = root
    while True:
        unwanted, todo = [], [part]
        while todo:
            for x in todo.pop().items:
                if isinstance(x, Node):
                    (unwanted if x.unwanted else todo).append(x)
        best = max(unwanted, key=lambda x: prose[id(x)], default=root)
        if not prose[id(best)] or prose[id(part)] > sum(prose[id(x)] for x in unwanted):
            break
        part, best.unwanted = best, False
    todo = [root]
    while todo:
        node = todo.pop()
        node.items = [x for x in node.items if isinstance(x, str) or not x.unwanted]
        todo += [x for x in node.items if isinstance(x, Node)]


def _in_order(root: Node) -> list[Node]:
    """All elements, each before its children."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        out.append(node)
        todo += [x for x in reversed(node.items) if isinstance(x, Node)]
    return out


def weigh(root: Node) -> list[Node]:
    """Set each element's composite text density, and the sum of its children's densities."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        for x in node.items:
            if isinstance(x, Node):
                node.chars += x.chars
                node.tags += x.tags + 1
                node.link_chars += x.link_chars
                node.link_tags += x.link_tags + (x.tag == "a")
            else:
                node.chars += len(" ".join(x.split()))
        if node.tag == "a":
            node.link_chars = node.chars
    share = root.link_chars / max(1, root.chars)
    for node in nodes:
        if node.chars:
            tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * links + share * node.chars + math.e)
            node.density = node.chars / tags * max(0.0, math.log(max(1.0, node.chars / links * tags / link_tags))) / math.log(max(base, 1.0001) + 1)
    for node in nodes:
        node.total = sum(x.density for x in node.items if isinstance(x, Node))
    return nodes


def _is_links(node: Node) -> bool:
    return node.tag not in INLINE and node.chars > 0 and 2 * node.link_chars > node.chars


def _whole_article(nodes: list[Node], core: Node, parent: dict[int, Node]) -> Node:
    """The outermost article element around ``core``, else the outermost main element.

    Without either, it is the smallest element that holds the core, the page's
    top headings and all its paragraphs of prose, in whatever sections they are.
    """

    around = [core]
    while id(around[-1]) in parent:
        around.append(parent[id(around[-1])])
    around.reverse()
    for tag in ("article", "main"):
        if found := [n for n in around if n.tag == tag]:
            return found[0]
    meets = {id(n): i for i, n in enumerate(around)}  # how deep each element's path leaves that of the core
    depth = len(around) - 1
    for node in nodes:
        at = meets.setdefault(id(node), meets[id(parent[id(node)])] if node is not around[0] else 0)
        own = node.chars - sum(x.chars for x in node.items if isinstance(x, Node) and x.tag not in INLINE)
        if node.tag == "h1" and node.chars or node.tag not in INLINE and own >= PROSE and not _is_links(node):
            depth = min(depth, at)
    return around[depth]


def main_nodes(root: Node) -> tuple[set[int], set[int]]:
    """Elements (by id) whose subtrees are the article, and lists of links in them that aren't.

    The element with the largest density sum is the article's core. The article
    or main element around it belongs to it whole, as sections of one article
    differ in density. Pages without such an element may have menus that
    nothing marks, so there blocks that are mostly links are left out. The least
    dense element between the core and the body sets a threshold; wherever the
    page is at least that dense, the subtree with the largest sum belongs to the
    article in any case.
    """
    nodes = weigh(root)
    best = max(nodes, key=lambda n: n.total)
    if not best.total:
        return {id(root)}, set()
    parent = {id(x): n for n in nodes for x in n.items if isinstance(x, Node)}
    threshold, node = best.density, best
    while node is not root:
        node = parent[id(node)]
        threshold = min(threshold, node.density)
    top = {}
    for node in reversed(nodes):
        top[id(node)] = max([node, *(top[id(x)] for x in node.items if isinstance(x, Node))], key=lambda n: n.total)
    whole = _whole_article(nodes, best, parent)
    chosen = {id(top[id(n)]) for n in nodes if n.density >= threshold and n.chars}
    links, kept = set(), set()
    for node in nodes if whole.tag not in ("article", "main") else ():
        if id(node) in chosen or node is not root and id(parent[id(node)]) in kept:
            kept.add(id(node))
        elif _is_links(node):
            links.add(id(node))
    return chosen | {id(whole)}, links


def _blocks(root: Node, chosen: set[int], left_out: set[int]) -> list[str]:
    blocks, line = [], []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    todo: list = [(root, id(root) in chosen)]
    while todo:
        x, wanted = todo.pop()
        if x is None:
            end()
        elif isinstance(x, str):
            if wanted:
                line.append(x)
        else:
            block = x.tag not in INLINE
            if block:
                end()
                todo.append((None, False))
            todo += [(y, id(y) in chosen or wanted and id(y) not in left_out) for y in reversed(x.items)]
    end()
    return blocks


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, divided by an empty line."""
    if not page:
        return ""
    root = parse(page)
    drop_unwanted(root)
    return "\n\n".join(_blocks(root, *main_nodes(root)))


def extract_text(df: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page, read from the whole HTML.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. Character references are decoded and white
    space in a block becomes one space. NULL, empty and textless pages give ''.
    Each row stands for itself. An existing column ``text`` is replaced.
    """
    require(df, page)
    extract = F.arrow_udf(lambda pages: pa.array([main_text(x.as_py()) for x in pages], pa.string()), "string")
    return df.withColumn(text, extract(F.col(page)))
