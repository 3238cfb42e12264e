"""Main text of web pages by wrapper induction.

Pages of one host share a template.  The tree of each page is aligned with that
of an example page of its host, by simple tree matching, which gives elements
that correspond the same name: their slot.  Every block of text is then counted
per slot over all pages of the host: what stands in the same slot of many
different pages belongs to the template, text that varies is content.  The
element's own meaning decides where counts cannot: menus, forms, scripts,
adverts and comments vary too, but say what they are.
"""

from __future__ import annotations

import re
import sys
import zlib
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_rows, stored

#: Share of a host's different pages from which a repeated block is its template's.
TEMPLATE_SHARE = 0.4
#: So many different pages prove a template; fewer may be copies of one article.
PROOF = 3
#: Frames that the recursion into nested elements may use; memory ends before they do.
DEEPEST = 10_000_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s "
                   "samp small span strike strong sub sup time tt u var wbr br img".split())
HIDDEN = frozenset("head title script style noscript template nav footer aside form button select textarea "
                   "iframe object svg canvas math menu dialog".split())
CLOSED_BY_SAME = frozenset("p li dt dd tr td th option thead tbody tfoot".split())
#: Names (classes, ids, roles) of parts that are not the article.
ASIDE = re.compile(r"(?:^|\s)(?!(?:has|no|with|without)[_-])(?:[^\s_-]+[_-])*(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|menu|modal|"
                   r"nav\w*|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|"
                   r"social|sponsor\w*|subscribe|toolbar|widget|contentinfo|complementary)(?=$|[\s_-])", re.I)
MAIN = re.compile(r"(?:^|[\s_-])main(?=$|[\s_-])", re.I)


class Node:
    """An element: tag, names, and its child elements and texts in order.

    ``leads`` tells that the page's main element or title is inside, ``slot``
    is the element's name in the host's template.  ``inner`` has the containers
    inside, ``size`` counts them at all depths and the element itself, and
    ``shape`` is equal for elements that are alike at all depths.
    """

    __slots__ = ("inner", "kids", "leads", "names", "shape", "size", "slot", "tag")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.kids, self.leads, self.slot = tag, names, [], False, None
        self.inner, self.size, self.shape = [], 1, 0

    def elements(self) -> list[Node]:
        return [k for k in self.kids if isinstance(k, Node)]

    def containers(self) -> list[Node]:
        """Child elements that may hold blocks, those aside from the article left out."""
        return [k for k in self.elements() if k.tag not in INLINE and k.tag not in HIDDEN]


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, however badly its tags are closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if tag not in INLINE:
            self.close_within("p", ("article", "main", "body", "td", "li", "div", "section"))
        if tag in CLOSED_BY_SAME:
            self.close_within(tag, ("ul", "ol", "dl", "table", "article", "main", "body"))
        node = Node(tag, names)
        self.open[-1].kids.append(node)
        if tag in ("main", "h1"):
            for parent in reversed(self.open):
                if parent.leads:
                    break
                parent.leads = True
        if tag not in VOID:
            self.open.append(node)

    def close_within(self, tag, borders):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag in borders:
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].tag == tag and len(self.open) > 1:
            self.open.pop()

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data):
        self.open[-1].kids.append(data)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    nodes = [builder.root]
    for node in nodes:
        node.inner = node.containers()
        nodes += node.inner
    for node in reversed(nodes):
        node.size = 1 + sum([k.size for k in node.inner])
        node.shape = hash((node.tag, node.names, *[k.shape for k in node.inner]))
    return builder.root


def hidden(node: Node, in_article: bool) -> bool:
    """Whether an element isn't part of the article, by its tag or names.

    Names of the page as a whole, and of what holds its title, tell about its layout.
    """
    if node.tag in HIDDEN or (node.tag == "header" and not in_article):
        return True
    return bool(node.names and not node.leads and node.tag not in ("html", "body") and ASIDE.search(node.names))


def blocks(root: Node, in_article: bool = False) -> list[tuple[int, str]]:
    """The visible blocks under ``root`` in order, each after its slot.

    An element without a counterpart in the example is named after its parent's slot and its tag.
    """
    out: list[tuple[int, str]] = []
    text: list[str] = []

    def end(slot):
        words = "".join(text).split()
        text.clear()
        if words:
            out.append((slot, " ".join(words)))

    def visit(node, slot):
        for kid in node.kids:
            if isinstance(kid, str):
                text.append(kid)
            elif kid.tag == "br":
                text.append(" ")
            elif not hidden(kid, in_article):
                if kid.tag in INLINE:
                    visit(kid, slot)
                else:
                    end(slot)
                    own = zlib.crc32(kid.tag.encode(), slot) if kid.slot is None else kid.slot
                    visit(kid, own)
                    end(own)

    visit(root, root.slot or 0)
    end(root.slot or 0)
    return out


def heaviest(weights: np.ndarray, rows: list[int], columns: np.ndarray) -> list[tuple[int, int]]:
    """Places paired in order, so that the sum of ``weights[rows[i], columns[j]]`` is the highest possible.

    The best sums are kept for some rows only and worked out again between
    them on the way back, so that long lists need little memory.
    """
    def following(best: np.ndarray, i: int) -> np.ndarray:
        further = best.copy()
        np.maximum(best[1:], best[:-1] + weights[rows[i]][columns], out=further[1:])
        return np.maximum.accumulate(further)

    step = isqrt(len(rows)) + 1
    best, kept = np.zeros(len(columns) + 1, np.int64), []
    for i in range(len(rows)):
        if i % step == 0:
            kept.append(best)
        best = following(best, i)
    pairs, j = [], len(columns)
    for start in reversed(range(0, len(rows), step)):
        sums = [kept.pop()]
        for i in range(start, min(start + step, len(rows))):
            sums.append(following(sums[-1], i))
        i = len(sums) - 1
        while i and j:
            if sums[i][j] == sums[i - 1][j]:
                i -= 1
            elif sums[i][j] == sums[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((start + i, j))
    return pairs


def alike(a: Node, b: Node) -> bool:
    return a.tag == b.tag and a.names == b.names


def align(xs: list[Node], ys: list[Node], known: dict) -> list[tuple[int, int]]:
    """Places of two lists of siblings, paired in order so that the most elements match, descendants included.

    Equal beginnings and ends are paired at once.  Siblings of equal shape are
    compared once, however many there are.
    """
    a, n, m = 0, len(xs), len(ys)
    while a < n and a < m and alike(xs[a], ys[a]):
        a += 1
    pairs = [(k, k) for k in range(a)]
    while n > a and m > a and alike(xs[n - 1], ys[m - 1]):
        n, m = n - 1, m - 1
        pairs.append((n, m))
    if n == a or m == a:
        return pairs
    ones, others = {x.shape: x for x in xs[a:n]}, {y.shape: y for y in ys[a:m]}
    weights = np.array([[matched(x, y, known) for y in others.values()] for x in ones.values()])
    row, column = {s: k for k, s in enumerate(ones)}, {s: k for k, s in enumerate(others)}
    found = heaviest(weights, [row[x.shape] for x in xs[a:n]], np.array([column[y.shape] for y in ys[a:m]]))
    return pairs + [(a + i, a + j) for i, j in found]


def matched(a: Node, b: Node, known: dict) -> int:
    """How many elements of two trees can be paired; ``known`` keeps that and the children's pairs by shape."""
    if not alike(a, b):
        return 0
    if a.shape == b.shape:
        return a.size
    key = a.shape, b.shape
    if key not in known:
        pairs, count = align(a.inner, b.inner, known), 1
        for i, j in pairs:
            count += matched(a.inner[i], b.inner[j], known)
        known[key] = count, pairs
    return known[key][0]


def match(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the most elements that can be paired with order and ancestry kept."""
    known: dict = {}
    pairs = [(a, b)] if matched(a, b, known) else []
    for x, y in pairs:
        if x.shape == y.shape:
            pairs += zip(x.inner, y.inner)
        else:
            pairs += [(x.inner[i], y.inner[j]) for i, j in known[x.shape, y.shape][1]]
    return pairs


@lru_cache(maxsize=64)
def read_example(html: str) -> Node:
    """An example page's tree; its elements with further ones inside are numbered as the slots of its host."""
    tree, todo, number = parse(html), [], 0
    todo.append(tree)
    while todo:
        node = todo.pop()
        inner = [k for k in node.elements() if k.tag not in INLINE]
        if inner:
            number += 1
            node.slot = number
        todo += inner
    return tree


def content_root(tree: Node) -> Node | None:
    """The article or main element with the most text, if there is one."""
    found, todo = [], [tree]
    while todo:
        node = todo.pop()
        if node.tag in ("article", "main") or MAIN.search(node.names):
            found.append(node)
        if not hidden(node, False):
            todo.extend(node.elements())
    return max(found, key=lambda n: sum(len(t) for _, t in blocks(n, True)), default=None)


def key_of(*parts: str) -> int:
    text = "\n".join(parts).encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True)


def read_page(html: str | None, example: str | None) -> tuple[bool, str, list[int], list[int], int]:
    """Whether an article is marked, its (or all) blocks one per line, their keys and witnesses, and the page's key.

    A block's witness tells different pages apart.  Without a marked article it
    is the page's key, so that exact copies count once.  Within an article it is
    the longest other block, so that edited copies of one article count once too.
    """
    sys.setrecursionlimit(DEEPEST)
    tree = parse(html or "")
    for own, known in match(tree, read_example(example)) if example else ():
        own.slot = known.slot
    root = content_root(tree)
    own = blocks(root, True) if root else blocks(tree)
    keys = [key_of(str(slot), text) for slot, text in own]
    page = key_of(*map(str, keys))
    witnesses = [page] * len(keys)
    if root:
        longest = [k for _, k in sorted(((-len(t), k) for (_, t), k in zip(own, keys)))]
        first = longest[0] if longest else 0
        second = next((k for k in longest if k != first), 0)
        witnesses = [second if k == first else first for k in keys]
    return root is not None, "\n".join(t for _, t in own), keys, witnesses, page


def template_blocks(pages: DataFrame) -> DataFrame:
    """For each host, with and without marked articles: keys of ``proven`` and of ``likely`` template blocks."""
    group = ["host", "marked"]
    pages = pages.where("host is not null and size(keys) > 0")
    sizes = pages.select(*group, "page").distinct().groupBy(*group).agg(F.count("*").alias("pages"))
    seen = (pages.select(*group, F.explode(F.arrays_zip("keys", "witnesses")).alias("b"))
            .select(*group, "b.keys", "b.witnesses").distinct()
            .groupBy(*group, "keys").agg(F.count("*").alias("n")).where("n > 1"))
    common = seen.join(sizes, group).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    proven = F.col("n") >= PROOF
    return stored(common.groupBy(*group).agg(
        F.collect_list(F.when(proven, F.col("keys"))).alias("proven"),
        F.collect_list(F.when(~proven & ~F.col("marked"), F.col("keys"))).alias("likely")), "page-templates")


def main_text(lines: str, keys: list[int], proven: list[int] | None, likely: list[int] | None) -> str:
    """The blocks that are not the template's, with an empty line between them.

    Likely template blocks stay where they are more than half of the text: the page then has a near copy.
    """
    own, drop, unsure = list(zip(keys, lines.split("\n"))), set(proven or ()), set(likely or ())
    if 2 * sum(len(t) for k, t in own if k in unsure) <= sum(len(t) for _, t in own):
        drop |= unsure
    return "\n\n".join(t for k, t in own if k not in drop)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page with ``page_id``, ``url`` and ``html``.

    Null or empty html gives an empty text.  A page without a readable host,
    or alone on its host, is judged by its elements only.
    """
    pages = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    # One page for each host, the same in every run, whatever the order of rows.
    examples = stored(pages.where("host is not null and html != ''").groupBy("host").agg(
        F.min_by("html", F.xxhash64("page_id", "html")).alias("example")), "page-examples")
    fields = {"marked": "boolean", "lines": "string", "keys": "array<long>", "witnesses": "array<long>", "page": "long"}
    read = stored(map_rows(pages.join(examples, "host", "left"), ["html", "example"], fields,
                           lambda *columns: list(zip(*map(read_page, *columns))),
                           ["page_id", "url", "host"]), "page-blocks")
    joined = read.join(template_blocks(read), ["host", "marked"], "left")
    return map_rows(joined, ["lines", "keys", "proven", "likely"], {"text": "string"},
                    lambda *columns: [list(map(main_text, *columns))], ["page_id", "url"])
