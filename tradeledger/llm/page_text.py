"""Main text of web pages, with a wrapper learned for every host.

Pages of a host come from one template. Each page is reduced to the tree of
elements that hold text. All trees of a host are aligned with its most common one
by simple tree matching: the largest set of equally labelled nodes that keeps
parents and order. The aligned node is a text's slot. A slot's text that stays the
same on most of the host's pages belongs to the template; what varies is content.

Menus and adverts vary as well, so elements that announce such a role by their tag,
class, id or role are left out first. Where a page marks its main part, only
that part counts.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.storage import written
from tradeledger.operators.common import first_per_key, spread_join

# A text is template if it stands in the same slot on this share of a host's pages, which
# must be at least so many. Pages count once for each different longest paragraph.
TEMPLATE_SHARE = 0.8
TEMPLATE_PAGES = 5
MENU_LINKS = 3  # as many link-only blocks in a row, outside a marked main part, are a menu
_BROADCAST_ROWS = 100_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)",
    re.S,
)
_NAMES = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")

# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rb rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# Their content is no markup.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
FURNITURE_TAGS = frozenset(
    "nav footer aside menu noscript template svg math select button object video audio canvas dialog datalist".split()
)
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices notification popup "
    "promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = frozenset(("article", "main"))
_PARTS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
_FORM, _FURNITURE = 1, 2


class _Element:
    """An open element: its node in the page's shape, and whether its text is left out or in the main part."""

    __slots__ = ("tag", "node", "dropped", "main")

    def __init__(self, tag: str, node: int, dropped: int, main: bool) -> None:
        self.tag, self.node, self.dropped, self.main = tag, node, dropped, main


def _opened(tag: str, attributes: str, parent: _Element, numbers: dict[tuple[int, str], int]) -> _Element:
    """The element of a start tag. ``numbers`` holds the node of each parent node and label."""
    names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    main = tag in MAIN_TAGS or "articlebody" in names or "main" in names.split()
    dropped = parent.dropped
    if main and dropped == _FORM:
        dropped = 0  # some pages are one large form
    if tag in FURNITURE_TAGS or (tag == "header" and not parent.main) or (names and not FURNITURE_NAMES.isdisjoint(_WORDS.findall(names))):
        dropped = _FURNITURE
    elif tag == "form":
        dropped = max(dropped, _FORM)
    label = f"{tag}.{'.'.join(_WORDS.findall(names))}" if names else tag
    return _Element(tag, numbers.setdefault((parent.node, label), len(numbers)), dropped, main or parent.main)


def page_blocks(html: str) -> tuple[str, list[int], list[str]]:
    """The blocks of a page that may be content: its shape, and node and text of each block.

    The shape lists the elements that hold blocks, one a line, as the number of the
    parent's line and a label. Equally labelled children of one element share a node.
    """
    stack, words, blocks, numbers = [_Element("", 0, 0, False)], [], [], {(-1, "page"): 0}
    open_tags: Counter[str] = Counter()
    in_link, linked = False, True

    def end_block() -> None:
        nonlocal in_link, linked
        text = " ".join(unescape("".join(words)).split())
        if text:
            blocks.append((stack[-1].node, stack[-1].main, linked, text))
        words.clear()
        in_link, linked = False, True

    def push(element: _Element) -> None:
        stack.append(element)
        open_tags[element.tag] += 1

    def pop() -> str:
        tag = stack.pop().tag
        open_tags[tag] -= 1
        return tag

    def add(text: str) -> None:
        nonlocal linked
        if not stack[-1].dropped:
            words.append(text)
            if not in_link and not text.isspace():
                linked = False

    at = 0
    while (token := _TOKEN.search(html, at)) is not None:
        if token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if tag == "a":
                in_link = False
            if tag not in INLINE:
                end_block()
            if open_tags[tag]:
                while pop() != tag:
                    pass
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif tag == "br":
            add(" ")
        elif tag in EMPTY:
            if tag == "hr":
                end_block()
        elif tag in INLINE:
            in_link = in_link or tag == "a"
            if "=" in attributes or stack[-1].tag == tag:
                inner = _opened(tag, attributes, stack[-1], numbers)
                if inner.dropped > stack[-1].dropped or stack[-1].tag == tag:
                    push(inner)
        elif tag not in ("html", "head", "body"):
            end_block()
            while stack[-1].tag == "p" or stack[-1].tag in _PARTS.get(tag, ()):
                pop()
            push(_opened(tag, attributes, stack[-1], numbers))
    if at < len(html):
        add(html[at:])
    end_block()
    return _shaped(_possible_content(blocks), list(numbers))


def _possible_content(blocks: list[tuple]) -> list[tuple]:
    """Blocks of the marked main part; without one, all but rows of links."""
    marked = [b for b in blocks if b[1]]
    if marked:
        return marked
    kept, at = [], 0
    while at < len(blocks):
        end = at + 1
        while end < len(blocks) and blocks[end][2] == blocks[at][2]:
            end += 1
        if not blocks[at][2] or end - at < MENU_LINKS:
            kept += blocks[at:end]
        at = end
    return kept


def _shaped(blocks: list[tuple], elements: list[tuple[int, str]]) -> tuple[str, list[int], list[str]]:
    """Number the nodes that hold blocks, or lead to them, anew."""
    needed: set[int] = set()
    for node, _, _, _ in blocks:
        while node >= 0 and node not in needed:
            needed.add(node)
            node = elements[node][0]
    numbers = {node: i for i, node in enumerate(sorted(needed))} | {-1: -1}
    shape = "\n".join(f"{numbers[elements[n][0]]} {elements[n][1]}" for n in sorted(needed))
    return shape, [numbers[b[0]] for b in blocks], [b[3] for b in blocks]


def aligned_nodes(reference: str, shape: str) -> list[int]:
    """For each node of ``shape`` the matching node of ``reference``, by simple tree matching.

    A node without a match gets that of its nearest matched ancestor, -1 for none.
    """

    def children(text: str) -> list[dict[str, int]]:
        below: list[dict[str, int]] = [{}]
        for number, line in enumerate(text.splitlines()):
            parent, label = line.split(" ", 1)
            below.append({})
            below[int(parent) + 1][label] = number
        return below  # the first is above the root

    theirs, ours = children(reference), children(shape)
    # Children differ in label, so a node has one possible partner below its parent's.
    pairs = [(-1, -1)]
    for a, b in pairs:
        pairs += [(theirs[a + 1][label], number) for label, number in ours[b + 1].items() if label in theirs[a + 1]]
    partner = {b: a for a, b in pairs}
    size, chosen = {}, {}
    for _, b in reversed(pairs):
        inside = sorted(number for number in ours[b + 1].values() if number in partner)
        best: list[tuple[int, list[int]]] = []
        for i, number in enumerate(inside):
            # Chosen children keep their order in both trees.
            before = max((best[j] for j in range(i) if partner[inside[j]] < partner[number]), key=lambda c: c[0], default=(0, []))
            best.append((before[0] + size[number], [*before[1], number]))
        total, chosen[b] = max(best, key=lambda c: c[0], default=(0, []))
        size[b] = total + 1
    found = {-1: -1}
    for number, line in enumerate(shape.splitlines()):
        parent = int(line.split(" ", 1)[0])
        kept = found[parent] == partner.get(parent) and number in chosen.get(parent, ())
        found[number] = partner[number] if kept else found[parent]
    return [found[n] for n in range(len(found) - 1)]


def _parsed(html: Column) -> Column:
    @F.pandas_udf("shape string, nodes array<int>, texts array<string>, longest string")
    def parsed(pages: pd.Series) -> pd.DataFrame:
        rows = [page_blocks(page or "") for page in pages]
        return pd.DataFrame([(*row, max(row[2], key=len, default="")) for row in rows], columns=["shape", "nodes", "texts", "longest"])

    return parsed(html)


def _template_texts(pages: DataFrame) -> DataFrame:
    """Texts that belong to a host's template: host, shape and an array of node and text hash."""
    blocks = F.transform("texts", lambda text, i: F.struct(F.col("nodes")[i].alias("node"), F.xxhash64(text).alias("text")))
    found = pages.select("host", "shape", "page", F.explode(blocks).alias("of"))
    seen = written(found.select("host", "shape", "page", "of.node", "of.text").distinct(), "page-texts")
    shapes = seen.groupBy("host", "shape").agg(F.count_distinct("page").alias("pages"))
    common = first_per_key(shapes, ["host"], [F.desc("pages"), "shape"]).select("host", F.col("shape").alias("reference"))

    @F.pandas_udf("array<int>")
    def aligned(reference: pd.Series, shape: pd.Series) -> pd.Series:
        return pd.Series([aligned_nodes(a, b) for a, b in zip(reference, shape, strict=True)])

    slots = written(spread_join(shapes, common, ["host"], F.col("shape")).select("host", "shape", aligned("reference", "shape").alias("slots")), "page-slots")
    placed = spread_join(seen, slots, ["host", "shape"], F.struct("page", "text")).withColumn("slot", F.col("slots")[F.col("node")])
    same = placed.groupBy("host", "slot", "text").agg(F.count_distinct("page").alias("with")).filter(F.col("with") >= TEMPLATE_PAGES)
    all_pages = seen.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    constant = same.join(all_pages, "host").filter(F.col("with") >= TEMPLATE_SHARE * F.col("pages")).select("host", "slot", "text")
    # Few texts can be on most pages of a host: no more than a page's own, by the share.
    nodes = slots.select("host", "shape", F.posexplode("slots").alias("node", "slot"))
    return nodes.join(constant, ["host", "slot"]).groupBy("host", "shape").agg(F.collect_set(F.struct("node", "text")).alias("template"))


def main_texts(pages: DataFrame, html: str = "html", url: str = "url", name: str = "main_text") -> DataFrame:
    """``pages`` with their main text as column ``name`` in place of ``html``.

    Blocks of text follow each other in page order, separated by an empty line;
    white space inside a block is one blank and character references are
    decoded. NULL, empty and textless pages give an empty text. Pages whose URL
    has no host are treated as one host. Repeated rows stay; an own column
    ``name`` of ``pages`` is replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(pages[url], r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    others = F.struct(F.lit(0), *(pages[c] for c in pages.columns if c not in (name, html)))
    parsed = pages.select(others.alias("row"), host.alias("host"), _parsed(pages[html]).alias("of"))
    blocks = parsed.select("row", "host", "of.shape", "of.nodes", "of.texts", F.xxhash64("of.longest").alias("page"))
    stored = written(blocks, "page-blocks")
    templates = written(_template_texts(stored), "page-templates")
    if templates.count() <= _BROADCAST_ROWS:
        joined = stored.join(F.broadcast(templates), ["host", "shape"], "left")
    else:
        joined = spread_join(stored, templates, ["host", "shape"], F.col("texts"), "left")
    template = F.coalesce("template", F.array().cast("array<struct<node:int,text:bigint>>"))
    content = F.filter(
        "texts",
        lambda text, i: ~F.array_contains(template, F.struct(F.col("nodes")[i].alias("node"), F.xxhash64(text).alias("text"))),
    )
    return joined.select("row.*", F.array_join(content, "\n\n").alias(name)).drop("col1")
