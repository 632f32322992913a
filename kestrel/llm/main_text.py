"""Main text of web pages by tree scoring.

Every text block passes points to its ancestors: one for itself, one per comma and one per
100 characters, less its share of link text. The container with the most points is the
article, or lies in the article or main element that is it, which is then kept whole. Elsewhere its
headings, bare text and siblings that aren't mostly links belong to it. Parts that are never article
text (menus, forms, adverts, comments of readers ...) are left out of the tree. Those known only
by a name are left out once the whole page is read, unless the article is inside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

#: Elements whose content is never part of an article.
SKIPPED = frozenset(
    "head title style script noscript template nav header footer aside button select option textarea "
    "input iframe object embed svg canvas audio video map dialog menu".split()
)
#: Words in the id, class or role of an element that mark it as something else than the article.
UNLIKELY = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer"
    r"|header|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|share(?![\s_-]*price)|sharing|sidebar|social"
    r"|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Where a word begins within a name like ``adBox``.
CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Names that say what an element has around or beside it, or that it heads an article.
HARMLESS = re.compile(r"(?<![^\s_-])(?:(?:has|with|without|no)[_-]\S*|(?:entry|post|article|story|content)[_-]+header(?!\S))", re.IGNORECASE)
HEADER = re.compile(r"(?<![^\s_-])header(?![^\s_-])", re.IGNORECASE)
#: Names of texts beside the article, which may be longer than it.
BESIDE = re.compile(r"(?<![^\s_-])(?:comments?|disqus|related|replies|cookies?|consent)(?![^\s_-])", re.IGNORECASE)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 "
    "hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind closes, and the ancestors that stop the search.
SELF_CLOSING = {"p": BLOCKS - {"p", "br", "hr"}, "li": {"ul", "ol"}, "td": {"tr", "table"}, "tr": {"table"}, "dd": {"dl"}, "dt": {"dl"}, "option": {"select"}}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: A sibling of an article element is kept from this share of the best container's points on.
SIBLING_SHARE = 0.2


class Block(NamedTuple):
    text: str
    points: float
    link_chars: int


class Node:
    """An element: its parent, the nearest block around it, its points and the children that hold text blocks."""

    __slots__ = ("tag", "parent", "holder", "block", "dropped", "skipped", "unlikely", "beside", "inner", "points", "parts", "linked")

    def __init__(self, tag: str, parent: Node | None = None, marks: str = "", hidden: bool = False) -> None:
        self.tag, self.parent = tag, parent
        self.points = 0.0
        self.parts: list[Node | Block] = []
        # inline and unknown elements hold no blocks themselves
        self.holder = parent if parent is None or parent.block else parent.holder or parent
        body = tag in ("article", "main")
        within = parent is not None and parent.inner
        self.inner = within or body
        self.linked = tag == "a" or parent is not None and parent.linked
        marks = HARMLESS.sub(" ", CAPITAL.sub("-", marks))
        if within:
            marks = HEADER.sub("", marks)
        named = not body and tag not in ("html", "body")
        # some pages are one form, so a form may hold the article
        self.unlikely = named and (tag == "form" or bool(UNLIKELY.search(marks)))
        self.beside = self.unlikely and bool(BESIDE.search(marks)) or parent is not None and parent.beside
        own_header = tag == "header" and within
        self.dropped = parent is not None and parent.dropped or tag in SKIPPED and not own_header or named and hidden
        self.block = tag in BLOCKS or own_header or self.unlikely and tag not in INLINE
        # an unlikely element within a line has no text, but an article may follow if it is never closed
        self.skipped = self.dropped or not body and (parent is not None and parent.skipped or self.unlikely and tag in INLINE)


class PageTree(HTMLParser):
    """Builds the tree of blocks; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html")
        self.pending: list[str] = []
        self.link_chars = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.pending).split())
        if text:
            holder = self.at if self.at.block else self.at.holder or self.at
            points = (1 + text.count(",") + len(text) / 100) * (1 - min(1.0, self.link_chars / len(text)))
            holder.parts.append(Block(text, points, min(self.link_chars, len(text))))
        self.pending, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self._end_block()
        if tag in SELF_CLOSING:
            node = self.at
            while node.parent and node.tag != tag and node.tag not in SELF_CLOSING[tag]:
                node = node.parent
            if node.tag == tag and node.parent:
                self.at = node.parent
        if tag in VOID:
            return
        if self.at.tag == "head" and tag == "body":
            self.at = self.at.parent or self.root
        marks = " ".join(v for k, v in attrs if k in ("id", "class", "role") and v)
        hidden = any(k == "hidden" or k == "style" and v and re.search(r"display\s*:\s*none", v) for k, v in attrs)
        node = Node(tag, self.at, marks, hidden)
        if node.block and not node.dropped:
            self._end_block()
            node.holder.parts.append(node)
        self.at = node

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self._end_block()
        node = self.at
        while node.parent and node.tag != tag:
            if node.tag in SKIPPED and node.dropped and tag not in ("body", "html"):
                return
            node = node.parent
        if node.parent:
            if node.block:
                self._end_block()
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.pending.append(data)
            if self.at.linked:
                self.link_chars += len(data)

    def close(self) -> None:
        # a tag that the page's end cuts off is no text
        cut = self.rawdata.rfind("<")
        if cut >= 0 and re.match(r"<[A-Za-z/!?]?[^>]*$", self.rawdata[cut:]):
            self.rawdata = self.rawdata[:cut]
        super().close()
        self._end_block()


def _blocks(node: Node | Block) -> Iterator[Block]:
    stack: list[Node | Block] = [node]
    while stack:
        part = stack.pop()
        if isinstance(part, Block):
            yield part
        else:
            stack.extend(reversed(part.parts))


def _nodes(root: Node) -> Iterator[Node]:
    stack = [root]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(p for p in reversed(node.parts) if isinstance(p, Node))


def _leave_out_unlikely(root: Node) -> None:
    """Take elements with unlikely names out of the tree, but for those around the page's article
    and those with most of its text."""
    nodes = [*_nodes(root)]
    if not any(n.unlikely for n in nodes):
        return
    text = dict.fromkeys(nodes, 0.0)
    for node in reversed(nodes):
        text[node] += sum(p.points for p in node.parts if isinstance(p, Block))
        if node.holder and not (node.unlikely and node.beside):
            text[node.holder] += text[node]
    article = max((n for n in nodes if n.tag in ("article", "main")), key=lambda n: (not n.beside, text[n]), default=root)
    kept = {n for n in _nodes(article) if not n.beside and 2 * text[n] > text[article]}
    around: Node | None = article
    while around:
        kept.add(around)
        around = around.holder
    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, Block) or not p.unlikely or p in kept]


def _score(root: Node) -> None:
    """Pass the points of every block to the elements around it."""
    for node in _nodes(root):
        for part in node.parts:
            if isinstance(part, Block):
                holder, share = node, 1.0
                if node.tag in ("p", "li", "td", "pre", "blockquote", "dd", "h1", "h2", "h3", "h4", "h5", "h6") and node.holder:
                    node.points += part.points
                    holder = node.holder
                while holder and share > 0.2:
                    holder.points += share * part.points
                    holder, share = holder.holder, share / 2


def _mostly_links(node: Node) -> bool:
    blocks = [*_blocks(node)]
    return 2 * sum(b.link_chars for b in blocks) > sum(len(b.text) for b in blocks)


def _article(best: Node) -> list[Node | Block]:
    """The parts of the page that make up the article around its best container."""
    whole, node = None, best
    while node:
        if node.tag in ("article", "main"):
            whole = node
        node = node.holder
    if best.holder is None or best.tag in ("html", "body"):
        return [best]
    if whole and (whole.tag == "main" or whole.holder is None):
        return [whole]
    if whole:
        least = max(1.0, SIBLING_SHARE * best.points)
        return [p for p in whole.holder.parts if p is whole or isinstance(p, Node) and p.points >= least]
    # an element with nothing beside the container is the same container
    while best.holder.holder and best.holder.tag != "body" and len(best.holder.parts) == 1:
        best = best.holder
    return [p for p in best.holder.parts if p is best or isinstance(p, Block) or p.tag in HEADINGS or not _mostly_links(p)]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by newlines; empty if there is none."""
    page = PageTree()
    page.feed(html)
    page.close()
    _leave_out_unlikely(page.root)
    _score(page.root)
    best = max(_nodes(page.root), key=lambda n: n.points)
    if best.points <= 0:
        return ""
    return "\n".join(block.text for part in _article(best) for block in _blocks(part))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    The whole ``html`` is read; character references are decoded and white space within a
    block becomes one space. A null or empty page, or one without an article, gives an empty
    text; repeated rows each get a row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    page_id, url = (rows.schema[c].dataType.simpleString() for c in ("page_id", "url"))
    return rows.mapInArrow(extract, f"page_id {page_id}, url {url}, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, root, "pages"))
