"""Main text of web pages by wrapper induction.

Pages of one host are built from the same template.  Each page becomes a tree
of its block elements; the trees of a host are aligned by simple tree matching
and merged into one wrapper, which knows for every node how much text it holds,
how much of that is links, and whether the text varies between pages.  Constant
nodes are template; the part of the wrapper with most varying text that is not
marked as menu, advert, comments or the like is the content.  Marks are hints:
a marked block that holds the content is kept.

Wrappers are merged from partial ones, so a host may hold any share of all pages.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.session import materialize

VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var"}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form",
                  "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section",
                  "table", "ul"}
ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
LIMITS = {"ul", "ol", "dl", "table", "td", "th", "article", "section", "div", "body", "main"}
NEVER_CONTENT = {"head", "title", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "button",
                 "select", "textarea", "iframe", "svg", "dialog", "menu", "object", "canvas"}
CONTENT_ROOTS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|nav|navbar|navigation|menu|sidebar|footer|breadcrumbs?|comments?|"
    r"replies|respond|disqus|cookies?|consent|notice|gdpr|popup|modal|overlay|newsletter|subscribe|signup|share|"
    r"sharing|social|related|recommended|promo\w*|widget|pagination|pager|toolbar|login|search|complementary|"
    r"contentinfo|masthead)(?=$|[\s_-])")
MAX_DEPTH = 100
MIN_PAGES = 4
SHARE_OF_PAGES = 0.5
NEXT_TO_NOTHING = 0.02
FAR_MORE = 5
ROUND_OF_PARTS = 64


class Block:
    """A block element: ``parts`` are texts and blocks in page order."""

    __slots__ = ("tag", "label", "parts", "links", "skip", "mark")

    def __init__(self, tag: str, marks: str = "", hidden: bool = False, mark: int = 0) -> None:
        self.tag, self.parts, self.links = tag, [], 0
        self.label = f"{tag}.{marks}" if marks else tag
        self.skip, self.mark = hidden or tag in NEVER_CONTENT, mark


def mark_of(tag: str, names: str, anchor: str) -> int:
    """Whether a block's class and role (``names``) or its id hint that it is no content: 2 if so, else 0.

    Headings and sections have ids that name their subject: a section's id
    alone gives 1, a hint that counts outside the content only.
    """
    if tag in ("html", "body"):
        return 0
    if MARKS.search(names):
        return 2
    return 0 if tag in HEADINGS or not MARKS.search(anchor) else 1 if tag == "section" else 2


class PageParser(HTMLParser):
    """Builds the tree of blocks of a page, forgiving missing end tags.

    The tree has a bounded depth: text nested deeper goes to the block around
    it, except that of blocks to skip and of marked ones.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Block("#page")
        # open elements, each with the block that takes its text
        self.open = [(self.root.tag, self.root)]
        self.count = Counter()
        self.in_link = 0

    def close_to(self, tags: set[str], limits: set[str]) -> None:
        if not any(self.count[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i][0]
            if tag in tags:
                self.count.subtract(tag for tag, _ in self.open[i:])
                del self.open[i:]
                if i >= MAX_DEPTH:
                    self.open[-1][1].parts.append(Block("#break"))
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link += tag == "a"
            return
        if tag == "br":
            self.open[-1][1].parts.append(" ")
            return
        if tag in ENDS_PARAGRAPH:
            self.close_to({"p"}, LIMITS)
        if tag in ENDS_LIKE:
            self.close_to(ENDS_LIKE[tag], LIMITS - ENDS_LIKE[tag])
        marks, names, anchor, hidden = "", "", "", False
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                marks += " " + value.lower()
                if name == "id":
                    anchor = re.sub(r"\d+", "", value.lower())
                else:
                    names += " " + re.sub(r"\d+", "", value.lower())
            hidden = hidden or name == "hidden" or name == "style" and "display:none" in (value or "").replace(" ", "")
        block = Block(tag, re.sub(r"\d+", "", marks).strip(), hidden, mark_of(tag, names, anchor))
        around = self.open[-1][1]
        if len(self.open) >= MAX_DEPTH and (block.skip, block.mark) <= (around.skip, around.mark):
            around.parts.append(Block("#break"))
            block = around
        else:
            around.parts.append(block)
        if tag not in VOID:
            self.open.append((tag, block))
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link -= tag == "a" and self.in_link > 0
        elif tag not in ("br", "body", "html"):
            self.in_link = 0
            self.close_to({tag}, {"td", "th"} - {tag} if tag not in ("tr", "table") else set())

    def handle_data(self, data: str) -> None:
        block = self.open[-1][1]
        block.parts.append(data)
        if self.in_link:
            block.links += len(data)


def parse(html: str) -> Block:
    parser = PageParser()
    parser.feed(html)
    parser.close()
    return parser.root


class Node:
    """A wrapper node: adjacent alike blocks of all aligned pages taken together."""

    __slots__ = ("label", "pages", "chars", "links", "digest", "varies", "mark", "kids", "blocks")

    def __init__(self, label: str, pages: int = 1, chars: int = 0, links: int = 0, digest: int = 0,
                 varies: bool = False, mark: int = 0, kids: list[Node] | None = None, blocks: list[Block] | None = None) -> None:
        self.label, self.pages, self.chars, self.links = label, pages, chars, links
        self.digest, self.varies, self.mark, self.kids, self.blocks = digest, varies, mark, kids or [], blocks or []

    def pack(self) -> list:
        return [self.label, self.pages, self.chars, self.links, self.digest, self.varies, self.mark,
                [k.pack() for k in self.kids]]

    @classmethod
    def unpack(cls, packed: list) -> Node:
        return cls(*packed[:7], kids=[cls.unpack(k) for k in packed[7]])


def outline(block: Block) -> Node:
    """The page's tree with runs of alike siblings folded into one node."""
    text = [p for p in block.parts if isinstance(p, str)]
    node = Node(block.label, mark=block.mark, blocks=[block])
    for part in text:
        node.digest = zlib.crc32(part.strip().encode("utf-8", "replace"), node.digest)
        node.chars += len(part)
    node.links = block.links
    for part in block.parts:
        if isinstance(part, Block) and not part.skip:
            kid = outline(part)
            if node.kids and node.kids[-1].label == kid.label:
                fold(node.kids[-1], kid, same_page=True)
            else:
                node.kids.append(kid)
    return node


def match(a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: size of the largest order-preserving match, and the matched children."""
    if a.label != b.label:
        return 0, []
    if [k.label for k in a.kids] == [k.label for k in b.kids]:
        return 1 + len(a.kids), [(i, i) for i in range(len(a.kids))]
    best = [[0] * (len(b.kids) + 1) for _ in range(len(a.kids) + 1)]
    sizes = [[match(x, y)[0] if x.label == y.label else 0 for y in b.kids] for x in a.kids]
    for i, row in enumerate(sizes, 1):
        for j, size in enumerate(row, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + size)
    pairs, i, j = [], len(a.kids), len(b.kids)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return 1 + best[-1][-1], pairs[::-1]


def fold(into: Node, other: Node, same_page: bool = False) -> None:
    """Merge an aligned tree into a wrapper; children without a partner are inserted in their place."""
    into.varies = into.varies or other.varies or into.digest != other.digest
    into.pages = max(into.pages, other.pages) if same_page else into.pages + other.pages
    into.chars += other.chars
    into.links += other.links
    into.blocks += other.blocks
    partner = {j: into.kids[i] for i, j in match(into, other)[1]}
    at = 0
    for j, kid in enumerate(other.kids):
        if j in partner:
            fold(partner[j], kid, same_page)
            at = into.kids.index(partner[j]) + 1
        else:
            into.kids.insert(at, kid)
            at += 1


def is_root(node: Node) -> bool:
    return node.label.partition(".")[0] in CONTENT_ROOTS


def weigh(node: Node, pages: int, counts: bool = True, opened: dict[int, Node] | None = None) -> int:
    """Characters under a node that are neither links nor constant over the pages.

    Unless ``counts`` holds, only those inside an article or main element.
    With ``opened``, marked nodes inside count only if they are among them.
    """
    counts = counts or is_root(node)
    own = node.chars - node.links if counts and (node.varies or pages < MIN_PAGES) else 0
    return max(own, 0) + sum(weigh(k, pages, counts, opened) for k in node.kids
                             if opened is None or not k.mark or id(k) in opened)


def open_marked(scope: Node, pages: int, opened: dict[int, Node]) -> None:
    """Add to ``opened`` the marked nodes that hold the content in spite of their names.

    Such a node holds far more than all that is not marked: of the text inside
    articles if there is any, else of all text.
    """
    every = not weigh(scope, pages, False)
    while True:
        marked, todo = [], [(scope, every)]
        while todo:
            node, counts = todo.pop()
            counts = counts or is_root(node)
            for kid in node.kids:
                if kid.mark and id(kid) not in opened:
                    marked.append((weigh(kid, pages, counts), kid))
                else:
                    todo.append((kid, counts))
        size, largest = max(marked, key=lambda m: m[0], default=(0, scope))
        if size <= FAR_MORE * weigh(scope, pages, every, opened) or \
                2 * weigh(largest, pages) <= weigh(scope, pages, True, opened):
            return
        opened[id(largest)] = largest


def content_of(wrapper: Node) -> tuple[Node, set[int], dict[int, Node]]:
    """The wrapper node that holds the content, the constant nodes inside it, and the marked nodes to keep."""
    pages, node = wrapper.pages, wrapper
    if not weigh(node, pages):
        pages = 1  # every page is the same, so nothing tells template from content
    opened: dict[int, Node] = {}
    open_marked(node, pages, opened)
    while not is_root(node):
        kids = [k for k in node.kids if not k.mark or id(k) in opened]
        if not kids:
            break
        if any(re.match(r"h[12]\b", k.label) for k in kids):
            break
        total = weigh(node, pages, True, opened)
        every = weigh(node, pages, False, opened) * 2 <= total  # else articles hold most, and text beside them is none
        sizes = [weigh(k, pages, every, opened) for k in kids]
        largest = kids[sizes.index(max(sizes))]
        if weigh(node, pages, every, opened) - max(sizes) > NEXT_TO_NOTHING * total:
            break
        inner = sum(weigh(k, pages, True, opened) for k in largest.kids if not k.mark or id(k) in opened)
        if not is_root(largest) and inner * 2 <= total:
            break
        node = largest
    open_marked(node, pages, opened)
    template, todo = set(), list(node.kids) if pages >= MIN_PAGES else []
    while todo:
        kid = todo.pop()
        if kid.pages >= max(MIN_PAGES, SHARE_OF_PAGES * wrapper.pages) and not weigh(kid, pages):
            template.add(id(kid))
        else:
            todo += kid.kids
    return node, template, opened


@lru_cache(maxsize=4096)
def learned(packed: str) -> tuple[Node, Node, set[int], dict[int, Node]]:
    wrapper = Node.unpack(json.loads(packed))
    return wrapper, *content_of(wrapper)


def texts_of(block: Block, dropped: set[int], shown: set[int], in_content: bool) -> Iterator[str]:
    """Texts of a block and the blocks inside it, in page order; of marked ones only those ``shown``."""
    held: list[str] = []
    for part in block.parts:
        if isinstance(part, str):
            held.append(part)
            continue
        yield "".join(held)
        held.clear()
        if part.skip or id(part) in dropped or part.mark > 1 and id(part) not in shown:
            continue
        if in_content or part.tag != "header":
            yield from texts_of(part, dropped, shown, in_content or part.tag in CONTENT_ROOTS)
    yield "".join(held)


def main_text(html: str | None, wrapper: str | None) -> str:
    """The text of a page's content blocks, one per line."""
    if not html:
        return ""
    page = outline(parse(html))
    blocks, dropped, shown = [], set(), set()
    if wrapper:
        tree, content, template, opened = learned(wrapper)
        todo = [(tree, page)]
        while todo:
            known, own = todo.pop()
            if known is content:
                blocks = own.blocks
            if id(known) in opened:
                shown.update(map(id, own.blocks))
            if id(known) in template:
                dropped.update(map(id, own.blocks))
            else:
                todo += [(known.kids[i], own.kids[j]) for i, j in match(known, own)[1]]
    if not blocks:
        content, _, opened = content_of(page)
        blocks = content.blocks
        shown.update(id(b) for node in opened.values() for b in node.blocks)
    lines = (" ".join(t.split()) for b in blocks for t in texts_of(b, dropped, shown, b.tag in CONTENT_ROOTS))
    return "\n".join(line for line in lines if line)


def merge_wrappers(packed: list[str]) -> str:
    first = Node.unpack(json.loads(packed[0]))
    for other in packed[1:]:
        fold(first, Node.unpack(json.loads(other)))
    return json.dumps(first.pack(), separators=(",", ":"))


def host_of(url: Column) -> Column:
    """Host of an address; empty for a null or malformed one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))


def induce_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One wrapper per host, ``host, wrapper``, aligned from all its pages."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, Node] = {}

        def packed() -> pd.DataFrame:
            rows = [(h, json.dumps(w.pack(), separators=(",", ":"))) for h, w in wrappers.items()]
            wrappers.clear()
            return pd.DataFrame(rows, columns=["host", "wrapper"])

        for batch in batches:
            for host, page in zip(batch["host"], batch["html"], strict=True):
                tree = outline(parse(page))
                for_each = [tree]
                while for_each:
                    node = for_each.pop()
                    node.blocks = []
                    for_each += node.kids
                if host in wrappers:
                    fold(wrappers[host], tree)
                else:
                    wrappers[host] = tree
            if len(wrappers) > 2000:
                yield packed()
        yield packed()

    @F.arrow_udf("string")
    def merge(parts: pa.Array) -> pa.Array:
        return pa.array([merge_wrappers(p.as_py()) for p in parts], pa.string())

    found = (pages.where(F.col(html).isNotNull()).select(host_of(F.col(url)).alias("host"), F.col(html).alias("html"))
             .mapInPandas(partial, "host string, wrapper string"))
    # the first round bounds how many partial wrappers of one host meet in the second
    rounds = found.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(ROUND_OF_PARTS)))
    for keys in (["host", "part"], ["host"]):
        rounds = rounds.groupBy(*keys).agg(F.sort_array(F.collect_list("wrapper")).alias("parts")) \
            .select(*keys, merge("parts").alias("wrapper"))
    return rounds


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page.

    Defined results: a null or empty page gives an empty text; pages without a
    host share one wrapper; a page that does not fit its host's wrapper is
    judged by its own structure; repeated pages give repeated texts.
    """
    wrappers = materialize(induce_wrappers(pages, url, html), "wrappers").toDF("__host", "__wrapper")

    @F.arrow_udf("string")
    def extract(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), w.as_py()) for h, w in zip(html, wrapper, strict=True)], pa.string())

    return (pages.join(wrappers, host_of(pages[url]) == F.col("__host"), "left")
            .withColumn(into, extract(pages[html], F.col("__wrapper"))).drop("__host", "__wrapper"))
