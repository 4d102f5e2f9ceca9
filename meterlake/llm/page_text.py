"""Main text of web pages by site style trees.

The pages of a host are merged into one tree. Its nodes are block elements with
their classes, numbered by the way from the root. A content node holds text: it is
important if its texts differ from page to page, and more so if they are long. A
presentation node holds other elements: it is important if their order and number
differ, as in an article and unlike in a menu, and the nodes right below inherit
some of that. Both are measured by entropy. What elements and classes say about
their role shifts a node's importance. Branches of low importance are cut from
every page of the host; what is left is the page's text.
"""

from __future__ import annotations

import functools
import hashlib
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.tables import stored, table
from meterlake.operators.joins import small_side

# Elements that begin a new block of text; all others are part of a block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template head title svg annotation annotation-xml iframe object select textarea button audio video canvas".split())
# Of these, the ones that hold no blocks of the article if their end tag is missing.
UNCLOSED = ("svg", "object", "select", "button", "audio", "video", "canvas")
# Elements that leave an open head open; any other begins the body.
HEAD = frozenset("head title base link meta style script noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the second kind ends where one of the first begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Roles that elements and words of class, id and role attributes speak for.
ASIDE = frozenset("nav footer aside form menu dialog search".split())
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie"
    " cookies footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion"
    " related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
REMARK_WORDS = frozenset("comment comments disqus reactions replies reply".split())
MAIN = frozenset("article main".split())

# What a role adds to the importance of a node. A node of ever new texts has 1 to 2,
# by their length, and one of the same text on every page 0.
SHIFTS = {"main": 0.4, "": 0.0, "named": -0.9, "aside": -1.4, "remarks": -1.4}
# Share of a presentation node's importance that the nodes right below inherit.
INHERITED = 0.15
# Mean characters of a text that make a node half as important again.
LENGTH = 300
# A node counts as if it had been seen so many times more, each time with a new text.
PRIOR = 5
THRESHOLD = 0.5

_WORDS = re.compile(r"[a-z]+")
_NO_NAME = re.compile(r"[^a-z_-]+")


@functools.lru_cache(1 << 16)
def _node(parent: int, style: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{parent} {style}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def role(outer: str, within: bool, tag: str, names: set[str]) -> str:
    """Role of an element in one of role ``outer``; ``within`` tells whether the main text has begun.

    A header within the main text holds its title, so there it is no aside. A name
    speaks for an aside if all its words do, but not on what encloses the main text.
    """
    found = "main" if tag in MAIN and outer in ("", "named") and not within else outer
    within = within or tag in MAIN
    if tag in ASIDE or (tag == "header" and not within):
        return "aside"
    if found in ("aside", "remarks"):
        return found
    words = [set(_WORDS.findall(name)) for name in names]
    if any(w and w <= REMARK_WORDS for w in words):
        return "remarks"
    known = (ASIDE_WORDS | REMARK_WORDS) - ({"header"} if within else set())
    return "named" if any(w and w <= known for w in words) else found


@dataclass(slots=True)
class _Element:
    """An open element: its node in the style tree, its role and a checksum of the elements in it."""

    tag: str
    node: int
    role: str
    within: bool
    layout: int = 0


class _Page(HTMLParser):
    """Collects a page's blocks as ``(node, text)`` in page order, its nodes and their layouts."""

    def __init__(self, unclosed: frozenset[str]) -> None:
        super().__init__(convert_charrefs=True)
        self.unclosed = unclosed
        self.open = [_Element("", 0, "", False)]
        self.tags: Counter = Counter()
        self.silent: list[str] = []
        self.text: list[str] = []
        self.blocks: list[tuple[int, str]] = []
        self.nodes: dict[int, tuple[int, str]] = {0: (0, "")}
        self.layouts: list[tuple[int, int]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((self.open[-1].node, text))

    def leave(self, first: int) -> None:
        """Close all open elements from position ``first`` on."""
        for e in self.open[first:]:
            self.tags[e.tag] -= 1
            if e.layout:
                self.layouts.append((e.node, e.layout))
        del self.open[first:]

    def enter(self, tag: str, attrs: list) -> None:
        """Open a block element below the current one."""
        outer = self.open[-1]
        names = {_NO_NAME.sub("", w).strip("_-") for k, v in attrs if k in ("class", "id", "role") for w in (v or "").lower().split()} - {""}
        style = ".".join([tag, *sorted(names)])
        node = _node(outer.node, style)
        outer.layout = zlib.crc32(style.encode("utf-8", "surrogatepass"), outer.layout)
        self.open.append(_Element(tag, node, role(outer.role, outer.within, tag, names), outer.within or tag in MAIN))
        self.nodes[node] = (outer.node, self.open[-1].role)
        self.tags[tag] += 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent and self.silent[-1] == "head" and tag not in HEAD:
            self.silent.clear()
        if self.silent and self.silent[0] in self.unclosed and tag in BLOCKS and tag != "option":
            self.silent.clear()
        if self.silent:
            # A title or script within the head ends before the head does.
            if tag == self.silent[-1] or (self.silent[-1] == "head" and tag in SILENT):
                self.silent.append(tag)
        elif tag in SILENT:
            self.silent.append(tag)
        elif tag == "br":
            self.text.append(" ")
        elif tag == "body":
            self.flush()
        elif tag in BLOCKS:
            self.flush()
            if self.open[-1].tag == "p" or self.open[-1].tag in ENDS.get(tag, ()):
                self.leave(len(self.open) - 1)
            if tag not in VOID:
                self.enter(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.silent and self.silent[0] in self.unclosed and self.tags[tag] > 0:
            self.silent.clear()
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
        elif tag in BLOCKS:
            self.flush()
            if self.tags[tag] > 0:
                self.leave(max(i for i, e in enumerate(self.open) if e.tag == tag))

    def handle_data(self, data: str) -> None:
        if self.silent and self.silent[-1] == "head" and data.strip():
            self.silent.clear()
        if not self.silent:
            self.text.append(data)


def parse(html: str | None) -> _Page:
    """Blocks, nodes and layouts of a page: references decoded, white space single.

    A button, list of choices or drawing without an end tag ends at the next block.
    """
    html = html or ""
    low = html.lower()
    page = _Page(frozenset(t for t in UNCLOSED if low.count(f"<{t}") > low.count(f"</{t}")))
    page.feed(html)
    page.close()
    page.flush()
    page.leave(1)
    return page


def blocks(html: str | None) -> list[tuple[int, str]]:
    """Node and text of every block of a page, in page order."""
    return parse(html).blocks


def host(url: str | Column = "url") -> Column:
    """Lower-case host of a url; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def style_nodes(pages: DataFrame) -> DataFrame:
    """``host, node, parent, role, presentation, n, length, variety``: the merged style tree of every host.

    A node has a row for its texts, one for its presentation, or both. Variety is the
    entropy of what was seen ``n`` times divided by its largest possible value, 1 where
    it differs every time. Equal pages of a host count once.
    """
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
    names = ["host", "node", "parent", "role", "presentation", "content", "size", "n"]

    def count(batches):
        for b in batches:
            found: Counter = Counter()
            for name, html in zip(b.column("host").to_pylist(), b.column("html")):
                page = parse(html.as_py())
                found.update((name, at, *page.nodes[at], False, zlib.crc32(text.encode("utf-8", "surrogatepass")), len(text)) for at, text in page.blocks)
                found.update((name, at, *page.nodes[at], True, layout, 0) for at, layout in page.layouts)
            columns = zip(*((*k, n) for k, n in found.items())) if found else [()] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    once = pages.select(host().alias("host"), "page_id", "url", F.md5("html").alias("key")).groupBy("host", "key").agg(F.min(F.struct("page_id", "url")).alias("first"))
    once = once.select(F.col("first.page_id").alias("_page"), F.col("first.url").alias("_url"))
    chosen = pages.join(once, F.col("page_id").eqNullSafe(F.col("_page")) & F.col("url").eqNullSafe(F.col("_url")), "left_semi")
    found = chosen.select(host().alias("host"), "html").mapInArrow(count, "host string, node long, parent long, role string, presentation boolean, content long, size long, n long")
    node = ["host", "node", "parent", "role", "presentation"]
    seen = found.groupBy(*node, "content", "size").agg(F.sum("n").alias("n"))
    nodes = seen.groupBy(*node).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("size")).alias("chars"), F.sum(F.col("n") * F.log("n")).alias("repeats")
    )
    variety = F.when(F.col("n") > 1, 1 - F.col("repeats") / (F.col("n") * F.log("n"))).otherwise(1.0)
    return nodes.select(*node, "n", (F.col("chars") / F.col("n")).alias("length"), variety.alias("variety"))


def importance(nodes: DataFrame) -> DataFrame:
    """``host, node, importance`` of every node with text; ``nodes`` should be stored, it is read twice."""
    variety = (F.col("n") * F.col("variety") + PRIOR) / (F.col("n") + PRIOR)
    above = nodes.where("presentation").select("host", F.col("node").alias("parent"), (INHERITED * F.col("variety")).alias("inherited"))
    texts = nodes.where("not presentation").select("host", "node", "parent", "role", (variety * (1 + F.col("length") / (F.col("length") + LENGTH))).alias("own"))
    shift = F.create_map(*[F.lit(x) for pair in SHIFTS.items() for x in pair])[F.col("role")]
    joined = texts.join(above, ["host", "parent"], "left")
    return joined.select("host", "node", (F.col("own") + F.coalesce("inherited", F.lit(0.0)) + shift).alias("importance"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: every page without the branches cut from its host's style tree.

    One row per row of ``pages`` (``page_id, url, html``). Pages without a host
    share one tree; a null html and a page of asides only have an empty text.
    """

    @F.arrow_udf("string")
    def text(html: pa.Array, cut: pa.Array) -> pa.Array:
        out = []
        for page, low in zip(html, cut.to_pylist()):
            low = set(low or ())
            out.append("\n\n".join(t for node, t in blocks(page.as_py()) if node not in low))
        return pa.array(out, pa.string())

    nodes = importance(stored(style_nodes(pages), "page_text"))
    low = nodes.where(F.col("importance") < THRESHOLD).groupBy(F.col("host").alias("_host")).agg(F.collect_set("node").alias("cut"))
    cuts = stored(low, "page_text")
    joined = pages.select("page_id", "url", "html").join(small_side(cuts), host() == F.col("_host"), "left")
    return joined.select("page_id", "url", text("html", "cut").alias("text"))


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    return extract(table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
