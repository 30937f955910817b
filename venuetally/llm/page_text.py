"""Extracts the main text of web pages with the help of their site's other pages.

The elements of all pages of a host are merged into a style tree: elements with
the same tag, class and ancestors are one node. A node's importance is the entropy
of what it shows on the host's pages, once for its layout (the elements inside) and
once for its content. Menus and notices look the same everywhere, so branches with
neither kind of importance are removed where they show what they repeat, beside elements whose tag
or class names their role. What is left of the article is the text. Class names of
elements around the article often name what stands beside it, so they don't count.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally.llm import common
from venuetally.session import materialize

# Entropy of a node, as a share of the highest possible, below which it's a template.
LEAST_IMPORTANCE = 0.1

# Share of a template's pages that a content needs to be one of the repeated ones.
REPEATED = 0.05

# A host with over 1 / HOT_SHARE of all pages has its templates broadcast, so that
# its pages aren't brought together. There are fewer than HOT_SHARE such hosts.
HOT_SHARE = 500

# Comments, declarations, tags with attributes, and a tag cut off at the end. Only a quote
# right after an equals sign begins a quoted value.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"""
                    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile("[^a-z]+")

# Elements whose contents are no markup, that have no contents, that start a new
# block, and that show no article text.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
          "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section",
          "select", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
NO_TEXT = {"aside", "button", "dialog", "footer", "head", "menu", "nav", "select", "svg", "template"} | RAW

# Parts of class, id and role names that tell the same.
ROLES = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
         "comments", "cookie", "cookies", "consent", "disqus", "footer", "menu", "nav", "navbar", "navigation",
         "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor",
         "sponsored", "subscribe"}

# Those of them that can hold more text than the article.
LONG_ROLES = {"ad", "ads", "advert", "advertisement", "advertising", "comment", "comments", "consent", "cookie",
              "cookies", "disqus"}

# Those that may as well name what a story is about. In an article they hide a block only
# if it has fewer characters outside of links than a paragraph.
SUBJECTS = {"related", "share", "sharing", "social"}
PARAGRAPH = 80

# Elements around or of the article, whose class names often list what else the page has.
PAGE_PARTS = {"html", "body", "main", "article"}

# Elements nested deeper than this count as neighbours, as in browsers.
DEEPEST = 512

# Elements that the start of one of the same kind ends.
ENDS_ITSELF = {"li", "option", "dt", "dd", "tr", "td", "th"}


class Block(NamedTuple):
    """Text between two block tags: the style nodes around it, from the outside in,
    the number of the outermost article or main element (0 outside of these),
    whether its role is text, and its characters outside of links."""

    nodes: tuple[int, ...]
    article: int
    shown: bool
    text: str
    length: int
    roles: tuple[int, ...]


class Element(NamedTuple):
    """An open element. ``roles`` has the numbers of the elements around it, and
    its own, whose names tell another role than text."""

    tag: str
    node: int
    article: int
    shown: bool
    roles: tuple[int, ...]


def has_long_role(names: str) -> bool:
    """Whether one of the names says nothing but a role in ``LONG_ROLES``."""
    parts = [set(filter(None, NAME_PARTS.split(name))) for name in names.split()]
    return any(p <= ROLES and p & LONG_ROLES for p in parts)


def is_role(names: str, in_article: bool) -> bool:
    """Whether a name tells a role: any part of it, or, in an article, all of them."""
    parts = [set(filter(None, NAME_PARTS.split(name))) for name in names.split()]
    return any(p and p <= ROLES if in_article else p & ROLES for p in parts)


def longest_article(found: list[Block]) -> tuple[int, int]:
    """Number and length of the longest article; 0 if more text is outside of articles."""
    lengths = Counter({0: 0})
    for block in found:
        lengths[block.article] += block.length
    outside = lengths.pop(0)
    number, length = max(lengths.items(), key=lambda a: a[1], default=(0, 0))
    return (number, length) if length >= outside else (0, 0)


def wrappers(found: list[Block], around: dict[int, tuple[int, ...]], long: set[int], subjects: set[int]) -> set[int]:
    """The elements named for another role that hold the article all the same: those around
    the longest article, those around most of the text, and ``subjects`` with a paragraph."""
    found = [b for b in found if b.shown and long.isdisjoint(b.roles)]
    number, _ = longest_article(found)
    lengths = Counter()
    for block in found:
        for role in block.roles:
            lengths[role] += block.length
    most = sum(b.length for b in found) / 2
    return {role for role, length in lengths.items()
            if length > most or role in subjects and length >= PARAGRAPH}.union(around.get(number, ()))


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, empty ones left out."""
    found: list[Block] = []
    open_: list[Element] = [Element("", 0, 0, True, ())]
    parts: list[str] = []
    # Elements named for a role, those of a long one, those in an article that may be named
    # for a subject, and the ones around each article.
    n_roles, long, subjects, around = 0, set(), set(), {}
    in_link, linked = False, 0

    def end_block() -> None:
        nonlocal linked
        whole = "".join(parts)
        text = " ".join(html.unescape(whole).split())
        if text:
            # Characters of links are counted as written, white space and references included.
            found.append(Block(tuple(e.node for e in open_[1:]), open_[-1].article, open_[-1].shown, text,
                               max(0, len(text) - linked), open_[-1].roles))
        parts.clear()
        linked = 0

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth].tag in tags:
                del open_[depth:]
                return
            if open_[depth].tag in within:
                return

    at = 0
    while tag := MARKUP.search(page, at):
        parts.append(page[at:tag.start()])
        if in_link:
            linked += tag.start() - at
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW and not tag[1]:
            end = re.compile(f"</{name}[^>]*(?:>|\\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "a":
            in_link = not tag[1] and "href" in tag[3].lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS and name not in NO_TEXT:
            continue
        end_block()
        if tag[1]:
            close({name})
        elif name not in VOID:
            close({"p"}, {"td", "th", "button"})
            if name in ENDS_ITSELF:
                close({name}, {"ul", "ol", "dl", "table", "select"})
            del open_[DEEPEST:]
            above = open_[-1]
            names = " ".join(filter(None, (n for m in NAMES.findall(tag[3]) for n in m))).lower()
            node = zlib.crc32(f"{name} {names}".encode("utf-8", "surrogatepass"), above.node)
            roles = above.roles
            role = name == "form" or is_role(names, bool(above.article))
            if role and (name not in PAGE_PARTS or name == "article" and has_long_role(names)):
                n_roles += 1
                roles += (n_roles,)
                if has_long_role(names):
                    long.add(n_roles)
                elif above.article and not SUBJECTS.isdisjoint(NAME_PARTS.split(names)):
                    subjects.add(n_roles)
            article = above.article
            if not article and name in ("article", "main"):
                article = len(around) + 1
                around[article] = roles
            hidden = name in NO_TEXT or name == "header" and not above.article
            open_.append(Element(name, node, article, above.shown and not hidden, roles))
    parts.append(page[at:])
    end_block()
    if n_roles:
        text = wrappers(found, around, long, subjects)
        found = [b._replace(shown=b.shown and text.issuperset(b.roles)) if b.roles else b for b in found]
    return found


def site_host(url: str = "url") -> F.Column:
    """Host of a URL, in lower case; empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def looks(shown: list[Block]) -> dict[int, list[int]]:
    """Hashes of the layout and the content of each node. That of the content is
    different for each node."""
    inside: dict[int, list[int]] = {}
    for block in shown:
        text = zlib.crc32(block.text.encode("utf-8", "surrogatepass"))
        for node in block.nodes:
            seen = inside.setdefault(node, [0, node])
            seen[0] = zlib.crc32(b"%d" % block.nodes[-1], seen[0])
            seen[1] = zlib.crc32(b"%d" % text, seen[1])
    return inside


def style_nodes(pages: DataFrame) -> DataFrame:
    """host, node, and hashes of its layout, its content and the page's text, for every page."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                shown = [b for b in blocks(page or "") if b.shown]
                whole = zlib.crc32(article_text(shown).encode("utf-8", "surrogatepass"))
                rows += [(host, node, layout, content, whole) for node, (layout, content) in looks(shown).items()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                             names=["host", "node", "layout", "content", "page"])

    return (pages.select(site_host().alias("host"), "html")
            .mapInArrow(read, "host string, node long, layout long, content long, page long"))


def template_contents(pages: DataFrame) -> DataFrame:
    """(host, contents): what the style nodes without importance repeat on each host.

    Pages with the same text count once, whatever stands beside it. The entropy of
    a node with n pages, of which c show the same, is log n - sum(c log c) / n, here
    as a share of log n. One more page that shows something else is added to each node,
    so that few pages don't make a template.
    """
    seen = materialize(style_nodes(pages).groupBy("host", "node", "page").agg(
        F.min("layout").alias("layout"), F.min("content").alias("content")), "style-nodes")

    def importance(kind: str) -> DataFrame:
        n = F.sum("count") + 1
        return (seen.groupBy("host", "node", kind).count().groupBy("host", "node")
                .agg(n.alias("pages"), (1 - F.try_divide(F.sum(F.col("count") * F.log("count")), n * F.log(n))).alias(kind)))

    low = (importance("content").filter(F.col("content") < LEAST_IMPORTANCE)
           .join(importance("layout").drop("pages"), ["host", "node"]).filter(F.col("layout") < LEAST_IMPORTANCE))
    repeated = (seen.groupBy("host", "node", "content").count().filter("count > 1")
                .join(low.select("host", "node", "pages"), ["host", "node"])
                .filter(F.col("count") >= REPEATED * F.col("pages")))
    return repeated.groupBy("host").agg(F.collect_set("content").alias("contents"))


def with_templates(pages: DataFrame) -> DataFrame:
    """``pages`` with column __contents: the template contents of their host, or null.

    Only pages of hosts that aren't hot are shuffled by their host.
    """
    templates = materialize(template_contents(pages), "templates").select(
        F.col("host").alias("__host"), F.col("contents").alias("__contents"))
    found = pages.withColumn("__host", site_host())
    least = pages.count() / HOT_SHARE
    hot = F.broadcast(materialize(found.groupBy("__host").count().filter(F.col("count") > least).select("__host")
                                  .join(templates, "__host", "left"), "hot-templates"))
    others = found.join(hot, "__host", "left_anti").join(templates, "__host", "left")
    return found.join(hot, "__host").unionByName(others).drop("__host")


def article_text(shown: list[Block]) -> str:
    """Text of the articles, one line a block; that of the whole page if it has
    none, or has more text outside of them than in the longest."""
    number, _ = longest_article(shown)
    return "\n".join(b.text for b in shown if b.article or not number)


def main_text(page: str | None, templates: set[int]) -> str:
    """Text of the page's article without the branches that show one of the ``templates``."""
    shown = [b for b in blocks(page or "") if b.shown]
    if templates:
        removed = {node for node, (_, content) in looks(shown).items() if content in templates}
        shown = [b for b in shown if removed.isdisjoint(b.nodes)]
    return article_text(shown)


def extract_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """Add column ``name``: the main text of ``html``, with the pages of each ``url``'s host.

    Null and empty pages have the empty text; pages without a host are judged
    together. Repeated rows are extracted each. All columns stay, but for one that is
    named like the new one, which is replaced.
    """
    @F.pandas_udf("string")
    def extract(html_: pd.Series, contents: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set() if c is None else set(c)) for h, c in zip(html_, contents)], dtype=object)

    return with_templates(pages).withColumn(name, extract("html", "__contents")).drop("__contents")


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = common.read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
