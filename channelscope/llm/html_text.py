"""Main text of web pages, with each site's template removed.

Every container element of a page (a ``div``, list, table and so on) gets a hash
of its whole subtree.  Spark counts the hashes per host; a subtree that recurs on
many different pages of a host, and on a good share of them, belongs to the site's
template, and its text is deleted.  Copies of a page count as one page.
Elements that declare what they are (menus, headers, footers, adverts, comments
and the like) go as well, as their content may differ from page to page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.storage import read_table, stored

TEMPLATE_PAGES = 20
TEMPLATE_SHARE = 0.1

_CONTAINERS = frozenset("div section aside ul ol dl table form fieldset figure details dialog center".split())
_PARTS = frozenset("article main".split())
# What these hold stays, whatever their class.
_NEVER_NAMED = frozenset("main html body".split())
# A form around any of these holds the whole page, not just fields.
_PAGE_STRUCTURE = frozenset("header footer nav h1".split())
# All other start tags end a head that wasn't closed.
_HEAD_TAGS = frozenset("head base basefont bgsound link meta".split())
_BLOCKS = _CONTAINERS | _PARTS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre blockquote address hr br nav header footer body "
    "html head figcaption legend summary option thead tbody tfoot".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that are never part of an article's text.
_DROPPED = frozenset("head nav header footer aside button dialog menu".split())
# Names in class, id or role that say the same.  Only whole names count: a layout
# "has-sidebar" holds the article beside the sidebar.
_DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent contentinfo footer header menu nav navbar navigation newsletter notice popup promo related share sharing "
    "sidebar social sponsored subscribe toolbar widget "
    "ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper comment-body comment-content comment-form comment-list comments-area comments-section "
    "cookie-banner cookie-bar cookie-consent cookie-notice nav-bar nav-links nav-menu newsletter-form newsletter-signup "
    "post-comments post-navigation related-articles related-links related-posts share-bar share-buttons share-links "
    "sidebar-left sidebar-right social-links social-media social-share widget-area".split()
) | {
    f"{place}-{name}"
    for place in ("site", "global", "main", "primary", "secondary", "top", "bottom", "left", "right")
    for name in ("banner", "footer", "header", "menu", "nav", "navbar", "navigation", "sidebar", "toolbar")
}
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
# A start tag of these ends an open element of the same kind.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
                 "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


def _named_as_dropped(attributes: str) -> bool:
    """Whether a class, the id or the role is one of the dropped names."""
    return any(
        word in _DROPPED_NAMES
        for name, *values in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role")
        for word in "".join(values).lower().replace("_", "-").split()
    )


class _Element:
    """An open element: ``dropped`` ones are skipped, ``named`` ones are taken back
    when they end, unless they hold an article (``has_part``) or the whole page
    (``is_page``)."""

    __slots__ = ("tag", "dropped", "named", "has_part", "is_page", "first", "first_container", "parts")

    def __init__(self, tag: str, dropped: bool, named: bool, first: int, first_container: int):
        self.tag, self.dropped, self.named, self.has_part = tag, dropped, named, tag in _PARTS and not dropped
        self.is_page = False
        self.first, self.first_container = first, first_container
        self.parts: list[str] = [tag]


def page_blocks(page: str | None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Text blocks of a page, and its containers as (subtree hash, first block,
    block after the last).

    If the page has an ``article`` or ``main``, only blocks inside one count.
    Unclosed elements end with the element around them or with the page.  An
    element that holds an ``article`` or ``main`` is dropped for its name only if the
    page has an article outside such elements: comments and teasers are articles too.
    """
    page = page or ""
    blocks: list[str] = []
    containers: list[tuple[int, int, int]] = []
    inside: list[bool] = []
    text: list[str] = []
    root = _Element("", False, False, 0, 0)
    opened = [root]
    parts_open = 0
    # Named elements with an article, as (first block, block after the last).
    doubtful: list[tuple[int, int]] = []

    def end_block() -> None:
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if block:
                blocks.append(block)
                inside.append(parts_open > 0)

    def close(element: _Element) -> None:
        nonlocal parts_open
        if element.named and (element.has_part or element.is_page):
            doubtful.append((element.first, len(blocks)))
        elif element.named:
            doubtful[:] = [x for x in doubtful if x[1] <= element.first]
            del blocks[element.first:], inside[element.first:], containers[element.first_container:]
            del element.parts[1:]
        opened[-1].has_part |= element.has_part and not element.dropped
        digest = xxhash.xxh3_64_intdigest("\0".join(element.parts).encode("utf-8", "surrogatepass"))
        opened[-1].parts.append(str(digest))
        if element.tag in _CONTAINERS and len(blocks) > element.first:
            containers.append((digest - (1 << 63), element.first, len(blocks)))
        parts_open -= element.tag in _PARTS

    def close_to(depth: int) -> None:
        while len(opened) > depth:
            end_block() if opened[-1].tag in _BLOCKS or opened[-1].dropped or opened[-1].named else None
            close(opened.pop())

    at = 0
    for token in _TOKEN.finditer(page):
        words = page[at:token.start()]
        at = token.end()
        if opened[-1].tag == "head" and words.strip():
            close_to(len(opened) - 1)
        if words and not opened[-1].dropped:
            text.append(words)
            opened[-1].parts.append(words)
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if opened[-1].tag == "head" and not token[2] and tag not in _HEAD_TAGS:
            close_to(len(opened) - 1)
        if tag in _BLOCKS and not opened[-1].dropped:
            end_block()
        if token[2]:
            depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i].tag == tag), None)
            if depth:
                close_to(depth)
        elif tag not in _VOID:
            if opened[-1].tag in _SELF_CLOSING.get(tag, ()):
                close_to(len(opened) - 1)
            dropped = (opened[-1].dropped or tag in _DROPPED) and tag not in ("html", "body")
            named = not dropped and tag not in _NEVER_NAMED and (tag == "form" or _named_as_dropped(token[4]))
            if tag in _PAGE_STRUCTURE:
                for form in opened:
                    form.is_page |= form.tag == "form"
            if dropped or named:
                end_block()
            opened.append(_Element(tag, dropped, named, len(blocks), len(containers)))
            parts_open += tag in _PARTS
    if not opened[-1].dropped or opened[-1].tag == "head":
        text.append(page[at:])
    close_to(1)
    end_block()
    if any(inside):
        blocks = [x if kept else "" for x, kept in zip(blocks, inside)]
        sure = blocks.copy()
        for first, after in doubtful:
            sure[first:after] = [""] * (after - first)
        blocks = sure if any(sure) else blocks
    return blocks, containers


def extract_text(
    pages: DataFrame, template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE
) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    A container subtree is deleted if ``template_pages`` or more pages of a host
    hold it, and at least ``template_share`` of the host's pages; pages with the
    same text blocks count once.  Pages without a host (null or odd URLs) share
    one.  Null or empty html gives an empty text; repeated rows each give theirs.
    """

    @F.pandas_udf("blocks array<string>, containers array<struct<hash: long, first: int, after: int>>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for sources in batches:
            parsed = [page_blocks(x) for x in sources]
            yield pd.DataFrame({
                "blocks": [blocks for blocks, _ in parsed],
                "containers": [
                    [{"hash": h, "first": a, "after": b} for h, a, b in found] for _, found in parsed
                ],
            })

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    parsed = stored(
        pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", host.alias("host"),
                     parse("html").alias("parsed"))
        .select("row", "page_id", "url", "host", "parsed.*", F.xxhash64("parsed.blocks").alias("content")),
        "parsed-pages",
    )
    subtrees = parsed.select("row", "host", F.explode("containers").alias("c")).select("row", "host", "c.*")
    sites = parsed.groupBy("host").agg(F.count_distinct("content").alias("site_pages"))
    templates = (
        parsed.select("host", "content", F.explode(F.array_distinct("containers.hash")).alias("hash"))
        .groupBy("host", "hash").agg(F.count_distinct("content").alias("found"))
        .where(F.col("found") >= template_pages)
        .join(stored(sites.where(F.col("site_pages") >= template_pages), "sites"), "host")
        .where(F.col("found") >= template_share * F.col("site_pages")).select("host", "hash")
    )
    cuts = stored(
        subtrees.join(stored(templates, "templates"), ["host", "hash"])
        .groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("first", "after")).alias("cuts")),
        "template-blocks",
    )
    kept = F.filter("blocks", lambda text, i: (text != "") & ~F.exists(
        F.coalesce("cuts", F.array()), lambda cut: (cut["first"] <= i) & (i < cut["after"])
    ))
    return (
        parsed.join(cuts, F.col("row") == F.col("_row"), "left")
        .select("page_id", "url", F.array_join(kept, " ").alias("text"))
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
