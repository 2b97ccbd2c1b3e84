"""Main text of web pages from the element that holds the articles of their host.

Pages of a host come from few templates, which put the article into the same element path on each page.  That path is
found for the host as a whole, from article elements or else from where text differs between pages, and each page then
gives up the text blocks in it.  Menus, notices, adverts, comments and the like are left out by the role that their
element has in HTML.  Text inside the article's element is never left out because it is repeated.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aislekit.llm.texts import sized
from aislekit.sources.tables import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_ROLE = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ENDS = {name: re.compile(f"</{name}\\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var"}
# blocks that end by themselves where the next one starts; they are no containers
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "option"}
NOT_TEXT = {"head", "nav", "aside", "footer", "form", "button", "select", "svg", "dialog", "template", "object", "canvas", "menu"}
NOT_TEXT_ROLES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent",
    "notice", "notices", "newsletter", "subscribe", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar",
    "widget", "comment", "comments", "respond", "footer", "share", "sharing", "social", "related", "popup", "modal", "search",
}
ARTICLE = {"article", "main"}


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """(element path, text) of each text block in page order; white space in a block becomes one space.

    The path holds containers with their class, id and role names without digits, such as ``div.ad``.
    """
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    at = 0

    def done() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(label for _, label in path), text

    while at < len(page):
        tag = _TAG.search(page, at)
        parts.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name or name in INLINE:
            continue
        closing = tag[1] or tag[4]
        if name in VOID:
            parts.append(" ")
            continue
        yield from done()
        if closing:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == name:
                    del path[depth:]
                    break
        elif name in _ENDS:
            end = _ENDS[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in LEAVES:
            words = [w for m in _ROLE.finditer(tag[3] or tag[6] or "") for w in re.sub(r"[^a-z_\s-]", "", (m[1] or m[2] or m[3] or "").lower()).split()]
            path.append((name, ".".join([name, *words])))
    yield from done()


def _serves_other(name: str) -> bool:
    """Whether a class, id or role name consists of such roles only, like ``cookie-notice`` but not ``no-sidebar``."""
    parts = {*re.split("[-_]", name)} - {""}
    return bool(parts) and parts <= NOT_TEXT_ROLES


def is_content(path: tuple[str, ...]) -> bool:
    """False for text in an element that serves something other than the page's main text.

    Names say nothing against an article or what is around it: a layout without a sidebar is often called so.
    """
    article = next((at for at, label in enumerate(path) if label.split(".")[0] in ARTICLE), -1)
    for at, label in enumerate(path):
        name, *names = label.split(".")
        if name in NOT_TEXT or name == "header" and not 0 <= article < at:
            return False
        if at > article and name not in ("html", "body") and any(map(_serves_other, names)):
            return False
    return True


def host(url: str = "url") -> Column:
    """The host of an address in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each container path of a page: how much text it holds, and a checksum of the blocks right in it."""
    for batch in batches:
        rows = []
        for site, page in zip(batch["host"], batch["html"]):
            held: dict[tuple[str, ...], list] = {}
            for path, text in blocks(page or ""):
                if is_content(path):
                    for depth in range(len(path) + 1):
                        held.setdefault(path[:depth], [0, None])[0] += len(text)
                    held[path][1] = zlib.crc32(text.encode("utf-8", "replace"), held[path][1] or 0)
            rows += [(site, "/".join(p), len(p), size, own) for p, (size, own) in held.items()]
        yield pd.DataFrame(rows, columns=["host", "path", "depth", "chars", "own"]).astype({"own": "Int64"})


def article_slots(pages: DataFrame, frequent: float = 0.3) -> DataFrame:
    """(host, slot): the element path that holds the articles of a host.

    That is the outermost article element found on at least ``frequent`` of the pages.  Hosts without one have the
    smallest container around all text that differs between pages; text on a single page counts as such.
    """
    found = pages.select(host().alias("host"), "html").mapInPandas(_paths, "host string, path string, depth int, chars bigint, own bigint")
    paths = found.groupBy("host", "path", "depth").agg(
        F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.count("own").alias("filled"), F.min("own").alias("low"), F.max("own").alias("high"))
    whole = paths.where("depth = 0").select("host", F.col("pages").alias("all_pages"))
    steps = F.split("path", "/")
    named = F.regexp_like(F.element_at(steps, -1), F.lit(r"^(article|main)\b")) & (F.col("pages") >= frequent * F.col("all_pages"))
    differs = (F.col("low") != F.col("high")) | (F.col("filled") == 1)
    slots = paths.join(whole, "host").groupBy("host").agg(
        F.max(F.when(named, F.struct(-F.col("depth"), "chars", "path"))).alias("top"),
        F.min(F.when(differs, steps)).alias("first"), F.max(F.when(differs, steps)).alias("last"))
    # what the first and the last path in order begin with, all between them begin with
    shared = F.expr("slice(first, 1, size(filter(sequence(1, least(size(first), size(last))), i -> slice(first, 1, i) = slice(last, 1, i))))")
    return slots.select("host", F.coalesce("top.path", F.array_join(shared, "/")).alias("slot"))


def main_text(page: str | None, slot: str | None) -> str:
    """The text blocks of a page inside ``slot``, one a line; all its content if the page has no such element."""
    found = [(path, text) for path, text in blocks(page or "") if is_content(path)]
    want = tuple(slot.split("/")) if slot else ()
    inside = [text for path, text in found if path[:len(want)] == want]
    return "\n".join(inside or [text for path, text in found if any(p.split(".")[0] in ARTICLE for p in path)] or [text for _, text in found])


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every (page_id, url, html) row; no text gives an empty one."""

    def extract(pages: pd.Series, slots: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, s) for p, s in zip(pages, slots)], dtype=object)

    joined = pages.select("page_id", "url", "html", host().alias("host")).join(sized(article_slots(pages)), "host", "left")
    texts = joined.select("page_id", "url", F.pandas_udf(extract, "string")("html", "slot").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(read_table(spark, root, "pages"))
