"""Main text of web pages, without the containers that the pages of a host vote out."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.corpus import read_table, saved

# A host can vote a container path out once so many different pages hold it.
LEAST_PAGES = 4
# It does if at most one in so many of them has a text of its own there, or if most of the text is links.
PAGES_PER_TEXT = 4
MOST_LINKED = 0.5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|math|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span strike strong"
    " sub sup time tt u var".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACED = frozenset(("br", "td", "th"))
_FURNITURE_TAGS = frozenset("nav footer aside form button select fieldset dialog menu head object applet".split())
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
# Words that name a part of a page other than its article, as first or last word of a class or id.
_FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense alert author banner breadcrumb breadcrumbs bio byline comment"
    " comments consent cookie cookies copyright discussion disqus feedback foot footer form gdpr header login masthead menu"
    " modal nav navbar navigation newsletter notice notification overlay pager pagination paywall popup promo promotion"
    " recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe"
    " subscription teaser toolbar topbar widget widgets".split()
)
_CONTENT_WORDS = frozenset("article content entry has main no page post story text with without".split())
# An opening tag ends an open element of these kinds, up to the given parent.
_CLOSES = {
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
}


def _is_furniture(tag: str, names: list[str], attributes: dict[str, str], in_article: bool, forms: bool) -> bool:
    if tag in ("html", "body", "main") or (forms and tag in ("form", "fieldset")):
        return False
    if tag in _FURNITURE_TAGS or (tag == "header" and not in_article):
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if attributes.get("role") in _FURNITURE_ROLES or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    for name in names:
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if words and words[-1] in _FURNITURE_WORDS and not (words[-1] in ("header", "sidebar") and words[0] in _CONTENT_WORDS):
            return True
        if words and words[0] in _FURNITURE_WORDS:
            return True
    return False


class Page:
    """The text blocks of a page and the containers they stand in, without page furniture."""

    def __init__(self, html: str, forms: bool = False):
        self.paths = [""]
        self.blocks: list[tuple[int, str, float]] = []  # container, text, share of it outside links
        self._read(html, forms)

    def _read(self, html: str, forms: bool) -> None:
        stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, inside furniture
        parts: list[str] = []
        linked, in_link, at = 0, False, 0

        def close_block() -> None:
            nonlocal linked
            text = " ".join(unescape("".join(parts)).split())
            if text:
                self.blocks.append((stack[-1][1], text, 1 - min(1.0, linked / len(text))))
            parts.clear()
            linked = 0

        def pop_to(tags: tuple[str, ...], stop: tuple[str, ...]) -> None:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in tags:
                    if stack[depth][0] not in _SPACED:
                        close_block()
                    del stack[depth:]
                    return
                if stack[depth][0] in stop:
                    return

        for token in _TOKEN.finditer(html):
            if token.start() > at and not stack[-1][2]:
                text = html[at : token.start()]
                parts.append(text)
                linked += in_link * len(text)
            at = token.end()
            tag = (token[3] or token[6] or "").lower()
            if not tag:
                continue
            if tag == "a":
                in_link = not (token[2] or token[5])
            if token[2] or token[5]:
                if tag in _SPACED:
                    parts.append(" ")
                if tag not in _INLINE or any(s[0] == tag for s in stack[-2:]):
                    pop_to((tag,), ("div", "article", "section", "main", "body", "table") if tag in _INLINE or tag == "p" else ())
                continue
            if tag in _VOID:
                parts.append(" " if tag in _SPACED else "")
                if tag == "hr":
                    close_block()
                continue
            said = token[4] or token[7] or ""
            attributes = {k.lower(): (v or "").strip("\"'") for k, v in _ATTRIBUTE.findall(said)} if said else {}
            names = [*attributes.get("class", "").split(), *attributes.get("id", "").split()]
            hidden = stack[-1][2] or _is_furniture(tag, names, attributes, any(s[0] in ("article", "main") for s in stack), forms)
            if tag in _INLINE:
                if hidden and not stack[-1][2]:
                    stack.append((tag, stack[-1][1], True))
                continue
            if tag in _SPACED:
                parts.append(" ")
            else:
                close_block()
                pop_to(("p",), ("div", "article", "section", "main", "body", "table", "td", "li"))
            if tag in _CLOSES:
                pop_to(*_CLOSES[tag])
            if tag in ("p", "td", "th", "tr", "li") or re.fullmatch(r"h[1-6]", tag) or hidden:
                stack.append((tag, stack[-1][1], hidden))
                continue
            label = ".".join([tag, *sorted({re.sub(r"\d+", "", c).lower() for c in attributes.get("class", "").split()})])
            parent = stack[-1][1]
            self.paths.append(f"{self.paths[parent]}>{label}" if tag not in ("html", "body") else label)
            stack.append((tag, len(self.paths) - 1, False))
        if not stack[-1][2]:
            parts.append(html[at:])
        close_block()

    def containers(self) -> dict[str, tuple[str, float]]:
        """For each path the text directly in its containers, and their score: how much of it runs outside links."""
        found: dict[str, tuple[str, float]] = {}
        for container, text, plain in self.blocks:
            before, score = found.get(self.paths[container], ("", 0.0))
            found[self.paths[container]] = (f"{before}\n{text}", score + len(text) * plain)
        return found

    def text_without(self, paths: set[str]) -> str:
        """All blocks but those directly in containers with these paths, in page order, one a line.

        The path with the highest score stays, whatever its host says.
        """
        containers = self.containers()
        best = max(containers, key=lambda path: containers[path][1], default="")
        return "\n".join(text for container, text, _ in self.blocks if self.paths[container] == best or self.paths[container] not in paths)


def read_page(html: str) -> Page:
    page = Page(html)
    return page if page.blocks else Page(html, forms=True)


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The container paths (tags and classes without digits) that each host votes out: host and paths.

    Every page scores its containers; the text of the best one tells different
    pages from copies.  A path is page furniture if the host's pages nearly all
    have the same text there, or mostly links.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                containers = read_page(html).containers()
                page = _digest(max(containers.values(), key=lambda c: c[1], default=("", 0))[0])
                votes += [(host, path, page, _digest(text), len(text), plain) for path, (text, plain) in containers.items()]
            yield pd.DataFrame(votes, columns=["host", "path", "page", "own", "size", "plain"])

    rows = pages.select(_host(url_col).alias("host"), F.coalesce(html_col, F.lit("")).alias("html"))
    votes = rows.mapInPandas(score, "host string, path string, page long, own long, size long, plain double")
    # Copies of a page vote once.
    once = votes.groupBy("host", "path", "page", "own").agg(F.max("size").alias("size"), F.max("plain").alias("plain"))
    counts = once.groupBy("host", "path").agg(
        F.count_distinct("page").alias("pages"), F.count_distinct("own").alias("texts"), (1 - F.sum("plain") / F.sum("size")).alias("linked")
    )
    out = (F.col("texts") * PAGES_PER_TEXT <= F.col("pages")) | (F.col("linked") > MOST_LINKED)
    return counts.where((F.col("pages") >= LEAST_PAGES) & out).groupBy("host").agg(F.collect_list("path").alias("paths"))


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _host(url_col: str):
    return F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page: page_id, url and text.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out by tag, role and class, and with them the containers that the
    page's host votes out (see ``host_paths``); everything else stays.  Null or
    empty html gives empty text.  Pages without a host (null or relative url)
    vote together.
    """
    # Saved so that its real size decides how it is joined: few hosts are broadcast, many are shuffled.
    paths = saved(host_paths(pages, url_col, html_col), "host-paths")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            voted_out = [set() if paths is None else set(paths) for paths in batch["paths"]]
            texts = [read_page(html).text_without(paths) for html, paths in zip(batch["html"], voted_out, strict=True)]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), _host(url_col).alias("host")
    )
    return rows.join(paths, "host", "left").select("page_id", "url", "html", "paths").mapInPandas(
        extract, "page_id long, url string, text string"
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the table."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
