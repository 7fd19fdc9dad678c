"""The main text of web pages, taken from where most pages of a host keep it.

Each page's containers are scored by the text they hold, and the path of the best one, as tags and class
names without numbers, is the page's vote. Spark counts the votes of every host. All pages are then read
again: the text comes from the containers on their host's winning path, and only pages without any from
their own best one. So a page with little text, or with much of something else, is cut like its neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import read, store
from meterflow.llm.urls import host_of

#: Markup in a page. What isn't closed reaches to the end, as in browsers, so no text is searched twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|noembed|noframes)\b[^>]*+.*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|))*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)

#: Elements that run on inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meta link q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr source track area base col embed param".split()
)
#: Elements that hold a piece of text, and are never the container of an article.
PIECES = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr th td caption figure figcaption details summary address".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An open element of the second kind ends where one of the first kind starts.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}

#: Elements, roles and words in class names and ids that mark what isn't part of an article.
ASIDE = set("nav header footer aside form menu dialog button select template noscript svg canvas object audio video map head".split())
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog menu menubar toolbar form".split())
MARKS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb "
    "breadcrumbs header footer sidebar cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe signup "
    "login share sharing social comment comments discussion disqus reply replies related recommended pagination pager toolbar".split()
)
#: Words that turn such a name into a statement about the page, as in ``has-sidebar``.
STATES = set("has have no not with without is open closed enabled disabled".split())
#: Elements and words that mark an article, and how much more their text counts.
ARTICLE, FAVOUR = set("article main content post entry story".split()), 2.0
#: What a container passes on to the one around it, so that the tightest one around a text wins.
PASSED_ON = 0.9


def _attributes(written: str) -> dict[str, str]:
    if not written or written.isspace():
        return {}
    return {name.lower(): (a or b or c).lower() for name, a, b, c in reversed(ATTRIBUTE.findall(written))}


def _is_aside(tag: str, attributes: dict[str, str]) -> bool:
    if tag in ASIDE or attributes.get("role") in ROLES or "hidden" in attributes:
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    if tag in HEADINGS or tag in ("html", "body", "main"):
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    words = (set(re.split(r"[^a-z]+", name)) for name in names)
    return any(w & MARKS and not w & STATES for w in words)


class Page:
    """The elements of a page as a tree, in the order they start, and its blocks of text."""

    def __init__(self, source: str):
        self.parents, self.steps, self.candidates, self.aside, self.favoured = [-1], [""], [True], [False], [1.0]
        self.blocks: list[tuple[int, str, int]] = []
        self._open, self._tags, self._count = [0], [""], Counter()
        self._text: list[str] = []
        self._linked, self._in_link, at = 0, False, 0
        for found in MARKUP.finditer(source):
            self._add(source[at : found.start()])
            at = found.end()
            if found[3]:
                tag = found[3].lower()
                if tag == "a":
                    self._in_link = not found[2]
                elif tag == "br":
                    self._text.append(" ")
                elif tag not in INLINE:
                    self._end_block()
                    self._close(tag) if found[2] else self._start(tag, _attributes(found[4]))
        self._add(source[at:])
        self._end_block()

    def _add(self, text: str) -> None:
        if text:
            self._text.append(html.unescape(text))
            self._linked += len(text) if self._in_link else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1], text, self._linked))
        self._text, self._linked, self._in_link = [], 0, False

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        for ended in ENDS.get(tag, {"p"}):
            if self._tags[-1] == ended:
                self._close(ended)
        if tag in ("html", "body", "hr"):
            return
        names = sorted({re.sub(r"[0-9]+", "#", name) for name in attributes.get("class", "").split()})
        words = {tag, *re.split(r"[^a-z]+", f"{attributes.get('class', '')} {attributes.get('id', '')}")}
        parent = self._open[-1]
        self._open.append(len(self.parents))
        self._tags.append(tag)
        self._count[tag] += 1
        self.parents.append(parent)
        self.steps.append(".".join([tag, *names]))
        self.candidates.append(tag not in PIECES)
        self.aside.append(self.aside[parent] or _is_aside(tag, attributes))
        self.favoured.append(FAVOUR if words & ARTICLE else self.favoured[parent])

    def _close(self, tag: str) -> None:
        if self._count[tag]:
            while True:
                self._open.pop()
                closed = self._tags.pop()
                self._count[closed] -= 1
                if closed == tag:
                    break

    def best(self) -> int | None:
        """The container with the most text that isn't linked; none if there is no text."""
        scores = [0.0] * len(self.parents)
        for element, text, linked in self.blocks:
            if not self.aside[element]:
                scores[element] += (len(text) - 2 * min(linked, len(text))) * self.favoured[element]
        for element in range(len(scores) - 1, 0, -1):
            scores[self.parents[element]] += scores[element] * (PASSED_ON if self.candidates[element] else 1)
        fit = [e for e, score in enumerate(scores) if self.candidates[e] and not self.aside[e] and score > 0]
        return max(fit, key=lambda e: (scores[e], -e), default=None)

    def path(self, element: int) -> str:
        steps = []
        while element > 0:
            steps.append(self.steps[element])
            element = self.parents[element]
        return "/".join(reversed(steps))

    def on_path(self, path: str) -> list[int]:
        """All containers with this path."""
        steps = path.split("/") if path else []
        depth = [0] + [-1] * (len(self.parents) - 1)
        for element in range(1, len(depth)):
            above = depth[self.parents[element]]
            if 0 <= above < len(steps) and self.steps[element] == steps[above]:
                depth[element] = above + 1
        return [e for e, d in enumerate(depth) if d == len(steps) and not self.aside[e]]

    def text(self, path: str | None) -> str:
        """The text in the containers on ``path``, or in the best one if there are none."""
        chosen = set(self.on_path(path)) if path is not None else set()
        chosen = chosen or {self.best()}
        inside = [False] * len(self.parents)
        for element, parent in enumerate(self.parents):
            inside[element] = element in chosen or (element > 0 and inside[parent])
        return "\n\n".join(text for element, text, _ in self.blocks if inside[element] and not self.aside[element])


def winning_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``path``: where most pages of each host keep their text. ``pages`` has ``host`` and ``html``."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = Counter()
            for host, source in zip(batch["host"], batch["html"], strict=True):
                page = Page(source)
                best = page.best()
                if best is not None:
                    votes[host, page.path(best)] += 1
            yield pd.DataFrame([(*of, n) for of, n in votes.items()], columns=["host", "path", "votes"])

    votes = pages.where("host <> '' and html is not null").select("host", "html").mapInPandas(vote, "host string, path string, votes bigint")
    counted = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return counted.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the ``text`` of each page's article and its length ``n_chars``, for every row.

    ``pages`` has ``page_id``, ``url`` and ``html``. Left out are menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and readers' comments. White space inside a block becomes one space, and
    blocks are joined by an empty line. A page that is missing or has no article gives an empty text. Pages
    without a host don't vote and are cut by their own best container. Repeated rows vote and return each time.
    """

    @F.pandas_udf("string")
    def text(sources: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([Page(source or "").text(path) for source, path in zip(sources, paths, strict=True)], dtype=object)

    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    chosen = rows.join(store(winning_paths(rows), "paths"), "host", "left")
    found = chosen.select("page_id", "url", text("html", "path").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page, as text to train on."""
    return main_text(read(spark, data_dir, "pages"))
