"""Main text of web pages, by paths that the pages of a host agree on.

Pages of one host share a template.  Each page scores its containers by the
text they hold and votes for the path of the best one, written as tags and
classes without numbers.  The vote widens to the whole article around that
container.  The text is then taken from the paths that won on the
page's host, so that a page with a short article and long notices still gives
its article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.storage import saved

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
LEAST_SHARE = 0.05

# Possessive, so that an unclosed quote or tag costs one pass only.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"""|<svg(?=[\s/])(?:[^>"'/]|"[^"]*+"|'[^']*+'|["'/](?!>))*+/>"""
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|select|button)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")

# Elements within a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead tfoot pre blockquote ul ol dl table".split())
ENDED_BY_NEXT = {"li": "li", "dt": "dt dd", "dd": "dt dd", "td": "td th", "th": "td th", "tr": "tr td th"}
MAIN = frozenset({"article", "main"})
# Elements that can hold a whole page, marginal parts included.
FRAMES = frozenset({"", "html", "body", "form"})
ASIDE_TAGS = frozenset({"nav", "footer", "aside", "head", "dialog", "menu"})
# Words in classes, ids and roles of page parts that are not the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies dialog disqus footer login menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion recommended related replies share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget widgets".split()
)
HEADER_WORDS = frozenset({"header", "masthead"})
NOT_ITSELF = frozenset({"has", "no", "with", "without"})


class Page:
    """Text blocks and containers of a page, without its marginal parts.

    A container knows its parent and its own step; the path is the steps from the
    page down, so deeply nested pages take no more room than flat ones."""

    def __init__(self, html: str):
        self.parent, self.tags, self.steps, self.aside = [-1], [""], [""], [False]
        self.doubtful, self.in_main = [False], [False]
        self.pieces: list[tuple[int, bool, str]] = []
        opened, count, links, label, at = [0], Counter(), 0, False, 0
        for found in MARKUP.finditer(html):
            if found.start() > at and not label and not self.aside[opened[-1]]:
                self.pieces.append((opened[-1], links > 0, html[at : found.start()]))
            at = found.end()
            if found["tag"] is None:
                continue
            tag = found["tag"].lower()
            if tag in INLINE:
                links = max(0, links + (-1 if found["end"] else 1)) if tag == "a" else links
                if tag == "label":
                    label = not found["end"] and count["form"] > 0
                continue
            label = False
            self.pieces.append((opened[-1], False, " "))
            if found["end"]:
                while count[tag]:
                    closed = self.tags[opened.pop()]
                    count[closed] -= 1
                    if closed == tag:
                        links = 0
                        break
            elif tag not in EMPTY:
                if self.tags[opened[-1]] == "p" or self.tags[opened[-1]] in ENDED_BY_NEXT.get(tag, "").split():
                    count[self.tags[opened.pop()]] -= 1
                self._open(opened[-1], tag, found["attributes"])
                opened.append(len(self.tags) - 1)
                count[tag] += 1
        if at < len(html) and not label and not self.aside[opened[-1]]:
            self.pieces.append((opened[-1], links > 0, html[at:]))
        if any(self.doubtful):
            self._drop_marginal_parts()

    def _open(self, over: int, tag: str, attributes: str) -> None:
        given: dict[str, str] = {}
        for name, *values in ATTRIBUTE.findall(attributes) if attributes.strip() else []:
            given.setdefault(name.lower(), "".join(values))
        classes = sorted({re.sub(r"\d+", "#", x) for x in given.get("class", "").lower().split()})
        aside = self.aside[over] or tag in ASIDE_TAGS or "hidden" in given
        aside = aside or re.search(r"display\s*:\s*none", given.get("style", "")) is not None
        inside, doubtful = self.in_main[over], tag == "form"
        if not aside and tag not in MAIN and tag not in ("html", "body"):
            words = ASIDE_WORDS if inside else ASIDE_WORDS | HEADER_WORDS
            names = " ".join(given.get(k, "") for k in ("class", "id", "role")).lower().split()
            parts = [set(re.split(r"[^a-z]+", x)) for x in names]
            named = any(x & words and not x & NOT_ITSELF for x in parts)
            # Within an article such names are meant; around one they may only describe the layout.
            aside = (tag == "header" and not inside) or (named and inside)
            doubtful = doubtful or named
        self.parent.append(over)
        self.tags.append(tag)
        self.steps.append(".".join([tag, *classes]))
        self.aside.append(aside)
        self.doubtful.append(doubtful and not aside)
        self.in_main.append(inside or tag in MAIN)

    def _sizes(self) -> tuple[list[int], list[int]]:
        """Length of each container's text outside links and in links."""
        sizes = [0] * len(self.tags), [0] * len(self.tags)
        for node, linked, text in self.pieces:
            sizes[linked][node] += len(text.strip())
        for node in range(len(self.tags) - 1, 0, -1):
            for size in sizes:
                size[self.parent[node]] += size[node]
        return sizes

    def _drop_marginal_parts(self) -> None:
        """Drop forms, and parts named like a page's margin, unless they hold the article.

        A form holds it if it has an article element or most of the text.  A part with
        such a name holds it if little text stands outside of all such parts."""
        plain, _ = self._sizes()
        main = [tag in MAIN and not aside for tag, aside in zip(self.tags, self.aside, strict=True)]
        named = [doubt and tag != "form" for doubt, tag in zip(self.doubtful, self.tags, strict=True)]
        own = [0] * len(main)  # text outside of the named parts within
        for node, linked, text in self.pieces:
            own[node] += 0 if linked else len(text.strip())
        for node in range(len(main) - 1, 0, -1):
            main[self.parent[node]] |= main[node]
            own[self.parent[node]] += 0 if named[node] else own[node]
        rest = own[0]
        for node in range(1, len(main)):
            if self.aside[self.parent[node]]:
                self.aside[node] = True
            elif named[node] and plain[node] > 4 * rest:
                rest += own[node]
            elif named[node]:
                self.aside[node] = True
            elif self.doubtful[node]:
                self.aside[node] = not main[node] and 2 * plain[node] <= plain[0]
        self.pieces = [piece for piece in self.pieces if not self.aside[piece[0]]]

    def _whole(self, node: int) -> int:
        """The article around a container: its outermost article element, else
        its main element, else the highest one that adds no more links than text."""
        around = [node]
        while self.parent[around[-1]] >= 0:
            around.append(self.parent[around[-1]])
        for tag in ("article", "main"):
            if found := [i for i in around if self.tags[i] == tag]:
                return found[-1]
        plain, linked = self._sizes()
        wider = [i for i in around if self.tags[i] not in FRAMES and plain[i] - plain[node] >= linked[i] - linked[node]]
        return wider[-1] if wider and self.tags[node] not in FRAMES else node

    def best_path(self) -> str:
        """Path of the article around the container with the most text outside links."""
        score = [0.0] * len(self.tags)
        for node, linked, text in self.pieces:
            size = len(text.strip()) * (-1 if linked else 1)
            while self.tags[node] in PARAGRAPHS:
                node = self.parent[node]
            for share in (1.0, 0.7):
                if node >= 0:
                    score[node] += size * share * (2 if self.tags[node] in MAIN else 1)
                    node = self.parent[node]
        node, steps = self._whole(max(range(len(score)), key=score.__getitem__)), []
        while node >= 0:
            steps.append(self.steps[node])
            node = self.parent[node]
        return "/".join(reversed(steps))

    def text(self, path: str) -> str | None:
        """Text of all containers with this path, blocks joined by one space; None if
        the page has no such container."""
        steps = path.split("/")
        depth = [0] * len(self.tags)  # how many steps of the path lead here; -1: none
        inside = [False] * len(self.tags)
        for i, own in enumerate(self.steps):
            before = depth[self.parent[i]] if i else 0
            depth[i] = before + 1 if 0 <= before < len(steps) and own == steps[before] else -1
            inside[i] = depth[i] == len(steps) or (i > 0 and inside[self.parent[i]])
        if not any(inside):
            return None
        return " ".join(unescape("".join(text for node, _, text in self.pieces if inside[node])).split())


def winning_paths(pages: DataFrame) -> DataFrame:
    """Paths that at least ``LEAST_SHARE`` of a host's pages vote for.

    ``pages`` has ``host`` and ``html``.  Returns ``host`` and ``winners``, the
    most voted first.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array([Page(x.as_py()).best_path() for x in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), paths], names=["host", "path"])

    votes = pages.where("host <> ''").select("host", "html").mapInArrow(vote, "host string, path string")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    return (
        counted.withColumn("share", share)
        .where(F.col("share") >= LEAST_SHARE)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path"))).alias("winners"))
        .select("host", F.col("winners.path").alias("winners"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Takes one row per row of ``pages``; a null ``html`` is empty.  A page without
    a host, or with none of its host's winning paths, uses its own best
    container.  A page without an article has an empty text.  Very long and deeply
    nested pages take time in proportion to their length.
    """
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1)).alias("host"),
    )
    winners = saved(winning_paths(rows), "winning_paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, paths in zip(batch.column(2), batch.column(3), strict=True):
                page = Page(html.as_py())
                found = (page.text(path) for path in paths.as_py() or [])
                text = next((t for t in found if t is not None), None)
                texts.append(page.text(page.best_path()) if text is None else text)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=names)

    names = ["page_id", "url", "text"]
    schema = pages.select("page_id", "url").schema.add("text", "string")
    found = rows.join(winners, "host", "left").select("page_id", "url", "html", "winners").mapInArrow(extract, schema)
    return found.withColumn("n_chars", F.length("text").cast("long"))
