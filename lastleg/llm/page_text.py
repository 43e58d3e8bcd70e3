"""The main text of web pages, by paths that a host's pages agree on.

Every page is scored on its own first: which article, or else which container,
holds its running text, once menus, adverts and the like are left out.  Pages of one host share a
template, so each votes for the path to its container: tags and classes from
the top down, without digits.  The host's winning path then says where to read
on all its pages.  A page without that path is read at its own best container.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.llm.urls import host_of

#: Elements whose content is no text of the page.
SKIPPED = "script|style|title|textarea|template|iframe|svg|noscript|select|button|object|canvas|math"
#: Elements that can hold an article or something beside it.
CONTAINERS = set("html body main article section div aside nav header footer form table ul ol dl figure details fieldset dialog".split())
#: Containers that never belong to an article.
BESIDE = set("nav footer aside form fieldset dialog".split())
#: Words in a class or id that tell what doesn't belong to an article.
BESIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs "
    "header masthead footer sidebar aside comment comments disqus replies respond cookie cookies consent gdpr notice notices alert newsletter "
    "subscribe signup login popup modal overlay share sharing social related recommended widget widgets search toolbar pagination".split())
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
#: Words for things that have running text of their own, often more than the article.
TEXT_WORDS = COMMENT_WORDS | set("related recommended cookie cookies consent gdpr newsletter".split())
#: A name with one of these tells what a page has, as in has-sidebar, not what the element is.
STATE_WORDS = set("has with no not without enabled disabled".split())
#: How surely a container stands beside the article: by its name, by a name from TEXT_WORDS, or by its tag.
NAMED, TEXTUAL, CERTAIN = 1, 2, 3
#: Elements that run on inside a line; all others end a block of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
#: Share of a page's running text that makes an article the page's own, or a container a wrapper.
LEAST_HELD = 0.75
#: Characters of a path beyond which its upper part is replaced by a checksum, as on pages with thousands of open containers.
LONGEST_PATH = 500
#: Parts that the pages of each host are dealt to, so that no task gets all pages of a large host.
PARTS = 32

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTES = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """The containers of a page from the top down, and its blocks of text in order."""

    parent: list[int] = field(default_factory=lambda: [-1])
    path: list[str] = field(default_factory=lambda: [""])
    beside: list[bool] = field(default_factory=lambda: [False])
    article: list[int] = field(default_factory=lambda: [0])  # the outermost article around each, or else the main element, or else 0
    blocks: list[tuple[int, bool, str]] = field(default_factory=list)


def name_words(names: str) -> set[str]:
    """The words of classes and ids, without names that only tell what the page has."""
    split = [{w.lower() for w in WORDS.findall(name)} for name in names.split()]
    return set().union(*(words for words in split if not words & STATE_WORDS))


def held_text(page: Page, marks: list[int], least: int, running: bool) -> list[int]:
    """The characters in each container, without those in containers inside it that are marked ``least`` or more."""
    held = [0] * len(page.parent)
    for node, paragraph, text in page.blocks:
        if paragraph or not running:
            held[node] += len(text)
    for node in range(len(held) - 1, 0, -1):
        if marks[node] < least:
            held[page.parent[node]] += held[node]
    return held


def unmark_wrappers(page: Page, marks: list[int], articles: list[int]) -> None:
    """Take the marks off containers that have a name like a sidebar's, but wrap the page.

    Such a container holds an article with more text than all that is unmarked,
    or most of the page's running text.
    """

    def around(nodes: list[int]) -> set[int]:
        out = set()
        for node in nodes:
            while (node := page.parent[node]) > 0 and node not in out:
                out.add(node)
        return out

    def outside(mark: int) -> list[int]:
        """The articles that neither have the mark or a greater one nor lie in a container with it."""
        most = marks[:]
        for node in range(1, len(most)):
            most[node] = max(most[node], most[page.parent[node]])
        return [k for k in articles if most[k] < mark]

    articles = outside(CERTAIN)
    if not held_text(page, marks, TEXTUAL, False)[0]:  # all there is lies in them, so they aren't what their names say
        for a in around(articles):
            marks[a] = min(marks[a], NAMED)
    held, whole = held_text(page, marks, TEXTUAL, True), held_text(page, marks, TEXTUAL, False)
    if own := outside(TEXTUAL):
        largest = max(own, key=lambda k: whole[k])
        if whole[largest] > held_text(page, marks, NAMED, False)[0]:
            for a in around([largest]):
                marks[a] = 0
    for k, mark in enumerate(marks):
        if mark == NAMED and held[k] and held[k] >= LEAST_HELD * held[0] and whole[k] >= whole[0] / 2:
            marks[k] = 0


def parse(source: str) -> Page:
    """Containers and blocks; marks that are never closed, or never opened, do no harm."""
    page, stack, line, paragraph, at = Page(), [("", 0)], [], False, 0
    marks, articles, opened = [0], [], Counter()
    # A tag needs its last mark, so nothing after the page's last one is searched for tags.
    end = source.rfind(">") + 1

    def end_block():
        text = " ".join("".join(line).split())
        if text:
            page.blocks.append((stack[-1][1], paragraph, text))
        line.clear()

    for token in TOKEN.finditer(source, 0, end):
        if token.start() > at:
            line.append(html.unescape(source[at : token.start()]))
        at = token.end()
        if at == end and (token[0].startswith("<!--") and not token[0].endswith("-->")
                          or token[1] and not re.search(rf"</{token[1]}\s*>\Z", token[0], re.I)):
            at = len(source)  # it is never closed
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        end_block()
        paragraph = tag in PARAGRAPHS and not token[2] or tag == "br" and paragraph
        if tag not in CONTAINERS:
            continue
        if token[2]:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
            continue
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTES.finditer(token[4] or "")}
        words = name_words(f"{named.get('class', '')} {named.get('id', '')}")
        inside = opened["article"] or opened["main"]
        if tag in ("html", "body"):
            mark = 0
        elif tag in ("article", "main"):
            mark = TEXTUAL if words & COMMENT_WORDS else 0
            articles.append(len(page.parent))
        elif tag in BESIDE and tag != "form" or tag == "header" and not inside or "hidden" in named:
            mark = CERTAIN
        else:
            mark = TEXTUAL if words & TEXT_WORDS else NAMED if tag == "form" or words & BESIDE_WORDS else 0
        above = stack[-1][1]
        classes = sorted(re.sub(r"\d+", "", named.get("class", "")).split())
        page.parent.append(above)
        upper = page.path[above]
        if len(upper) > LONGEST_PATH:
            upper = hashlib.sha256(upper.encode(errors="replace")).hexdigest()
        page.path.append(".".join([f"{upper}/{tag}", *classes]))
        marks.append(mark)
        outer = page.article[above]
        opens = tag == "main" and not outer or tag == "article" and not opened["article"]
        page.article.append(len(page.parent) - 1 if opens else outer)
        stack.append((tag, len(page.parent) - 1))
        opened[tag] += 1
    if at < len(source):
        line.append(html.unescape(source[at:].split("<!--")[0]))
    end_block()
    if any(marks):
        unmark_wrappers(page, marks, articles)
    for node in range(1, len(marks)):
        page.beside.append(marks[node] > 0 or page.beside[page.parent[node]])
    return page


def best_container(page: Page) -> tuple[int, int]:
    """The container to read, and how many characters of running text the page has.

    That is the article or main element with most of the running text, or else
    the innermost container with all of it.
    """
    for running in (True, False):  # pages without paragraphs are judged by all their text
        held = [0] * len(page.parent)
        for node, paragraph, text in page.blocks:
            if not page.beside[node] and (paragraph or not running):
                held[node] += len(text)
        for node in range(len(held) - 1, 0, -1):
            held[page.parent[node]] += held[node]
        if held[0]:
            most = max(k for k in range(len(held)) if held[k] >= LEAST_HELD * held[0])
            return page.article[most] or max(k for k in range(len(held)) if held[k] == held[0]), held[0]
    return 0, 0


def text_at(page: Page, path: str | None) -> str:
    """The text in all containers with the path, or else in the page's own best one.

    The own one is also read if it lies around one with the path that is no
    article: then this page has text of its article outside the path.
    """
    own = best_container(page)[0]
    chosen = {k for k, p in enumerate(page.path) if p == path and not page.beside[k]} or {own}
    for node in [k for k in chosen if not page.article[k]]:
        while node > own:
            node = page.parent[node]
        if node == own:
            chosen.add(own)
    inside = [False] * len(page.parent)
    for k in range(len(inside)):
        inside[k] = k in chosen or k > 0 and inside[page.parent[k]]
    return " ".join(text for node, _, text in page.blocks if inside[node] and not page.beside[node])


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, path)`` of every row: the main text, and the path that the page's host settled on.

    Null and empty pages have an empty text.  Pages without a host are read
    each at its own best container.  Of paths with equally many votes, the last
    in the alphabet wins.
    """

    @F.arrow_udf("string")
    def voted(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            page = parse(value.as_py() or "")
            node, held = best_container(page)
            out.append(page.path[node] if held else None)
        return pa.array(out, pa.string())

    @F.arrow_udf("string")
    def read(column: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([text_at(parse(v.as_py() or ""), p.as_py()) for v, p in zip(column, paths)], pa.string())

    # Marked as not deterministic, each function is called once for each page.
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), F.pmod(F.xxhash64("page_id"), F.lit(PARTS)).alias("part"))
    votes = rows.where("host != ''").select("host", voted.asNondeterministic()("html").alias("path")).where("path is not null").groupBy("host", "path").count()
    winners = votes.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path"))
    winners = winners.select("host", "path", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"))
    return rows.join(winners, ["host", "part"], "left").select("page_id", "url", read.asNondeterministic()("html", "path").alias("text"), "path")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, and its length."""
    return main_text(spark.read.parquet(f"{tables}/pages.parquet")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")
