"""Main text of web pages: the contiguous region with the highest score.

A page is a sequence of tags and words. Words score positive and tags negative, with
weights learned from labelled pages: those whose markup names their article
(``<article>`` or ``<main>``). Weights depend on the element, and menus, notices or
comments are learned apart: their list items say nothing about lists in an article. One
linear scan finds the region with the largest sum; only clutter in it is left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import per_row, text_or_empty
from ledgerloom.session import read_table, ship_package

# Pages read at most to learn the weights.
LABELLED_PAGES = 2_000
# Weight of a word in an element that no labelled page holds, and the largest weight.
UNSEEN_WORD = 1.0
LARGEST = 8.0

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that don't end a word.
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = {"article", "main"}
# Elements and words in class names that mean clutter wherever a page has them.
_CLUTTER_TAGS = set("nav header footer aside form button title head dialog menu iframe".split())
_CLUTTER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|menu|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
# Class names of an article's own heading, which are no page headers.
_ARTICLE_HEADER = re.compile(r"\b(?:entry|post|article|story)[_-]+header\b", re.I)
# A tag of these kinds ends every open paragraph-like element.
_CLOSES_PARAGRAPH = set("p div ul ol li table section article main aside nav footer header form h1 h2 h3 h4 h5 h6 blockquote pre".split())


def page_parts(page: str) -> list[tuple[str, str, bool, int, str]]:
    """(kind, element, clutter, words, text) for each tag and stretch of text, in order.

    kind is ``tag`` or ``text``; ``element`` names the innermost element, with its
    class; ``clutter`` tells whether it or an element around it is known as clutter.
    """
    parts, open_elements, at = [], [("", "", False)], 0

    def add_text(raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            parts.append(("text", open_elements[-1][1], open_elements[-1][2], len(text.split()), text))

    for match in _PART.finditer(page):
        add_text(page[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name:  # comments, scripts, styles and declarations hold no text
            parts.append(("tag", match[1].lower() if match[1] else "!", False, 0, " " if match[1] else ""))
            continue
        gap = "" if name in _INLINE else " "
        if match[2]:
            depth = next((k for k in range(len(open_elements) - 1, 0, -1) if open_elements[k][0] == name), 0)
            element, clutter = open_elements[depth][1:] if depth else (name, open_elements[-1][2])
            if depth:
                del open_elements[depth:]
        else:
            named = " ".join(x for found in _NAMED.findall(match[4]) for x in found if x).lower()
            element = f"{name}.{named}" if named else name
            if name in _CLOSES_PARAGRAPH and open_elements[-1][0] not in ("", "html", "body"):
                k = next((k for k in range(len(open_elements) - 1, 0, -1) if open_elements[k][0] not in _INLINE), 0)
                if open_elements[k][0] == "p":
                    del open_elements[k:]
            clutter = open_elements[-1][2] or name in _CLUTTER_TAGS or bool(named and _CLUTTER_NAMES.search(_ARTICLE_HEADER.sub(" ", named)))
            if name not in _EMPTY:
                if name in _INLINE and not named:
                    open_elements.append((name, open_elements[-1][1], clutter))
                else:
                    open_elements.append((name, element, clutter))
        parts.append(("tag", element, clutter, 0, gap))
    add_text(page[at:])
    return parts


def _tag_key(element: str, clutter: bool) -> str:
    return f"{element} in clutter" if clutter else element


def learn_weights(pages: list[str]) -> dict[str, dict[str, float]]:
    """Weights of tags and of words by element: log odds of standing inside an article."""
    counts = {(kind, inside): Counter() for kind in ("tag", "text") for inside in (False, True)}
    for page in pages:
        parts = page_parts(page)
        marks = [k for k, part in enumerate(parts) if part[0] == "tag" and part[1].split(".")[0] in _ARTICLE]
        if len(marks) < 2:
            continue
        for k, (kind, element, clutter, words, _) in enumerate(parts):
            inside = marks[0] < k < marks[-1]
            if kind == "text" and not clutter:
                counts[kind, inside][element] += words
            elif kind == "tag" and k not in marks:
                counts[kind, inside][_tag_key(element, clutter)] += 1
    weights: dict[str, dict[str, float]] = {}
    for kind in ("tag", "text"):
        inside, outside = counts[kind, True], counts[kind, False]
        weights[kind] = {element: max(-LARGEST, min(LARGEST, math.log((inside[element] + 0.5) / (outside[element] + 0.5))))
                         for element in inside | outside}
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and past-the-last index of the contiguous run with the largest sum; (0, 0) if none is positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, region = total, (start, k + 1)
    return region


def extract(page: str, weights: dict[str, dict[str, float]]) -> str:
    """The main text of one page, its blocks joined by one space."""
    parts = page_parts(page)
    scores, keep = [], []
    for kind, element, clutter, words, _ in parts:
        if kind == "tag":
            scores.append(min(0.0, weights["tag"].get(_tag_key(element, clutter), -1.0)) - 0.1)
            keep.append(True)
        else:
            weight = -1.0 if clutter else weights["text"].get(element, UNSEEN_WORD)
            scores.append(weight * words)
            keep.append(not clutter)
    low, high = best_region(scores)
    return " ".join("".join(parts[k][4] if keep[k] else " " for k in range(low, high)).split())


def main_texts(df: DataFrame, weights: dict[str, dict[str, float]], page: str = "html") -> DataFrame:
    """Replace ``page`` by ``text`` (the main text, empty if none) and ``n_chars``; NULL counts as empty.

    The other columns stay, but for input columns named ``text`` or ``n_chars``, which are replaced.
    """
    ship_package(df.sparkSession)
    kept = df.drop(*({"text", "n_chars"} - {page})).withColumn(page, text_or_empty(page))
    fields = [("text", pa.string()), ("n_chars", pa.int64())]
    schema = ", ".join([f"`{name}` {kind}" for name, kind in kept.dtypes if name != page] + ["text string", "n_chars bigint"])

    def region(source: str) -> tuple:
        text = extract(source, weights)
        return text, len(text)

    return kept.mapInArrow(per_row(region, fields, page), schema)


def run_page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with weights learned from a bounded sample of labelled pages."""
    pages = read_table(spark, tables_dir, "pages")
    labelled = pages.where("html like '%</article>%' or html like '%</main>%'").orderBy(F.xxhash64("page_id", "url"), "page_id").limit(LABELLED_PAGES).select("html")
    weights = learn_weights([row.html for row in labelled.toLocalIterator()])
    return main_texts(pages.select("page_id", "url", "html"), weights)
