"""Extract the main text of web pages by their line-block distribution.

Markup is stripped, one text block a line.  Each line weighs as much as it
holds running text; menus, adverts and other page furniture weigh nothing.
Weights are summed over a sliding window.  The text begins where the sum
surges and ends where it dives.  Stretches with nothing but furniture or short
lines between them are one, and the heaviest is kept.  On a page where nothing
surges, any text will do.

An ``<article>`` or ``<main>`` is a text of its own, apart from what surrounds
it.  Its lines weigh more, but a teaser loses against a longer text around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from wordmill.llm.common import text_slices, with_fields

WINDOW = 3  # lines of a block
SURGE = 40  # characters of running text in a window at which text begins
ARTICLE = 3  # times that a character in an article counts
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody "
    "td tfoot th thead title tr ul".split())
FURNITURE_TAGS = frozenset("head nav header footer aside form menu dialog button select label fieldset iframe template "
                           "noscript svg canvas object".split())
RAW_TAGS = ("script", "style", "textarea", "noscript", "template", "iframe", "svg")
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement adsense banner sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs header footer masthead sidebar aside widget related recommended comment comments comentarios "
    "kommentare disqus reply replies cookie cookies consent notice alert popup modal overlay newsletter subscribe signup "
    "login search share sharing social toolbar pagination pager complementary contentinfo copyright disclaimer".split())

# An unfinished tag runs to the page's end; one with an odd quote ends at the next ">".
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW_TAGS) + r")\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>|\Z)|[^>]*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)", re.S | re.I)
_LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|\b(hidden)\b|aria-hidden\s*=\s*[\"']?(true)", re.I)


class Line(NamedTuple):
    """A text block of a page."""

    text: str
    weight: int  # characters outside links unless within an article; 0 for furniture
    article: int  # counts from 1, nested ones with the outermost; 0 is outside
    furniture: bool


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether a tag opens page furniture. An article's own header belongs to it."""
    if tag in FURNITURE_TAGS:
        return not (in_article and tag == "header")
    if not attributes or tag in ("html", "body", "main"):
        return False
    words = FURNITURE_WORDS - {"header"} if in_article or tag == "article" else FURNITURE_WORDS
    return any(
        found[3] or found[4] or words.intersection(re.split(r"[^a-z]+", "".join(found[:3]).lower()))
        for found in _LABELS.findall(attributes))


def page_lines(page: str) -> list[Line]:
    """Text blocks in page order."""
    lines: list[Line] = []
    parts: list[str] = []
    linked = 0
    open_tags: list[tuple[str, bool]] = []  # tags and whether they are furniture
    open_names: Counter[str] = Counter()
    furniture = article = articles = link = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            weight = 0 if furniture else len(text) if article else max(0, len(text) - linked)
            lines.append(Line(text, weight, articles if article else 0, furniture > 0))
        parts.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at: token.start()])
            if link:
                linked += len(parts[-1])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in VOID_TAGS and tag != "hr":
            continue
        if tag == "a":
            link = 0 if token[2] else 1
        if tag not in BLOCK_TAGS and tag not in FURNITURE_TAGS:
            continue
        finish()
        if tag == "hr":
            continue
        if not token[2]:
            if tag in ("p", "li", "option") and open_tags and open_tags[-1][0] == tag:
                furniture -= open_tags.pop()[1]
                open_names[tag] -= 1
            own = _is_furniture(tag, token[4], article > 0)
            open_tags.append((tag, own))
            open_names[tag] += 1
            furniture += own
            if tag in ("article", "main"):
                articles += not article
                article += 1
        elif open_names[tag]:
            while True:
                name, own = open_tags.pop()
                open_names[name] -= 1
                furniture -= own
                article -= name in ("article", "main")
                if name == tag:
                    break
    parts.append(page[at:])
    finish()
    return lines


def _belongs_between(line: Line) -> bool:
    """Whether a line between two stretches leaves them one text: furniture, or a short line that announces none."""
    return line.furniture or line.weight > 0 and not FURNITURE_WORDS.intersection(re.findall(r"[a-z]+", line.text.lower()))


def _heaviest(lines: list[Line], window: int, surge: int) -> tuple[int, list[Line]]:
    """The heaviest stretch from a surge of the window sums to their dive, with its weight.

    Lines that are links altogether stay where text surrounds them closely.
    """
    weights = [line.weight for line in lines]
    sums = [sum(weights[i: i + window]) for i in range(len(weights))]
    stretches: list[list[Line]] = []
    start, end = None, 0
    for i in range(len(lines) + 1):
        if start is None:
            if i < len(lines) and sums[i] >= surge and weights[i]:
                start = i
        elif i == len(lines) or not sums[i]:
            found, between = lines[start:i], lines[end:start]
            if stretches and (all(map(_belongs_between, between)) or not any(weights[end:start])):
                stretches[-1] += [line for line in between if line.weight] + found
            else:
                stretches.append(found)
            start, end = None, i
    return max(((sum(line.weight for line in found), found) for found in stretches), key=lambda held: held[0], default=(0, []))


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The page's main text, blocks joined by a blank line; empty if there is none."""
    if not page:
        return ""
    lines = page_lines(page)
    outside = [line for line in lines if not line.article]
    around, found = _heaviest(outside, window, surge)
    # The extra weight lets an article of a few words surge too.
    inside = [line._replace(weight=line.weight and ARTICLE * line.weight + surge) for line in lines if line.article]
    articles: Counter[int] = Counter()
    for line in inside:
        articles[line.article] += line.weight
    # Many teasers don't add up to a main text, so each article competes alone.
    if max(articles.values(), default=0) > around:
        found = _heaviest(inside, window, surge)[1]
    if not found:
        found = _heaviest(outside, window, 1)[1]
    return "\n\n".join(line.text for line in found if not line.furniture)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without the markup, with the page's main ``text`` appended.

    Null, empty and text-free pages give an empty text.  A column called
    ``text`` is replaced; all rows and other columns stay.
    """
    kept = [c for c in pages.columns if c.lower() not in ("text", html_col.lower())]

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html_col):
            texts = pa.array([main_text(page) for page in batch.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, "text"])

    return pages.select(*kept, html_col).mapInArrow(strip, with_fields(pages.select(*kept), text=StringType()))
