"""The main text of web pages by the distribution of text over their lines.

Stripping the markup leaves one line per block element. Lines of parts that are never the article
(menus, forms, adverts) weigh nothing, and links weigh nothing unless they are in the article. Text that
slides in over a window of lines shows where the article surges up and where it dives away again;
what lies between is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines whose text is added up, and the characters in one window that tell an article from stray lines.
WINDOW, SURGE = 3, 80

# Elements whose content is no text of the page.
RAW = "script style noscript template textarea title iframe object svg math select button canvas audio video".split()
# Elements that are never part of an article. A header outside one belongs to the site.
ASIDE = "nav footer aside form dialog menu".split()
# Elements that don't begin a new line.
INLINE = (
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr"
).split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
# Words in a class, id or role that name such parts.
NAMES = (
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice "
    "notices nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments discussion replies related "
    "share sharing social newsletter subscribe signup login popup modal toolbar pagination complementary contentinfo"
).split()

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/><]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|\Z|(?=<))|</?[a-zA-Z][^<>]*\Z|<!--|<[!?][^>]*(?:>|\Z)""")
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
WORD = re.compile(r"[A-Za-z][a-z]*")


@dataclass
class Line:
    """The text of one block: what of it is linked, and whether it is in an article."""

    text: str
    linked: int
    article: bool


def _names_aside(attributes: str) -> bool:
    """Whether an element is named as a part beside the article, unlike in "has-sidebar"."""
    for value in NAMED.findall(attributes):
        for name in value.strip("\"'").split():
            words = [w.lower() for w in WORD.findall(name)]
            if words and words[0] not in ("has", "with", "no", "without") and not set(words).isdisjoint(NAMES):
                return True
    return False


class _Lines:
    """Collects the lines of one page while its tags go by."""

    def __init__(self) -> None:
        self.done: list[Line] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, bool]] = []
        self.counts: Counter[str] = Counter()
        self.aside = 0

    def text(self, text: str) -> None:
        if self.aside or not text:
            return
        text = unescape(text)
        self.pieces.append(text)
        if self.counts["a"]:
            self.linked += len("".join(text.split()))

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.done.append(Line(text, self.linked, self.counts["article"] + self.counts["main"] > 0))
        self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        inside = self.counts["article"] + self.counts["main"] > 0
        aside = tag in ASIDE or tag == "header" and not inside
        aside = aside or tag not in ("html", "body", "main") and _names_aside(attributes)
        if tag == "a" or tag not in INLINE or aside:
            self.open.append((tag, aside))
            self.counts[tag] += 1
            self.aside += aside

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        # A stray end tag closes nothing, and one of an inline element no block within it.
        if not self.counts[tag] or tag in INLINE and self.open[-1][0] != tag:
            return
        while True:
            closed, aside = self.open.pop()
            self.counts[closed] -= 1
            self.aside -= aside
            if closed == tag:
                return


def page_lines(html: str) -> list[Line]:
    """The lines of a page without its markup, scripts and parts beside the article."""
    lines, at = _Lines(), 0
    while tag := TAG.search(html, at):
        lines.text(html[at : tag.start()])
        at = tag.end()
        if tag[0] == "<!--":
            end = html.find("-->", at)
            at = len(html) if end < 0 else end + 3
        elif tag[2]:
            name = tag[2].lower()
            if tag[1]:
                lines.end(name)
            elif name in RAW and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            else:
                lines.start(name, tag[3])
    lines.text(html[at:])
    lines.end_line()
    return lines.done


def main_text(html: str | None) -> str:
    """The article of a page: its lines from each surge of text to the dive after it, joined by blanks.

    Where a page marks its article, only that counts, however short. Elsewhere text counts by its
    characters outside links, and lines between two dives stay if a window of them has ``SURGE`` characters, or a
    quarter of the page's densest window.
    """
    lines = page_lines(html or "")
    if any(line.article for line in lines):
        lengths, least = [len(line.text) * line.article for line in lines], 1
    else:
        lengths = [max(0, len("".join(line.text.split())) - line.linked) for line in lines]
        least = SURGE
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    least = max(1, min(least, max(sums, default=0) // 4))
    kept: list[str] = []
    start = 0
    while start < len(lines):
        dive = start
        while dive < len(lines) and sums[dive]:
            dive += 1
        if max(sums[start:dive], default=0) >= least:
            filled = [i for i in range(start, dive) if lengths[i]]
            kept += [line.text for line in lines[filled[0] : filled[-1] + 1]]
        start = dive + 1
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``text_col``, empty where there is none.

    A null page has an empty text. Other columns stay as they are; one named ``text_col`` is replaced.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text).astype(object)

    return pages.withColumn(text_col, extracted(html_col))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page under ``folder``, with its number of characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
