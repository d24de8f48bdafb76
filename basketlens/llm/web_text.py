"""The main text of web pages, by how much text stands between their tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.tables import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
#: Elements that never hold main text.
ASIDE = frozenset(
    "head title script style noscript template nav footer aside form button select option textarea iframe svg canvas object audio video dialog menu".split()
)
#: Names in class, id or role of parts that are never main text, however long.
FOREIGN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner comment comments commentlist disqus respond "
    "reply replies cookie cookies consent gdpr notice notices alert newsletter subscribe subscription signup popup modal overlay hidden".split()
)
#: Names of parts around the main text. Inside an article they may name a topic, so there only thin parts go.
FRAME_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside complementary footer contentinfo login search share sharing "
    "social related recommended toolbar pager pagination skip header masthead".split()
)
#: Words that say nothing about what a part holds: "comment-list" is a name like "comments", "related-work" none like "related".
PLAIN_WORDS = frozenset(
    "area bar block bottom box button buttons container form group inner item items left link links list main outer page panel "
    "post posts right section site top widget wrap wrapper".split()
)
SECTIONS = frozenset("body main article section div td ul ol table".split())
#: Characters by tag from which on a line of an article is text and not a label.
TEXT_RATIO = 25
#: Deviation, in lines, of the Gaussian that smooths the ratios.
SIGMA = 1.5


def _named(attrs: list[tuple[str, str | None]], names: frozenset[str]) -> bool:
    """Whether a class, id or role is one of the names, alone or with plain words only."""
    for key, value in attrs:
        if key in ("class", "id", "role"):
            for name in (value or "").lower().split():
                words = set(re.split(r"[^a-z]+", name)) - {""}
                if words & names and words <= names | PLAIN_WORDS | FOREIGN_NAMES:
                    return True
    return False


@dataclass
class _Line:
    text: str
    #: Characters, those in links, and those outside links by tags.
    size: int
    linked: int
    ratio: float
    section: int


class _Lines(HTMLParser):
    """Lines of text as the parser meets them, with the section around each; parts beside the text are left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Open elements: name, whether beside the main text, and their section.
        self.open: list[tuple[str, bool, int]] = []
        self.open_names: Counter[str] = Counter()
        #: For each section the one around it, whether it lies in an article, and whether its name is one of a frame.
        self.parents, self.in_article, self.in_frame = [0], [False], [False]
        self.articles = self.links = 0
        self.lines: list[_Line] = []
        self._start_line()

    def _start_line(self) -> None:
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        _, beside, section = self.open[-1] if self.open else ("", False, 0)
        if text and not beside:
            ratio = max(0, len(text) - self.linked) / (self.tags + 1)
            self.lines.append(_Line(text, len(text), min(self.linked, len(text)), ratio, section))
        self._start_line()

    def _is_beside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE:
            return True
        if tag in ("html", "body", "main") or (tag == "article" and not self.articles):
            return False
        outside = not self.articles
        return _named(attrs, FOREIGN_NAMES) or (outside and (tag == "header" or _named(attrs, FRAME_NAMES)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            # A paragraph or list item ends where the next block begins.
            while self.open and self.open[-1][0] in ("p", "li") and (tag == self.open[-1][0] or self.open[-1][0] == "p"):
                self._close()
        self.tags += 1
        if tag in VOID:
            return
        _, beside, section = self.open[-1] if self.open else ("", False, 0)
        if tag in INLINE:
            self.links += tag == "a"
            if not attrs or beside or tag == "a" or not self._is_beside(tag, attrs):
                return
            self.end_line()
        beside = beside or self._is_beside(tag, attrs)
        self.articles += tag in ("article", "main")
        if tag in SECTIONS and not beside:
            self.parents.append(section)
            self.in_article.append(self.articles > 0)
            self.in_frame.append(tag not in ("article", "main") and _named(attrs, FRAME_NAMES))
            section = len(self.parents) - 1
        self.open.append((tag, beside, section))
        self.open_names[tag] += 1

    def _close(self) -> str:
        tag = self.open.pop()[0]
        self.open_names[tag] -= 1
        self.articles -= tag in ("article", "main")
        return tag

    def handle_endtag(self, tag: str) -> None:
        self.links = max(0, self.links - (tag == "a"))
        known = self.open_names[tag] > 0
        if tag not in INLINE or known:
            self.end_line()
        while known and self._close() != tag:
            pass

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.linked += len(data)


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Each line's ratio averaged with its neighbours' under a Gaussian."""
    reach = int(3 * SIGMA)
    weights = np.exp(-(np.arange(-reach, reach + 1) ** 2) / (2 * SIGMA**2))
    return np.convolve(np.pad(ratios, reach, "edge"), weights / weights.sum(), "valid")


def _container(parents: list[int], chosen: set[int], lines: list[int]) -> set[int]:
    """The smallest section around all chosen ones that has more than one line, with all sections in it."""
    held = [0] * len(parents)
    for section in lines:
        held[section] += 1
    left = set(chosen)
    # A section has a higher number than the one around it.
    for section in range(len(parents) - 1, 0, -1):
        if section in left:
            if len(left) == 1 and held[section] > 1:
                break
            left.remove(section)
            left.add(parents[section])
        held[parents[section]] += held[section]
    inside = left
    for section in range(1, len(parents)):
        if parents[section] in inside:
            inside.add(section)
    return inside


def _article_sections(page: _Lines, level: np.ndarray) -> set[int]:
    """Sections of articles but for those without a dense line that hold links or have the name of a frame."""
    size, linked = [0] * len(page.parents), [0] * len(page.parents)
    dense = [False] * len(page.parents)
    for line, smooth in zip(page.lines, level.tolist(), strict=True):
        size[line.section] += line.size
        linked[line.section] += line.linked
        dense[line.section] |= min(line.ratio, smooth) >= TEXT_RATIO
    # A section has a higher number than the one around it.
    for section in range(len(page.parents) - 1, 0, -1):
        around = page.parents[section]
        size[around] += size[section]
        linked[around] += linked[section]
        dense[around] |= dense[section]
    kept: set[int] = set()
    for section, around in enumerate(page.parents):
        thin = not dense[section] and (page.in_frame[section] or 2 * linked[section] > size[section])
        if page.in_article[section] and not thin and (around in kept or not page.in_article[around]):
            kept.add(section)
    return kept


def main_text(html: str | None) -> str:
    """The article of one page; empty if there is none.

    Each line's ratio is its characters outside links by its tags, smoothed over
    its neighbours. With an article or main element, the text is what these hold,
    without sections in which no line is dense and which are mostly links or named
    like a part of the frame. Without one, lines above the deviation of all ratios
    are a cluster of content, and the text is the smallest section around them.
    All lines in there count, in page order, except for menus, headers, footers,
    notices, adverts, forms and comments, however long these are.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratios = np.array([line.ratio for line in page.lines])
    level = smoothed(ratios)
    if any(page.in_article):
        chosen = _article_sections(page, level)
    else:
        content = level >= min(ratios.std(), level.max())
        chosen = {line.section for line, dense in zip(page.lines, content, strict=True) if dense and line.ratio}
        if chosen:
            chosen = _container(page.parents, chosen, [line.section for line in page.lines])
    return " ".join(line.text for line in page.lines if line.section in chosen)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(html: Column | str) -> Column:
    """Main text of a column of web pages; empty for null, empty or all-boilerplate pages."""
    return F.pandas_udf(_main_texts, "string")(html)


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", extract_main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
