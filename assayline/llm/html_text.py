"""Extracting the main text of web pages by the distribution of text over lines.

A page is stripped of its markup and laid out as lines, one per block element,
without the elements that never hold an article (menus, forms, scripts,
notices, adverts, comments). Text lengths are summed over a sliding window of
lines; where the sum surges an article begins, where it dives it ends, and the
text between the two is kept. An article may have several such regions, so all
that hold a fair share of the text stay. Where most of a page's text lies in
elements marked as its article, lines elsewhere weigh nothing, and a region that
touches such an element takes in all of it, down to its shortest line.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.sources.tables import read_table

# Lines summed on each side of a line.
WINDOW = 2
# A line belongs to a text region while its window holds this share of the page's fullest window.
DIVE = 0.03
# Regions stay that hold this share of the fullest region's text.
FAIR_SHARE = 0.2

_ARTICLE = {"article", "main"}
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SKIPPED = set(
    "script style noscript template iframe object svg canvas head title nav footer aside form button select "
    "textarea dialog menu".split()
)
# What an element's class, id or role calls it when it is no part of the article ...
_SKIPPED_NAMES = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|newsletter|subscribe|sidebar|widget|menu|"
    r"nav|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|disqus|replies|share|sharing|social|related|"
    r"recommended|search|login|contentinfo|complementary"
)
# ... with words after it that only say what kind of box it is ...
_BOXES = set(
    "area bar block box buttons container content form icons inner items left links list articles posts right section "
    "signup slot text top bottom unit wrap wrapper".split()
)
# ... and before it such that say something else: a text with a header is no header.
_NO_SUCH_BOX = {"with", "has", "no", "without", "article", "entry", "post"}
# End tags that authors leave out: the elements one of these closes.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def _is_skipped_name(name: str) -> bool:
    """Whether one of the names in a class, id or role attribute says that the element is no part of the article."""
    for one in name.lower().split():
        words = [w for w in re.split(r"[_-]+", one) if w and not w.isdigit()]
        while len(words) > 1 and words[-1] in _BOXES:
            words.pop()
        if words and _SKIPPED_NAMES.fullmatch(words[-1]) and words[0] not in _NO_SUCH_BOX:
            return True
    return False


class _Lines(HTMLParser):
    """Collects a page's lines: text, length of its link text, and the number of the marked article it lies in, or 0."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, bool]] = []  # tag, whether it is skipped
        self.skipped = self.links = self.articles = self.article = 0
        self.text: list[str] = []
        self.link_chars = 0

    def break_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.link_chars, self.article if self.articles else 0))
        self.text, self.link_chars = [], 0

    def _leaves_out(self, tag: str, attrs) -> bool:
        if tag in _SKIPPED:
            return True
        if tag in ("body", "html") or tag in _ARTICLE:
            return False
        if tag == "header":
            return not self.articles
        named = [v for k, v in attrs if k in ("class", "id", "role") and v]
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        return hidden or any(_is_skipped_name(v) for v in named)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE:
            self.break_line()
        if tag in _VOID:
            return
        if self.open and self.open[-1][0] in _CLOSES.get(tag, ()):
            self._close()
        skips = self._leaves_out(tag, attrs)
        self.open.append((tag, skips))
        self.skipped += skips
        self.links += tag == "a"
        if tag in _ARTICLE:
            self.article += not self.articles
            self.articles += 1

    def _close(self) -> None:
        tag, skips = self.open.pop()
        if tag not in _INLINE:
            self.break_line()
        self.skipped -= skips
        self.links -= tag == "a"
        self.articles -= tag in _ARTICLE

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.break_line()
        # Close up to the matching element; an end tag without one, or an
        # inline one whose element a block lies in, closes nothing else.
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                for _ in range(len(self.open) - depth):
                    self._close()
                return
            if tag in _INLINE and self.open[depth][0] not in _INLINE:
                return

    def handle_data(self, data):
        if not self.skipped:
            self.text.append(data)
            if self.links:
                self.link_chars += len(data)


def text_regions(lengths: np.ndarray) -> list[tuple[int, int]]:
    """The regions of lines from surge to dive, without empty lines at their ends."""
    if not lengths.any():
        return []
    sums = np.convolve(lengths, np.ones(2 * WINDOW + 1))[WINDOW : WINDOW + len(lengths)]
    full = np.concatenate([[False], sums >= max(DIVE * sums.max(), 1), [False]])
    surges, dives = np.nonzero(full[1:] & ~full[:-1])[0], np.nonzero(full[:-1] & ~full[1:])[0]
    held = [surge + np.nonzero(lengths[surge:dive])[0] for surge, dive in zip(surges, dives)]
    return [(int(lines[0]), int(lines[-1]) + 1) for lines in held if len(lines)]


def main_text(html: str | None) -> str:
    """The page's article: its blocks in order, joined by blank lines; empty when there is none."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    page.break_line()
    article = np.array([line[2] for line in page.lines], int)
    # A line that is mostly links is no running text.
    lengths = np.array([len(text) if 2 * links < len(text) else 0 for text, links, _ in page.lines], float)
    marked = 2 * lengths[article > 0].sum() >= lengths.sum() and bool((article > 0).any())
    if marked:
        lengths = np.where(article > 0, [len(line[0]) for line in page.lines], 0).astype(float)
    regions = [np.arange(start, end) for start, end in text_regions(lengths)]
    if marked:
        regions = [np.nonzero((article > 0) & np.isin(article, article[region]))[0] for region in regions]
    sizes = [lengths[region].sum() for region in regions]
    kept = {i for region, size in zip(regions, sizes) if size >= FAIR_SHARE * max(sizes) for i in region.tolist()}
    return "\n\n".join(page.lines[i][0] for i in sorted(kept))


def extract_main_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """Add the main text of each page; null and empty pages have an empty one. Nothing is cut or capped."""

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in batch.to_pylist()], pa.string())

    return pages.withColumn(column, extract(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
