"""Main text of web pages by text-to-tag ratio.

Parser events cut a page into lines, one per block of text.  A line's ratio of
text to tags, smoothed over its neighbours, tells prose from menus and lists;
a threshold between the two clusters of ratios marks the lines of prose.  The
smallest region of the page that holds all prose, or each article element, is
kept with all of its lines, short ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text never belongs to an article.
LEFT_OUT = frozenset(
    "head script style template noscript iframe object svg canvas nav footer aside form button select textarea dialog menu".split()
)

#: Words in a class, id or role that mark such parts.  A part so marked can still
#: be the article's frame, as in "no-sidebar"; what it holds decides.
MARKS = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice notices popup modal "
    "newsletter subscribe menu nav navbar navigation breadcrumb breadcrumbs sidebar related share sharing social "
    "footer comment comments disqus replies".split()
)

#: Elements that hold blocks and can be a page's article.
REGIONS = frozenset("body main article section div td".split())

#: Elements that end a line of text.
BLOCKS = REGIONS | LEFT_OUT | frozenset(
    "html header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody "
    "tfoot tr th hr address fieldset details summary center".split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Gaussian weights of a line and the two on either side.
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)
KERNEL /= KERNEL.sum()


class PageLines(HTMLParser):
    """Collects the lines of a page with their tag counts and regions."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self.parents = [0]
        self.names = ["page"]
        self.marked = [False]
        self.in_title = False
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        _, region, left_out = self.open[-1]
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, -1 if left_out else region, self.in_title))
            self.tags = 0
        self.text = []
        self.in_title = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in BLOCKS and not attrs:
            self.tags += 1
            if tag == "br":
                self.text.append(" ")
            return
        telling = ("class", "role") if tag in HEADINGS else ("class", "id", "role")  # a heading's id repeats its words
        marks = {word for name, value in attrs if name in telling for word in re.split(r"[\s_-]+", (value or "").lower())}
        marked = not marks.isdisjoint(MARKS)
        if tag in BLOCKS or marked:
            self.end_line()
            self.in_title = tag == "h1"
            if tag == "body":
                self.handle_endtag("head")
            _, region, left_out = self.open[-1]
            page_header = tag == "header" and all(self.names[at] != "article" for at in self.path(region))
            left_out = left_out or tag in LEFT_OUT or page_header
            if (tag in REGIONS or marked) and tag not in VOID and not left_out:
                self.parents.append(region)
                self.names.append(tag)
                self.marked.append(marked)
                region = len(self.names) - 1
            if tag not in VOID and (tag in REGIONS or marked or left_out or tag == "header"):
                self.open.append((tag, region, left_out))
        self.tags += 1

    def handle_endtag(self, tag: str) -> None:
        at = next((at for at in range(len(self.open) - 1, 0, -1) if self.open[at][0] == tag), 0)
        if tag in BLOCKS or at:
            self.end_line()
        if at:
            del self.open[at:]
        self.tags += 1

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def path(self, region: int) -> Iterator[int]:
        """A region and all that hold it."""
        while region:
            yield region
            region = self.parents[region]

    def held(self, texts: list[tuple[int, int]]) -> list[int]:
        """For every region, the sum of the sizes given as pairs of region and size."""
        total = [0] * len(self.names)
        for region, size in texts:
            for at in [*self.path(region), 0]:
                total[at] += size
        return total

    def side_parts(self, prose: list[int]) -> set[int]:
        """Marked regions that hold no article and at most half of the prose around them."""
        frames = {
            at
            for at, name in enumerate(self.names)
            if name in ("article", "main")
            and prose[at]
            and not self.marked[at]
            and all(self.names[above] != "article" for above in self.path(self.parents[at]))
        }
        holders = {above for at in frames for above in self.path(at)}
        return {
            at
            for at, name in enumerate(self.names)
            if self.marked[at]
            and name not in ("html", "body", "article", "main")
            and at not in holders
            and prose[at] <= prose[next((above for above in self.path(self.parents[at]) if above in frames), 0)] / 2
        }


def prose_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the cluster with the higher smoothed ratio of text to tags."""
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), KERNEL, mode="valid")
    threshold = smooth.mean()
    for _ in range(20):
        high = smooth >= threshold
        if high.all() or not high.any():
            break
        between = (smooth[high].mean() + smooth[~high].mean()) / 2
        if between == threshold:
            break
        threshold = between
    return smooth >= threshold


def main_text(html: str | None) -> str:
    """The blocks of a page's article, one per line; empty if the page has no text of its own.

    White space inside a block, line breaks included, becomes one space.
    """
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    prose = prose_lines(np.array([len(text) / max(1, tags) for text, tags, _, _ in page.lines])).tolist()
    lines = [
        (text, region, len(text) * (good or title))
        for (text, _, region, title), good in zip(page.lines, prose)
        if region >= 0
    ]
    aside = page.side_parts(page.held([(region, size) for _, region, size in lines]))
    lines = [line for line in lines if aside.isdisjoint(page.path(line[1]))]
    held = page.held([(region, size) for _, region, size in lines])
    filled = page.held([(region, len(text)) for text, region, _ in lines])
    for name in ("article", "main"):
        found = [at for at, other in enumerate(page.names) if other == name and filled[at]]
        # Marked ones, such as single comments, and those without prose only count if there are no others.
        chosen = [at for at in found if held[at] and not page.marked[at]] or found
        if chosen:
            break
    else:
        best = 0
        while inner := [at for at in range(best + 1, len(held)) if page.parents[at] == best and held[at] == held[best] > 0]:
            best = inner[0]
        chosen = [best]
    return "\n".join(text for text, region, _ in lines if not {*page.path(region), 0}.isdisjoint(chosen))


def extract_main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, the article's ``text`` and its length ``n_chars``.

    Null and empty pages, and pages without an article, have an empty text.
    Broken markup is read as far as it goes.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["id", "url", "text"])

    id_type = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    found = rows.mapInArrow(extract, f"id {id_type}, url string, text string")
    return found.select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars")
    )
