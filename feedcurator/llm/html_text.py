"""Main text of web pages by smoothed text-to-tag ratios.

Parser events of the standard library cut a page into lines at its block elements. Each
line has a ratio of text to tags; a Gaussian filter smooths the ratios along the page, so
short paragraphs between long ones rise and single long lines in menus sink. Lines above a
threshold mark the page's content regions, and every region is kept whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcurator.llm.text import slices

#: Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never part of an article.
ASIDE = frozenset(
    "aside button datalist dialog footer form head header iframe math menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that may begin inside a p only by ending it; parts of tables and captions do not.
ENDS_P = BLOCKS - frozenset("caption tbody td tfoot th thead tr".split())
#: Elements other than blocks whose content does not end a p around them.
P_SCOPE = frozenset("button object template".split())
#: Elements that hold one region of a page.
REGIONS = frozenset("article main section div td body".split())
#: Elements that hold the article, whatever their names say about what else is in them.
NEVER_ASIDE = frozenset("html body main article".split())
#: Whole names in class, id or role that mark the same kinds of text as ASIDE.
ASIDE_NAMES = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|"
    r"menu|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe)(?:$|\s)",
    re.IGNORECASE,
)
#: Width of the filter, in lines.
SIGMA = 2.0


class PageLines(HTMLParser):
    """Collects (text, tags, region) for each line of a page outside menus and the like."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.tags = self.regions = 0
        #: Open elements as (name, whether their text is left out, region, whether in an article or main).
        self.open: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]

    def end_line(self) -> None:
        if self.text:
            if line := " ".join("".join(self.text).split()):
                self.lines.append((line, self.tags, self.open[-1][2]))
                self.tags = 0
            self.text = []

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            if tag in ENDS_P:
                self.end_paragraph()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, out, region, inside = self.open[-1]
        if not out:
            named = any(value and name in ("class", "id", "role") and ASIDE_NAMES.search(value) for name, value in attrs)
            out = tag in ASIDE or (named and tag not in NEVER_ASIDE)
            if tag in REGIONS and not inside:
                self.regions += 1
                region = self.regions
        self.open.append((tag, out, region, inside or tag in ("article", "main")))

    def end_paragraph(self) -> None:
        """Closes an open p, which has no end tag where another block begins."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == "p":
                del self.open[at:]
                break
            if self.open[at][0] in BLOCKS or self.open[at][0] in P_SCOPE:
                break

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.text.append(data)


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian filter whose weights add up to one at the ends of the page, too."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    near = slice(reach, reach + len(values))
    return np.convolve(values, weights)[near] / np.convolve(np.ones(len(values)), weights)[near]


def main_text(html: str) -> str:
    """Main text of one page: the lines of its content regions, joined by line feeds."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratios = smooth(np.array([len(text) / max(tags, 1) for text, tags, _ in page.lines]))
    dense = ratios >= ratios.std()
    regions = {region for (_, _, region), above in zip(page.lines, dense) if above}
    return "\n".join(text for text, _, region in page.lines if region in regions)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every ``page_id``, ``url``, ``html`` row.

    Returns page_id, url, text and n_chars (code points). A null or empty page, or one
    without content, has the empty text; repeated pages are each extracted; other columns
    are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) if html else "" for html in batch["html"].to_pylist()]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
