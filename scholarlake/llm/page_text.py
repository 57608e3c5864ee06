"""Main text of web pages.

A page is read as a stream of parser events and cut into lines, one per block
element.  Each line gets a text-to-tag ratio; the ratios are smoothed with a
Gaussian and split by a threshold, which finds the dense region of the page.
Elements that state another purpose (menus, headers, forms, adverts, comments and
the like, by tag, role, class or id) never count; a paragraph of an article counts
whatever its class.  If the dense lines lie in an
`article` or `main` element, that element's other lines belong to the text
too, however short; otherwise the text runs from the first dense line to the
last, without lines that are mostly links.

Null or empty html gives an empty text.  White space inside a block becomes one
blank, blocks are joined by one blank, and nothing is cut to a length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that hold no running text of a page, whatever they contain.
OTHER_TAGS = frozenset("nav header footer aside form script style noscript template head title select button textarea "
                       "iframe object svg canvas dialog menu".split())
# Names in class, id or role of such parts, alone or at the end of a compound such as `site-footer`.
OTHER_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                        "consent cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation "
                        "newsletter notice popup promo promoted recommended related replies reply respond search share "
                        "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
# Words that may follow them (`ad-slot`), and words that say what the page around has (`no-sidebar`).
BOXES = frozenset("area bar block box button buttons container form inner item links list outer panel section slot text "
                  "unit wrap wrapper".split())
LAYOUTS = frozenset("has no with without".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag also ends an open element of these kinds.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                      "ol p pre section table ul".split())
# All that may stand in `head`; anything else ends it, as its end tag may be left out.
_HEAD_TAGS = frozenset("base basefont bgsound link meta noscript script style template title".split())
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_NAME = re.compile(r"[a-z]+")


def names_other_part(value: str) -> bool:
    """Whether a class, id or role attribute holds the name of a part that is no running text."""
    for name in value.lower().split():
        words = _NAME.findall(name)
        while len(words) > 1 and words[-1] in BOXES:
            words.pop()
        if words and words[-1] in OTHER_NAMES and words[0] not in LAYOUTS:
            return True
    return False


class PageLines(HTMLParser):
    """Collects the lines of a page: text, tags in it, characters in links, and the article it lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, other purpose, article number
        self.places: dict[str, list[int]] = {}  # by tag: its places in `open`
        self.blocks: list[int] = []  # places of what a new paragraph can't close
        self.lines: list[tuple[str, int, int, int]] = []
        self.parts: list[str] = []
        self.tags = self.linked = self.articles = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.open[-1][2] if self.open else 0))
            self.tags = 0
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self.flush()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in ("body", "frameset") or self.open and self.open[-1][0] == "head" and tag not in _HEAD_TAGS:
            self._close(self._last("head"))
        if tag in VOID:
            return
        if tag in _CLOSES_P or tag in ENDS:
            k = max(map(self._last, ENDS.get(tag, {"p"})))
            if not self.blocks or k >= self.blocks[-1]:
                self._close(k)
        _, other, article = self.open[-1] if self.open else ("", False, 0)
        if not other:
            named = tag not in ("html", "body") and not (article and tag in PARAGRAPHS)
            other = tag in OTHER_TAGS or named and any(
                k in ("class", "id", "role") and v and names_other_part(v) for k, v in attrs)
        if tag in ("article", "main") and not other and not article:
            self.articles += 1
            article = self.articles
        self.places.setdefault(tag, []).append(len(self.open))
        if tag not in INLINE and tag != "p":
            self.blocks.append(len(self.open))
        self.open.append((tag, other, article))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag != "br":
            self.flush()
        self.tags += 1
        self._close(self._last(tag))

    def _last(self, tag: str) -> int:
        """Place of the innermost open element of this tag, or -1."""
        return (self.places.get(tag) or [-1])[-1]

    def _close(self, k: int) -> None:
        """Close the element at place k and all in it; -1 closes nothing."""
        while 0 <= k < len(self.open):
            self.places[self.open.pop()[0]].pop()
        while k >= 0 and self.blocks and self.blocks[-1] >= k:
            self.blocks.pop()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._close(len(self.open) - 1)
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            if self.places.get("a"):
                self.linked += len(data.strip())


def smoothed(ratio: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """The ratios under a Gaussian over neighbouring lines; the page's ends repeat their last value."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), "valid")


def main_text(page: str | None, sigma: float = 1.0, share: float = 0.5) -> str:
    """The page's main text.  Lines count as dense from `share` of the mean smoothed ratio on."""
    page = page or ""
    tail = _TAG_START.search(page, page.rfind(">") + 1)  # a tag that the page's end cuts off
    parser = PageLines()
    parser.feed(page[:tail.start()] if tail else page)
    parser.close()
    parser.flush()
    lines = parser.lines
    if not lines:
        return ""
    ratio = smoothed(np.array([(len(text) - linked) / max(1, tags) for text, tags, linked, _ in lines]), sigma)
    dense = ratio >= share * ratio.mean()
    articles = {a for (_, _, _, a), d in zip(lines, dense) if a and d}
    if articles:
        return " ".join(text for text, _, _, a in lines if a in articles)
    region = np.flatnonzero(dense)
    return " ".join(text for text, _, linked, _ in lines[region[0]:region[-1] + 1] if 2 * linked <= len(text))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of `pages` (page_id, url, html)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
