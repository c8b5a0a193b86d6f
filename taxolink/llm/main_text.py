"""The main text of web pages, without what surrounds it.

The standard library's streaming parser reads a page as events.  Block elements cut
its text into lines.  A line's ratio is its text outside links against its tags; text
of menus, adverts and the like has ratio 0.  Ratios are smoothed along the page with a
Gaussian and split into two clusters, and the lines in the upper one are content.  The
region is the element that holds the content: all its lines are taken, so short
paragraphs and headings between long ones stay.

What surrounds an article is known by its element (``nav``, ``footer``, ``form`` ...),
its role, or a word in its class or id (``sidebar``, ``comments`` ...).  Lists of three or
more lines with nothing but links are menus too.

Null and empty pages and pages without an article have the empty text.  Unclosed elements
end with the element around them.  Repeated rows give the same text each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin a new line of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold headings and running text.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Elements that hold other elements and have an end tag; the others don't matter for where text belongs.
CONTAINERS = BLOCKS - VOID - set("p li dd dt option tr td th thead tbody tfoot caption h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is never shown, or is part of a control.
UNSEEN = set("script style template noscript svg math head title button select textarea label legend iframe object audio video canvas datalist".split())
#: Elements around an article.
AROUND = set("nav footer aside form header dialog menu".split())
#: The same, as roles.
ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: The same, as words of a class or id.
WORDS = set(
    "ad ads adbox adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "commentlist consent cookie cookies disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification overlay pager pagination popup promo promotion recommended related replies respond search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Before one of these words, they say that the element has or lacks such a part: "with-sidebar".
NOT_ITSELF = {"has", "with", "no", "without"}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DECLARATION = re.compile(r"<!\[[^>]*>?")
_CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
#: Share of the content that an element must hold to be the region.
MOST = 0.8
#: Reasons to leave an element's text out that an article inside it overrides.
_OVERRIDDEN = {"article": {"form"}, "main": {"form", "word"}}


@dataclass
class _Element:
    tag: str
    reason: str  # why its text is left out, or ""
    in_article: bool
    first: int  # its lines, as positions in the page
    end: int = -1
    inner: list[_Element] = field(default_factory=list)


@dataclass
class _Line:
    out: bool
    prose: bool
    text: str = ""
    linked: int = 0
    tags: int = 1


def _surrounds(tag: str, attributes: dict[str, str], in_article: bool) -> str:
    """Why an element isn't part of an article, or ""."""
    if tag in UNSEEN or "hidden" in attributes or _HIDDEN.search(attributes.get("style", "")):
        return "unseen"
    if tag == "form":
        return "form"
    if tag in AROUND and not (tag == "header" and in_article):
        return "element"
    if attributes.get("role", "").lower() in ROLES:
        return "element"
    if tag in ("html", "body", "main"):
        return ""
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = [p.lower() for p in _NAME_PARTS.findall(name)]
        if WORDS.intersection(parts) and parts[0] not in NOT_ITSELF and not (in_article and "header" in parts):
            return "word"
    return ""


class _Lines(HTMLParser):
    """The lines of a page and the elements that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.page = _Element("", "", False, 0)
        self.open = [self.page]
        self.open_tags: Counter = Counter()
        self.links = 0
        self.prose = False
        self.new_line()

    def new_line(self) -> None:
        self.lines.append(_Line(bool(self.open[-1].reason), self.prose))

    def leave(self) -> None:
        element = self.open.pop()
        element.end = len(self.lines)
        self.open_tags[element.tag] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.links = 0
            self.prose = tag in PROSE
            if self.open[-1].tag == "head":  # its end tag may be left out
                self.leave()
        around = self.open[-1]
        reason = "" if tag in VOID else _surrounds(tag, {name: value or "" for name, value in attrs}, around.in_article)
        holds = tag in CONTAINERS or reason != ""
        if holds:
            if not reason and around.reason not in _OVERRIDDEN.get(tag, ()):
                reason = around.reason
            element = _Element(tag, reason, around.in_article or tag in ("article", "main"), len(self.lines))
            around.inner.append(element)
            self.open.append(element)
            self.open_tags[tag] += 1
        if tag in BLOCKS or holds:
            self.new_line()
        elif tag == "br":
            self.lines[-1].text += " "
        self.lines[-1].tags += 1
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        held = self.open_tags[tag] > 0
        if held:
            while self.open[-1].tag != tag:
                self.leave()
            self.leave()
        if tag in BLOCKS or held:
            self.prose = False
            self.new_line()
        elif tag == "a":
            self.links = max(self.links - 1, 0)

    def handle_data(self, data: str) -> None:
        line = self.lines[-1]
        line.text += data
        if self.links:
            line.linked += len(data)

    def read(self, html: str) -> None:
        """Parse a whole page; a tag or comment cut off at its end is no text."""
        self.feed(_DECLARATION.sub("", html))
        if _CUT_OFF.match(self.rawdata):  # what the parser waits for more of
            self.rawdata = ""
        self.close()
        while self.open:
            self.leave()


def _smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    sums = np.convolve(ratios, weights, mode="full")[reach:-reach]
    return sums / weights.sum()


def _threshold(values: np.ndarray) -> float:
    """The middle between the two clusters of the values."""
    low, high = values.min(), values.max()
    while True:
        middle = (low + high) / 2
        upper = values > middle
        if not upper.any() or upper.all():
            return middle
        means = values[~upper].mean(), values[upper].mean()
        if means == (low, high):
            return middle
        low, high = means


def _leave_out_menus(lines: list[_Line]) -> None:
    """Leave out runs of three or more lines that are links only."""
    run: list[_Line] = []
    for line in [*lines, _Line(False, False, "end")]:
        if not line.out and line.linked >= 0.9 * len(line.text):
            run.append(line)
            continue
        if len(run) >= 3:
            for link in run:
                link.out = True
        run = []


def _region(page: _Element, weight: np.ndarray, prose: np.ndarray) -> _Element:
    """The smallest element that holds most of the content and all headings and paragraphs near it.

    An article that holds most of the content is never cut further.
    """
    # Elements hold lines in a row, so sums up to each line give the sum of any element.
    weight, prose = (np.concatenate([[0], np.cumsum(x)]) for x in (weight, prose))
    held = lambda sums, element: sums[element.end] - sums[element.first]
    region = page
    while region.tag != "article" and region.inner:
        best = max(region.inner, key=lambda element: held(weight, element))
        if held(weight, best) < MOST * held(weight, region):
            break
        if best.tag not in ("article", "main") and held(prose, best) < held(prose, region):
            break
        region = best
    return region


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of one page, its blocks joined by a space."""
    page = _Lines()
    page.read(html or "")
    for line in page.lines:
        line.text = " ".join(line.text.split())
    written = [i for i, line in enumerate(page.lines) if line.text]
    lines = [page.lines[i] for i in written]
    _leave_out_menus(lines)
    if all(line.out for line in lines):
        return ""
    ratios = np.array([0.0 if x.out else max(len(x.text) - x.linked, 0) / x.tags for x in lines])
    smooth = _smoothed(ratios, sigma)
    content = np.where(smooth >= _threshold(smooth), ratios, 0.0)
    weight, prose = np.zeros(len(page.lines)), np.zeros(len(page.lines))
    weight[written] = content if content.any() else [not x.out for x in lines]
    prose[written] = [x.prose and not x.out for x in lines]
    region = _region(page.page, weight, prose)
    return " ".join(x.text for x in page.lines[region.first : region.end] if x.text and not x.out)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the main text of column ``html`` as ``text`` and its length as ``n_chars``.

    Columns of these two names are replaced.
    """

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    text = F.pandas_udf(texts, "string")(F.col(html).cast("string"))
    return pages.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
