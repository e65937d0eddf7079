"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams through a page. Its events build lines,
one for each block of text, with the number of tags met in each. The ratios of
text to tags are smoothed along the page with a Gaussian, and lines whose
smoothed ratio passes a threshold form the page's content clusters
(after Weninger et al., "CETR", 2010). The part of the page that holds such lines is
returned whole, so a title or a short paragraph between long ones isn't lost.

Elements that can't be article text, such as menus or forms, are left out, unless they
hold the article itself. Where a page marks its article, only lines within it have a ratio.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text isn't shown as such.
UNSEEN = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
#: Elements that are never part of an article, though the article may be part of them.
LEFT_OUT = frozenset("aside dialog footer form menu nav".split())
#: Words that mark the same in classes, ids and roles.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices"
    " popup promo promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget".split()
)
#: Words that only say where or in what shape something is, or whose it is, so that ``advert-box`` is an advert.
PLACE_WORDS = frozenset(
    "area article articles bar block bottom box buttons container content form google header inner item left links list main"
    " outer overlay page panel post posts reader right section site slot the thread top unit user wrap wrapper".split()
)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[^\W\d_]+")
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold a region of a page.
REGIONS = frozenset("article body div main section td".split())
#: Of these, a start tag ends an open paragraph or item of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Lines on either side that smoothing reaches, and its width.
REACH, WIDTH = 3, 1.5
#: So many links in a row, with little other text, are a menu.
MENU_LINKS = 3


class Element(NamedTuple):
    """An open element. Regions and elements to leave out have numbers from 1."""

    tag: str = ""
    region: int = 0
    #: What the marked article around it lies in of the elements to leave out; None outside of articles.
    article: int | None = None
    left_out: int = 0
    unseen: bool = False
    link: bool = False


class Line(NamedTuple):
    text: str
    tags: int
    region: int
    article: int | None
    left_out: int
    links: int
    linked: int

    @property
    def menu_like(self) -> bool:
        return 2 * self.linked > len(self.text)


def tells(name: str) -> bool:
    """Whether a class, id or role names something to leave out.

    All its words must do so or be of no account: ``user-comments`` does, ``no-comments`` and ``social-history`` don't.
    """
    words = {word.lower() for word in NAME_WORDS.findall(name)}
    return not words.isdisjoint(LEFT_OUT_WORDS) and words <= LEFT_OUT_WORDS | PLACE_WORDS


def is_left_out(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element is one to leave out, by its tag or one of its names.

    Headings, and sections of an article, have ids made from their titles, which say nothing.
    Nor do the names of elements within a line, whose text belongs to the sentence around it.
    """
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main") or tag in INLINE:
        return False
    names = f"{attrs.get('class') or ''} {attrs.get('role') or ''}".split()
    if not (tag in HEADINGS or in_article and (tag == "section" or "section" in names)):
        names += (attrs.get("id") or "").split()
    return any(map(tells, names))


class PageLines(HTMLParser):
    """Collects the lines of a page, and how its regions and the elements to leave out are nested."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [Element()]
        #: The region around each region.
        self.around = [0]
        #: Tag of each element to leave out, and the one around it.
        self.left_out = [("", 0)]
        self.parts: list[str] = []
        #: Tags since the last line, by element to leave out.
        self.tags: Counter[int] = Counter()
        self.links = self.linked = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        top = self.open[-1]
        if text:
            tags = self.tags.pop(top.left_out, 0)
            self.lines.append(Line(text, tags, top.region, top.article, top.left_out, self.links, self.linked))
        self.parts.clear()
        self.links = self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags[self.open[-1].left_out] += not self.open[-1].unseen
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self._end_line()
        if tag in VOID:
            return
        if tag in SELF_CLOSING and self.open[-1].tag == tag:
            self.open.pop()
        _, region, article, left_out, unseen, link = self.open[-1]
        names = dict(attrs)
        unseen = unseen or tag in UNSEEN or "hidden" in names or HIDDEN_STYLE.search(names.get("style") or "") is not None
        if not unseen and is_left_out(tag, names, article is not None):
            self.left_out.append((tag, left_out))
            left_out = len(self.left_out) - 1
        if tag in REGIONS and article is None:
            self.around.append(region)
            region = len(self.around) - 1
        if tag in ("article", "main") and article is None:
            article = left_out
        self.open.append(Element(tag, region, article, left_out, unseen, link or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags[self.open[-1].left_out] += not self.open[-1].unseen
        if tag not in INLINE:
            self._end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.parts.append(data)
            if self.open[-1].link and (linked := len(data.strip())):
                self.links += 1
                self.linked += linked

    def close(self) -> None:
        super().close()
        self._end_line()


def chain(at: int, around: list[int]) -> list[int]:
    """A nested element's number and those of the ones around it, up to the page's own, 0."""
    found = [at]
    while at:
        found.append(at := around[at])
    return found


def kept_lines(page: PageLines) -> list[Line]:
    """The lines outside of elements to leave out. Those that hold the article aren't left out.

    The article is what the page marks as such, as far outside of these elements as there is
    one. On other pages, a form with most of the text is the page's frame, and an element
    with all of the text is its article.
    """
    around = [outer for _, outer in page.left_out]
    if marked := {line.article for line in page.lines if line.article == line.left_out}:
        # An aside or a menu is less likely to hold the article than an element with such a name, or a form.
        depth = {at: sum(1 + (page.left_out[x][0] in LEFT_OUT - {"form"}) for x in chain(at, around)) for at in marked}
        frames = {outer for at in marked if depth[at] == min(depth.values()) for outer in chain(at, around)}
    else:
        frames, sizes = {0}, Counter({0: 0})
        for line in page.lines:
            sizes[line.left_out] += len(line.text)
        for at, (tag, outer) in enumerate(page.left_out):
            if outer in frames and (tag == "form" and sizes[at] > sizes[0] or tag in REGIONS and sizes[at] and not sizes[0]):
                frames.add(at)
    return [line for line in page.lines if line.left_out in frames]


def dense_lines(lines: list[Line]) -> np.ndarray:
    """Whether each line's text-to-tag ratio, both smoothed and its own, passes the threshold.

    The threshold is the standard deviation of the smoothed ratios. The line with
    the greatest smoothed ratio always counts, so a page with text has one.
    """
    marked = any(line.article is not None for line in lines)
    ratios = np.array([len(x.text) / max(1, x.tags) if x.article is not None or not marked else 0.0 for x in lines])
    window = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / WIDTH) ** 2)
    smooth = np.convolve(ratios, window / window.sum())[REACH:-REACH]
    chosen = (np.minimum(smooth, ratios) >= smooth.std()) & (ratios > 0)
    chosen[np.argmax(np.where(ratios > 0, smooth, -1))] = True
    return chosen


def content(lines: list[Line], around: list[int]) -> list[Line]:
    """The lines of the page's content.

    These are the marked articles that have dense lines. On pages that mark none, it is the smallest region
    around all dense lines, widened as long as that doesn't add mostly menus. Menus
    in it are left out, unless they share their own region with dense lines.
    """
    chosen = dense_lines(lines)
    dense = {lines[at].region for at in np.flatnonzero(chosen)}
    if any(line.article is not None for line in lines):
        return [line for line in lines if line.region in dense]
    chains = {region: chain(region, around) for region in {line.region for line in lines}}
    menus: set[int] = set()
    for menu_like, run in groupby(range(len(lines)), lambda at: lines[at].menu_like and lines[at].region not in dense):
        own = [*run]
        if menu_like and sum(lines[at].links for at in own) >= MENU_LINKS:
            menus.update(own)
    shared = set.intersection(*(set(chains[region]) for region in dense))
    within: set[int] = set()
    for region in (outer for outer in chains[min(dense)] if outer in shared):
        wider = {at for at, line in enumerate(lines) if region in chains[line.region]}
        added = wider - within
        if within and 2 * sum(len(lines[at].text) for at in added & menus) > sum(len(lines[at].text) for at in added) > 0:
            break
        within = wider
    return [lines[at] for at in sorted(within - menus)]


def main_text(html: str | None) -> str:
    """The page's article: one line for each block, white space within a block reduced to single spaces."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    lines = kept_lines(page)
    return "\n".join(line.text for line in content(lines, page.around)) if lines else ""


def extract_text(html: Column) -> Column:
    """Column with the main text of a column of HTML; NULL or a page without text gives an empty text."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return texts(html)
