"""Main text of web pages, selected by how much text each line has for its markup.

The page is read as a stream of parser events, without a tree. Each block element makes a line with its
text and the number of tags in it. The ratio of text to tags is smoothed along the page with a Gaussian
and split into a high and a low cluster. The content lies in the smallest container around all lines of the high
cluster, and around the main headings on a page without articles. On a page with articles only their lines are
content, and articles beside the chosen one belong to it. All lines of the content are kept, short ones included. Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out by tag,
role or class name before that. Elements without an end tag end where HTML says so.

A missing or empty page has the empty text, as has a page without content.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt "
    "s samp small span strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle mpadded mphantom menclose mfenced "
    "msub msup msubsup munder mover munderover mmultiscripts mtable mtr mtd".split()
)
#: Elements whose text is never part of an article.
OUTSIDE_TAGS = frozenset(
    "head script style template noscript svg annotation annotation-xml nav footer aside form button select textarea dialog menu "
    "iframe object canvas audio video".split()
)
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu".split())
#: Words that make up class names and ids of elements that surround an article.
OUTSIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs header masthead footer sidebar aside cookie cookies consent gdpr notice popup modal "
    "overlay newsletter subscribe subscription signup login search comment comments disqus respond replies reply "
    "share sharing social related recommended widget pagination pager".split()
)
#: Those of them that name what is no article text inside an article either.
INSERTED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored newsletter subscribe signup comment comments "
    "disqus respond share sharing cookie cookies consent gdpr notice".split()
)
#: Words that say where or whose those are.
INSERTED_PLACES = frozenset("reader readers user visitor post article slot unit zone section thread".split())
COMMENT_NAMES = frozenset(("comment", "comments"))
#: Words that say nothing about the content of an element when they stand beside the words above.
LAYOUT_NAMES = frozenset(
    "site main top bottom left right primary secondary global div box bar block wrapper wrap container inner outer "
    "area list item body links buttons button icons form social".split()
)
CONTENT_TAGS = frozenset(("article", "main"))
REGION_TAGS = frozenset(("div", "section", "td", "body", "article", "main"))
#: Standard deviation of the smoothing, in lines.
SMOOTHING = 1.0
_NAME_PARTS = re.compile(r"[a-z]+")


#: What may stand in a page's head; anything else ends it.
HEAD_TAGS = frozenset("head title meta link script style base noscript template".split())
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: For each start tag, the open elements that it ends, and the elements beyond which it ends none.
ENDS = {tag: (("p",), ("table", "td", "th", "caption", "button", "object", "template")) for tag in ENDS_PARAGRAPH}
ENDS_ITEM = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
}


def _named(value: str, words: frozenset[str], beside: frozenset[str] = LAYOUT_NAMES) -> bool:
    """Whether a whole class name or id is made of ``words``, apart from those that may stand ``beside`` them."""
    for name in value.lower().split():
        parts = set(_NAME_PARTS.findall(name))
        if parts & words and parts <= words | beside:
            return True
    return False


class _Lines(HTMLParser):
    """Collects lines of text outside surrounding elements, with their tags and their region."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, outside, region, within an article
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag is
        self.parents = [0]  # of each region, the one around it; the page is region 0
        self.headings: set[int] = set()  # regions of main headings
        self.lines: list[tuple[str, int, int, bool]] = []  # text, tags, region, within an article
        self._text: list[str] = []
        self._tags = 0

    def _state(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, 0, False)

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            _, region, article = self._state()
            self.lines.append((text, self._tags, region, article))
        self._text, self._tags = [], 0

    def _surrounds(self, tag: str, attrs: list[tuple[str, str | None]], article: bool) -> bool:
        if tag in OUTSIDE_TAGS or tag == "header" and not article:
            return True
        for name, value in attrs:
            if name == "hidden" or name == "role" and value in OUTSIDE_ROLES:
                return True
            if name in ("class", "id") and value and tag not in ("html", "body", *CONTENT_TAGS):
                if _named(value, INSERTED_NAMES, LAYOUT_NAMES | INSERTED_PLACES) or not article and _named(value, OUTSIDE_NAMES):
                    return True
        return tag == "article" and any(_named(v or "", COMMENT_NAMES) for n, v in attrs if n in ("class", "id"))

    def _last(self, tags: Iterable[str]) -> int:
        """Where the innermost open element with one of ``tags`` is, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def _close(self, place: int) -> None:
        """Ends the open element at ``place`` and all inside it."""
        for tag, *_ in self.open[place:]:
            self.places[tag].pop()
        del self.open[place:]

    def _end_implied(self, tag: str) -> None:
        if tag not in HEAD_TAGS and self.places["head"]:
            self._close(self.places["head"][-1])
        for ends in (ENDS, ENDS_ITEM):
            if tag in ends:
                ended, limits = ends[tag]
                place = self._last(ended)
                if place > self._last(limits):
                    self._close(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_line()
        self._end_implied(tag)
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in VOID_TAGS:
            return
        outside, region, article = self._state()
        outside = outside or self._surrounds(tag, attrs, article)
        if tag in REGION_TAGS and not article:
            self.parents.append(region)
            region = len(self.parents) - 1
        if tag == "h1" and not outside:
            self.headings.add(region)
        self.places[tag].append(len(self.open))
        self.open.append((tag, outside, region, article or tag in CONTENT_TAGS))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_line()
        self._tags += 1
        place = self._last((tag,))
        # A stray end tag of a phrase, paragraph or item does not close the region around it.
        if place >= 0 and not (tag in INLINE_TAGS | {"p", "li"} and self._last(REGION_TAGS) > place):
            self._close(place)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._close(len(self.open) - 1)
        if not self._state()[0]:
            self._text.append(data)


def _smoothed(values: list[float]) -> list[float]:
    reach = int(3 * SMOOTHING)
    weights = [math.exp(-((i / SMOOTHING) ** 2) / 2) for i in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        near = [(weights[j - i + reach], values[j]) for j in range(max(0, i - reach), min(len(values), i + reach + 1))]
        out.append(sum(w * v for w, v in near) / sum(w for w, _ in near))
    return out


def _threshold(values: list[float]) -> float:
    """The middle between the means of a low and a high cluster (two means in one dimension)."""
    cut = (min(values) + max(values)) / 2
    for _ in range(20):
        low, high = [v for v in values if v < cut], [v for v in values if v >= cut]
        if not low or not high:
            return cut
        new = (sum(low) / len(low) + sum(high) / len(high)) / 2
        if abs(new - cut) < 1e-9:
            break
        cut = new
    return cut


def _container(parents: list[int], lines: list[int], wanted: set[int], articles: bool) -> set[int]:
    """The regions inside the smallest one around all ``wanted``, given the region of each line.

    A region with a single line is a paragraph, not a container. Where ``wanted`` are ``articles``, the container
    is what holds them and the articles beside them.
    """
    counts = [0] * len(parents)
    for region in lines:
        counts[region] += 1
    for region in range(len(parents) - 1, 0, -1):  # a region comes after the one around it
        counts[parents[region]] += counts[region]
    around, *others = wanted
    for other in others:
        while around != other:
            around, other = min(around, other), parents[max(around, other)]
    while around and counts[around] == 1:
        around = parents[around]
    if articles:
        around = parents[around]
    inside = {around}
    for region in range(around + 1, len(parents)):
        if parents[region] in inside:
            inside.add(region)
    return inside


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one a line, with single spaces."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    ratios = _smoothed([len(text) / max(1, tags) for text, tags, *_ in lines])
    articles = any(article for *_, article in lines)
    if articles:
        lines, ratios = zip(*((line, ratio) for line, ratio in zip(lines, ratios) if line[3]))
    cut = _threshold(ratios)
    high = {line[2] for line, ratio in zip(lines, ratios) if ratio >= cut}
    content = _container(parser.parents, [line[2] for line in lines], high if articles else high | parser.headings, articles)
    return "\n".join(text for text, _, region, _ in lines if region in content)


def page_text(html: Column) -> Column:
    """The main text of a column of pages."""
    return F.udf(main_text, "string", useArrow=True)(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in characters, for every row of ``pages``."""
    found = pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
