"""Main text of web pages, from the events of the standard library's HTML parser.

A page is read as lines: the texts between the borders of block elements. Each line
has a text-to-tag ratio, which is high for prose and low for menus and lists of
links. The ratios are smoothed with a Gaussian, so that a short paragraph between
long ones counts with them, and a threshold splits them into content and the rest.
The content lines select a region: the innermost element that holds nearly all of their
text, widened to the article around it, so that a headline or an introduction outside a long
quotation stays. All lines of the region belong to the article, except those in elements that
say by name that they are something else. A form or a named element that holds most of
the page's prose stands around the article, not beside it, and counts like any other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import documents

#: Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split())

#: Elements that can hold an article or a part of the page beside it; others are not kept track of.
HOLDERS = frozenset(
    "article aside blockquote body button details dialog div dl fieldset figure footer form head header html li main menu nav noscript "
    "object ol script section select style svg table td template textarea title tr ul iframe".split())

#: Elements whose text is never an article's.
HIDDEN = frozenset("button head iframe noscript object script select style svg template textarea title".split())

#: Elements beside an article, or, for a form, perhaps around it.
OUTSIDE = frozenset("aside dialog footer form header menu nav".split())

#: Elements that can stand in a head; any other one ends it, as its end tag may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())

#: Words in class, id or role that name a part of the page beside the article.
ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pagination popup promo promoted promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())

#: Words that may stand with them in one name, as in "site-footer" or "related-posts". With any other word
#: the name means something else: "has-sidebar", "search-and-rescue".
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content fixed floating global group inner item items left links list "
    "main media mobile module outer page panel post posts primary right row section secondary site slot sticky stories text title top unit "
    "wrap wrapper".split())

#: Those of the words whose parts can hold more prose than the article.
LONG_ASIDES = frozenset(
    "comment comments complementary consent contentinfo cookie cookies disqus footer notice notices related replies respond".split())

#: Start tags that end an open element of the first kinds, unless one of the second lies between, since its end tag may be left out.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "td": ({"td"}, {"table", "tr"}), "th": ({"td"}, {"table", "tr"}), "tr": ({"tr", "td"}, {"table"}),
}

#: Elements that are only a part of the text around them, however long they are.
PIECES = frozenset("blockquote details dl figure li ol section table tr ul".split())

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

SPACE = re.compile(r"\s+")
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?]")

#: Standard deviation of the Gaussian, in lines.
SMOOTHING = 1.5

#: Share of the content lines' text that the selected region must hold.
REGION_SHARE = 0.9


class Line(NamedTuple):
    """A line of a page, its number of tags, the number of the innermost element around it, and its characters outside links."""

    text: str
    tags: int
    within: int
    prose: int


def aside_words(attrs: dict[str, str | None]) -> set[str]:
    """What the names of an element say it is beside the article, if each of their words fits that."""
    found: set[str] = set()
    for name in " ".join(attrs.get(key) or "" for key in ("class", "id", "role")).lower().split():
        words = {word for word in re.split(r"[\W_\d]+", name) if word}
        if words <= ASIDE_WORDS | LAYOUT_WORDS:
            found |= words & ASIDE_WORDS
    return found


class PageLines(HTMLParser):
    """Collects the lines of a page that can be read, and which elements are beside the article.

    Elements are numbered from the outside to the inside, and each knows the one around it. So
    what holds for all elements in another one, or around it, is found in one pass over the numbers.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("", 0)]  # name and number of the element
        self.opened: Counter[str] = Counter()
        self.names, self.parents, self.concealed, self.in_article = [""], [0], [False], [False]  # by number
        self.headed: list[int] = []  # elements with a main headline
        self.mains: list[int] = []
        self.articles: list[int] = []
        self.beside: dict[int, bool] = {}  # whether the element may turn out to hold the article
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.in_link = False

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1][1], max(0, len(text) - self.linked)))
        if text or self.parts:
            self.tags = self.linked = 0
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS or tag in HOLDERS:
            self.end_line()
            if self.open[-1][0] == "p":
                self.leave(len(self.open) - 1)
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.leave(len(self.open) - 1)
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = any(key == "href" for key, _ in attrs)
        elif tag == "h1":
            self.headed.append(self.open[-1][1])
        if tag not in VOID:
            self.hold(tag, dict(attrs))

    def hold(self, tag: str, attrs: dict[str, str | None]) -> None:
        """Go into an element if it can hold an article or a part beside it, and tell which."""
        unseen = "hidden" in attrs or bool(attrs) and "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        words = aside_words(attrs) if attrs and (tag in BLOCKS or tag in HOLDERS or tag == "ins") else set()
        if tag not in HOLDERS and not unseen and not words:
            return
        ended, between = ENDED_BY.get(tag, ((), ()))
        if any(self.opened[name] for name in ended):
            last = next((at for at in range(len(self.open) - 1, 0, -1) if self.open[at][0] in between), 0)
            first = next((at for at in range(last + 1, len(self.open)) if self.open[at][0] in ended), None)
            if first:
                self.leave(first)
        number, parent = len(self.names), self.open[-1][1]
        inside = self.in_article[parent]
        self.names.append(tag)
        self.parents.append(parent)
        self.concealed.append(self.concealed[parent] or unseen or tag in HIDDEN or tag == "ins")
        self.in_article.append(inside or tag == "article")
        if tag == "main" or attrs.get("role") == "main":
            self.mains.append(number)
        elif tag == "article":
            self.articles.append(number)
        elif tag not in HIDDEN and tag not in ("html", "body"):
            # The header of an article holds its headline.
            if words or tag in OUTSIDE and not (tag == "header" and (inside or self.opened["main"])):
                self.beside[number] = tag in HOLDERS and words.isdisjoint(LONG_ASIDES) and (tag == "form" or tag not in OUTSIDE)
        self.open.append((tag, number))
        self.opened[tag] += 1

    def leave(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        self.opened.subtract(name for name, _ in self.open[at:])
        del self.open[at:]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS or tag in HOLDERS:
            self.end_line()
        self.tags += 1
        if tag == "a":
            self.in_link = False
        if self.opened[tag]:
            self.leave(next(at for at in range(len(self.open) - 1, 0, -1) if self.open[at][0] == tag))

    def handle_data(self, data):
        if not self.concealed[self.open[-1][1]]:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)

    def in_any(self, numbers: Collection[int]) -> list[bool]:
        """For each element, whether it is one of ``numbers`` or in one."""
        found = [0 in numbers]
        for number in range(1, len(self.parents)):
            found.append(number in numbers or found[self.parents[number]])
        return found

    def around(self, numbers: Iterable[int]) -> set[int]:
        """The elements with ``numbers`` and all around them."""
        found: set[int] = set()
        for number in numbers:
            while number not in found:
                found.add(number)
                number = self.parents[number]
        return found

    def held(self, amounts: Iterable[tuple[int, float]]) -> list[float]:
        """For each element, the sum of the amounts in it and in the elements inside."""
        totals = [0] * len(self.parents)
        for number, amount in amounts:
            totals[number] += amount
        for number in range(len(totals) - 1, 0, -1):
            totals[self.parents[number]] += totals[number]
        return totals

    def lines_beside(self) -> list[bool]:
        """For each line, whether it is beside the article.

        Elements with at least half of the page's prose are not, unless an article element stands apart from them.
        """
        for number in self.around(self.parents[main] for main in self.mains):
            self.beside.pop(number, None)
        for number in self.around(self.headed) & self.beside.keys():
            self.beside[number] = True
        never = self.in_any({number for number, perhaps in self.beside.items() if not perhaps})
        held = self.held((line.within, line.prose) for line in self.lines if not never[line.within])
        large = {number for number in self.beside if 2 * held[number] >= max(1, held[0])}
        inside = self.in_any(self.beside.keys())
        if any(not inside[self.parents[number]] for number in self.articles):
            joined = self.around(self.parents[number] for number in self.articles)
            large = {number for number in large if number in joined or self.in_article[number]}
        beside = self.in_any(self.beside.keys() - large)
        return [beside[line.within] for line in self.lines]


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines are content: the smoothed ratio reaches half of its mean."""
    reach = np.arange(-4, 5)
    weights = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    inside = np.convolve(np.ones(len(ratios)), weights)[4:-4]
    smooth = np.convolve(ratios, weights)[4:-4] / inside
    return smooth >= smooth.mean() / 2


def widened(region: int, page: PageLines, beside: list[bool]) -> int:
    """The element around ``region`` that holds the whole article.

    That is the nearest article or main element, or a main element around it if only that one holds the headline. On pages
    without them it is the outermost element that adds no lines beside the article to the one with the region and its headline.
    """
    outward = [region]
    while outward[-1]:
        outward.append(page.parents[outward[-1]])
    apart = page.around(line.within for line, aside in zip(page.lines, beside) if aside) - page.around(
        line.within for line, aside in zip(page.lines, beside) if not aside)
    in_apart = page.in_any(apart)
    headed = page.around(number for number in page.headed if not in_apart[number])
    named = [number for number in outward if page.names[number] in ("article", "main")]
    if named:
        return next((number for number in named if number in headed), named[0])
    region = next(number for number in outward if page.names[number] not in PIECES)
    region = next((number for number in outward if number in headed and number <= region), region)
    asides = page.held((line.within, 1) for line, aside in zip(page.lines, beside) if aside)
    return min(number for number in outward if asides[number] <= asides[region])


def main_text(html: str | None) -> str:
    """The article in ``html``: its blocks in order, parted by an empty line. Empty for null and for pages without text."""
    page = PageLines()
    # A tag without an end is no text. The parser would look for its end again and again.
    last = (html or "").rfind(">") + 1
    page.feed((html or "")[:last] + UNFINISHED_TAG.split((html or "")[last:], maxsplit=1)[0])
    page.close()
    page.end_line()
    beside = page.lines_beside()
    lines = [line for line, aside in zip(page.lines, beside) if not aside]
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines], float)
    content = content_lines(sizes / np.array([max(1, line.tags) for line in lines]))
    held = page.held((line.within, len(line.text)) for line, good in zip(lines, content) if good)
    region = max(number for number, size in enumerate(held) if size >= REGION_SHARE * held[0])
    inside = page.in_any({widened(region, page, beside)})
    return "\n\n".join(line.text for line in lines if inside[line.within])


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``; see :func:`main_text`."""

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    return with_main_text(documents(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
