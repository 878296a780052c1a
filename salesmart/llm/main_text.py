"""The main text of web pages, found by how much text stands between the tags.

Parser events cut a page into lines, one for each block of text.  Lines inside elements that
never hold the article (menus, forms, adverts, comments and the like) are set aside.  The
others get the length of their text per tag, smoothed over their neighbours; lines above a
threshold of that page are dense with text.  The smallest element that holds them is the
content region, and all of its lines belong to the article, short ones too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without article text, whatever they are called.
ASIDE_TAGS = set("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split())
#: Names in class, id or role that say the same of any element.
ASIDE_NAMES = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    login menu modal nav navbar navigation newsletter notice notices pagination popup promo related search share sidebar social sponsor
    sponsored subscribe widget""".split())
#: Elements that the text runs through without a break.
INLINE_TAGS = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output picture progress q
    ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag ends an open element of these, up to the element that holds them.
ENDED_BY_NEXT = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "td": "tr table", "th": "tr table", "tr": "table", "option": "select"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Standard deviation, in lines, of the weights that smooth the text-to-tag ratios.
SMOOTHING = 1.0
#: A region is narrowed down to an element that holds this share of its dense text.
REGION_SHARE = 0.8


def _is_aside(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if tag in HEADINGS or tag in ("html", "body", "main"):
        return False
    given = dict(attributes)
    if "hidden" in given or given.get("aria-hidden") == "true":
        return True
    for name in " ".join(filter(None, map(given.get, ("class", "id", "role")))).lower().split():
        parts = re.split(r"[-_]+", name)
        if parts[0] in ASIDE_NAMES or parts[-1] in ASIDE_NAMES and parts[0] not in ("has", "with", "no", "without"):
            return True
    return False


class _Page(HTMLParser):
    """Collects ``lines`` of (text, tags, element, is heading) and the parent of each element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.is_article, self.lines = [-1], [False], []
        self.open = [("", 0, False)]  # tag, element, whether set aside
        self.text, self.tags, self.heading = [], 0, False

    def end_line(self):
        text = " ".join("".join(self.text).split())
        if text and not self.open[-1][2]:
            self.lines.append((text, self.tags, self.open[-1][1], self.heading))
        self.text, self.tags = [], 0

    def close_until(self, tag: str, holders: str = ""):
        """End the innermost open ``tag`` and all within it, unless one of ``holders`` is met before."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.end_line()
                del self.open[at:]
                return
            if self.open[at][0] in holders.split():
                return

    def handle_starttag(self, tag, attributes):
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        inline = tag in INLINE_TAGS
        if tag in VOID_TAGS or inline and not _is_aside(tag, attributes, True):
            if not inline and tag == "hr":
                self.end_line()
            return
        if not inline:
            if self.open[-1][0] == "p":
                self.close_until("p")
            if tag in ENDED_BY_NEXT:
                self.close_until(tag, ENDED_BY_NEXT[tag])
            self.end_line()
            self.tags = 1
        _, above, aside = self.open[-1]
        in_article = self.is_article[above]
        aside = aside or _is_aside(tag, attributes, in_article)
        if inline:  # set aside within a line of text, which goes on after it
            self.end_line()
        self.heading = tag in HEADINGS
        self.parents.append(above)
        self.is_article.append(in_article or tag in ("article", "main"))
        self.open.append((tag, len(self.parents) - 1, aside))

    def handle_startendtag(self, tag, attributes):
        if tag in VOID_TAGS:
            self.handle_starttag(tag, attributes)
        else:
            self.tags += 1

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE_TAGS or self.open[-1][0] == tag:
            self.close_until(tag)
            self.heading = False

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.text.append(data)

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def parse_marked_section(self, i, report=1):
        """Sections like <![if ...]> have no text of their own; the parser fails on unknown ones."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def dense_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines have more text per tag, smoothed over their neighbours, than one standard deviation."""
    ratios = lengths / np.maximum(tags, 1)
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    smooth = np.convolve(np.pad(ratios, 3), weights, "valid") / np.convolve(np.pad(np.ones(len(ratios)), 3), weights, "valid")
    return smooth >= smooth.std()


def closed(html: str) -> str:
    """``html`` with an open comment ended and an unfinished last tag left out, as browsers read them.

    The parser would search the rest of the page again for each of them.
    """
    if html.rfind("<!--") > html.rfind("-->"):
        return html + "-->"
    end = html.rfind(">") + 1
    unfinished = re.compile("<[a-zA-Z/!?]").search(html, end)
    return html[:unfinished.start()] if unfinished else html


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by single spaces; empty if there is none."""
    page = _Page()
    page.feed(closed(html or ""))
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    texts, tags, elements, headings = zip(*page.lines)
    lengths, elements = np.array([len(t) for t in texts]), np.array(elements)
    dense = np.zeros(len(page.parents))
    chosen = dense_lines(lengths, np.array(tags))
    np.add.at(dense, elements[chosen], lengths[chosen])
    titles = np.zeros(len(page.parents))
    np.add.at(titles, elements, headings)
    parents = page.parents
    for at in range(len(parents) - 1, 0, -1):  # an element comes after the one that holds it
        dense[parents[at]] += dense[at]
        titles[parents[at]] += titles[at]
    # Down from the root, into the element with nearly all dense text, as long as no title stays outside.
    region = 0
    for at in range(1, len(parents)):
        if parents[at] == region and not page.is_article[region] and dense[at] >= REGION_SHARE * dense[region] and titles[at] == titles[region]:
            region = at
    inside = np.zeros(len(parents), bool)
    inside[region] = True
    for at in range(region + 1, len(parents)):
        inside[at] = inside[parents[at]]
    return " ".join(t for t, e in zip(texts, elements) if inside[e])


def with_main_text(pages: DataFrame, html: str = "html", name: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each as column ``name``; null and empty pages have an empty one.

    Every page is read whole and on its own, so repeated rows give repeated results and only the
    longest page of a batch bounds the memory.
    """

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(name, extract(F.col(html)))
