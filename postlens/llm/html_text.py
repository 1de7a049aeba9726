"""Main text of a web page by composite text density.

Every element gets a density: its characters per tag, raised where few of them are link text. An element's
density sum adds up those of its children; the element with the largest sum lies in the article, but can be one
section, list or table row of it. The article is the outermost ``article`` element around it, else the ``main`` element
or, on pages without, the widest element in which other parts are dense too. What stands beside an ``article`` is not
part of it, except for its headline. Dense means at or above the lowest density on the way
from the body to the first element. Link-heavy parts of the article that are less dense are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold main text.
SKIPPED = frozenset("head script style noscript template nav footer aside form button select textarea iframe svg object menu dialog".split())
#: Words in a class, id or role that mark menus, notices, adverts and reader comments. Page builders call every
#: part of a page some kind of widget, so that word counts only at the start of a name.
MARKED = re.compile(
    r"(?:^|\s)widget(?:$|[\s_-])|(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice|popup|modal|newsletter|subscribe|menu|nav\w*|breadcrumbs?|"
    r"sidebar|footer|comments?|disqus|replies|related|share|social|search|login)(?:$|[\s_-])", re.I)
#: Names that begin with a word of page furniture but go on with another subject, as in ``share-price`` or
#: ``search-results``. Such an element is furniture only if it is mostly links.
DOUBTFUL = re.compile(
    r"(?:menu|notice|banner|related|share|social|search)[_-](?!(?:bar|box|buttons?|links?|icons?|tools?|list|items?|posts?|articles?|stories|form|block|section|container|"
    r"wrap(?:per)?|inner|area|widget|content|reading|more|news|media|follow|info|warning|text|message|title|header|input|field|toggle|this|on|via|\d+)(?:$|[_-]))[a-z]+(?:[_-][a-z]+)*", re.I)
#: Of the marked ones, those that can be longer than the article they follow.
REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)
#: The elements that pages use for their main text.
ARTICLES = frozenset(["article", "main"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Blocks of running text: parts of an article, never all of it.
LEAVES = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption".split())
#: A start tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class Page:
    """Elements in page order with their parents, and the text between tags with the element that holds it."""

    def __init__(self, source: str):
        self.names, self.parents, self.hidden = ["body"], [-1], [False]
        self.texts: list[tuple[int, int, str]] = []
        # Names of the elements whose names mark them as boilerplate.
        self.marked: dict[int, str] = {}
        at, here, self.block = 0, 0, 0
        for token in TOKEN.finditer(source):
            self._add_text(here, source[at : token.start()])
            at = token.end()
            end, name = token[2], (token[3] or "").lower()
            if not name or name in ("html", "body"):
                continue
            if name not in INLINE:
                self.block += 1
            elif name == "br":
                self._add_text(here, " ")
            if end:
                here = self._close(here, {name}, keep=True)
            else:
                if name == "p" or name not in INLINE and self.names[here] in INLINE | {"p"}:
                    here = self._close(here, {"p"})
                here = self._close(here, CLOSES.get(name, ()))
                marks = " ".join(m for n in NAMES.findall(token[4]) if MARKED.search(m := n.strip("\"'"))) if token[4] else ""
                outer = name == "header" and "article" not in self._path(here)
                self.names.append(name)
                self.parents.append(here)
                self.hidden.append(self.hidden[here] or name in SKIPPED or outer)
                if marks:
                    self.marked[len(self.names) - 1] = marks
                if name not in VOID:
                    here = len(self.names) - 1
        self._add_text(here, source[at:])
        if self.marked:
            self._hide_marked()

    def _hide_marked(self) -> None:
        """Hide marked elements, except those around the article: layouts are named after the sidebar beside it, too."""
        n = len(self.names)
        linked, plain, links, titles = [False] * n, [0] * n, [0] * n, [name == "h1" and not h for name, h in zip(self.names, self.hidden)]
        # Only the first one: each reader comment can be an article of its own.
        if (first := next((k for k in range(n) if self.names[k] in ARTICLES and not self.hidden[k]), None)) is not None:
            titles[first] = True
        # Beside a short article, an advert can hold most of the text.
        inside = [first is None] * n
        for k in range(1, n):
            linked[k] = linked[self.parents[k]] or self.names[k] == "a"
            inside[k] = inside[self.parents[k]] or self.names[k] in ARTICLES
        for element, _, text in self.texts:
            (links if linked[element] else plain)[element] += len(text.strip())
        for k in range(n - 1, 0, -1):
            plain[self.parents[k]] += plain[k]
            links[self.parents[k]] += links[k]
            titles[self.parents[k]] |= titles[k]
        for k in range(1, n):
            most = inside[k] and 2 * plain[k] > plain[0] and not REPLIES.search(self.marked.get(k, ""))
            subject = plain[k] >= links[k] and not MARKED.search(DOUBTFUL.sub("", self.marked.get(k, "")))
            self.hidden[k] |= self.hidden[self.parents[k]] or k in self.marked and not (titles[k] or most or subject)
        self.texts = [t for t in self.texts if not self.hidden[t[0]]]

    def _path(self, here: int) -> Iterator[str]:
        while here >= 0:
            yield self.names[here]
            here = self.parents[here]

    def _close(self, here: int, names, keep: bool = False) -> int:
        """The element to go on in after the innermost open one of ``names`` ends; stays if none is open."""
        up = here
        while up > 0 and names:
            if self.names[up] in names:
                return self.parents[up]
            if not keep and self.names[up] not in INLINE and self.names[up] not in ("p", "td", "th"):
                break
            up = self.parents[up]
        return here

    def _add_text(self, element: int, text: str) -> None:
        if text and not self.hidden[element]:
            self.texts.append((element, self.block, html.unescape(text)))

    def densities(self) -> tuple[list[float], list[float], list[float]]:
        """Composite density, density sum and share of link text of every element."""
        n = len(self.names)
        chars, tags, link_chars, link_tags, sums = [0] * n, [1] * n, [0] * n, [0] * n, [0.0] * n
        for element, _, text in self.texts:
            size = len(text.strip())
            chars[element] += size
            sums[element] += size
        for k in range(n - 1, 0, -1):
            if self.names[k] == "a":
                link_chars[k], link_tags[k] = chars[k], 1
            up = self.parents[k]
            if not self.hidden[k]:
                for counts in (chars, tags, link_chars, link_tags):
                    counts[up] += counts[k]
        linked = link_chars[0] / max(1, chars[0])
        density = []
        for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
            base = math.log(c / max(1, c - lc) * lc + linked * c + math.e)
            density.append(c / t * math.log(max(1.0, c / max(1, lc) * t / max(1, lt)) + math.e - 1) / math.log(base + math.e - 1) if c else 0.0)
        for k in range(1, n):
            if not self.hidden[k]:
                sums[self.parents[k]] += density[k]
        return density, sums, [lc / max(1, c) for c, lc in zip(chars, link_chars)]


def _article(page: Page, density: list[float], linked: list[float], best: int, threshold: float) -> int:
    """The element that holds the whole text of which ``best`` is a part."""
    path = [best]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    if named := [k for k in path if page.names[k] == "article"] or [k for k in path if page.names[k] == "main"]:
        return named[-1]
    around, widest = set(path), 0
    places = {k: n for n, k in enumerate(path)}
    for k, up in enumerate(page.parents):
        if up in places and k not in around and density[k] >= threshold and density[k] > 0 and linked[k] <= 0.5:
            widest = max(widest, places[up])
    return path[widest]


def _headline(page: Page, article: int) -> int | None:
    """The ``h1`` that stands before an article without one, in the same ``main`` element."""
    main = article
    while main >= 0 and page.names[main] != "main":
        main = page.parents[main]
    if main < 0:
        return None
    titles, inside = [], [False] * len(page.names)
    inside[main] = True
    for k in range(main + 1, len(page.names)):
        inside[k] = inside[page.parents[k]]
        if inside[k] and page.names[k] == "h1" and not page.hidden[k]:
            titles.append(k)
    before = [k for k in titles if k < article]
    # Elements are numbered in page order, so those of the article follow it without a gap.
    end = next((k for k in range(article + 1, len(page.names)) if page.parents[k] < article), len(page.names))
    return before[-1] if before and not any(article < k < end for k in titles) else None


def main_text(source: str | None) -> str:
    """Blocks of the article, one a line. Empty if the page has no text outside its boilerplate."""
    page = Page(source or "")
    density, sums, linked = page.densities()
    # Of equal sums the inner element is the tighter one.
    best = max((k for k, name in enumerate(page.names) if name not in LEAVES), key=lambda k: (sums[k], k))
    threshold, up = density[best], page.parents[best]
    while up >= 0:
        threshold, up = min(threshold, density[up]), page.parents[up]
    best = _article(page, density, linked, best, threshold)
    inside = [False] * len(sums)
    inside[best] = True
    if page.names[best] == "article" and (headline := _headline(page, best)):
        inside[headline] = True
    for k in range(1, len(sums)):
        if inside[k]:
            continue
        links = linked[k] > 0.5 and density[k] < threshold and page.names[k] not in INLINE
        inside[k] = inside[page.parents[k]] and not page.hidden[k] and not links
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` as column ``into``; null and empty pages get an empty text."""

    def extract(sources: pd.Series) -> pd.Series:
        return sources.map(main_text, na_action=None).astype(object)

    return pages.withColumn(into, F.pandas_udf(extract, "string")(F.coalesce(html_col, F.lit(""))))
