"""The main text of web pages, by markup and by comparison with a neighbouring page.

Markup that names its purpose (menus, footers, adverts, scripts ...) is left out.
Pages are then dealt by host and path, so each meets the page of its host with the
nearest URL and another text.  Their text lines are aligned by longest common subsequence: lines that
both share are the site's frame and go, unless they stand in a page's article.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.DOTALL)
_RAW = frozenset("script style noscript template textarea title iframe svg".split())
_FRAME = frozenset("head nav header footer aside form button select dialog menu".split())
_MAIN = frozenset(("article", "main"))
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ENDING = re.compile(r"</([A-Za-z][A-Za-z0-9]*)")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
#: Classes, ids and roles that name an element's purpose; compounds count if made of these and neutral words alone.
_PURPOSES = frozenset("ad ads advert adverts advertisement banner sponsor sponsored sidebar menu nav navbar navigation breadcrumb breadcrumbs "
                      "header footer notice cookie cookies consent popup modal promo newsletter subscribe share social related comment "
                      "comments disqus contentinfo complementary".split())
_NEUTRAL = frozenset("site page main top bottom left right side box bar area section block list wrapper container".split())


def _names_a_purpose(attributes: str) -> bool:
    """Whether a whole class name, id or role says that the element isn't text: ``site-footer`` does, ``has-sidebar`` doesn't."""
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            parts = set(re.split(r"[-_]+", name)) - {""}
            if parts & _PURPOSES and parts <= _PURPOSES | _NEUTRAL:
                return True
    return False


#: Pages that share this part of their text are copies, which tell nothing about the site's frame.
COPIED = 0.95


class Line(NamedTuple):
    text: str
    in_article: bool


def lines_of(page: str) -> list[Line]:
    """The text blocks that markup doesn't exclude, character references decoded, white space joined.

    An element excluded by its name is taken up again where the page's first article begins in it."""
    lines: list[Line] = []
    held: list[str] = []
    at = articles = depth = 0
    skipped, by_name, seen_article = "", False, False
    last_ending = {match[1].lower(): match.start() for match in _ENDING.finditer(page)}

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            lines.append(Line(text, articles > 0))
        held.clear()

    while tag := _TAG.search(page, at):
        if not skipped:
            held.append(page[at: tag.start()])
        at = tag.end()
        ending, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if skipped and by_name and name in _MAIN and not ending and not seen_article:
            skipped = ""
        if skipped:
            if name == skipped:
                depth += -1 if ending else 1
                skipped = skipped if depth else ""
            continue
        if name not in _INLINE:
            close()
        if name in _MAIN:
            seen_article = True
            articles = max(articles + (-1 if ending else 1), 0)
        if ending or name in _VOID:
            continue
        if name in _RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif last_ending.get(name, -1) >= at and (name in _FRAME or name not in ("html", "body", *_MAIN) and _names_a_purpose(tag[3])):
            skipped, depth, by_name = name, 1, name not in _FRAME
    if not skipped:
        held.append(page[at:])
    close()
    return lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    places = defaultdict(list)
    for j in range(len(b) - 1, -1, -1):
        places[b[j]].append(j)
    tails: list[int] = []
    last: list[tuple] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(tails, j)
            node = (i, last[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                last.append(node)
            else:
                tails[k], last[k] = j, node
    found, node = set(), last[-1] if last else None
    while node:
        found.add(node[0])
        node = node[1]
    return found


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[Line]


def _nearest(page: Page, others: list[Page | None]) -> Page | None:
    """Of the pages before and after in URL order, the one of this host with more of the path in common."""
    def shared(other: Page) -> int:
        return next((k for k, (x, y) in enumerate(zip(page.path, other.path)) if x != y), min(len(page.path), len(other.path)))
    return max((other for other in others if other and other.host == page.host), key=shared, default=None)


def _copied(page: Page, other: Page) -> bool:
    own, its = ({line.text for line in each.lines} for each in (page, other))
    return page.host == other.host and sum(map(len, own & its)) >= COPIED * max(sum(map(len, own)), sum(map(len, its)))


def _runs(pages: Iterator[Page]) -> Iterator[list[Page]]:
    """Pages in their order, copies that follow each other together; equal lines are held once."""
    run: list[Page] = []
    for page in pages:
        if run and not _copied(page, run[0]):
            yield run
            run = []
        run.append(page._replace(lines=run[0].lines) if run and page.lines == run[0].lines else page)
    if run:
        yield run


def main_text(page: Page, neighbour: Page | None) -> str:
    shared = set()
    if neighbour and not all(line.in_article for line in page.lines):
        shared = common_lines([line.text for line in page.lines], [line.text for line in neighbour.lines])
    return " ".join(line.text for i, line in enumerate(page.lines) if line.in_article or i not in shared)


def _url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` per row: the main text, blocks joined by one space.

    Null or empty html gives an empty text.  A page without another one of its host keeps
    all that its markup doesn't exclude, as do repeated rows of one page among themselves."""
    url = F.col(url_column)
    source = pages.select(F.col(id_column).alias("page_id"), url.alias("url"), F.coalesce(html_column, F.lit("")).alias("html"),
                          F.lower(_url_part(url, r"^[^/?#]*//([^/?#]*)")).alias("host"),
                          _url_part(url, r"^[^/?#]*//[^/?#]*([^?#]*)").alias("path"))
    dealt = source.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[Page]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield Page(None if pd.isna(row.page_id) else int(row.page_id), row.url, row.host, row.path, lines_of(row.html))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = _runs(read(batches))
        before, run, rows = None, next(runs, None), []
        while run:
            after = next(runs, None)
            for page in run:
                others = [other for other in (before, after and after[0]) if other and other.page_id != page.page_id]
                text = main_text(page, _nearest(page, others))
                rows.append((page.page_id, page.url, text, len(text)))
                if len(rows) == 1000 or not after and page is run[-1]:
                    yield pd.DataFrame(rows, columns=["page_id", "url", "text", "n_chars"]).astype({"page_id": "Int64"})
                    rows = []
            before, run = run[-1], after

    return dealt.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
