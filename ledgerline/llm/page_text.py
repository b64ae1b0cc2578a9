"""Main text of web pages by comparing each page with its nearest neighbour.

Pages of one host that lie next to each other by URL path share their frame:
menus, notices, footers. The text lines of both are aligned by their longest
common subsequence, and shared lines are deleted. Elements that say what they
are correct this: lines in menus, forms, adverts or comments never belong to the
text, and lines of an article element always do, as two pages may carry copies of
an article. A headline that stands outside that element stays as well. Sites also mark up teasers and reader comments as articles; those
inside a frame count only on a page that has no other text.
"""

from __future__ import annotations

import html as markup
import re
from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.url_filter import host_of, path_of

FRAME, OPEN, ARTICLE, FRAMED_ARTICLE = range(4)

_PART = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that frame a page.
FRAME_ELEMENTS = set("nav header footer aside form button dialog menu".split())
#: Words in an element's class, id or role that mark it as frame.
FRAME_WORDS = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice pagination popup promo
    promotion related share sharing sidebar social sponsor sponsored subscribe widget""".split())
COMMENT_WORDS = {"comment", "comments"}
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())


def _is_frame(name: str, attributes: str, inside: int) -> bool:
    if name in FRAME_ELEMENTS and not (name == "header" and inside in (ARTICLE, FRAMED_ARTICLE)):
        return True
    if name in ("html", "body", "main"):
        return False
    marks = FRAME_WORDS
    if inside in (ARTICLE, FRAMED_ARTICLE):  # the head of an article holds its title
        marks = FRAME_WORDS - {"header"}
    elif name == "article":
        marks = COMMENT_WORDS
    return any(marks.intersection(re.split(r"[^a-z]+", "".join(found).lower()))
               for found in (_NAMED.findall(attributes) if "=" in attributes else ()))


def page_lines(page: str | None) -> list[tuple[str, int]]:
    """The page's text blocks in order, each with its zone: frame, article, article inside a frame, or none of these."""
    lines: list[tuple[str, int]] = []
    block: list[str] = []
    stack: list[tuple[str, int]] = []
    zone = OPEN
    at = 0

    def close():
        text = " ".join(markup.unescape("".join(block)).split())
        if text:
            lines.append((text, zone))
        block.clear()

    page = page or ""
    for part in _PART.finditer(page):
        block.append(page[at:part.start()])
        at = part.end()
        name = (part[3] or "").lower()
        if name == "br":
            block.append(" ")
        if not name or name in VOID:
            if name == "hr":
                close()
            continue
        if name not in INLINE:
            close()
        if not part[2]:
            if part[4].endswith("/") and name in INLINE:
                continue
            inner = zone
            if zone != FRAME and _is_frame(name, part[4], zone):
                inner = FRAME
            elif name == "main" or name == "article" and zone == OPEN:
                inner = ARTICLE
            elif name == "article" and zone == FRAME:
                inner = FRAMED_ARTICLE
            if inner != zone:
                close()
                stack.append((name, zone))
                zone = inner
            elif any(name == x for x, _ in stack[-1:]):
                stack.append((name, zone))
        elif any(name == x for x, _ in stack):
            close()
            while True:
                opened, zone = stack.pop()
                if opened == name:
                    break
    block.append(page[at:])
    close()
    return lines


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for k in range(len(other) - 1, -1, -1):
        places.setdefault(other[k], []).append(k)
    ends: list[int] = []
    chain: list[tuple[int, tuple | None]] = []
    for k, line in enumerate(lines):
        for place in places.get(line, ()):
            size = bisect_left(ends, place)
            link = (k, chain[size - 1] if size else None)
            ends[size:size + 1], chain[size:size + 1] = [place], [link]
    found, link = set(), chain[-1] if chain else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(lines: list[tuple[str, int]], other: list[tuple[str, int]] | None) -> str:
    """The lines outside frames that ``other`` doesn't share, and all lines of articles.

    With nothing to compare, a page with an article gives only that. A page with
    nothing outside frames gives the lines of articles inside them.
    """
    zones = {zone for _, zone in lines}
    article = ARTICLE if ARTICLE in zones or OPEN in zones else FRAMED_ARTICLE
    if other:
        shared = shared_lines([text for text, _ in lines], [text for text, _ in other])
    else:
        shared = set(range(len(lines))) if ARTICLE in zones else set()
    return "\n".join(text for k, (text, zone) in enumerate(lines) if zone == article or zone == OPEN and k not in shared)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by host and path; each is compared with the nearer of its neighbours."""

    def rows():
        for batch in batches:
            for page_id, url, html, host, path in zip(*batch.columns):
                yield page_id.as_py(), url.as_py(), page_lines(html.as_py()), host.as_py(), path.as_py()
        yield None

    def likeness(row, other) -> int:
        if not row or not other or row[3] != other[3] or row[2] == other[2]:
            return -1
        return len(commonprefix([row[4], other[4]]))

    found, size = [], 0
    before, row = None, None
    for after in rows():
        if row:
            nearest = max((before, after), key=lambda other: likeness(row, other))
            text = main_text(row[2], nearest[2] if likeness(row, nearest) >= 0 else None)
            found.append((row[0], row[1], text))
            size += len(text)
        if found and (size > 1 << 22 or after is None):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.string()))],
                ["page_id", "url", "text"])
            found, size = [], 0
        before, row = row, after


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: its text blocks joined by line feeds, empty if none.

    Character references are decoded and white space inside a block becomes
    one space. Pages are sorted by host and path over all tasks, so that a host
    of any size is spread; the first and the last page of a task have one
    neighbour. A page that equals its neighbour is not compared with it.
    Null pages have an empty text, repeated rows each their row.
    """
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    order = ["host", "path", "page_id"]
    return (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_extract, "page_id long, url string, text string"))
