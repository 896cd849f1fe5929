"""The main text of web pages, by markup and by comparing neighbouring pages.

Pages of a site share their frame: menus, notices, footers. Pages are sorted by host and URL
path, so that each page stands beside the one with the nearest URL. The longest common
subsequence of the two pages' text lines is what they share, and shared lines go. A copy of
the page tells nothing about its frame, so the nearest page with other lines is taken. All
text inside an article element is the page's own and stays even when another page has it
too. Of frames that differ from page to page, the markup tells.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements without text, and tags. Outside quotes, a tag ends before the next one begins,
#: so that tags that are never closed are passed quickly.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\"<>])*+)>|<[!?][^<>]*+>",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: White space of HTML; no-break spaces count too.
_SPACE = re.compile(r"\s+")

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never the article's text.
FRAME = frozenset("nav footer aside form button select menu dialog iframe head object canvas".split())
#: Words in a class, id or role that mark the same.
FRAME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|masthead|menu|modal|nav\w*|newsletter"
    r"|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Whole class names that mark the same beyond doubt, inside an article too.
FRAME_CLASSES = frozenset(
    "ad ads advert advertisement breadcrumbs comment comments comment-list cookie-banner newsletter-signup pagination replies share-buttons sidebar sponsored".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Copies that wait for another page of their host are given out in runs of so many.
HELD_ROWS = 1000


class Line(NamedTuple):
    text: str
    frame: bool
    article: bool


class Open(NamedTuple):
    """An open element: whether it is surely or likely (by its names) no article text, and whether it is in an article."""

    name: str
    frame: bool
    likely: bool
    article: bool


def opened(name: str, attributes: str, outer: Open) -> Open:
    """What an element means. Loose names count only outside articles, and never for headings:
    a section about social impact may well be called so. An article in a likely frame is none."""
    names = [(m[0].lower(), m[1].strip("\"'")) for m in _NAMES.findall(attributes)] if attributes else []
    article = outer.article or name in ("article", "main")
    frame = outer.frame or name in FRAME or (name == "header" and not article)
    frame = frame or any(kind == "class" and not FRAME_CLASSES.isdisjoint(value.lower().split()) for kind, value in names)
    loose = not article and name not in ("body", "html") and name not in HEADINGS
    likely = not article and (outer.likely or (loose and any(FRAME_NAMES.search(value) for _, value in names)))
    return Open(name, frame, likely, article)


def page_lines(page: str | None) -> list[Line]:
    """The visible text of a page, a line per block, in page order."""
    lines: list[Line] = []
    open_ = [Open("", False, False, False)]
    depth: Counter[str] = Counter()
    held: list[str] = []
    source, at = page or "", 0

    def flush() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text:
            lines.append(Line(text, open_[-1].frame or open_[-1].likely, open_[-1].article))

    def close(name: str) -> None:
        while depth[name]:
            last = open_.pop().name
            depth[last] -= 1
            if last == name:
                break

    for tag in _MARKUP.finditer(source):
        held.append(source[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            held.append(" ")
        if name in BLOCKS:
            flush()
        if tag[2]:
            close(name)
        elif name not in VOID and not tag[4].endswith("/"):
            if name == "p" and open_[-1].name == "p":
                close("p")
            open_.append(opened(name, tag[4], open_[-1]))
            depth[name] += 1
    held.append(source[at:])
    flush()
    return lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Matches are chained as in the longest increasing subsequence of places in ``b``.
    """
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[k], chains[k] = j, link
    shared, link = set(), chains[-1] if chains else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    """The lines that are the page's own: inside its article element if it has one."""
    own = [line for line in lines if not line.frame]
    if any(line.article for line in lines):
        return "\n".join(line.text for line in own if line.article)
    shared = common_lines([line.text for line in own], [x.text for x in neighbour if not x.article]) if neighbour else set()
    return "\n".join(line.text for i, line in enumerate(own) if i not in shared)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every page.

    A page is compared with the last one before it in URL order on its host that is no copy
    of it, or, if its task has none, with the first such one after it. A page without any, or
    whose URL is null, is judged by markup only. Null and empty pages give an empty text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_host = last_own = last_lines = text = None
        held: list[tuple] = []

        def release(neighbour: list[Line] | None) -> Iterator[pd.DataFrame]:
            found = main_text(last_lines, neighbour) if held else ""
            for i in range(0, len(held), HELD_ROWS):
                yield _rows([(*page, found) for page in held[i : i + HELD_ROWS]])
            held.clear()

        for batch in batches:
            out = []
            for page_id, url, source, host in zip(batch["page_id"], batch["url"], batch["html"], batch["host"], strict=True):
                lines = page_lines(source)
                own = [(line.text, line.article) for line in lines if not line.frame]
                same = host is not None and last_host == host
                if not same or own != last_own:
                    yield from release(lines if same else None)
                    text = main_text(lines, last_lines) if same else None
                    last_host, last_own, last_lines = host, own, lines
                if text is None:
                    held.append((page_id, url))
                else:
                    out.append((page_id, url, text))
            yield _rows(out)
        yield from release(None)

    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//[^/?#]*([^?#]*)", 1)
    keyed = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(parts, "host", "path", "page_id").sortWithinPartitions("host", "path", "page_id", "url")
    return ordered.mapInPandas(run, "page_id long, url string, text string")


def _rows(out: list[tuple]) -> pd.DataFrame:
    rows = pd.DataFrame(out, columns=["page_id", "url", "text"])
    rows["page_id"] = rows["page_id"].astype("Int64")
    return rows
