"""Main text of web pages: markup rules, and differencing against the page with the nearest URL."""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_number, settled

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
# What hides its content from readers, up to the end of the page if it isn't closed.
UNSEEN = re.compile(r"<(?:!--|(?:script|style|textarea|noscript|template|svg|iframe|title)\b)", re.IGNORECASE)
CLOSED = re.compile(r"(?:--|</[a-z]+\s*)>\Z", re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
CHROME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|side-?bar|comments?|replies|notice|cookies?|banner|consent|nav\w*|menu"
    r"|breadcrumbs?|footer|site-?header|masthead|share|social|newsletter|subscribe|related|popup|modal|complementary|contentinfo)"
    r"(?:$|[\s_-])",
    re.IGNORECASE,
)
# Classes like ``has-sidebar`` describe the layout around a part, not the part itself.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-][\w-]+", re.IGNORECASE)
SKIPPED = frozenset("nav footer aside form select button menu dialog head header".split())
MAIN = frozenset(("article", "main"))
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass(frozen=True)
class Line:
    text: str
    main: bool


def lines(page: str) -> list[Line]:
    """Text blocks of a page in order, without menus, forms, adverts and other chrome.

    ``main`` tells whether a block lies in an article or main element.
    """
    out: list[Line] = []
    text: list[str] = []
    depth = at = 0  # of article and main elements
    skipped, nested = "", 0

    def end() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            out.append(Line(block, depth > 0))

    # No tag ends after the last bracket; looking for one at every "<" there would take very long.
    last = page.rfind(">") + 1
    opened = UNSEEN.search(page, last)
    rest = opened.start() if opened else len(page)
    for tag in TOKEN.finditer(page, 0, last):
        if tag.end() == last and (tag[1] or tag[0].startswith("<!--")) and not CLOSED.search(tag[0][-40:]):
            rest = last
        if not skipped:
            text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        closing = bool(tag[2])
        if skipped:
            if name == skipped:
                nested += -1 if closing else 1
            if nested and not (name in MAIN and closing == (depth > 0)) and not (skipped in ("p", "li") and name not in INLINE):
                continue
            skipped, ended = "", nested == 0
            if ended:
                continue
        if name not in INLINE:
            end()
        if name in MAIN:
            depth = max(0, depth + (-1 if closing else 1))
        elif not closing and name not in VOID and name not in ("html", "body"):
            named = " ".join(filter(None, (x for m in NAMED.findall(tag[4]) for x in m))) if "=" in tag[4] else ""
            if name in SKIPPED and not (name == "header" and depth) or named and CHROME.search(LAYOUT.sub("", named)):
                end()
                skipped, nested = name, 1
    if not skipped:
        text.append(page[at:rest])
    end()
    return out


def shared(a: list[str], b: list[str]) -> set[int]:
    """Indexes in ``a`` of a longest common subsequence with ``b`` (bit-parallel, one bit per line of b)."""
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, []
    for line in a:
        match = row & places.get(line, 0)
        row = (row + match | row - match) & full
        rows.append(row)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
        elif a[i - 1] == b[j - 1]:
            found.add(i - 1)
            i, j = i - 1, j - 1
        else:
            i -= 1
    return found


def marks(page: list[Line]) -> list[int]:
    """A number for the text of each line outside of articles; equal texts have equal numbers."""
    digests = (hashlib.blake2b(line.text.encode(), digest_size=8).digest() for line in page if not line.main)
    return [int.from_bytes(digest, "little", signed=True) for digest in digests]


def main_text(page: list[Line], near: list[int] | None) -> str:
    """The page's text without what it shares with a page of the same host, given by its :func:`marks`.

    Lines that the page itself marks as its article stay even if shared, since
    whole articles appear under several URLs.  The other lines stay unless
    the other page has them outside its articles too, as it has what both take
    from the site's template.
    """
    outside = [i for i, line in enumerate(page) if not line.main]
    dropped = {outside[i] for i in shared(marks(page), near)} if near else set()
    return " ".join(line.text for i, line in enumerate(page) if i not in dropped)


def _closeness(a: str, b: str) -> int:
    """Length of the common start of two paths."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@dataclass(frozen=True)
class Near:
    """What a page's neighbours need to know of it; copies on one host have equal digests."""

    host: str
    path: str
    digest: str
    marks: list[int]

    def copies(self, other: Near | None) -> bool:
        return other is not None and (self.host, self.digest) == (other.host, other.digest)


def _finished(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of the pages that need no neighbour: without a host, or without lines outside of articles."""
    for frame in frames:
        out = []
        for page_id, url, host, text in zip(*(frame[c] for c in ("page_id", "url", "host", "html"))):
            page = lines(text or "")
            if host is None or all(line.main for line in page):
                out.append((page_id, url, main_text(page, None)))
        yield pd.DataFrame(out, columns=["page_id", "url", "text"])


def _unfinished(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines, marks and digest of all other pages."""
    for frame in frames:
        out = []
        for page_id, url, host, path, text in zip(*(frame[c] for c in ("page_id", "url", "host", "path", "html"))):
            page = lines(text or "") if host is not None else []
            if not all(line.main for line in page):
                digest = hashlib.sha256("\n".join(f"{line.main:d}{line.text}" for line in page).encode()).hexdigest()
                out.append((page_id, url, host, path, digest, marks(page), [line.text for line in page], [line.main for line in page]))
        columns = ["page_id", "url", "host", "path", "digest", "marks", "texts", "main"]
        yield pd.DataFrame(out, columns=columns)


def _ends(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of a sorted partition, the first pages of its first two runs of copies and the last pages of its last two."""
    part, first, last = None, [], []
    for frame in frames:
        for part, host, path, digest, own in zip(*(frame[c] for c in ("part", "host", "path", "digest", "marks"))):
            page = Near(host, path, digest, own.tolist())
            if last and page.copies(last[-1]):
                last[-1] = page
            else:
                last = [*last[-1:], page]
                first = [*first, page][:2]
    out = [(part, at, p.host, p.path, p.digest, p.marks) for at, pages in (("first", first), ("last", last)) for p in pages]
    yield pd.DataFrame(out, columns=["part", "at", "host", "path", "digest", "marks"])


def beyond(parts: Iterable[tuple[int, list[Near], list[Near]]]) -> dict[int, Near | None]:
    """For each partition, the nearest page of those before it that isn't a copy of its own first page.

    ``parts`` gives number, first pages and last pages, as :func:`_ends` finds them, in order.
    """
    found, passed = {}, []
    for part, first, last in parts:
        found[part] = next((p for p in reversed(passed) if not p.copies(first[0])), None)
        for page in last:
            passed = [*passed[:-1], page] if passed and page.copies(passed[-1]) else [*passed[-1:], page]
    return found


def _extract(before: dict[int, Near | None], after: dict[int, Near | None]):
    """Sorted pages in, texts out; each is compared with the nearer of the two closest pages that aren't its copies."""

    def texts(page: list[Line], pages: list[tuple], around: list[Near]) -> Iterator[tuple]:
        known: dict[int, str] = {}
        for page_id, url, path in pages:
            i = max(range(len(around)), key=lambda i: _closeness(around[i].path, path), default=-1)
            if i not in known:
                known[i] = main_text(page, around[i].marks if around else None)
            yield page_id, url, known[i]

    def extract(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(out: list) -> pd.DataFrame:
            return pd.DataFrame(out, columns=["page_id", "url", "text"])

        def run(following: Near | None) -> Iterator[tuple]:
            return texts(page, copies, [n for n in (previous, following) if n and n.host == last.host])

        part = previous = last = None
        page, copies = [], []
        for frame in frames:
            out = []
            columns = ("part", "page_id", "url", "host", "path", "digest", "marks", "texts", "main")
            for part, page_id, url, host, path, digest, own, words, main in zip(*(frame[c] for c in columns)):
                near = Near(host, path, digest, own.tolist())
                if not near.copies(last):
                    if last:
                        out.extend(run(near))
                    previous = last or before[part]
                    page, copies = [Line(*line) for line in zip(words, main)], []
                copies.append((page_id, url, path))
                last = near
            yield rows(out)
        if last:
            yield rows(list(run(after[part])))

    return extract


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Input columns: page_id, url, html; others are ignored.  Returns one row per
    input row: page_id, url, text, n_chars.  Pages with text outside of articles
    are dealt out and sorted by host and path, so neighbours are nearest URLs
    and a large host spans many tasks; the pages at the ends of each task's
    share are made known to the others.  Copies of a page don't count as its
    neighbours, since they share all of its text.  A page without a usable URL
    has no neighbour.  Null and empty pages have an empty text; an empty table
    gives no rows.
    """
    parts = pages.select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html",
        F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1).alias("path"),
    ).withColumn("host", F.nullif("host", F.lit("")))
    order = ["host", "path", F.col("page_id").cast("long"), "digest"]
    rest = parts.mapInPandas(
        _unfinished,
        "page_id string, url string, host string, path string, digest string, marks array<long>, texts array<string>, main array<boolean>",
    )
    rest = settled(rest.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    ends: dict[int, tuple[list[Near], list[Near]]] = {}
    # A few numbers per line of at most four pages of each partition.
    for r in rest.mapInPandas(_ends, "part int, at string, host string, path string, digest string, marks array<long>").collect():
        ends.setdefault(r["part"], ([], []))[r["at"] == "last"].append(Near(r["host"], r["path"], r["digest"], r["marks"]))
    before = beyond((part, *ends[part]) for part in sorted(ends))
    after = beyond((part, ends[part][1][::-1], ends[part][0][::-1]) for part in sorted(ends, reverse=True))
    fields = "page_id string, url string, text string"
    texts = parts.mapInPandas(_finished, fields).unionByName(rest.mapInPandas(_extract(before, after), fields))
    return by_number(texts, "page_id").withColumn("n_chars", F.char_length("text").cast("long"))
