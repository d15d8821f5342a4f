"""Main text of web pages by differencing pages with neighbouring addresses.

Pages of one host share menus, notices and footers, mostly with the page whose
address is nearest.  So pages are sorted by host and path, each is paired with
the neighbour on the same host that has more of the path in common, and their
text lines are aligned by longest common subsequence.  Shared lines go.

What two articles have in common may be a passage that both quote, though.  A line
inside a marked article or main part therefore goes only if the four nearest pages
all have it; a host with fewer other pages gives too little evidence.  The markup has the last word on lines that only one page has, such as
adverts and readers' comments.

Pages of a host with the same lines count as one page, so copies are never
compared with each other and all lose the same lines.  Neither are near copies,
which share most of their main text: what versions of one article have in common is
the article.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from functools import reduce
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.functions.joins import broadcast_if_small
from marktrail.llm.ranks import with_rank
from marktrail.session import ensure_checkpoint_dir

#: Elements that never hold content.
LEFT_OUT = frozenset(
    "head script style noscript template svg math iframe object canvas nav footer aside form button select textarea "
    "dialog menu".split()
)
#: Elements that start a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class or id that mark a part of the page as something else than content.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "popup modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination footer "
    "comment comments disqus share sharing social related recommended".split()
)
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
#: Elements that end when the next of their kind starts.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


#: Pages that must all have a line before it goes from a marked part.
WITNESSES = 4
#: Share of the longer main text from which two pages are near copies.
NEAR_COPY = 0.8
#: Pairs of lines that are aligned at once, one bit each.
ALIGNED_BITS = 1 << 28


class Line(NamedTuple):
    """A block's text; whether markup leaves it out, and whether it is in a marked main part."""

    text: str
    left_out: bool
    marked: bool


class _Lines(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.words: list[str] = []
        self.stack: list[tuple[str, bool]] = []
        self.open: Counter[str] = Counter()
        self.out = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            self.lines.append(Line(text, self.out > 0, self.open["article"] + self.open["main"] > 0))

    def _leaves_out(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in LEFT_OUT or "hidden" in attrs or attrs.get("role") in ASIDE_ROLES:
            return True
        if tag == "header":
            return not self.open["article"]
        if tag in ("html", "body", "main"):
            return False
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()
        if tag == "article":
            return "comment" in names.split()
        return not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", names))

    def _close(self, names: set[str]) -> None:
        """End the innermost open element of these names and all inside it."""
        if not any(self.open[name] for name in names):
            return
        while self.stack:
            name, out = self.stack.pop()
            self.open[name] -= 1
            self.out -= out
            if name in names:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag in BLOCKS:
            self.end_line()
            self._close({"p"})
            if tag in ENDED_BY_NEXT and self.stack and self.stack[-1][0] in ENDED_BY_NEXT[tag]:
                self._close(ENDED_BY_NEXT[tag])
        if tag in VOID:
            return
        out = self._leaves_out(tag, dict(attrs))
        if out:
            self.end_line()
        self.stack.append((tag, out))
        self.open[tag] += 1
        self.out += out

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only void elements end themselves in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in LEFT_OUT or (self.out and self.stack and self.stack[-1] == (tag, True)):
            self.end_line()
        self._close({tag})

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def page_lines(html: str | None) -> list[Line]:
    """Every line of text of a page, in order."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def _rows(a: list, b: list) -> Iterator[int]:
    """A number for no line and each line of ``b``: a bit per line of ``a``, clear where a common subsequence grows."""
    places: dict = {}
    for bit, line in enumerate(a):
        places.setdefault(line, []).append(bit)
    # Only frequent lines keep their bits ready, since each takes as much memory as a row.
    ready = {line: reduce(lambda bits, bit: bits | 1 << bit, own, 0) for line, own in places.items() if len(own) > 8}
    full = row = (1 << len(a)) - 1
    yield row
    for line in b:
        match = row & (ready[line] if line in ready else sum(1 << bit for bit in places.get(line, ())))
        row = ((row + match) | (row - match)) & full
        yield row


def _lengths(a: list, b: list) -> np.ndarray:
    """Lengths of the longest common subsequences of ``b`` and each beginning of ``a``."""
    (last,) = deque(_rows(a, b), maxlen=1)
    bits = np.unpackbits(np.frombuffer(last.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[: len(a)].astype(np.int64))])


def _common(a: list, b: list) -> list[int]:
    if not a or not b:
        return []
    if len(a) * len(b) > ALIGNED_BITS and len(b) > 1:
        # Split where the subsequences of both halves of ``b`` are longest together.
        half = len(b) // 2
        cut = int(np.argmax(_lengths(a, b[:half]) + _lengths(a[::-1], b[half:][::-1])[::-1]))
        return _common(a[:cut], b[:half]) + [cut + k for k in _common(a[cut:], b[half:])]
    rows = list(_rows(a, b))
    found, col, k = [], len(a), len(b)
    while col and k:
        if rows[k] >> (col - 1) & 1:
            col -= 1
        else:
            k -= 1
            if rows[k] >> (col - 1) & 1:
                col -= 1
                found.append(col)
    return found[::-1]


def common_lines(a: list, b: list) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Equal beginnings and ends are matched as they are.  The rest takes one bit per
    pair of lines, or is split first if that is too much.
    """
    least = min(len(a), len(b))
    start = next((k for k in range(least) if a[k] != b[k]), least)
    end = next((k for k in range(least - start) if a[-1 - k] != b[-1 - k]), least - start)
    inside, own = set(b[start : len(b) - end]), a[start : len(a) - end]
    at = [start + k for k, line in enumerate(own) if line in inside]
    lines = set(own)
    middle = _common([a[k] for k in at], [line for line in b[start : len(b) - end] if line in lines])
    return [*range(start), *(at[k] for k in middle), *range(len(a) - end, len(a))]


def _shared_prefix(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _weights(lines: list[Line]) -> bytes:
    """Length of each line of the main text, as far as the markup tells; 0 for others."""
    inside = [line for line in lines if line.marked and not line.left_out]
    counted = {id(line) for line in inside} if inside else {id(line) for line in lines if not line.left_out}
    return np.array([min(len(line.text), 65_535) * (id(line) in counted) for line in lines], "<u2").tobytes()


def _shared_lines(own: dict, others: list[dict]) -> tuple[list[int], list[int]]:
    """Positions of the lines that the nearest page of the host has too, and of those that all near ones have.

    Near copies of the page are passed over.
    """
    near = [other for other in others if other["host"] == own["host"]]
    near.sort(key=lambda x: (-_shared_prefix(x["path"], own["path"]), abs(x["rank"] - own["rank"]), x["rank"]))
    weights = np.frombuffer(own["weights"], "<u2").astype(np.int64)
    shared = []
    for other in near:
        common = common_lines(own["lines"], other["lines"])
        longer = max(weights.sum(), np.frombuffer(other["weights"], "<u2").sum(dtype=np.int64))
        if not longer or weights[common].sum() < NEAR_COPY * longer:
            shared.append(common)
        if len(shared) == WITNESSES:
            return shared[0], sorted(set(shared[0]).intersection(*shared[1:]))
    return (shared[0] if shared else []), []


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """(page_id, url, text) for every page: its main text, with one space between blocks.

    Character references are decoded and white space inside a block becomes one
    space.  A null page is empty.  A page keeps the lines that the markup allows
    and its partner doesn't have, and inside a marked article or main part also
    those that one of its four nearest pages lacks.  Copies and near copies are never
    partners.  With nothing else near it on its host, a page keeps what the markup
    allows.  Repeated rows give repeated results.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.col(html_col).cast("string").alias("html"),
    ).withColumn("key", F.xxhash64("page_id", "url", "html"))

    numbers = pa.list_(pa.int32())
    aligned = pa.schema([("host", pa.string()), ("digest", pa.binary()), ("once", numbers), ("everywhere", numbers)])

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                found = [page_lines(html) for html in part.column("html").to_pylist()]
                hashes = [
                    np.array([xxhash.xxh64_intdigest(line.text) for line in lines], np.uint64).view(np.int64)
                    for lines in found
                ]
                digests = [xxhash.xxh3_128_digest(lines.tobytes()) for lines in hashes]
                yield pa.record_batch(
                    [part.column("key"), part.column("host"), part.column("path")]
                    + [pa.array(digests, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))]
                    + [pa.array(map(_weights, found), pa.binary())],
                    names=["key", "host", "path", "digest", "lines", "weights"],
                )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                own = next((page for page in row["pages"] if page["rank"] == row["at"]), None)
                if own:
                    once, everywhere = _shared_lines(own, [page for page in row["pages"] if page is not own])
                    if once:
                        out.append({"host": own["host"], "digest": own["digest"], "once": once, "everywhere": everywhere})
            yield pa.RecordBatch.from_pylist(out, aligned)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part, texts = batch.slice(start, 200), []
                for html, once, everywhere in zip(*(part.column(name).to_pylist() for name in ("html", "once", "everywhere"))):
                    once, everywhere = set(once or ()), set(everywhere or ())
                    kept = (
                        line.text
                        for k, line in enumerate(page_lines(html))
                        if not line.left_out and k not in (everywhere if line.marked else once)
                    )
                    texts.append(" ".join(kept))
                yield pa.record_batch(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
                )

    address = F.coalesce("url", F.lit(""))
    located = rows.select(
        "key",
        F.lower(F.regexp_extract(address, r"^\w+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^(?:\w+://[^/?#]*)?([^?#]*)", 1).alias("path"),
        "html",
    )
    hashed = located.mapInArrow(
        hash_lines, "key long, host string, path string, digest binary, lines array<long>, weights binary"
    ).checkpoint()
    distinct = hashed.groupBy("host", "digest").agg(
        F.min("path").alias("path"), F.first("lines").alias("lines"), F.min("weights").alias("weights")
    )
    ranked = with_rank(distinct, "host", "path", "digest")
    # Pages at the end of a host find all their witnesses on one side.
    shared = (
        ranked.select(
            F.explode(F.sequence(F.col("rank") - WITNESSES, F.col("rank") + WITNESSES)).alias("at"),
            F.struct("rank", "host", "path", "digest", "lines", "weights").alias("page"),
        )
        .groupBy("at")
        .agg(F.collect_list("page").alias("pages"))
        .mapInArrow(align, "host string, digest binary, once array<int>, everywhere array<int>")
        .checkpoint()
    )
    gone = (
        hashed.select("key", "host", "digest")
        .join(broadcast_if_small(shared), ["host", "digest"])
        .select("key", "once", "everywhere")
        .dropDuplicates(["key"])
        .checkpoint()
    )
    return (
        rows.join(broadcast_if_small(gone), "key", "left")
        .select("page_id", "url", "html", "once", "everywhere")
        .mapInArrow(render, "page_id long, url string, text string")
    )
