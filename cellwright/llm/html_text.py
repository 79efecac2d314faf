"""Main text of web pages, with each host's boilerplate found by a suffix array.

A page is read into blocks of text: headings, paragraphs, list items and the
like. Scripts, forms, menus and other parts that their markup names are
skipped. The words of all of a host's pages are concatenated and their suffixes
sorted; neighbours in that order show every run of words that repeats on
another page. Such runs are boilerplate and removed, and what is unique to
a page is kept. The page's own article is kept whole, since articles may quote
each other or be published twice. Pages with the same text, such as one page
under two addresses, count as one page and don't make each other boilerplate.

The pages of a large host are dealt into groups with a suffix array each. What
repeats only between groups is found by hashes of its runs of words, so results
don't depend on how many pages a host has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import mixed, stored, text_slices
from cellwright.llm.words import window_sums, word_hashes, word_spans

#: Shortest run of words that counts as boilerplate when another page of the host has it.
REPEATED_WORDS = 6
#: Pages of a host searched together by one suffix array.
GROUP_PAGES = 500
#: Most hosts whose pages are dealt into several groups.
LARGE_HOSTS = 100_000
#: Bits of the filter that spares runs of articles the shuffle if nothing outside articles is like them.
FILTER_BITS = 1 << 26
HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"

SKIPPED = frozenset(
    "script style noscript template iframe object svg math canvas audio video head title nav footer aside form button "
    "select option textarea input label dialog menu".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Words of a class, id or role that name a part which is not the article.
NOT_ARTICLE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted promotion related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that may stand beside those in names of parts inside an article. Other words tell what a section is about.
PART_WORDS = frozenset(
    "area article articles bar block body box button buttons center container content count cta div embed entry feed form "
    "frame group holder icons inline inner item items left link links list main media module panel placeholder post posts "
    "reader readers reply replies right section signup slot stories story thread top unit user wrap wrapper zone".split()
)
#: Ids are anchors of sections inside an article, so only those with one of these words count there.
NOT_ANCHORS = frozenset("ad ads advert adverts advertisement advertising comment comments disqus sponsored".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SPACE = re.compile(r"\s+")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _not_article(tag: str, attrs: list[tuple[str, str | None]], article: bool) -> bool:
    """Whether the names of an element say that it is not part of the article, ``article`` telling if it stands inside one."""
    if tag in ("html", "body", "article", "main") or (article and tag in HEADINGS):
        return False
    for key, value in attrs:
        if key not in ("class", "role", "id"):
            continue
        for name in (value or "").split():
            words = {word.lower() for word in NAME_WORD.findall(name)}
            listed = words & (NOT_ANCHORS if article and key == "id" else NOT_ARTICLE)
            if listed and (not article or words <= NOT_ARTICLE | PART_WORDS):
                return True
    return False


class _Blocks(HTMLParser):
    """Collects ``(text, in_article)`` for every block of text that is not skipped."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []
        self.found: list[tuple[str, bool]] = []
        self.parts: list[str] = []

    def _state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def _end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.found.append((text, self._state()[1]))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag in BLOCKS or tag in SKIPPED:
            self._end_block()
        if tag == "p":
            self._close("p", {"p"} | (BLOCKS - {"p"}))
        skipped, article = self._state()
        skipped = skipped or tag in SKIPPED or (tag == "header" and not article) or _not_article(tag, attrs, article)
        self.open.append((tag, skipped, article or tag in ("article", "main")))

    def _close(self, tag: str, until: frozenset[str] | set[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and what is open inside it, unless a tag of ``until`` comes first."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.parts.append(data)


def page_blocks(html: str) -> list[tuple[str, bool]]:
    """Blocks of text in page order, and whether each is inside the page's article."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.found


def _covered(hits: np.ndarray, length: int, size: int) -> np.ndarray:
    """Mark the ``length`` words from each of ``hits`` on, among ``size`` words."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, hits, 1)
    np.add.at(depth, hits + length, -1)
    return np.cumsum(depth[:-1]) > 0


def repeated_words(words: np.ndarray, pages: np.ndarray, sections: np.ndarray, length: int) -> np.ndarray:
    """Mark the words inside runs of at least ``length`` words that also occur on another page.

    A run stays inside one of the numbered ``sections`` that the pages consist of.
    Suffixes are ordered by prefix doubling, up to ``length`` words: suffixes
    that then share a rank start with the same run.
    """
    covered = np.zeros(len(words), bool)
    if len(words) < length:
        return covered
    rank, known = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while known < length:
        step = min(known, length - known)
        after = np.full(len(rank), -1, np.int64)
        after[:-step] = rank[step:]
        rank = np.unique(rank * (len(rank) + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        known += step
    inside = np.zeros(len(words), bool)
    inside[: len(words) - length + 1] = sections[length - 1 :] == sections[: len(words) - length + 1]
    starts = np.flatnonzero(inside)
    low, high = np.full(len(words), len(words)), np.full(len(words), -1)
    np.minimum.at(low, rank[starts], pages[starts])
    np.maximum.at(high, rank[starts], pages[starts])
    return _covered(starts[low[rank[starts]] < high[rank[starts]]], length, len(words))


def _read(pages: list[str | None], outside: bool = False) -> tuple[list[tuple[int, bytes, bool]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks ``(page, text, in_article)`` of all pages, their numbers of words, all words, and the section of each word.

    Last comes a hash of the text of each block's page, the same for copies of
    a page. With ``outside``, the blocks of articles are left out.
    """
    blocks = [(page, text.encode("utf-8", "replace"), article) for page, html in enumerate(pages) for text, article in page_blocks(html or "")]
    digests = [blake2b(digest_size=8) for _ in pages]
    for page, text, _ in blocks:
        digests[page].update(text + b"\n")
    content = np.array([int.from_bytes(digest.digest(), "little", signed=True) for digest in digests], np.int64)
    # An article and what surrounds it are sections of their own.
    part = np.array([(page, article) for page, _, article in blocks], np.int64).reshape(-1, 2)
    section = np.cumsum(np.any(np.diff(part, axis=0, prepend=-1), axis=1)) if blocks else part[:, 0]
    if outside:
        section, blocks = section[part[:, 1] == 0], [block for block in blocks if not block[2]]
    words = [word_hashes(text) for _, text, _ in blocks]
    sizes = np.array([len(w) for w in words], np.int64)
    own = content[np.array([page for page, _, _ in blocks], np.int64)]
    return blocks, sizes, mixed(np.concatenate([np.empty(0, np.uint64), *words])), np.repeat(section, sizes), own


def _runs(words: np.ndarray, sections: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all runs of ``length`` words inside a section."""
    starts = np.flatnonzero(sections[length - 1 :] == sections[: max(0, len(words) - length + 1)])
    return starts, mixed(window_sums(words, starts, starts + length)).view(np.int64)


def _page_runs(length: int, article: bool, filled: np.ndarray | None = None):
    """Hashes of the runs of words inside or outside the articles, if their bit of the filter is set, and of their pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(iter([batch])):
                blocks, sizes, words, sections, content = _read(piece.column(2).to_pylist(), outside=not article)
                inside = np.repeat(np.array([a for _, _, a in blocks], bool), sizes)
                page = np.repeat(np.array([p for p, _, _ in blocks], np.int64), sizes)
                starts, keys = _runs(words, sections, length)
                wanted = inside[starts] == article
                if filled is not None:
                    bit = keys & (FILTER_BITS - 1)
                    wanted &= (filled[bit >> 6] >> (bit & 63)) & 1 == 1
                at = pa.array(page[starts[wanted]])
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).take(at), piece.column(1).take(at), pa.array(keys[wanted]), pa.array(np.repeat(content, sizes)[starts[wanted]])],
                    ["host", "part", "run", "page"],
                )

    return run


def _repeated_between_groups(large: DataFrame, length: int) -> DataFrame:
    """``host, part, run``: hashes of the runs outside a group's articles that another page of the host has too."""
    columns, pages = "host string, part long, run long, page long", large.select("host", "part", "html")
    ends = F.min("page").alias("low"), F.max("page").alias("high")
    outside = stored(pages.mapInArrow(_page_runs(length, False), columns).groupBy("host", "part", "run").agg(*ends), "outside-runs")
    bit = F.col("run").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = outside.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(run & 63 AS int))").alias("bit"))
    bits = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    if not bits.num_rows:
        return outside.select("host", "part", "run")
    filled = np.zeros(FILTER_BITS >> 6, np.int64)
    filled[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    inside = pages.mapInArrow(_page_runs(length, True, filled), columns).groupBy("host", "part", "run").agg(*ends)
    shared = outside.union(inside).groupBy("host", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    return outside.join(shared.select("host", "run"), ["host", "run"]).select("host", "part", "run")


def _extract(length: int):
    """Texts of a group of pages of one host."""

    def run(table: pa.Table, repeated: pa.Table) -> pa.Table:
        blocks, sizes, words, sections, content = _read(table["html"].to_pylist())
        marks = repeated_words(words, np.repeat(np.unique(content, return_inverse=True)[1], sizes), sections, length)
        if repeated.num_rows:
            starts, keys = _runs(words, sections, length)
            marks |= _covered(starts[np.isin(keys, repeated["run"].to_numpy())], length, len(words))
        covered = np.split(marks, np.cumsum(sizes)[:-1]) if blocks else []
        kept: list[list[str]] = [[] for _ in range(table.num_rows)]
        for (page, text, article), mark in zip(blocks, covered):
            if not article and mark.any():
                firsts, lasts = word_spans(text)
                text = b" ".join(text[a:b] for a, b in zip(firsts[~mark].tolist(), lasts[~mark].tolist()))
            if text:
                kept[page].append(text.decode())
        return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(["\n".join(k) for k in kept], pa.string())})

    return run


def main_text(pages: DataFrame, repeated: int = REPEATED_WORDS, group_pages: int = GROUP_PAGES) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not
    read. Returns ``page_id, url, text``, one row per input row. Blocks are
    joined by a line end, and white space inside a block is one space. Null or
    empty pages give an empty text. Pages whose url is null or names no host
    count as one host. Repeated pages each give the same text as a single one.
    """
    rows = pages.select("page_id", "url", "html", F.coalesce(F.regexp_extract("url", HOST, 1), F.lit("")).alias("host"))
    # Fewer than LARGE_HOSTS hosts can have more pages than this, so the table of them is safe to broadcast.
    most = max(group_pages, pages.count() // LARGE_HOSTS)
    large = rows.groupBy("host").agg(F.ceil(F.count("*") / most).cast("long").alias("parts")).where("parts > 1")
    grouped = rows.join(F.broadcast(large), "host", "left").withColumn(
        "part", F.pmod(F.xxhash64("page_id"), F.coalesce("parts", F.lit(1)))
    )
    between = _repeated_between_groups(grouped.where("parts > 1"), repeated)
    id_type = rows.schema["page_id"].dataType.simpleString()
    return (
        grouped.groupBy("host", "part")
        .cogroup(between.groupBy("host", "part"))
        .applyInArrow(_extract(repeated), f"page_id {id_type}, url string, text string")
    )
