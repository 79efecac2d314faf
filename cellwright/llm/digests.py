"""Document fingerprints from the least probable passages of a text.

Every window of a text has an entropy, and the rarer its level is among all
windows of the documents, the more the window tells about its text. Among
neighbouring windows the rarest wins, and windows that win often are the
features of the text. They go, in order, into Bloom filters of fixed size, a new
one being chained on whenever the last is full. Texts are alike as far as the
bits of their filters overlap beyond chance.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.tables import as_bytes, mixed, text_slices

#: Bytes of a window.
WINDOW = 32
#: Neighbouring windows of which one wins (a power of two), and wins that make a feature.
NEIGHBOURS, WINS = 64, 16
#: A text of up to so many bytes also has all its windows of ``SHORT_WINDOW`` bytes as features.
#: Of longer texts, up to eight times that, a share chosen by hash and falling with their size is added.
SHORT_TEXT, SHORT_WINDOW = 128, 4
#: Levels of entropy; windows below ``PLAIN`` win only where there is no other.
LEVELS, PLAIN = 1000, 500
#: Bytes and features of a filter, and the bits that a feature sets.
FILTER_BYTES, FILTER_FEATURES, FEATURE_BITS = 256, 160, 5
#: Window starts handled at a time, and bytes of text.
BLOCK, SLICE = 1 << 18, 1 << 20

_COUNTS = np.arange(WINDOW + 1)
# Whole numbers, so that a window's entropy doesn't depend on its place.
_TERM = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * (1 << 16)).astype(np.int64)
_STEP = np.diff(_TERM, prepend=0)
_WEIGHTS = mixed(np.arange(1, WINDOW + 1)) | np.uint64(1)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of every window of ``data`` (bytes), from 0 (one byte repeated) to ``LEVELS - 1``."""
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for step in range(1, WINDOW):
        same = (data[step:] == data[:-step]).view(np.uint8)
        ahead[:-step] += same
        behind[step:] += same
    total = np.empty(len(data) - WINDOW + 1, np.int64)
    total[0] = _TERM[np.bincount(data[:WINDOW])].sum()
    # The next window loses its first byte and gains one at the end.
    total[1:] = total[0] + np.cumsum(_STEP[behind[WINDOW:]] - _STEP[ahead[:-WINDOW]])
    return (_TERM[-1] - total) * (LEVELS - 1) // _TERM[-1]


class Texts:
    """Texts laid end to end, far enough apart that no window or neighbourhood meets two of them."""

    def __init__(self, texts: Sequence[bytes]):
        gap = bytes(NEIGHBOURS)
        self.data = np.frombuffer(gap + b"".join(text + gap for text in texts), np.uint8)
        self.sizes = sizes = np.array([len(text) for text in texts], np.int64)
        self.starts = np.cumsum(sizes + NEIGHBOURS) - sizes
        # A text shorter than a window is one window, filled up with zeros.
        self.ends = self.starts + np.where(sizes > 0, np.maximum(1, sizes - WINDOW + 1), 0)

    def levels(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Blocks of window starts, with as many more on either side as a neighbourhood reaches.

        Gives the first and the end of a block, the levels from ``NEIGHBOURS``
        before it on, and which of these windows belong to a text.
        """
        edge = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(edge, self.starts, 1)
        np.add.at(edge, self.ends, -1)
        inside = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
        last = len(self.data) - NEIGHBOURS
        for start in range(NEIGHBOURS, last, BLOCK):
            end = min(start + BLOCK, last)
            reach = slice(start - NEIGHBOURS, min(end + NEIGHBOURS, len(self.data) - WINDOW + 1))
            yield start, end, entropy_levels(self.data[reach.start : reach.stop + WINDOW - 1]), inside[reach]

    def features(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of every feature, in order; repeats within a text are left out."""
        found = [np.empty(0, np.int64)]
        for start, end, levels, inside in self.levels():
            key = np.where(inside, rank[levels], LEVELS) << 32 | np.arange(len(levels))
            width = 1
            while width < NEIGHBOURS:
                key = np.minimum(key[:-width], key[width:])
                width *= 2
            wins = np.bincount(key[key < LEVELS << 32] & ((1 << 32) - 1), minlength=len(levels))
            at = np.flatnonzero(wins >= WINS) + start - NEIGHBOURS
            found.append(at[(at >= start) & (at < end)])
        at = np.concatenate(found)
        short = np.flatnonzero(self.sizes <= 8 * SHORT_TEXT)
        many = np.where(self.sizes[short] > 0, np.maximum(1, self.sizes[short] - SHORT_WINDOW + 1), 0)
        first = np.cumsum(many) - many
        small = np.arange(many.sum()) + np.repeat(self.starts[short] - first, many)
        added = self._hashes(small, SHORT_WINDOW)
        share = np.repeat((SHORT_TEXT / np.maximum(self.sizes[short], SHORT_TEXT)) ** 2, many)
        chosen = mixed(added) / 2.0**64 <= share
        hashes = np.concatenate([self._hashes(at, WINDOW), added[chosen]])
        at = np.concatenate([at, small[chosen]])
        text = np.searchsorted(self.starts, at, "right") - 1
        order = np.lexsort((at, hashes, text))
        repeated = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
        new = order[np.append(True, ~repeated)[: len(order)]]
        new = new[np.lexsort((at[new], text[new]))]
        return text[new], hashes[new]

    def _hashes(self, at: np.ndarray, width: int) -> np.ndarray:
        windows, out = np.lib.stride_tricks.sliding_window_view(self.data, width), np.empty(len(at), np.uint64)
        for start in range(0, len(at), step := BLOCK // WINDOW):
            rows = slice(start, start + step)
            out[rows] = (windows[at[rows]] * _WEIGHTS[:width]).sum(axis=1, dtype=np.uint64)
        return mixed(out)

    def fingerprints(self, rank: np.ndarray) -> list[np.ndarray]:
        """The chained filters of each text, ``[filter, byte]``."""
        text, hashes = self.features(rank)
        first = np.searchsorted(text, np.arange(len(self.starts) + 1))
        chain = -(-np.diff(first) // FILTER_FEATURES)
        offset = np.append(0, np.cumsum(chain))
        own = offset[text] + (np.arange(len(text)) - first[text]) // FILTER_FEATURES
        filters = np.zeros((offset[-1], FILTER_BYTES), np.uint8)
        for i in range(FEATURE_BITS):
            bit = (hashes >> np.uint64(11 * i)).astype(np.int64) % (8 * FILTER_BYTES)
            np.bitwise_or.at(filters, (own, bit >> 3), np.uint8(1) << (bit & 7).astype(np.uint8))
        return [filters[a:b] for a, b in zip(offset, offset[1:])]


def _found(a: np.ndarray, b: np.ndarray) -> tuple[float, int]:
    """Bits of ``a``'s filters found in the most similar filter of ``b`` beyond chance, and bits that could be."""
    size, other = np.bitwise_count(a).sum(axis=1, dtype=np.int64), np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    a, b, total = a.view(np.uint64), b.view(np.uint64), 0.0
    for start in range(0, len(a), step := max(1, (1 << 17) // len(b))):
        rows = slice(start, start + step)
        both = np.bitwise_count(a[rows, None] & b).sum(axis=2, dtype=np.int64)
        chance = size[rows, None] * other / (8 * FILTER_BYTES)
        share = (both - chance) / np.maximum(size[rows, None] - chance, 1)
        total += (np.clip(share.max(axis=1), 0, 1) * size[rows]).sum()
    return total, int(size.sum())


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Likeness of two chains of filters, from 0 (no more than chance) to 1 (equal)."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    (x, n), (y, m) = _found(a, b), _found(b, a)
    return (x + y) / (n + m)


def text_form(filters: np.ndarray) -> str:
    return b64encode(filters.tobytes()).decode()


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints in text form."""
    return overlap(*(np.frombuffer(b64decode(x), np.uint8).reshape(-1, FILTER_BYTES) for x in (a, b)))


def rarity(texts: DataFrame) -> np.ndarray:
    """The rank of each entropy level, the rarest first, counted over every window of the column ``text``.

    Levels below ``PLAIN`` (runs of few different bytes) come after the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS, np.int64)
        for batch in text_slices(batches, SLICE):
            for start, end, levels, inside in Texts(as_bytes(batch.column("text"))).levels():
                own = slice(NEIGHBOURS, NEIGHBOURS + end - start)
                seen += np.bincount(levels[own][inside[own]], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(seen)], ["level", "n"])

    counts = np.zeros(LEVELS, np.int64)
    found = texts.select("text").mapInArrow(run, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    for row in found.collect():  # one row for each level
        counts[row["level"]] = row["n"]
    rank = np.empty(LEVELS, np.int64)
    rank[np.lexsort((counts, np.arange(LEVELS) < PLAIN))] = np.arange(LEVELS)
    return rank


def _regions(docs: DataFrame, parts: int) -> DataFrame:
    """Rows ``region, last, doc_id, text``, laid out by descending id.

    Each region is one run of the documents in that order, and ends with a copy
    of the document that follows it. The last document is followed by the first.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.select(key.alias("key"), "doc_id", "text")
    cuts = docs.select(F.percentile_approx("key", [(i + 1) / parts for i in range(parts - 1)] or [0.5], 10_000).alias("cuts")).first()["cuts"]
    cuts = sorted(set(cuts or []))
    docs = docs.withColumn("region", F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut >= F.col("key"))))
    tops = sorted(docs.groupBy("region").agg(F.max("key").alias("key")).collect())  # one row for each region
    after = [(region, following["key"]) for (region, _), following in zip(tops, tops[1:] + tops[:1])]
    after = docs.sparkSession.createDataFrame(after, "region int, key long")
    copies = docs.drop("region").join(F.broadcast(after), "key").groupBy("region").agg(F.min(F.struct("text"))["text"].alias("text"))
    rows = docs.withColumn("last", F.lit(False)).unionByName(copies.withColumn("last", F.lit(True)), allowMissingColumns=True)
    laid = rows.repartitionById(len(cuts) + 1, "region").sortWithinPartitions("region", "last", F.desc("key"), "text")
    return laid.select("region", "last", "doc_id", "text")


def _compare(rank: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in text_slices(batches, SLICE):
            texts = as_bytes(batch.column("text"))
            rows = held + list(zip(batch.column("last").to_pylist(), batch.column("doc_id"), texts, Texts(texts).fingerprints(rank)))
            held, pairs = rows[-1:], [(own, other) for own, other in zip(rows, rows[1:]) if not own[0]]
            chars, edited = [], []
            for (_, _, text, _), (_, _, other, _) in pairs:
                text = text.decode()
                cut = len(text) // 3
                chars.append(len(text))
                edited.append((text[: len(text) - cut] + other[: 4 * cut].decode(errors="ignore")[:cut]).encode())
            prints = Texts(edited).fingerprints(rank)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([own[1].as_py() for own, _ in pairs], batch.schema.field("doc_id").type),
                    pa.array(chars, pa.int64()),
                    pa.array([hashlib.sha256(text).hexdigest() for text in edited], pa.string()),
                    pa.array([text_form(own[3]) for own, _ in pairs], pa.string()),
                    pa.array([text_form(new) for new in prints], pa.string()),
                    pa.array([overlap(own[3], new) for (own, _), new in zip(pairs, prints)], pa.float64()),
                    pa.array([overlap(own[3], other[3]) for own, other in pairs], pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    return run


def fingerprints(docs: DataFrame, rank: np.ndarray | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every document; ``likeness`` compares two fingerprints.

    ``rank`` is what ``rarity`` returned, for fingerprints that can be compared
    with those of other tables; without it, entropy levels are ranked by these
    documents. Null and empty texts have an empty fingerprint. Repeated rows give
    a row each, an empty table none. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rank = rarity(docs) if rank is None else rank

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE):
            found = Texts(as_bytes(batch.column("text"))).fingerprints(rank)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(text_form, found), pa.string())], ["doc_id", "fingerprint"])

    return docs.mapInArrow(run, docs.select("doc_id").schema.add("fingerprint", "string"))


def edit_survival(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints recognise a text whose last third was replaced, and tell it from another text.

    Documents are taken by descending id (a null id last, repeated ids by text).
    The last ``n_chars // 3`` characters of each are replaced by the first ones
    of the next document, as many or all that it has; the last document is
    followed by the first. Returns ``doc_id, n_chars``, ``edited_sha256``,
    ``fingerprint, edited_fingerprint`` and the likeness of the document to its
    edited text (``near_edited``) and to the next document (``near_next``). A null
    text is empty, and an empty text is like another empty one only. Repeated
    rows give a row each, an empty table none. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rank = rarity(docs)
    laid = _regions(docs, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    schema = docs.select("doc_id").schema.add("n_chars", "long").add("edited_sha256", "string").add("fingerprint", "string")
    return laid.mapInArrow(_compare(rank), schema.add("edited_fingerprint", "string").add("near_edited", "double").add("near_next", "double"))
