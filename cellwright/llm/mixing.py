"""Mixing sources to target weights with exact quotas of shuffled blocks.

The words of a source form one long row, document after document, cut into
equal blocks. A source's target is a whole number of passes over its blocks
and a quota of one more pass, taken from the front of a pseudo-random order of
the blocks. Output shards get their share of every source from a splitting
tree: at each node the blocks still to deal are parted between the two
halves of the shards by a draw from the multivariate hypergeometric
distribution. A shard's blocks are thus a random draw without replacement, no
block goes to two shards, and the quotas are met exactly.

Every draw is seeded by its place in the tree, so any task can work out where
a block goes without knowing the others, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwright.llm.tables import as_bytes, mixed, text_slices
from cellwright.llm.words import word_spans
from cellwright.plans.ordered import ordered_context

WORD = r"[^\x20\x09-\x0D]+"
#: Largest block, in words, as long as there are under 2**28 blocks in all.
BLOCK_WORDS = 1024
#: Each source has at least about so many blocks, so that its quota is fine enough.
LEAST_BLOCKS = 256
#: Documents whose running totals one task adds up.
SEGMENT_DOCS = 10_000
PIECE = "struct<shard: int, place: long, pass: int, first: long, after: long>"


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, repeats: int) -> list[float]:
    """Split ``share`` times all words by weight; what exceeds ``repeats`` times a source is shared again."""
    out, left = [0.0] * len(sizes), share * sum(sizes)
    free = [i for i, size in enumerate(sizes) if size]
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit >= repeats * sizes[i]]
        if not full:
            for i in free:
                out[i] = weights[i] * unit
            break
        for i in full:
            out[i] = float(repeats * sizes[i])
            left -= out[i]
        free = [i for i in free if i not in set(full)]
    return out


def permuted(index: np.ndarray, count: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The place of each index in a seeded pseudo-random order of ``range(count)``.

    A four-round Feistel cipher orders the next power of four; places beyond
    the end are enciphered again until they fall inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(count, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, s = half[todo], mask[todo], seed[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mixed(right + s * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= count[todo].astype(np.uint64)]
    return out.astype(np.int64)


class SplittingTree:
    """Parts the quotas of all sources between equally large shards."""

    def __init__(self, quotas: Sequence[int], shards: int, seed: int):
        self.quotas, self.shards, self.seed = np.array(quotas, np.int64), shards, seed
        self.drawn: dict[tuple[int, int], np.ndarray] = {}

    def _left(self, low: int, high: int, counts: np.ndarray) -> np.ndarray:
        """Blocks of each source that go to the lower half of shards ``low`` to ``high``."""
        if (low, high) not in self.drawn:
            total, middle = int(self.quotas.sum()), (low + high) // 2
            room = total * middle // self.shards - total * low // self.shards
            rng = np.random.default_rng([self.seed, low, high])
            self.drawn[low, high] = rng.multivariate_hypergeometric(counts, room, method="marginals")
        return self.drawn[low, high]

    def shard_of(self, source: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The shard of each source's block with the given rank in its order."""
        out = np.zeros(len(source), np.int32)
        todo = [(0, self.shards, self.quotas, np.arange(len(source)), rank)] if len(source) else []
        while todo:
            low, high, counts, rows, rank = todo.pop()
            if high - low == 1:
                out[rows] = low
                continue
            left, middle = self._left(low, high, counts), (low + high) // 2
            first = rank < left[source[rows]]
            if first.any():
                todo.append((low, middle, left, rows[first], rank[first]))
            if not first.all():
                todo.append((middle, high, counts - left, rows[~first], (rank - left[source[rows]])[~first]))
        return out


def _dealt(sizes: np.ndarray, blocks: np.ndarray, goals: np.ndarray, shards: int, seed: int):
    """Find the blocks of each document and where every pass takes them."""
    counts = -(-sizes // blocks)
    passes = (goals // np.maximum(sizes, 1)).astype(np.int64)
    rest = np.rint((goals - passes * sizes) / blocks).astype(np.int64)
    quotas = passes * counts + np.minimum(rest, counts)
    tree = SplittingTree(quotas, shards, seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, start, size = (batch.column(i).to_numpy() for i in (1, 3, 2))
            width = blocks[source]
            first = start // width
            held = np.where(size > 0, (start + size - 1) // width - first + 1, 0)
            doc = np.repeat(np.arange(len(size)), held)
            block = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(held) - held, held)
            begin = np.maximum(block * width[doc], start[doc]) - start[doc]
            after = np.minimum((block + 1) * width[doc], (start + size)[doc]) - start[doc]
            found = []
            for turn in range(int(passes.max(initial=0)) + 1):
                own = source[doc]
                rank = permuted(block, counts[own], mixed(own + np.int64(seed * 1_000_003 + turn * 7919)))
                rank += turn * counts[own]
                at = np.flatnonzero(rank < quotas[own])
                found.append((doc[at], tree.shard_of(own[at], rank[at]), own[at], rank[at], np.full(len(at), turn), begin[at], after[at]))
            d, shard, own, rank, turn, begin, after = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((begin, turn, d))
            d, shard, own, rank, turn, begin, after = (x[order] for x in (d, shard, own, rank, turn, begin, after))
            place = (mixed(mixed(rank) + own.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
            pieces = pa.StructArray.from_arrays(
                [pa.array(shard, pa.int32()), pa.array(place), pa.array(turn, pa.int32()), pa.array(begin), pa.array(after)],
                ["shard", "place", "pass", "first", "after"],
            )
            ends = np.concatenate([[0], np.cumsum(np.bincount(d, minlength=len(size)))]).astype(np.int32)
            taken = np.bincount(d, after - begin, minlength=len(size)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(size),
                    pa.array(sizes[source]),
                    pa.array(goals[source]),
                    pa.array(taken),
                    pa.ListArray.from_arrays(pa.array(ends), pieces),
                ],
                ["doc_id", "size", "source_size", "target", "taken", "pieces"],
            )

    return run


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    shard_words: int = 4_000_000,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Draw a mixture of ``share`` times all words in which sources have the given weights.

    Sources are sorted by code point, null last, and take the weights in turn.
    No source gives more than ``repeats`` times its words, and no document
    more than ``repeats`` times its own.

    Returns one row per input row: ``doc_id``, ``size`` in words (null text:
    0), ``source_size``, the source's ``target``, the words ``taken`` and
    ``pieces``: for each part taken its output ``shard``, its ``place`` (blocks
    are shuffled within a shard by sorting on it), the ``pass`` over the source
    and the word numbers ``first`` to before ``after``. Repeated rows are
    documents of their own. The table of sources passes through the driver: one
    row for each source.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    found = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = np.array([row["words"] for row in found], np.int64)
    goals = np.array(targets(sizes.tolist(), [weights[i % len(weights)] for i in range(len(found))], share, repeats))
    total = int(sizes.sum())
    blocks = np.clip(sizes // LEAST_BLOCKS, 1, max(BLOCK_WORDS, total >> 28))
    numbers = docs.sparkSession.createDataFrame(
        [(row["source"], i) for i, row in enumerate(found)],
        T.StructType([T.StructField("name", rows.schema["source"].dataType), T.StructField("number", T.LongType())]),
    )
    segments = 1 + sum(row["docs"] for row in found) // SEGMENT_DOCS
    numbered = rows.join(numbers, rows["source"].eqNullSafe(numbers["name"])).select(
        "doc_id", "number", "size", F.pmod(F.xxhash64("doc_id"), F.lit(segments)).alias("slot")
    )
    placed = ordered_context(numbered, ["number"], ["slot", "doc_id", "size"], totals=["size"], seg_bits=0)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "number", "size", "size_before").mapInArrow(
        _dealt(sizes, blocks, goals, max(1, int(total * share) // shard_words), seed),
        f"doc_id {id_type}, size long, source_size long, target double, taken long, pieces array<{PIECE}>",
    )


def _cut(text: bytes, spans: list[dict]) -> bytes:
    """The words of the given spans, with the white space between them; a whole document stays as it is."""
    firsts, lasts = word_spans(text)
    if spans[0]["first"] == 0 and sum(s["after"] - s["first"] for s in spans) == len(firsts):
        return text
    joined: list[list[int]] = []
    for s in spans:
        if joined and joined[-1][1] == s["first"]:
            joined[-1][1] = s["after"]
        else:
            joined.append([s["first"], s["after"]])
    return b"\n".join(text[firsts[a] : lasts[b - 1]] for a, b in joined)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture as documents: a row for every pass that takes words of a document.

    All columns of ``docs`` stay; ``text`` holds the words taken and
    ``n_chars``, if there, their length. Rows that repeat a ``doc_id`` count
    once. A document of which nothing is taken has no row.
    """
    docs = docs.dropDuplicates(["doc_id"])
    taken = mix(docs, **options).where("taken > 0").select(
        F.col("doc_id").alias("_id"),
        F.explode(F.expr("transform(array_distinct(pieces.pass), p -> filter(pieces, x -> x.pass = p))")).alias("_pieces"),
    )
    joined = docs.join(taken, docs["doc_id"] == taken["_id"]).drop(taken["_id"])
    text, spans = joined.columns.index("text"), joined.columns.index("_pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            cut = [_cut(t, s) for t, s in zip(as_bytes(batch.column(text)), batch.column(spans).to_pylist())]
            columns = [pa.array(cut, pa.binary()).cast(pa.string()) if i == text else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns[:-1], batch.schema.names[:-1])

    out = joined.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
