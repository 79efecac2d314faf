"""SimHash near-duplicates by the generalised pigeonhole principle.

Fingerprints of 64 bits are linked when they differ in at most ``max_bits``
bits. The bits are dealt into parts, correlated bits together. If every part
``i`` has a threshold ``t_i`` and the thresholds add up to ``max_bits - parts
+ 1``, two linked fingerprints differ by at most ``t_i`` bits in some part
``i``. A threshold of -1 leaves a part out. Each fingerprint gets its own
thresholds: dynamic programming picks those with the fewest estimated
candidates, so a fingerprint with a common value in one part is looked up by
its rarer parts. Candidates are verified on all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.components import connected_components
from cellwright.llm.tables import as_bytes, stored, text_slices

BITS = 64
#: Bits of a group whose values are counted exactly: 65,536 counters each.
GROUP_BITS = 16
#: Candidate rows that one task compares at a time.
BUCKET_ROWS = 100_000
#: Groups up to this size are compared in bulk, larger ones probe by probe.
SMALL_GROUP = 32


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles, 0 without a word.

    A-Z are lower-cased, and words are split at ASCII white space. A text
    with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    set_in = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp`` per document, ``fp`` being the fingerprint's bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            fps = np.array([fingerprint(t, shingle) for t in as_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(run, "doc_id long, fp long")


def _moments(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and how often each pair of bits is set together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            count, both = count + len(bits), both + bits.T @ bits
        flat = np.append(both.ravel(), count).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "n"])

    cells = distinct.select("fp").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():
        flat[cell] = n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray) -> list[list[int]]:
    """Deal the bits into groups of 16, each grown by the bit most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    while left:
        group = [left.pop(0)]
        while len(group) < GROUP_BITS:
            best = max(left, key=lambda bit: related[bit, group].sum())
            left.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def _picked(fps: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint, packed from the lowest place up."""
    out = np.zeros(len(fps), np.uint64)
    for place, bit in enumerate(bits):
        out |= ((fps >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
    return out


def _neighbour_counts(distinct: DataFrame, groups: list[list[int]], max_bits: int) -> np.ndarray:
    """For each group, value and distance: the fingerprints exactly that far away in the group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(groups), 1 << GROUP_BITS), np.int64)
        for batch in batches:
            fps = batch.column(0).to_numpy().view(np.uint64)
            for g, bits in enumerate(groups):
                counts[g] += np.bincount(_picked(fps, bits).astype(np.int64), minlength=1 << GROUP_BITS)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.ravel()[cells])], ["cell", "n"])

    seen = distinct.select("fp").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    near = np.zeros((len(groups), max_bits + 1, 1 << GROUP_BITS))
    flat = np.zeros(len(groups) << GROUP_BITS)
    flat[seen["cell"].to_numpy(np.int64)] = seen["n"]
    near[:, 0] = flat.reshape(len(groups), -1)
    values = np.arange(1 << GROUP_BITS)
    for place in range(GROUP_BITS):  # each bit is flipped once or left
        flipped = near[:, :, values ^ (1 << place)]
        near[:, 1:] += flipped[:, :-1]
    return near


class Parts:
    """How fingerprints are cut into parts, and the estimated candidates of each threshold."""

    def __init__(self, n: int, groups: list[list[int]], near: np.ndarray, max_bits: int):
        self.n, self.near, self.max_bits, self.groups = max(n, 1), near, max_bits, groups
        #: Parts of one or two groups, whichever gives fewer probes and evenly spread candidates.
        self.joined = min((1, 2), key=self._even_cost)
        self.parts = [sum(groups[i : i + self.joined], []) for i in range(0, len(groups), self.joined)]

    def _even_cost(self, joined: int) -> float:
        parts, width = BITS // GROUP_BITS // joined, GROUP_BITS * joined
        share, extra = divmod(max(self.max_bits + 1, parts), parts)
        probes = sum(sum(math.comb(width, e) for e in range(share + (i < extra))) for i in range(parts))
        return probes * (1 + self.n / 2.0**width)

    def costs(self, fps: np.ndarray) -> np.ndarray:
        """``[part, threshold + 1, fingerprint]``: probes plus estimated candidates."""
        out = np.zeros((len(self.parts), self.max_bits + 2, len(fps)))
        for p in range(len(self.parts)):
            own = range(p * self.joined, (p + 1) * self.joined)
            far = None
            for g in own:
                here = self.near[g][:, _picked(fps, self.groups[g]).astype(np.int64)]
                far = here if far is None else np.array(
                    [sum(far[a] * here[e - a] for a in range(e + 1)) / self.n for e in range(self.max_bits + 1)]
                )
            probes = np.array([math.comb(len(self.parts[p]), e) for e in range(self.max_bits + 1)])
            out[p, 1:] = np.cumsum(far + probes[:, None], axis=0)
        return out

    def thresholds(self, fps: np.ndarray) -> np.ndarray:
        """``[part, fingerprint]``: the cheapest thresholds that miss no link, by dynamic programming."""
        cost = self.costs(fps)
        budget = self.max_bits + 1  # thresholds plus one, summed over the parts
        best = np.full((budget + 1, len(fps)), np.inf)
        best[0] = 0
        chosen = []
        for part in cost:
            options = np.full((budget + 1, budget + 1, len(fps)), np.inf)
            for total in range(budget + 1):
                for own in range(total + 1):
                    options[total, own] = best[total - own] + part[own]
            chosen.append(options.argmin(axis=1))
            best = options.min(axis=1)
        out, left = np.empty((len(cost), len(fps)), np.int64), np.full(len(fps), budget)
        for p in reversed(range(len(cost))):
            out[p] = chosen[p][left, np.arange(len(fps))]
            left = left - out[p]
        return out - 1


def _lookups(parts: Parts, buckets: int):
    """Rows ``bucket, part, value, fp, node, probe``: where each fingerprint is stored and looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 20_000):
                piece = batch.slice(start, 20_000)
                fps, nodes = piece.column(0).to_numpy().view(np.uint64), piece.column(1).to_numpy()
                allowed = parts.thresholds(fps)
                for p, bits in enumerate(parts.parts):
                    values = _picked(fps, bits)
                    for flips in range(int(allowed[p].max(initial=0)) + 1):
                        rows = np.flatnonzero(allowed[p] >= flips) if flips else np.arange(len(fps))
                        for places in combinations(range(len(bits)), flips):
                            value = values[rows] ^ np.uint64(sum(1 << place for place in places))
                            key = value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)
                            yield pa.RecordBatch.from_arrays(
                                [
                                    pa.array(((key + np.uint64(p)) % np.uint64(buckets)).astype(np.int32)),
                                    pa.array(np.full(len(rows), p, np.int32)),
                                    pa.array(value.view(np.int64)),
                                    pa.array(fps[rows].view(np.int64)),
                                    pa.array(nodes[rows]),
                                    pa.array((allowed[p][rows] >= 0) if not flips else np.ones(len(rows), bool)),
                                ],
                                ["bucket", "part", "value", "fp", "node", "probe"],
                            )

    return run


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def _links_of_large_group(fps: np.ndarray, probe: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all close members: one for every two sets that meet, not one for every pair."""
    label, links = np.arange(len(fps)), []
    for p in np.flatnonzero(probe):
        others = np.flatnonzero(label != label[p])
        hits = others[_close(fps[others], fps[p], max_bits)]
        if len(hits):
            met, first = np.unique(label[hits], return_index=True)
            links += [(p, hits[i]) for i in first]
            label[np.isin(label, met)] = label[p]
    return links


def _verified(max_bits: int):
    """Compare the rows of a bucket that share a part and value; return the links between nodes."""

    def run(table: pa.Table) -> pa.Table:
        part, value = table["part"].to_numpy(), table["value"].to_numpy()
        order = np.lexsort((value, part))
        part, value = part[order], value[order]
        fps, nodes = table["fp"].to_numpy()[order].view(np.uint64), table["node"].to_numpy()[order]
        probe = table["probe"].to_numpy()[order]
        starts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (value[1:] != value[:-1])))
        sizes = np.diff(np.append(starts, len(part)))
        group = np.repeat(np.arange(len(starts)), sizes)
        a, b = [], []
        small = np.flatnonzero((sizes <= SMALL_GROUP)[group])
        for step in range(1, SMALL_GROUP):
            left, right = small[:-step], small[step:]
            same = group[left] == group[right]
            if not same.any():
                break
            left, right = left[same], right[same]
            near = _close(fps[left], fps[right], max_bits) & (probe[left] | probe[right])
            a.append(nodes[left[near]])
            b.append(nodes[right[near]])
        for g in np.flatnonzero(sizes > SMALL_GROUP):
            rows = slice(starts[g], starts[g] + sizes[g])
            links = np.array(_links_of_large_group(fps[rows], probe[rows], max_bits), np.int64).reshape(-1, 2)
            a.append(nodes[rows][links[:, 0]])
            b.append(nodes[rows][links[:, 1]])
        return pa.table({"a": np.concatenate([*a, nodes[:0]]), "b": np.concatenate([*b, nodes[:0]])})

    return run


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` reachable by links
    of at most ``max_bits`` differing bits. Null and blank texts have
    fingerprint zero, which links like any other. A null id gets the group of
    its fingerprint and never names one. Other columns are not read.

    Documents with the same fingerprint are joined first, so a large group of
    copies is one fingerprint in the search. Within a group of near copies only
    the links that connect it are returned, not all its pairs.
    """
    fps = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(fps.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    named = distinct.where("node is not null")
    n, both = _moments(named)
    groups = group_bits(n, both)
    parts = Parts(n, groups, _neighbour_counts(named, groups, max_bits), max_bits)
    buckets = max(1, len(parts.parts) * n // BUCKET_ROWS)
    rows = named.mapInArrow(
        _lookups(parts, buckets), "bucket int, part int, value long, fp long, node long, probe boolean"
    )
    links = rows.groupBy("bucket").applyInArrow(_verified(max_bits), "a long, b long")
    groups_of = connected_components(links)
    resolved = distinct.join(groups_of, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id")
    )
    return fps.join(resolved, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
