"""Embedding near-duplicates from a robust-pruned neighbour graph.

Vectors are dealt into overlapping shards: each goes to the shards of its
nearest centres. Every shard builds a flat graph in which a node keeps a
neighbour only if no kept one is much nearer to it, and adjacency lists of a
vector from different shards are united. Each vector then searches its shards
greedily from their medoids. Once the search is among vectors within the
range, it expands all of them, so it finds all near-duplicates and not just
the nearest few. What is found is verified by cosine in double precision.

No two centres are near-duplicates, so a crowd of near copies has one centre and
not as many as its size would draw. A centre that attracts many vectors has its
shard cut into parts, and every vector near it searches all of them.

The links of a sample of the vectors are also counted by comparing these with all
vectors. If the search found too few of them, it is repeated in more shards
and with a wider beam, up to a search that visits everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.llm.components import connected_components
from cellwright.llm.tables import stored
from cellwright.llm.vectors import matrix, usable

#: Vectors of a part of a shard, on average.
SHARD = 1000
#: Shards that each vector goes to.
OVERLAP = 3
#: Centres are a sample of the vectors, at most so many, thinned where they crowd.
MOST_CENTRES = 4096
#: Neighbours that a node keeps, nearest vectors it picks them from, and how much nearer a kept one must be.
DEGREE, NEAREST, ALPHA = 16, 48, 1.2
#: Best vectors seen that a search expands, and how far below the threshold it still expands all.
BEAM, SLACK = 12, 0.05
STEP = 256
#: Vectors whose links are recounted (those with the smallest hashes of their ids), and the share that must have been found.
AUDITED, LEAST_FOUND = 1000, 0.9
#: How many times more shards and best vectors a repeated search takes.
WIDER = 4


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Adjacency matrix of a robust-pruned graph in which the medoid reaches every node, and the medoid."""
    n = len(vectors)
    far = np.sqrt(np.maximum(2 - 2 * np.clip(vectors @ vectors.T, -1, 1), 0))
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    joined = np.zeros((n, n), bool)
    if n == 1:
        return joined, medoid
    np.fill_diagonal(far, np.inf)
    near = np.argsort(far, axis=1, kind="stable")[:, : min(NEAREST, n - 1)]
    # A few nodes from everywhere give the graph its long edges.
    near = np.concatenate([near, np.random.default_rng(3).integers(0, n, (n, min(8, n)))], axis=1)
    rows = np.arange(n)
    open_ = np.take_along_axis(far, near, axis=1)
    to = open_.copy()
    for _ in range(min(DEGREE, n - 1)):
        pick = open_.argmin(axis=1)
        left = np.isfinite(open_[rows, pick])
        chosen = near[rows, pick]
        joined[rows[left], chosen[left]] = True
        open_[rows, pick] = np.inf
        open_[ALPHA * far[chosen[:, None], near] <= to] = np.inf
        open_[near == chosen[:, None]] = np.inf
    joined |= joined.T
    reached = np.zeros(n, bool)
    new = reached.copy()
    new[medoid] = True
    while True:
        while new.any():
            reached |= new
            new = joined[new].any(axis=0) & ~reached
        if reached.all():
            return joined, medoid
        # Join the nearest pair of a reached node and one that isn't.
        inside, outside = np.flatnonzero(reached), np.flatnonzero(~reached)
        a, b = np.unravel_index(far[np.ix_(inside, outside)].argmin(), (len(inside), len(outside)))
        joined[inside[a], outside[b]] = joined[outside[b], inside[a]] = True
        new[outside[b]] = True


def search(queries: np.ndarray, vectors: np.ndarray, joined: np.ndarray, medoid: int, least: float, beam: int) -> np.ndarray:
    """Cosines of each query with the vectors its search visited; -2 for the others."""
    cosine = np.full((len(queries), len(vectors)), -2.0)
    seen, done = np.zeros(cosine.shape, bool), np.zeros(cosine.shape, bool)
    edges = joined.astype(np.float32)
    new = seen.copy()
    new[:, medoid] = True
    while new.any():
        rows, columns = np.nonzero(new)
        cosine[rows, columns] = np.einsum("ij,ij->i", queries[rows], vectors[columns])
        seen |= new
        bar = np.partition(cosine, -min(beam, len(vectors)), axis=1)[:, -min(beam, len(vectors))]
        expand = seen & ~done & (cosine >= np.minimum(bar, least - SLACK)[:, None])
        done |= expand
        new = (expand.astype(np.float32) @ edges > 0) & ~seen
    return cosine


def spread_out(centres: np.ndarray, most: float) -> np.ndarray:
    """The centres without those whose cosine with one kept before them is ``most`` or more."""
    kept = np.ones(len(centres), bool)
    for i in range(len(centres)):
        if kept[i]:
            kept[i + 1 :] &= centres[i + 1 :] @ centres[i] < most
    return centres[kept]


def _place(centres: np.ndarray, reach: int):
    """The ``reach`` nearest centres of each vector, nearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                piece = batch.slice(start, 1024)
                vectors = matrix(piece.column(1))
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                order = np.argsort(-(vectors @ centres.T), axis=1, kind="stable")[:, :reach]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(list(vectors)), piece.column(2), pa.array(list(order.astype(np.int64)))],
                    ["vec_id", "vector", "copies", "shards"],
                )

    return run


def _adjacency(table: pa.Table) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    joined, _ = build_graph(matrix(table["vector"]))
    return pa.table({"node": ids, "next": pa.array([ids[row] for row in joined], pa.list_(pa.int64()))})


def _found(least: float, beam: int):
    """Links that the queries of a group have with the vectors of one part of a shard."""

    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        asked, own = matrix(queries["vector"]), queries["vec_id"].to_numpy()
        order = np.argsort(members["vec_id"].to_numpy())
        ids, vectors = members["vec_id"].to_numpy()[order], matrix(members["vector"])[order] if len(order) else None
        links, roots = np.zeros(len(own), np.int64), own.copy()
        if len(order) and len(own):
            home, copies = members["home"].to_numpy(zero_copy_only=False)[order], members["copies"].to_numpy()[order]
            medoid = int((vectors @ vectors.mean(axis=0)).argmax())
            lists = [members["next"][int(i)].as_py() or [] for i in order]
            rows, to = np.repeat(np.arange(len(ids)), [len(x) for x in lists]), np.array([x for near in lists for x in near], np.int64)
            at = np.minimum(np.searchsorted(ids, to), len(ids) - 1)
            joined = np.zeros((len(ids), len(ids)), bool)
            joined[rows[ids[at] == to], at[ids[at] == to]] = True
            label = np.arange(len(ids))
            first = np.full(len(own), -1)
            for start in range(0, len(own), STEP):
                part = slice(start, start + STEP)
                near = (search(asked[part], vectors, joined, medoid, least, beam) >= least) & (ids != own[part, None])
                links[part] = near @ (home * copies)
                for q in np.flatnonzero(near.any(axis=1)):
                    # All vectors near one query are connected through it.
                    met = np.unique(label[near[q]])
                    if len(met) > 1:
                        label[np.isin(label, met)] = met[0]
                    first[start + q] = np.flatnonzero(near[q])[0]
            linked = first >= 0
            roots[linked] = ids[label[first[linked]]]
            # A vector may be joined to others only as somebody's neighbour.
            moved = label != np.arange(len(ids))
            extra = ids[moved], ids[label[moved]]
        else:
            extra = own[:0], own[:0]
        return pa.table(
            {
                "vec_id": np.concatenate([own, extra[0]]),
                "links": np.concatenate([links, np.zeros(len(extra[0]), np.int64)]),
                "root": np.concatenate([roots, extra[1]]),
            }
        )

    return run


def _recount(placed: DataFrame, least: float) -> DataFrame:
    """``vec_id, expected``: the links of the audited vectors, which are compared with all others."""
    sample = placed.orderBy(F.xxhash64("vec_id", F.lit("audit")), "vec_id").limit(AUDITED).select("vec_id", "vector").toArrow()
    own, asked = sample["vec_id"].to_numpy(), matrix(sample["vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(own), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                piece = batch.slice(start, 1024)
                near = (asked @ matrix(piece.column(1)).T >= least) & (own[:, None] != piece.column(0).to_numpy())
                links += near @ piece.column(2).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(links)], ["vec_id", "expected"])

    counts = placed.select("vec_id", "vector", "copies").mapInArrow(run, "vec_id long, expected long")
    return stored(counts.groupBy("vec_id").agg(F.sum("expected").alias("expected")).where("expected > 0"), "recounted-links")


def _share_found(found: DataFrame, recounted: DataFrame) -> float:
    """Share of the recounted links that were found: of all of them or as a mean over vectors, whichever is less."""
    links = recounted.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").fillna(0, ["links"])
    shares = links.agg(F.sum("links") / F.sum("expected"), F.avg(F.col("links") / F.col("expected"))).first()
    return 1.0 if shares[0] is None else min(shares)


def _search_all(distinct: DataFrame, total: int, least: float) -> DataFrame:
    """``vec_id, links, root``: links found for each of the ``total`` distinct vectors, and another vector of its group."""
    share = min(1.0, min(MOST_CENTRES, total / SHARD) / max(total, 1))
    sample = distinct.where(F.pmod(F.xxhash64("vec_id", F.lit("centre")), F.lit(1 << 30)) <= int(share * (1 << 30))).orderBy("vec_id").select("vector").toArrow()
    if not sample.num_rows:
        sample = distinct.limit(1).select("vector").toArrow()
    centres = matrix(sample["vector"])
    centres = spread_out(centres / np.linalg.norm(centres, axis=1, keepdims=True), least - SLACK)

    def place(reach: int) -> DataFrame:
        columns = "vec_id long, vector array<double>, copies long, shards array<long>"
        return distinct.select("vec_id", "vector", "copies").mapInArrow(_place(centres, reach), columns)

    def pieces(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("shard").agg(F.ceil(F.count("*") / (2 * SHARD * OVERLAP)).cast("long").alias(name))

    placed = stored(place(OVERLAP), "placed-vectors")
    spread = placed.select("vec_id", "vector", "copies", F.posexplode("shards").alias("turn", "shard"))
    parts = pieces(spread, "parts")
    members = spread.join(F.broadcast(parts), "shard").select(
        "*", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), (F.col("turn") == 0).alias("home")
    )
    graph = members.groupBy("shard", "part").applyInArrow(_adjacency, "node long, next array<long>")
    united = stored(graph.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("next"))).alias("next")), "vector-graph")
    recounted = _recount(placed, least)
    keys = ["shard", "part", "tile"]
    reach, beam = OVERLAP, BEAM
    while True:
        asked = (placed if reach == OVERLAP else place(reach)).select("vec_id", "vector", F.explode("shards").alias("shard"))
        # Every tile of a shard's queries meets every part of its members.
        tiles = pieces(asked, "tiles")
        indexed = members.join(F.broadcast(tiles), "shard").join(united, F.col("vec_id") == F.col("node")).select(
            "vec_id", "vector", "copies", "home", "next", "shard", "part", F.explode(F.expr("sequence(0L, tiles - 1)")).alias("tile")
        )
        queries = asked.join(F.broadcast(parts.join(tiles, "shard")), "shard").select(
            *(F.col(name).alias(name) for name in ("vec_id", "vector", "shard")),
            F.pmod(F.xxhash64("vec_id"), "tiles").alias("tile"),
            F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"),
        )
        found = stored(
            queries.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInArrow(_found(least, beam), "vec_id long, links long, root long"), "vector-links"
        )
        # A beam as wide as the table leaves nothing out.
        if beam >= total or _share_found(found, recounted) >= LEAST_FOUND:
            return found
        reach, beam = WIDER * reach, WIDER * beam

def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group those linked through others.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id in the group) and ``kept``
    (whether the row names its group). Null and zero vectors and those with null
    or non-finite components link with nothing, and others only with vectors of
    their length. Equal vectors are searched
    once and counted as many times as they occur. The search is approximate:
    it reports no links below ``least`` but may miss some, at most a tenth of
    those of a sample of the vectors.
    """
    rows = usable(vectors, id_col, vector_col).where("exists(vector, x -> x <> 0)")
    distinct = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    found = vectors.sparkSession.createDataFrame([], "vec_id long, links long, root long")
    for width, total in distinct.groupBy(F.size("vector")).count().where("count > 1").collect():
        found = found.union(_search_all(distinct.where(F.size("vector") == width), total, least))
    groups = connected_components(found.select("vec_id", "root"))
    resolved = (
        distinct.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .fillna(0, ["links"])
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    every_row = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return every_row.join(resolved, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
