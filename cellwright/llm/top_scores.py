"""Exact top-k search by inner product, without random access.

Every component of the candidates is kept as a sorted list. A query reads all
lists from their best end, in step. What it has read bounds every candidate's
score from below (unread components at their worst) and from above (unread
components no better than the last one read). Reading stops once few candidates
can still be among the best k; their final scores are then resolved.

Queries meet candidates in blocks of bounded size, and the best of all blocks
are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwright.llm.vectors import matrix, usable

CANDIDATES, QUERIES = 8192, 2048
#: Contenders whose final scores are resolved one by one.
FEW = 64
#: Queries read side by side.
STEP = 256


def best_of_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, and the ids and scores of its ``k`` best candidates, ties to smaller ids."""
    if not len(vectors) or not len(queries):
        return []
    up = np.sort(vectors, axis=0)
    low, high = up[0], up[-1]
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    out, todo, depth = [], np.arange(len(queries)), max(1, len(vectors) // 4)

    def resolve(q: int, contenders: np.ndarray) -> None:
        contenders = contenders[ids[contenders] != own[q]]
        scores = vectors[contenders] @ queries[q]
        order = np.lexsort((ids[contenders], -scores))[:k]
        out.append((q, ids[contenders][order], scores[order]))

    while len(todo):
        if depth >= len(vectors):  # the lists are read to their ends
            scores = vectors @ queries[todo].T
            least = np.partition(scores, -min(k + 1, len(vectors)), axis=0)[-min(k + 1, len(vectors))]
            for i, q in enumerate(todo):
                resolve(q, np.flatnonzero(scores[:, i] >= least[i]))
            break
        # The last value read of every list, from the top for positive and from the bottom for negative weights.
        top, bottom = up[-depth], up[depth - 1]
        lower = np.where(vectors >= top, vectors, low) @ plus[todo].T + np.where(vectors <= bottom, vectors, high) @ minus[todo].T
        upper = np.maximum(vectors, top) @ plus[todo].T + np.minimum(vectors, bottom) @ minus[todo].T
        # One more than k, as a query may meet itself.
        least = np.partition(lower, -min(k + 1, len(vectors)), axis=0)[-min(k + 1, len(vectors))]
        open_ = upper >= least
        few = open_.sum(axis=0) <= max(FEW, k + 1)
        for i in np.flatnonzero(few):
            resolve(todo[i], np.flatnonzero(open_[:, i]))
        todo, depth = todo[~few], depth * 2
    return out


def _block(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        vectors, ids = matrix(candidates["vector"]), candidates["vec_id"].to_numpy()
        asked, own = matrix(queries["vector"]), queries["vec_id"].to_numpy()
        # So many that k partners are left when rows with the same id are taken as one.
        most = k + len(ids) - len(np.unique(ids))
        found = []
        for start in range(0, len(own), STEP):
            part = slice(start, start + STEP)
            found += [(own[part][q], i, s) for q, i, s in best_of_block(asked[part], own[part], vectors, ids, most)]
        return pa.table(
            {
                "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                "vec_id": pa.array(np.concatenate([ids[:0], *(i for _, i, _ in found)]).astype(np.int64)),
                "score": pa.array(np.concatenate([np.empty(0), *(s for _, _, s in found)]).astype(np.int64)),
            }
        )

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects (a condition on ``vec_id``), the ``k`` best of all other rows.

    Components are scaled and rounded down to integers, so scores are exact.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``; ties go to the smaller
    id. A query has fewer rows if there are fewer candidates. Null vectors,
    and those with null or non-finite components, take no part; others meet
    only vectors of their length. Rows that
    repeat an id are one partner, ranked once by their best score, and never for
    that same id.
    """
    rows = usable(vectors, id_col, vector_col).select("vec_id", F.expr(f"transform(vector, x -> floor({scale} * x))").alias("vector")).distinct()
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, groups = -(-total // CANDIDATES) or 1, -(-asked // QUERIES) or 1
    hashed, keys = F.xxhash64("vec_id"), [F.size("vector"), F.col("q").cast("long"), F.col("c").cast("long")]
    queries = rows.where(is_query).select(
        "vec_id", "vector", F.pmod(hashed, F.lit(groups)).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("c")
    )
    candidates = rows.select(
        "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("q"), F.pmod(hashed, F.lit(blocks)).alias("c")
    )
    found = (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInArrow(_block(k), "query_id long, vec_id long, score long")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
