"""Vector codes against a plain Lloyd's algorithm."""

from __future__ import annotations

import hashlib

import numpy as np

from cellwright.llm import vector_codes

VECTORS = "vec_id long, embedding array<double>, label int, vector string, code string"


def lloyd(rows, parts, entries, rounds):
    """``{id: (code, error)}`` and the codebook digest of the integer vectors of ``rows``, without Spark."""
    vectors = np.array([v for _, v in rows])
    first = [min(v for i, v in rows if i == vec_id) for vec_id in sorted({i for i, _ in rows})[:entries]]
    books, codes, error = [], [], 0
    for own, book in zip(np.split(vectors, parts, axis=1), np.split(np.array(first), parts, axis=1)):
        for turn in range(rounds + 1):
            distance = ((own[:, None] - book) ** 2).sum(axis=2)
            near = distance.argmin(axis=1)
            for e in range(len(book) if turn < rounds else 0):
                if (near == e).any():
                    book[e] = own[near == e].sum(axis=0) // (near == e).sum()
        books += [str(x) for x in book.reshape(-1)]
        codes.append(near)
        error = error + distance.min(axis=1)
    code = ["".join(f"{x:02x}" for x in row) for row in np.array(codes).T]
    return sorted(zip([i for i, _ in rows], code, error.tolist())), hashlib.sha256(",".join(books).encode()).hexdigest()


def test_codes_equal_plain_lloyd_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "SLICE_MEMBERS", 20)  # several slices an owner
    rng = np.random.default_rng(4)
    # A third of the vectors is one vector; another id occurs three times, once with other components.
    same = rng.normal(size=16).tolist()
    rows = [(i, same if i % 3 == 0 else rng.normal(size=16).tolist()) for i in range(400)]
    rows += [(7, rows[7][1]), (7, [0.5] * 16), (500, [-0.1] * 16)]
    odd = [(900, None), (901, []), (902, [None] * 16), (903, [float("nan")] * 16), (904, [float("inf")] * 16)]
    table = spark.createDataFrame([(i, v, 0, "x", "y") for i, v in rows + odd], VECTORS)
    found = vector_codes.vector_codes(table, parts=4, entries=5, rounds=3, scale=100).collect()
    whole = [(i, np.floor(100 * np.array(v)).astype(int).tolist()) for i, v in rows]
    expected, digest = lloyd(whole, 4, 5, 3)
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in found) == expected
    assert {r["codebook"] for r in found} == {digest}


def test_lengths_have_codebooks_of_their_own_and_large_components_stay_exact(spark):
    long = [(i, [float(i * x) for x in range(8)]) for i in range(6)]
    short = [(i, [float(i), 1.0]) for i in range(10, 14)]
    large = [(i, [3e7 * i, -3e7 * i, 1.0]) for i in range(20, 29)]
    table = spark.createDataFrame([(i, v, 0, "x", "y") for i, v in long + short + large], VECTORS)
    found = vector_codes.vector_codes(table, parts=1, entries=3, rounds=4, scale=1).collect()
    for rows in (long, short, large):
        ids = {i for i, _ in rows}
        expected, digest = lloyd([(i, [int(x) for x in v]) for i, v in rows], 1, 3, 4)
        assert sorted((r["vec_id"], r["code"], r["error"]) for r in found if r["vec_id"] in ids) == expected
        assert {r["codebook"] for r in found if r["vec_id"] in ids} == {digest}


def test_empty_table_gives_no_codes(spark):
    assert vector_codes.vector_codes(spark.createDataFrame([], VECTORS), keep=["label"]).collect() == []
