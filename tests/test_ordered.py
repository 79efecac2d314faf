"""The segmented prefix scan against a plain sort-and-accumulate in Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cellwright.plans.ordered import ordered_context


@pytest.mark.parametrize("seg_bits,depth", [(1, 1), (2, 2), (16, 1)])
def test_prefix_sums_max_and_previous_row(spark, seg_bits, depth):
    rng = random.Random(seg_bits * 10 + depth)
    rows = []
    for key in ["hot", "a", "b"]:
        n = 300 if key == "hot" else rng.randint(0, 20)
        orders = rng.sample(range(0, 5000), n)
        rows += [(key, o, rng.randint(-5, 9), rng.choice([None, 1, 2, 3])) for o in orders]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint, c bigint").withColumn("m", F.col("c"))
    got = ordered_context(df, ["k"], ["o"], carry=["c"], totals={"v": "sum", "m": "max"},
                          seg_bits=seg_bits, depth=depth)
    got = {(r.k, r.o): (r.v_before, r.m_before, r.prev_c) for r in got.collect()}

    expected = {}
    for key in {r[0] for r in rows}:
        run_sum, run_max, prev = 0, None, None
        for _, o, v, c in sorted(r for r in rows if r[0] == key):
            expected[(key, o)] = (run_sum, run_max, prev)
            run_sum += v
            run_max = c if run_max is None else (run_max if c is None else max(run_max, c))
            prev = c
    assert got == expected
