"""Put-history analyses against plain Python over a small made-up put log."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cellwright.operators import history

PUTS = ("put_id bigint, table_name string, row_key string, family string, qualifier string, "
        "value string, seq bigint, loaded_at timestamp_ntz")


def _log(seed: int):
    rng = random.Random(seed)
    base = dt.datetime(2026, 11, 1)
    rows, pid = [], 0
    cells = [("t", "hot", "f", "age")] * 12 + [("t", f"r{i}", "f", "q") for i in range(6)]
    for _ in range(400):
        cell = rng.choice(cells)
        pid += 1
        at = base + dt.timedelta(microseconds=rng.randint(0, 40) * 1000)  # many equal arrival times
        rows.append((pid, *cell, rng.choice("abc"), rng.randint(0, 30), at))
    rows += rows[:5]  # redelivered puts repeat the whole row
    return rows


@pytest.mark.parametrize("seg_bits", [2, 32])
def test_late_puts_match_brute_force(spark, monkeypatch, seg_bits):
    monkeypatch.setattr(history, "ARRIVAL_SEG_BITS", seg_bits)
    rows = _log(seg_bits)
    got = sorted(tuple(r) for r in history.late_puts(spark.createDataFrame(rows, PUTS)).collect())
    expected = set()
    for p in rows:
        newer = [q[6] for q in rows if q[1:5] == p[1:5] and q[7] < p[7]]
        if newer and max(newer) > p[6]:
            expected.add((p[0], *p[1:5], p[6], max(newer)))
    assert got == sorted(expected)


def test_late_puts_with_nulls_and_copies(spark):
    """A put without an arrival time counts as the earliest; one without a full cell key is never late."""
    at = [dt.datetime(2026, 11, 1, hour) for hour in range(3)]
    rows = [
        (1, "t", "r", "f", "q", "a", 5, None), (2, "t", "r", "f", "q", "a", 3, at[1]), (2, "t", "r", "f", "q", "a", 3, at[1]),
        (3, "t", "r", "f", "q", "a", None, at[2]), (4, "t", None, "f", "q", "a", 9, at[0]), (5, "t", None, "f", "q", "a", 1, at[1]),
    ]
    puts = spark.createDataFrame(rows, PUTS)
    assert [tuple(r) for r in history.late_puts(puts).collect()] == [(2, "t", "r", "f", "q", 3, 5)]
    judged = history.late_puts(puts, keep_all=True).select("put_id", "newer_seq").collect()
    assert sorted(tuple(r) for r in judged) == [(2, 5), (2, 5), (3, 5)]


def test_late_puts_are_read_once_for_the_scan_and_once_for_the_result(spark, scratch):
    spark.createDataFrame(_log(1), PUTS).write.parquet(f"{scratch}/puts")
    late = history.late_puts(spark.read.parquet(f"{scratch}/puts"))
    late.collect()
    plan = late._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 2


@pytest.mark.parametrize("seg_bits", [2, 36])
def test_spans_of_a_cell_meet_without_gap(spark, seg_bits):
    rows = _log(seg_bits)
    expected = []
    for cell in {row[1:5] for row in rows}:
        versions = {}
        for row in rows:
            if row[1:5] == cell:
                versions[row[6]] = max(row[5], versions.get(row[6], ""))
        starts = sorted(versions)
        expected += [(*cell, seq, after, versions[seq]) for seq, after in zip(starts, [*starts[1:], None])]
    found = history.cell_history(spark.createDataFrame(rows, PUTS), seg_bits).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_write_conflicts_and_changes(spark):
    rows = _log(7)
    df = spark.createDataFrame(rows, PUTS)
    got = {tuple(r[:4]): (r.seq, r.n_values, r.winner) for r in history.write_conflicts(df).collect()}
    expected = {}
    for cell in {r[1:5] for r in rows}:
        top = max(r[6] for r in rows if r[1:5] == cell)
        values = {r[5] for r in rows if r[1:5] == cell and r[6] == top}
        if len(values) >= 2:
            expected[cell] = (top, len(values), max(values))
    assert got == expected

    t1 = dt.datetime(2026, 11, 1, 0, 0, 0, 10000)
    t2 = dt.datetime(2026, 11, 1, 0, 0, 0, 30000)

    def state(at):
        out = {}
        for r in rows:
            if r[7] <= at:
                cell = r[1:5]
                out[cell] = max(out.get(cell, (-1, "")), (r[6], r[5]))
        return {c: v[1] for c, v in out.items()}

    old, new = state(t1), state(t2)
    expected_changes = sorted((*c, old.get(c), v) for c, v in new.items() if old.get(c) != v)
    got_changes = sorted(tuple(r) for r in history.cell_changes(df, t1, t2).collect())
    assert got_changes == expected_changes
