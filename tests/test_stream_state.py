"""Incremental block state: out-of-order arrival and replayed batches give the batch answer."""

from __future__ import annotations


import datetime as dt
import glob

from cellwright.operators import wordcount as wc
from cellwright.sinks.once import write_once
from cellwright.streaming import jobs
from cellwright.streaming.blocks import BlockStreamState
from cellwright.streaming.jobs import AUDIT_SUMMARY, WORD_SUMMARY, LatePutState

SCHEMA = "path string, block_no bigint, data string"


def test_tokens_arrive_out_of_order_and_batches_replay(spark, scratch):
    rows = [
        ("/w/a", 0, "alpha be"), ("/w/a", 1, "ta gam"), ("/w/a", 2, "ma\ndel"), ("/w/a", 5, "ta end"),
        ("/w/b", 0, "x y"), ("/w/b", 1, " z"),
    ]
    batches = [[rows[3], rows[4]], [rows[0], rows[2]], [rows[1], rows[5]]]
    state = BlockStreamState(spark, f"{scratch}/state", "tokens", WORD_SUMMARY)
    for i, batch in enumerate(batches):
        state.apply(spark.createDataFrame(batch, SCHEMA), i)
    # Replaying the last batch changes nothing.
    state.apply(spark.createDataFrame(batches[-1], SCHEMA), len(batches) - 1)
    expected = sorted(tuple(r) for r in wc.word_count(spark.createDataFrame(rows, SCHEMA)).collect())
    assert sorted(tuple(r) for r in state.result().collect()) == expected


def test_line_counts_with_a_line_end_cut_between_batches(spark, scratch):
    rows = [("/i/f", 0, "a 1\r"), ("/i/f", 1, "\nb\n"), ("/i/f", 2, "c 2 3\n")]
    state = BlockStreamState(spark, f"{scratch}/audit", "lines", AUDIT_SUMMARY)
    for i, row in enumerate(reversed(rows)):
        state.apply(spark.createDataFrame([row], SCHEMA), i)
    got = state.result().select("lines", "too_few", "too_many").collect()[0]
    assert (got.lines, got.too_few, got.too_many) == (3, 1, 1)


def test_a_batch_adds_one_file_of_edges_per_bucket(spark, scratch):
    """However many tasks read the blocks, and also where a long file is stored in parts."""
    rows = [(f"/w/{n % 9}", n, f"a{n} b c{n}") for n in range(90)]
    state = BlockStreamState(spark, f"{scratch}/state", "tokens", WORD_SUMMARY)
    blocks = spark.createDataFrame(rows, SCHEMA).repartition(10)
    state.apply(blocks, 0)
    state.apply(spark.createDataFrame([("/w/0", 1 << 16, "d e"), ("/w/0", 1, "f g")], SCHEMA), 1)
    buckets = glob.glob(f"{scratch}/state/edges/batch=0/bucket=*")
    assert 1 < len(buckets) <= 9
    assert all(len(glob.glob(f"{bucket}/*.parquet")) == 1 for bucket in buckets)
    both = [*rows, ("/w/0", 1 << 16, "d e"), ("/w/0", 1, "f g")]
    expected = sorted(tuple(r) for r in wc.word_count(spark.createDataFrame(both, SCHEMA)).collect())
    assert sorted(tuple(r) for r in state.result().collect()) == expected


def test_puts_are_late_only_after_a_strictly_earlier_arrival(spark, scratch):
    """One arrival time is spread over two batches; the last batch holds an arrival from before."""
    schema = "put_id long, table_name string, row_key string, family string, qualifier string, seq long, loaded_at timestamp_ntz"
    state = LatePutState(spark, f"{scratch}/late")
    # put_id, seq, minute of arrival
    batches = [[(1, 5, 1)], [(2, 3, 1), (3, 4, 2), (4, 9, 3)], [(5, 8, 2), (6, 8, 4), (7, 4, 0)]]
    for i, batch in enumerate([*batches, batches[-1]]):
        rows = [(n, "t", "r", "f", "q", seq, dt.datetime(2026, 12, 1, 0, minute)) for n, seq, minute in batch]
        state.apply(spark.createDataFrame(rows, schema), min(i, 2))
    assert sorted(tuple(row) for row in state.result().collect()) == [(3, 5), (6, 9)]


def test_a_batch_of_puts_is_judged_once_for_both_writes(spark, scratch, monkeypatch):
    plans = []

    def noted(df, target):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write_once(df, target)

    monkeypatch.setattr(jobs, "write_once", noted)
    schema = "put_id long, table_name string, row_key string, family string, qualifier string, seq long, loaded_at timestamp_ntz"
    puts = spark.createDataFrame([(1, "t", "r", "f", "q", 5, dt.datetime(2026, 12, 1))], schema)
    LatePutState(spark, f"{scratch}/late").apply(puts, 0)
    assert len(plans) == 2 and all("InMemoryRelation" in plan for plan in plans)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
