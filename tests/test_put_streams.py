"""Streams of puts: hourly activity, and an index that a job began and a stream carries on."""

from __future__ import annotations

import datetime as dt
import random

from cellwright.jobs import store as store_jobs
from cellwright.sinks.store import CellStore
from cellwright.streaming import jobs as streams
from cellwright.streaming.activity import WriteActivity

PUTS = "put_id bigint, table_name string, row_key string, family string, qualifier string, value string, seq bigint, loaded_at timestamp_ntz"
FAMILIES = "table_name string, family string, compression string, block_encoding string"
EPOCH = dt.datetime(1970, 1, 1)


def _micros(at):
    return (at - EPOCH) // dt.timedelta(microseconds=1)


def test_activity_counts_each_write_once_in_its_own_hour(spark, scratch):
    rng = random.Random(2)
    start, rows = dt.datetime(2026, 11, 1, 22, 30), []
    for i in range(300):
        written = start + dt.timedelta(minutes=rng.randrange(300))
        table, family = rng.choice([("t", "f"), ("t", "F"), ("other", "f")])
        arrived = written + dt.timedelta(seconds=rng.choice([1, 50, 90_000]))
        rows.append((i, table, rng.choice(["r", "r", ""]), family, rng.choice(["q", None]), "v", _micros(written), arrived))
    sent = rows + rng.choices(rows, k=100)  # delivered again, often in a later batch
    rng.shuffle(sent)
    families = spark.createDataFrame([("t", "f", "gz", "diff")], FAMILIES)
    for batches in (1, 4):
        state = WriteActivity(spark, f"{scratch}/{batches}")
        parts = [sent[i::batches] for i in range(batches)]
        for number, part in [*enumerate(parts), (batches - 1, parts[-1])]:  # the last one is replayed
            state.apply(spark.createDataFrame(part, PUTS), families, number)
        expected = {}
        for _, table, key, family, qualifier, _, seq, arrived in rows:
            hour = EPOCH + dt.timedelta(hours=seq // 3_600_000_000)
            writes, invalid, delay = expected.get((table, hour), (0, 0, 0))
            bad = (table, family) != ("t", "f") or not key or qualifier is None
            expected[table, hour] = writes + 1, invalid + bad, max(delay, _micros(arrived) - seq)
        found = {(r["table_name"], r["hour"]): (r["writes"], r["invalid"], r["max_delay"]) for r in state.result().collect()}
        assert found == expected


def test_a_stream_repoints_entries_that_a_job_wrote(spark, scratch):
    at = dt.datetime(2026, 12, 1)
    spark.createDataFrame([(1, "accounts", "a1", "f1", "name", "ann", 1, at)], PUTS).write.parquet(f"{scratch}/cell_puts.parquet")
    declared = [(table, "f1", "gz", "diff") for table in ("accounts", "accounts-name", "accounts-city")]
    families = spark.createDataFrame(declared, FAMILIES)
    families.write.parquet(f"{scratch}/store_families.parquet")
    store_jobs.secondary_index_job(spark, scratch, f"{scratch}/store")
    CellStore(spark, f"{scratch}/store").create("accounts", ["f1"])
    spark.createDataFrame([(2, "accounts", "a2", "f1", "name", "ann", 2, at)], PUTS).write.parquet(f"{scratch}/arriving")
    query = streams.stream_secondary_index(
        spark.readStream.schema(PUTS).parquet(f"{scratch}/arriving"), families, f"{scratch}/store", f"{scratch}/ckpt", "accounts", "f1", ("name", "city")
    )
    query.processAllAvailable()
    query.stop()
    assert [(r["row_key"], r["value"]) for r in CellStore(spark, f"{scratch}/store").scan("accounts-name").collect()] == [("ann", "a2")]


def test_an_index_stream_reads_each_batch_once_and_repoints_moved_values(spark, scratch):
    def put(number, key, value, qualifier="name", family="f1"):
        return number, "accounts", key, family, qualifier, value, number, dt.datetime(2026, 12, 1)

    families = spark.createDataFrame([(table, "f1", "gz", "diff") for table in ("accounts", "accounts-name", "accounts-city")], FAMILIES)
    cs = CellStore(spark, f"{scratch}/store")
    for table in ("accounts", "accounts-name", "accounts-city"):
        cs.create(table, ["f1"])
    batches = [
        ([put(1, "a1", "ann"), put(2, "a2", "ann"), put(2, "a2", "ann"), put(3, "a3", "eve"), put(4, "a4", None), put(5, None, "ida")], {"ann": "a2", "eve": "a3"}),
        ([put(6, "a2", "bob"), put(7, "a3", ""), put(8, "a1", "ann"), put(9, "a5", "joe", None), put(10, "a5", "joe", "name", None)], {"ann": "a1", "bob": "a2"}),
    ]
    spark.createDataFrame([], PUTS).write.parquet(f"{scratch}/arriving")
    query = streams.stream_secondary_index(
        spark.readStream.schema(PUTS).parquet(f"{scratch}/arriving"), families, f"{scratch}/store", f"{scratch}/ckpt", "accounts", "f1", ("name", "city")
    )
    for rows, expected in batches:
        spark.createDataFrame(rows, PUTS).coalesce(1).write.mode("append").parquet(f"{scratch}/arriving")
        query.processAllAvailable()
        assert {r["row_key"]: r["value"] for r in cs.scan("accounts-name").collect()} == expected
    read = sum(progress["numInputRows"] for progress in query.recentProgress)
    query.stop()
    assert read == sum(len(rows) for rows, _ in batches)
