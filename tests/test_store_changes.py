"""Cell tables and the jobs that keep them current, over data that changes between runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellwright.jobs import store as store_jobs
from cellwright.jobs import wordcount_tables as wt
from cellwright.operators import wordcount as wc
from cellwright.sinks.store import CellStore

CELL = "row_key string, family string, qualifier string, value string, seq long"
BLOCK = "path string, block_no long, data string, landed_at timestamp_ntz"


def _cells(spark, *rows):
    return spark.createDataFrame([(key, "f", "q", value, seq) for key, value, seq in rows], CELL)


def _scan(cs, table):
    return {row["row_key"]: row["value"] for row in cs.scan(table).collect()}


def test_puts_without_a_name_are_all_applied(spark, scratch):
    cs = CellStore(spark, f"{scratch}/store")
    cs.create("t", ["f"])
    cs.put("t", _cells(spark, ("a", "1", 1)))
    cs.put("t", _cells(spark, ("b", "2", 1)))
    assert _scan(cs, "t") == {"a": "1", "b": "2"}
    cs.replace("t", _cells(spark, ("c", "3", 1)))
    cs.put("t", _cells(spark, ("d", "4", 1)))
    assert _scan(cs, "t") == {"c": "3", "d": "4"}


def test_a_named_batch_with_new_cells_is_added_and_the_same_one_is_not(spark, scratch):
    cs = CellStore(spark, f"{scratch}/store")
    cs.create("t", ["f"])
    assert len(cs.put("t", _cells(spark, ("a", "1", 1)), batch="day")) == 1
    assert cs.put("t", _cells(spark, ("a", "1", 1)), batch="day") == []
    assert len(cs.put("t", _cells(spark, ("a", "1", 1), ("b", "2", 1)), batch="day")) == 1
    assert _scan(cs, "t") == {"a": "1", "b": "2"}


def test_a_deleted_cell_is_gone_until_it_is_put_again(spark, scratch):
    cs = CellStore(spark, f"{scratch}/store")
    cs.create("t", ["f"])
    cs.put("t", _cells(spark, ("a", "1", 1), ("b", "2", 1)))
    gone = _cells(spark, ("a", None, 2)).withColumn("table_name", F.lit("t"))
    with pytest.raises(Exception, match="not valid"):
        cs.put_many(["t"], gone)
    cs.put_many(["t"], gone, deletes=True)
    assert _scan(cs, "t") == {"b": "2"}
    cs.put("t", _cells(spark, ("a", "3", 3)))
    assert _scan(cs, "t") == {"a": "3", "b": "2"}


def test_a_large_batch_is_written_by_several_tasks(spark, scratch):
    cs = CellStore(spark, f"{scratch}/store")
    cs.create("t", ["f"])
    rows = spark.range(200_000).select(
        F.format_string("r%08d", "id").alias("row_key"), F.lit("f").alias("family"), F.lit("q").alias("qualifier"),
        F.sha2(F.col("id").cast("string"), 256).alias("value"), F.lit(1).cast("long").alias("seq"),
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        cs.put("t", rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(cs.stored("t").inputFiles()) > 1


def test_replace_can_declare_new_families(spark, scratch):
    cs = CellStore(spark, f"{scratch}/store")
    cs.create("t", ["old"])
    cs.replace("t", _cells(spark, ("a", "1", 1)), families=["f"])
    assert cs.families("t") == ["f"] and _scan(cs, "t") == {"a": "1"}
    with pytest.raises(Exception, match="not valid"):
        cs.put("t", _cells(spark, ("a", "1", 1)).withColumn("family", F.lit("old")))


def _log(spark, *pieces):
    start = dt.datetime(2026, 12, 1)
    return spark.createDataFrame([("/data/wc/log", i, text, start + dt.timedelta(hours=i)) for i, text in enumerate(pieces)], BLOCK)


def test_refreshes_of_a_growing_log_equal_a_full_count(spark, scratch):
    pieces = ["one tw", "o thr", "ee four", " four fi", "ve"]
    cs = CellStore(spark, f"{scratch}/store")
    cs.create(wt.WORDCOUNT_TABLE, ["old"])
    wt.rebuild(cs, _log(spark, *pieces[:2]), [wt.COUNT_FAMILY])
    assert _scan(cs, wt.WORDCOUNT_TABLE) == {"one": "1", "two": "1", "thr": "1"}
    for n, expected in ((3, {"three": "1", "four": "1"}), (4, {"three": "1", "four": "2", "fi": "1"}), (5, {"three": "1", "four": "2", "five": "1"})):
        for _ in range(2):  # a second refresh finds nothing new
            wt.refresh(cs, _log(spark, *pieces[:n]))
            assert _scan(cs, wt.WORDCOUNT_TABLE) == {"one": "1", "two": "1"} | expected
    wt.rebuild(cs, _log(spark, *pieces[:4]), [wt.COUNT_FAMILY])
    wt.refresh(cs, _log(spark, *pieces))
    assert _scan(cs, wt.WORDCOUNT_TABLE)["five"] == "1"


def test_a_rebuilt_index_follows_a_changed_value(spark, scratch):
    """The greatest holder of a value changes between two runs over the same store."""
    families = [("accounts", "f1", "gz", "diff")]
    root, moment = f"{scratch}/in", dt.datetime(2026, 12, 1)

    def put(n, table, value, seq):
        return (n, "accounts", table, "f1", "name", value, seq, moment)

    schema = "put_id long, table_name string, row_key string, family string, qualifier string, value string, seq long, loaded_at timestamp_ntz"
    ddl = "table_name string, family string, compression string, block_encoding string"
    for run, rows in (("1", [put(1, "a1", "ann", 1), put(2, "a2", "ann", 1)]), ("2", [put(1, "a1", "ann", 1), put(2, "a2", "ann", 1), put(3, "a2", "bob", 2)])):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}{run}/cell_puts.parquet")
        spark.createDataFrame(families, ddl).write.parquet(f"{root}{run}/store_families.parquet")
        store_jobs.secondary_index_job(spark, f"{root}{run}", store=f"{scratch}/store")
    assert _scan(CellStore(spark, f"{scratch}/store"), "accounts-name") == {"ann": "a1", "bob": "a2"}


def test_a_load_refuses_existing_tables_and_resumes_when_asked(spark, data_root, scratch):
    root, store = f"{data_root}/sf0.001", f"{scratch}/store"
    first = store_jobs.cell_store_load_job(spark, root, store=store).count()
    held = spark.read.parquet(f"{store}/_quarantine").count()
    with pytest.raises(FileExistsError):
        store_jobs.cell_store_load_job(spark, root, store=store)
    assert store_jobs.cell_store_load_job(spark, root, store=store, resume=True).count() == first
    assert spark.read.parquet(f"{store}/_quarantine").count() == held


def test_a_put_during_a_replace_stays(spark, scratch):
    cs = CellStore(spark, f"{scratch}/store")
    cs.create("t", ["f"])
    cs.put("t", _cells(spark, ("a", "1", 1), ("a", "0", 0)))
    read = cs.scan("t")
    cs.put("t", _cells(spark, ("b", "2", 1)))
    cs.replace("t", read, allow_self=True)
    assert _scan(cs, "t") == {"a": "1", "b": "2"}
    cs.put("t", _cells(spark, ("a", "3", 3)), batch="a day")
    read = cs.scan("t")
    cs.put("t", _cells(spark, ("c", "4", 1)), batch="a day")
    cs.replace("t", read, allow_self=True)
    assert _scan(cs, "t") == {"a": "3", "b": "2", "c": "4"}
    assert cs.stored("t").count() == 3
    cs.replace("t", _cells(spark, ("d", "5", 1)))
    assert _scan(cs, "t") == {"d": "5"}


def test_a_put_while_new_cells_are_written_stays(spark, scratch):
    cs = CellStore(spark, f"{scratch}/store")
    cs.create("t", ["f"])
    cs.put("t", _cells(spark, ("a", "1", 1)))
    write, during = cs._stage, [_cells(spark, ("b", "2", 1))]

    def stage(*args, **kw):
        staging = write(*args, **kw)
        if during:
            CellStore(spark, cs.root).put("t", during.pop())
        return staging

    cs._stage = stage
    cs.replace("t", _cells(spark, ("c", "3", 1)))
    assert _scan(cs, "t") == {"b": "2", "c": "3"}


def test_changed_word_counts_read_old_blocks_once_for_both_states(spark, scratch):
    old, new = dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 2)
    rows = [
        ("/a", 0, "one two th", old), ("/a", 1, "ree four", new), ("/a", 2, "", old), ("/a", 3, "teen five", old),
        ("/b", 0, "two", None), ("/b", 1, " two", new), ("/c", 0, None, old), ("/c", 1, "six six six", new),
    ]
    spark.createDataFrame(rows, BLOCK).write.parquet(f"{scratch}/blocks")
    change = wc.word_count_change(spark.read.parquet(f"{scratch}/blocks"), F.col("landed_at") > F.lit(old))
    expected = {"thteen": -1, "three": 1, "fourteen": 1, "two": 2, "six": 3}
    assert {row["word"]: row["cnt"] for row in change.collect()} == expected
    plan = change._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 3
