"""Cell tables: creation, idempotent batches, generations and refusals."""

from __future__ import annotations

import pytest

from cellwright.sinks.store import CellStore

CELLS = "row_key string, family string, qualifier string, value string, seq bigint"


def test_create_put_replace_scan(spark, scratch):
    cs = CellStore(spark, f"{scratch}/store")
    cs.create("students", ["basicInfo", "moreInfo"])
    with pytest.raises(FileExistsError):
        cs.create("students", ["basicInfo"])
    first = spark.createDataFrame([("Tom", "basicInfo", "age", "27", 1), ("Tom", "moreInfo", "tel", "111", 1)], CELLS)
    second = spark.createDataFrame([("Tom", "moreInfo", "tel", "999", 2)], CELLS)
    assert cs.put("students", first, batch="1")
    cs.put("students", second, batch="2")
    # Replaying a batch changes nothing.
    assert cs.put("students", second, batch="2") == []
    got = sorted((r.qualifier, r.value) for r in cs.scan("students").collect())
    assert got == [("age", "27"), ("tel", "999")]

    cs.replace("students", cs.scan("students").where("qualifier = 'tel'"), allow_self=True)
    assert [(r.qualifier, r.value) for r in cs.scan("students").collect()] == [("tel", "999")]
    with pytest.raises(RuntimeError):
        cs.replace("students", cs.scan("students"))


def test_undeclared_family_fails(spark, scratch):
    cs = CellStore(spark, f"{scratch}/store")
    cs.create("t", ["f"])
    bad = spark.createDataFrame([("r", "g", "q", "v", 1)], CELLS)
    with pytest.raises(Exception):
        cs.put("t", bad)


def test_several_tables_in_one_pass(spark, scratch):
    from pyspark.sql import functions as F

    cs = CellStore(spark, f"{scratch}/store")
    cs.create("ix-a", ["f1"])
    cs.create("ix-b", ["f1"])
    cells = spark.createDataFrame(
        [("ix-a", "v1", "f1", "ID", "r1", 0), ("ix-b", "v2", "f1", "ID", "r2", 0)],
        "table_name string, row_key string, family string, qualifier string, value string, seq bigint",
    )
    cs.put_many(["ix-a", "ix-b"], cells, batch="1")
    cs.replace_many(["ix-a", "ix-b"], cells.withColumn("value", F.upper("value")))
    assert [r.value for r in cs.scan("ix-a").collect()] == ["R1"]
    assert [r.value for r in cs.scan("ix-b").collect()] == ["R2"]
    # The replaced generation is still on storage, untouched.
    assert cs.current_generation("ix-a") == 1
