"""Even ranges of row keys, and rows deleted for good."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellwright.operators.history import values_at
from cellwright.operators.regions import row_regions, write_regions
from cellwright.sinks.store import CellStore

CELL = "row_key string, family string, qualifier string, value string, seq long"


def test_regions_are_even_and_sorted(spark, scratch):
    # Table a has two rows with many cells; b has fewer rows than regions.
    rows = [("a", f"r{i:03}", "f", f"q{j:03}", "v") for i in range(200) for j in range(150 if i in (20, 21) else 1 + i % 3)]
    rows += [("b", key, "f", "q", "v") for key in ("x", "y", "é")]
    cells = spark.createDataFrame(rows, "table_name string, row_key string, family string, qualifier string, value string")
    regions = row_regions(cells, 8, f"{scratch}/sizes")
    stored = write_regions(cells, regions, f"{scratch}/out")
    assert sorted(tuple(r) for r in stored.drop("region").select(cells.columns).collect()) == sorted(rows)
    held = defaultdict(list)
    for row in stored.collect():
        held[row["table_name"], row["region"]].append(row["row_key"])
    for table, total in (("a", len(rows) - 3), ("b", 3)):
        own = [keys for (name, _), keys in sorted(held.items()) if name == table]
        assert len(own) <= 16
        assert all(max(a) < min(b) for a, b in zip(own, own[1:]))
        assert all(len(keys) <= 2 * total / 8 or len(set(keys)) == 1 for keys in own)
    firsts = spark.read.parquet(f"{scratch}/out/first_keys").collect()
    assert {(r["table_name"], r["region"]): r["first_key"] for r in firsts} == {place: min(keys) for place, keys in held.items()}
    by_region = defaultdict(list)
    for file in sorted(name.removeprefix("file:") for name in stored.inputFiles()):
        found = pq.ParquetFile(file).read(["row_key", "family", "qualifier"]).to_pylist()
        by_region[file.rsplit("/", 1)[0]] += [tuple(row.values()) for row in found]
    assert len(by_region) == len(held) and all(keys == sorted(keys) for keys in by_region.values())


def test_deleted_rows_stay_hidden_from_late_writes_and_compaction(spark, scratch):
    def cells(*rows):
        return spark.createDataFrame([(key, "f", "q", value, seq) for key, value, seq in rows], CELL)

    def scan():
        return {row["row_key"]: row["value"] for row in cs.scan("t").collect()}

    cs = CellStore(spark, f"{scratch}/store")
    cs.create("t", ["f"])
    cs.put("t", cells(("a", "1", 1), ("b", "1", 1)))
    assert cs.deleted_rows("t").count() == 0
    assert cs.delete_rows("t", spark.createDataFrame([("a",), ("a",)], "row_key string"), 5)
    assert not cs.delete_rows("t", spark.createDataFrame([("b",)], "row_key string"), 5)
    assert scan() == {"b": "1"} and [tuple(r) for r in cs.deleted_rows("t").collect()] == [("a", 5)]
    cs.put("t", cells(("a", "late", 4)))
    assert scan() == {"b": "1"}
    cs.replace("t", cs.scan("t"), allow_self=True)
    cs.put("t", cells(("a", "later", 5), ("b", "2", 2)))
    assert scan() == {"b": "2"}
    cs.put("t", cells(("a", "new", 6)))
    assert scan() == {"a": "new", "b": "2"}


def test_values_at_moments_between_writes(spark):
    puts = [("u", "f", "q", "1", 10), ("u", "f", "q", "0", 10), ("u", "f", "q", "2", 20), ("u", "f", "p", "x", 15), ("w", "f", "q", "", 1)]
    asked = [(i, key, seq) for i, (key, seq) in enumerate([("u", 9), ("u", 10), ("u", 15), ("u", 25), ("u", 25), ("w", 9), ("z", 9), (None, 9), ("", 9)])]
    asked = spark.createDataFrame(asked, "i long, row_key string, seq long")
    for bits in (0, 2, 36):
        found = values_at(asked, spark.createDataFrame(puts, CELL), {"q": ("f", "q"), "p": ("f", "p")}, bits).orderBy("i")
        assert [(r["q"], r["p"]) for r in found.collect()] == [
            (None, None), ("1", None), ("1", "x"), ("2", "x"), ("2", "x"), ("", None), (None, None), (None, None), (None, None)
        ]
    assert found.where(F.col("row_key").isNull()).count() == 1
