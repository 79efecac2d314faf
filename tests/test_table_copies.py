"""Families with settings of their own, copies of tables and tables with renamed families."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from cellwright.sinks.store import CellStore

CELL = "row_key string, family string, qualifier string, value string, seq long"


def _codecs(folder):
    """For each family, the compression of its stored files."""
    out = {}
    for path in glob.glob(f"{folder}/**/family=*/*.parquet", recursive=True):
        family = path.split("family=")[1].split("/")[0]
        out.setdefault(family, set()).add(pq.ParquetFile(path).metadata.row_group(0).column(0).compression)
    return out


@pytest.fixture
def cs(spark, scratch):
    cs = CellStore(spark, f"{scratch}/store")
    cs.create("t", {"a": {"compression": "zstd"}, "b": {}, "none": {"block_encoding": "prefix"}})
    cs.create("empty", ["f"], compression="snappy")
    cs.put("t", spark.createDataFrame([("r", "a", "", "1", 1), ("r", "a", "", "2", 2), ("r", "b", "q", "", 1)], CELL))
    return cs


def _cells(cs, table):
    return sorted(tuple(row)[:4] for row in cs.scan(table).collect())


def test_families_are_compressed_as_declared(cs):
    assert _codecs(cs.table_dir("t")) == {"a": {"ZSTD"}, "b": {"GZIP"}}


def test_an_undeclared_family_fails_whatever_the_compressions(spark, cs):
    with pytest.raises(Exception, match="not valid"):
        cs.put("t", spark.createDataFrame([("r", "x", "q", "1", 1)], CELL))


def test_copies_have_the_cells_and_settings_of_their_tables(spark, cs):
    cs.copy({"t": "t-backup", "empty": "empty-backup"})
    assert _cells(cs, "t-backup") == [("r", "a", "", "2"), ("r", "b", "q", "")]
    assert cs.describe("t-backup")["families"] == cs.describe("t")["families"]
    assert cs.describe("empty-backup")["families"] == {"f": {"compression": "snappy", "block_encoding": "diff"}}
    assert _codecs(cs.table_dir("t-backup")) == {"a": {"ZSTD"}, "b": {"GZIP"}}
    cs.put("t", spark.createDataFrame([("new", "a", "q", "1", 1)], CELL))
    cs.create("other", ["f"])
    with pytest.raises(FileExistsError):
        cs.copy({"other": "other-backup", "t": "t-backup"})
    assert len(_cells(cs, "t-backup")) == 2 and not cs.exists("other-backup")


def test_renamed_families_keep_cells_and_refuse_the_old_names(spark, cs):
    for names in ({"a": "b"}, {"a": "x", "b": "x"}, {"a": "b", "b": "a"}, {"missing": "x"}):
        with pytest.raises(ValueError):
            cs.rename_families("t", names)
    assert len(_cells(cs, "t")) == 2
    # A put to the old families arrives while the table is being recreated.
    replace = cs.replace

    def slow(*args, **kw):
        CellStore(spark, cs.root).put("t", spark.createDataFrame([("late", "a", "q", "5", 1)], CELL))
        replace(*args, **kw)

    cs.replace = slow
    cs.rename_families("t", {"a": "x", "b": "y"})
    assert _cells(cs, "t") == [("late", "x", "q", "5"), ("r", "x", "", "2"), ("r", "y", "q", "")]
    assert {name: s["compression"] for name, s in cs.describe("t")["families"].items()} == {"x": "zstd", "y": "gz", "none": "gz"}
    with pytest.raises(Exception, match="not valid"):
        cs.put("t", spark.createDataFrame([("r", "a", "q", "1", 1)], CELL))
    cs.put("t", spark.createDataFrame([("r", "x", "", "3", 3)], CELL))
    assert ("r", "x", "", "3") in _cells(cs, "t")
