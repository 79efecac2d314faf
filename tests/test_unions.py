"""Inputs that are each read by their own rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwright.jobs import text
from cellwright.operators.inputs import Input

BLOCK = "path string, block_no long, data string, landed_at timestamp_ntz"


def _tables(spark, folder, clean, incoming):
    rows = [("/data/qty/a", 1, clean[3:], None), ("/data/qty/a", 0, clean[:3], None), ("/data/incoming/b", 0, incoming, None)]
    spark.createDataFrame(rows, BLOCK).write.parquet(f"{folder}/file_blocks.parquet")
    goods = [("hat", "head", 2.5), ("sock", "feet", None)]
    spark.createDataFrame(goods, "item string, dept string, unit_price double").write.parquet(f"{folder}/goods.parquet")


def test_ledger_has_every_item_of_any_input(spark, scratch):
    _tables(spark, scratch, "shoes 3\r\nHat +2 x\nshoes -1", "hat 5\n\nbad\nhat 1.5\r shoes 4\nshoes 2147483647\nshoes 1")
    found = sorted(map(tuple, text.item_ledger_job(spark, scratch).collect()))
    assert found == [("Hat", 2, None, None, None), ("hat", None, 5, "head", 2.5), ("shoes", 2, 2147483648, None, None), ("sock", None, None, "feet", None)]


def test_an_invalid_clean_line_fails_the_ledger(spark, scratch):
    _tables(spark, scratch, "shoes 3\nhat x", "hat 5")
    with pytest.raises(Exception, match="malformed item line: hat x"):
        text.item_ledger_job(spark, scratch).collect()


def test_each_input_has_its_own_mapper(spark, scratch):
    _tables(spark, scratch, "shoes 3\nhat 1", "hat 5")
    inputs = [
        Input("words", text.QUANTITIES, lambda lines: lines.select(F.explode(F.split("line", " ")).alias("word"))),
        Input("sizes", text.INCOMING, lambda lines: lines.select(F.length("line").alias("size"))),
        ("lines", text.INCOMING),
    ]
    found = text.multi_input_union(spark, scratch, inputs).select("source", "word", "size", "line").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        map(str, [*[("words", w, None, None) for w in ("shoes", "3", "hat", "1")], ("sizes", None, 5, None), ("lines", None, None, "hat 5")])
    )
