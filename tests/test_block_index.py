"""The block index and the lines read through it, against whole texts cut at random."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cellwright.jobs import text
from cellwright.operators.block_index import block_facts, index_blocks, indexed_lines

BLOCK = "path string, block_no long, data string, landed_at timestamp_ntz"
LINE_END, TOKEN = re.compile("\r\n|\r|\n"), re.compile("[^ \t\n\r\f]+")


def cut_texts(seed):
    """Made-up texts of words and every kind of line end, and their blocks in odd order, some of them empty."""
    rng = random.Random(seed)
    pool = ["ab", "Zé", "日本", "\x0b", "﻿", " ", "\t", "\f", "\n", "\r", "\r\n", "\r\r\n", "long" * 9]
    texts = {f"/data/wc/f{i}": "".join(rng.choices(pool, k=rng.randrange(50))) for i in range(25)}
    texts |= {"/data/wc/empty": "", "/data/wc/cr": "a\r\n\r\nb\r", "/data/qty/_hidden": "x y"}
    rows = []
    for path, whole in texts.items():
        cuts = sorted(rng.choices(range(len(whole) + 1), k=rng.randrange(9)))
        number = rng.randrange(5)
        for a, b in zip([0, *cuts], [*cuts, len(whole)]):
            rows.append((path, number, whole[a:b], None))
            number += rng.randrange(1, 30)
    rng.shuffle(rows)
    return texts, rows


@pytest.mark.parametrize("seed,seg_bits", [(1, 16), (2, 3), (3, 1)])
def test_index_counts_what_starts_in_each_block(spark, seed, seg_bits):
    _, rows = cut_texts(seed)
    found = index_blocks(block_facts(spark.createDataFrame(rows, BLOCK)), seg_bits).drop("split_line_end", "split_token")
    expected = []
    for path in {row[0] for row in rows}:
        before, text_before = (0, 0, 0), ""
        for _, number, data, _ in sorted(row[:3] + ("",) for row in rows if row[0] == path):
            text_before += data
            upto = (len(text_before.encode()), len(LINE_END.findall(text_before)), len(TOKEN.findall(text_before)))
            expected.append((path, number, *(b - a for a, b in zip(before, upto)), *before))
            before = upto
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("seed", [4, 5])
def test_lines_of_a_stored_index(spark, scratch, seed):
    texts, rows = cut_texts(seed)
    spark.createDataFrame(rows, BLOCK).write.parquet(f"{scratch}/file_blocks.parquet")
    text.block_index(spark, scratch, f"{scratch}/index")
    expected = []
    for path, whole in texts.items():
        start = 0
        for number, end in enumerate([*LINE_END.finditer(whole), None], 1):
            line = whole[start : end.start() if end else None]
            if path.startswith("/data/wc/") and (end or line):
                expected.append((path, number, len(whole[:start].encode()), line))
            start = end.end() if end else start
    by_offset = text.text_scan(spark, scratch, index=f"{scratch}/index")
    numbered = text.numbered_line_scan(spark, scratch, index=f"{scratch}/index")
    assert sorted(map(tuple, by_offset.collect())) == sorted((p, o, line) for p, _, o, line in expected)
    assert sorted(map(tuple, numbered.collect())) == sorted((p, n, line) for p, n, _, line in expected)
    assert by_offset.count() == text.text_scan(spark, scratch).count()


def test_lines_are_placed_without_a_window(spark):
    blocks = spark.createDataFrame([], BLOCK)
    index = index_blocks(block_facts(blocks)).where(F.lit(True))
    index = spark.createDataFrame([], index.schema)
    plan = indexed_lines(blocks, index)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
