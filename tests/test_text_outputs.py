"""Text outputs read back as they were written, also for empty inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwright.jobs import pipes, text
from cellwright.sinks import text as sinks

BLOCK = "path string, block_no long, data string, landed_at timestamp_ntz"


@pytest.mark.parametrize("job", [text.line_parity_job, text.distinct_sort_job, text.item_totals_job, text.word_count_job])
def test_a_directory_without_lines_gives_no_rows(spark, scratch, job):
    spark.createDataFrame([], BLOCK).write.parquet(f"{scratch}/file_blocks.parquet")
    assert job(spark, scratch).collect() == []


@pytest.mark.parametrize("tasks", [1, 4, 200])
def test_a_leading_byte_order_mark_stays_part_of_its_word(spark, scratch, tasks):
    rows = [("/data/wc/a", 0, "\ufeffone two two", None), ("/data/wc/b", 0, "\ufeffone", None)]
    rows += [("/data/qty/a", 0, "\ufeffshoes 3\nshoes 4\nhat 1\n\ufeffhat 2", None)]
    spark.createDataFrame(rows, BLOCK).coalesce(1).write.parquet(f"{scratch}/file_blocks.parquet")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = [{r["word"]: r["cnt"] for r in job(spark, scratch).collect()} for job in (text.word_count_job, pipes.pipe_word_count_job)]
        totals = sorted(map(tuple, text.item_totals_job(spark, scratch).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert counts == [{"\ufeffone": 2, "two": 2}] * 2
    assert totals == [(0, "hat", 1), (0, "shoes", 4), (1, "\ufeffhat", 2), (1, "\ufeffshoes", 3)]


def test_lines_read_back_as_written(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "FILE_LINES", 3)
    lines = ["\ufeff", "", "a\rb", "\ufeff\ufeffx", "tab\t", *map(str, range(20)), ""]
    sinks.write_lines(spark.createDataFrame([(x,) for x in lines], "x string"), F.col("x"), f"{scratch}/lines")
    assert sorted(r["value"] for r in sinks.read_lines(spark, f"{scratch}/lines").collect()) == sorted(lines)
