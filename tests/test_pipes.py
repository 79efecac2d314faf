"""External programs: a word count through pipes equals the built-in one; failures fail."""

from __future__ import annotations

import io
import os
from types import SimpleNamespace

import pytest

from cellwright.jobs import pipes as jobs
from cellwright.operators import pipes
from cellwright.operators.programs import program_path, sum_combiner
from cellwright.operators.wordcount import text_word_count
from cellwright.sources.catalog import FILE_BLOCKS


def test_piped_word_count_equals_builtin(spark):
    lines = spark.createDataFrame([("a b a",), ("b\tc\x0bd",), ("",), ("é a",)], "line string")
    mapper = pipes.ship(spark, program_path("token_mapper.py"))
    reducer = pipes.ship(spark, program_path("sum_reducer.py"))
    out = pipes.pipe_map_reduce(lines, mapper, reducer, reducers=3)
    got = sorted(tuple(r.line.split("\t")) for r in out.collect())
    expected = sorted((r.word, str(r.cnt)) for r in text_word_count(lines, "line").collect())
    assert got == expected


def test_program_exiting_non_zero_fails_the_job(spark, scratch):
    path = os.path.join(scratch, "fails_on_purpose.py")
    with open(path, "w") as fh:
        fh.write("import sys\nsys.stdin.read()\nsys.exit(3)\n")
    name = pipes.ship(spark, path)
    lines = spark.createDataFrame([("x",)], "line string")
    with pytest.raises(Exception):
        pipes.pipe_lines(lines, name).collect()


@pytest.mark.parametrize("job, text", [("pipe_word_count_job", "hat shoes\n"), ("pipe_map_reduce", "hat 2\nshoes -1\n")])
def test_groups_get_sums_instead_of_every_line(spark, scratch, monkeypatch, job, text):
    rows = [(f"/data/{folder}/f{i}", 0, text * 500, None) for folder in ("wc", "qty") for i in range(3)]
    spark.createDataFrame(rows, FILE_BLOCKS).coalesce(1).write.parquet(f"{scratch}/file_blocks.parquet")
    counter = os.path.join(scratch, f"line_counter_{job}.py")
    with open(counter, "w") as fh:
        fh.write("import sys\nprint('lines', len(sys.stdin.readlines()), sep='\\t')\n")
    monkeypatch.setattr(jobs, "program_path", lambda name: counter if name == "sum_reducer.py" else program_path(name))
    got = sum(int(row[1]) for row in getattr(jobs, job)(spark, scratch).collect())
    assert 0 < got < 100


def test_combiner_writes_its_sums_when_their_room_is_full(monkeypatch):
    monkeypatch.setattr(sum_combiner, "ROOM", 2 * sum_combiner.ENTRY + 2)
    out = io.BytesIO()
    monkeypatch.setattr("sys.stdin", SimpleNamespace(buffer=io.BytesIO(b"a\t1\nb\t2\na\t-3\nc\t4\na\t5\n")))
    monkeypatch.setattr("sys.stdout", SimpleNamespace(buffer=out))
    sum_combiner.main()
    assert out.getvalue() == b"a\t-2\nb\t2\nc\t4\na\t5\n"
