"""Named jobs that run external mapper and reducer programs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.jobs.text import FREE_TEXT, QUANTITIES, _dir_lines
from cellwright.operators import pipes
from cellwright.operators.programs import program_path
from cellwright.session import work_path
from cellwright.sinks.text import read_tab_lines, write_lines


def pipe_word_count_job(spark: SparkSession, root: str, output: str | None = None,
                        reducers: int = 3) -> DataFrame:
    """Word count with an external token mapper and sum reducer in three reduce groups.

    Each mapper's counts are added up per word before they are moved, so a
    group sorts words, not every place where they stand. The reducer output (``word<TAB>count`` lines) is written to a new folder
    and read back.
    """
    output = output or work_path(spark, "pipe_word_count")
    mapper = pipes.ship(spark, program_path("token_mapper.py"))
    combiner = pipes.ship(spark, program_path("sum_combiner.py"))
    reducer = pipes.ship(spark, program_path("sum_reducer.py"))
    out = pipes.pipe_map_reduce(_dir_lines(spark, root, FREE_TEXT), mapper, reducer, reducers, combiner=combiner)
    write_lines(out, F.col("line"), output)
    return read_tab_lines(spark, output, "word", "cnt")


def pipe_map_reduce(spark: SparkSession, root: str, reducers: int = 3) -> DataFrame:
    """Item totals of the quantity files computed by external programs.

    An item mapper emits ``item<TAB>quantity`` per valid line, a combiner adds
    up each mapper's quantities, and the sum reducer totals each key; the
    result is ``key, value`` as the programs wrote it.
    """
    mapper = pipes.ship(spark, program_path("item_mapper.py"))
    combiner = pipes.ship(spark, program_path("sum_combiner.py"))
    reducer = pipes.ship(spark, program_path("sum_reducer.py"))
    out = pipes.pipe_map_reduce(_dir_lines(spark, root, QUANTITIES), mapper, reducer, reducers, combiner=combiner)
    return out.select(
        F.substring_index("line", "\t", 1).alias("key"),
        F.regexp_extract("line", r"\t(.*)\z", 1).alias("value"),
    )
