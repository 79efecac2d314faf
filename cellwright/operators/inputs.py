"""Several line inputs, each with its own mapper, in one job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.operators.stitch import file_lines
from cellwright.sources.blocks import directory_blocks


class Input(NamedTuple):
    """A directory of the block table, and what its ``path, line`` rows are turned into."""

    source: str
    directory: str
    mapper: Callable[[DataFrame], DataFrame] = lambda lines: lines


def mapped_union(blocks: DataFrame, inputs: Sequence[Input]) -> DataFrame:
    """All inputs' rows after their own mappers, duplicates kept, with the column ``source``.

    A column that an input's mapper doesn't give is null in its rows.
    """
    out = None
    for source, directory, mapper in inputs:
        part = mapper(file_lines(directory_blocks(blocks, directory))).select(F.lit(source).alias("source"), "*")
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
