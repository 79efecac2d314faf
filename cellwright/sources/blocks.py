"""Selecting files of the block table.

The block table holds a whole file system: one row per block, keyed by
``(path, block_no)``. A directory is a path prefix; directories are flat.
Names starting with ``_`` (job markers) or ``.`` (checksums) are hidden and
are not input to the text jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_directory(directory: str) -> str:
    return directory if directory.endswith("/") else directory + "/"


def file_name(path: Column | str = "path") -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def is_hidden(path: Column | str = "path") -> Column:
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


def in_directory(directory: str) -> Column:
    """Paths directly inside ``directory`` (no recursion).

    ``startswith`` reaches the parquet reader as a pushed filter, so row
    groups of other directories are skipped.
    """
    prefix = as_directory(directory)
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return F.col("path").startswith(prefix) & ~rest.contains("/") & (F.length(rest) > 0)


def directory_blocks(blocks: DataFrame, directory: str, hidden: bool = False) -> DataFrame:
    """Blocks of the files directly in ``directory``; hidden files only when asked."""
    selected = blocks.where(in_directory(directory))
    if not hidden:
        selected = selected.where(~is_hidden())
    return selected


def visible_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks of every file whose name is not hidden, in any directory."""
    return blocks.where(~is_hidden())
