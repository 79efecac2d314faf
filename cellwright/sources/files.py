"""Readers for text files that live on a file system rather than in the block table.

Spark's line reader splits each file at its input splits and never reads a
line twice; lines end at LF, CR or CRLF. These adapters give the same
``path, line`` shape that the block-table jobs produce, so the line and
field operators run on either source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``path, line`` for every line of the given files or folders (hidden files skipped)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def list_directory(spark: SparkSession, directory: str) -> DataFrame:
    """``name, size`` of the data files directly in ``directory``; file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(directory)
    return files.select(F.substring_index("path", "/", -1).alias("name"), F.col("length").alias("size"))
