"""Write a DataFrame to a folder exactly once, atomically.

The rows go to a fresh staging folder first and are moved into place with a
directory rename. A folder that is already in place was written before (a
replayed micro-batch, a rerun after a stop) and is left as it is. Nothing
but the staging folder made by the same call is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """The Hadoop file system behind a path, used from the driver for metadata."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self.Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.Path(path)))

    def rename(self, src: str, dst: str) -> bool:
        self.fs.mkdirs(self.Path(dst).getParent())
        return bool(self.fs.rename(self.Path(src), self.Path(dst)))

    def delete_own(self, path: str) -> None:
        self.fs.delete(self.Path(path), True)


def write_once(df: DataFrame, target: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` to ``target`` unless it is already there; True when written."""
    fs = FileSystem(df.sparkSession, target)
    if fs.exists(target):
        return False
    parent = target.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    moved = fs.rename(staging, target)
    if not moved:
        # Another writer placed the same folder first; ours was only staging.
        fs.delete_own(staging)
    return moved


def stored(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` to ``target`` unless it is there already, and read it back."""
    write_once(df, target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
