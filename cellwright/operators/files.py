"""File-level jobs over the block table: listing, per-file line statistics,
repeated lines and writing files back out as exact bytes."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.operators.stitch import file_lines
from cellwright.sources.blocks import directory_blocks, file_name


def file_sizes(blocks: DataFrame) -> DataFrame:
    """``path, size, blocks``: UTF-8 bytes and block rows per file."""
    return blocks.groupBy("path").agg(
        F.sum(F.octet_length("data")).cast("bigint").alias("size"),
        F.count(F.lit(1)).alias("blocks"),
    )


def block_audit(blocks: DataFrame) -> DataFrame:
    """Per file: block count, block-number range and gaps, bytes and arrivals.

    ``gaps`` counts block numbers missing between the first and last block
    (allowed, but worth seeing); ``arrivals`` counts distinct landing times
    (1 for a file written at once, more for one that grew over time). All are
    aggregates combined map-side, so a file with a large share of all blocks
    does not gather in one task.
    """
    return blocks.groupBy("path").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.min("block_no").alias("first_block"),
        F.max("block_no").alias("last_block"),
        (F.max("block_no") - F.min("block_no") + 1 - F.count(F.lit(1))).alias("gaps"),
        F.sum(F.octet_length("data")).cast("bigint").alias("bytes"),
        F.count_distinct("landed_at").alias("arrivals"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def directory_listing(blocks: DataFrame, directory: str) -> DataFrame:
    """``name, size`` of every file directly in ``directory``, hidden ones included."""
    return (
        file_sizes(directory_blocks(blocks, directory, hidden=True))
        .select(file_name("path").alias("name"), "size")
    )


def line_stats(blocks: DataFrame) -> DataFrame:
    """Per file: bytes, lines, empty lines and the longest line in code points."""
    per_line = (
        file_lines(blocks)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("line") == "").alias("empty_lines"),
            F.max(F.length("line")).cast("bigint").alias("max_line_chars"),
        )
    )
    sizes = file_sizes(blocks)
    return sizes.join(per_line, "path", "left").select(
        "path",
        F.col("size").alias("bytes"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("empty_lines", F.lit(0)).cast("bigint").alias("empty_lines"),
        F.coalesce("max_line_chars", F.lit(0)).cast("bigint").alias("max_line_chars"),
    )


def repeated_lines(lines: DataFrame, min_count: int = 2) -> DataFrame:
    """Lines occurring at least ``min_count`` times, with their distinct files."""
    per_file = lines.groupBy("line", "path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("files"))
        .where(F.col("occurrences") >= min_count)
    )


def _write_partition(root: str):
    """Writer for one task: blocks arrive sorted by (path, block_no); each file
    is streamed to ``root + path`` block by block, never held whole."""

    def write(rows):
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        current, stream = None, None
        try:
            for row in rows:
                if row.path != current:
                    if stream is not None:
                        stream.close()
                    current = row.path
                    target = base + "/" + current.lstrip("/")
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    stream = filesystem.open_output_stream(target)
                if row.data:
                    stream.write(row.data.encode("utf-8"))
        finally:
            if stream is not None:
                stream.close()

    return write


def _as_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system that Spark finds it in."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(found).toUri().toString()
    return re.sub("^file:/+", "file:///", uri)


def write_files(rows: DataFrame, order: Sequence[str], root: str) -> None:
    """Write the texts ``data`` of each ``path`` to one file below ``root``, in ``order``, as exact UTF-8 bytes.

    Rows are hash-partitioned by path and sorted, so each task streams its files
    one after the other; a file is written by one task because it is one file.
    """
    root = _as_uri(rows.sparkSession, root)
    rows.repartition("path").sortWithinPartitions("path", *order).foreachPartition(_write_partition(root))


def reassemble_files(blocks: DataFrame, root: str) -> DataFrame:
    """Write every file of ``blocks`` below ``root`` as its exact bytes. Returns ``path, size, blocks`` per file."""
    write_files(blocks.select("path", "block_no", "data"), ["block_no"], root)
    return file_sizes(blocks)
