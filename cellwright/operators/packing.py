"""Packing many small files of the block table into few archive files.

Files are laid end to end on one line, and an archive takes those that start
within half of its limit. As none of them is longer than the other half, no
archive overflows; longer files get an archive each. The place of a file on the
line is a prefix sum over buckets of files, so no task sees all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwright.operators.files import write_files
from cellwright.plans.ordered import ordered_context

#: Groups of files whose sizes are added up apart from each other.
BUCKETS = 4096


def plan_archives(files: DataFrame, limit: int) -> DataFrame:
    """``path, archive, offset, size`` for the files of ``path, size``.

    An archive of several files has at most ``limit`` bytes, and with ``T`` bytes in
    all there are at most ``1 + 2 * T / limit`` archives.
    """
    small = files.where(F.col("size") * 2 <= limit).select(
        "path", "size", F.lit(0).alias("all"), F.pmod(F.xxhash64("path"), F.lit(BUCKETS)).alias("bucket")
    )
    placed = ordered_context(small, ["all"], ["bucket", "path"], totals=["size"], seg_bits=0)
    number = F.floor(F.col("size_before") * 2 / F.lit(limit)).cast("bigint")
    packed = placed.select("path", F.format_string("pack-%012d", number).alias("archive"), "size_before", "size")
    start = F.min("size_before").over(Window.partitionBy("archive"))
    large = files.where(F.col("size") * 2 > limit)
    return packed.select("path", "archive", (F.col("size_before") - start).alias("offset"), "size").unionByName(
        large.select("path", F.concat(F.lit("file-"), F.sha2("path", 256)).alias("archive"), F.lit(0).cast("bigint").alias("offset"), "size")
    )


def write_archives(blocks: DataFrame, index: DataFrame, root: str) -> None:
    """Write every archive of ``index`` below ``root``: the exact bytes of its files, end to end."""
    placed = blocks.select("path", "block_no", "data").join(index.select("path", "archive", "offset"), "path")
    # Empty files share their offset with the next one and add nothing to it.
    write_files(placed.select(F.concat(F.lit("/"), "archive").alias("path"), "data", "offset", "block_no"), ["offset", "block_no"], root)
