"""Text outputs: key<TAB>value lines, plain or split into ordered bucket folders.

Lines are written with Spark's text writer, which neither quotes nor escapes,
and every writer refuses an existing output folder (``errorifexists``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines of an output file, at most; ``read_lines`` holds one file at a time.
FILE_LINES = 100_000


def tab_line(key: Column | str, value: Column | str | None = None) -> Column:
    """``key<TAB>value``, or the key alone when there is no value."""
    key = F.col(key) if isinstance(key, str) else key
    if value is None:
        return key
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(key, F.lit("\t"), value.cast("string"))


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row to a new folder."""
    df.select(line.alias("value")).write.mode("errorifexists").option("maxRecordsPerFile", FILE_LINES).text(path)


def write_bucketed(
    df: DataFrame,
    bucket: str,
    order: Sequence[Column | str],
    line: Column,
    path: str,
) -> None:
    """Write rows into one folder per bucket, each in ascending ``order``.

    The range partitioner splits every bucket over as many tasks as its size
    needs (a bucket is not a Spark partition); rows are sorted within each
    task, so a bucket's part files read in name order give the sorted list.
    """
    order = list(order)
    (
        df.repartitionByRange(F.col(bucket), *order)
        .sortWithinPartitions(F.col(bucket), *order)
        .select(F.col(bucket), line.alias("value"))
        .write.mode("errorifexists")
        .partitionBy(bucket)
        .option("maxRecordsPerFile", FILE_LINES)
        .text(path)
    )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The lines of bucket folders as ``value, bucket``; none if nothing was written."""
    lines = read_lines(spark, path)
    return lines if "bucket" in lines.columns else lines.withColumn("bucket", F.lit(None).cast("int"))


def read_tab_lines(
    spark: SparkSession, path: str, key: str, value: str, value_type: str = "bigint", bucketed: bool = False
) -> DataFrame:
    """Read ``key<TAB>value`` lines back, with the column ``bucket`` if they are in bucket folders."""
    raw = read_bucketed(spark, path) if bucketed else read_lines(spark, path)
    pattern = r"(?s)\A(.*)\t([^\t]*)\z"
    extra = [F.col(c) for c in raw.columns if c != "value"]
    return raw.select(
        *extra,
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).cast(value_type).alias(value),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that a writer of this module wrote, as ``value``, with the column of any bucket folders.

    Spark's text reader drops a byte-order mark at the start of a file, and ends
    lines at carriage returns too. Here only line feeds end a line, and a mark
    stays part of its word.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    buckets = [name for name in files.columns if name not in ("path", "modificationTime", "length", "content")]
    text = F.expr("substring(content, 1, length - 1)").cast("string")  # the last line feed ends a line
    return files.select(F.explode(F.split(text, "\n", -1)).alias("value"), *buckets)
