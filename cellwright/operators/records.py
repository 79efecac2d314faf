"""Record-line jobs: distinct sort with range routing, range buckets, line parity sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.functions.text import fields, strict_int, strict_long

# The parity job labels its two outputs; bucket 0 sums odd-numbered lines.
PARITY_LABELS = ("odd", "even")

# Default inclusive upper bound of bucket 0 in the distinct-sort job.
SORT_SPLIT = 10

# Default inclusive upper bounds of the range-bucket summary.
RANGE_BOUNDS = (10, 1000, 1000000)


def first_field_longs(lines: DataFrame, line: str = "line") -> DataFrame:
    """``n``: the first field of every line as a 64-bit integer; anything else fails."""
    first = F.get(fields(line), 0)
    n = strict_long(first)
    failure = F.raise_error(F.concat(F.lit("malformed record line: "), F.coalesce(F.col(line), F.lit(""))))
    return lines.select(F.when(n.isNotNull(), n).otherwise(failure.cast("bigint")).alias("n"))


def route_by_range(key: Column | str, bounds: Sequence[int]) -> Column:
    """Index of the first inclusive upper bound ``>= key``, or ``len(bounds)``."""
    key = F.col(key) if isinstance(key, str) else key
    expr = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        expr = F.when(key <= F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def distinct_sorted(values: DataFrame, bounds: Sequence[int] = (SORT_SPLIT,)) -> DataFrame:
    """Distinct ``n`` with its range ``bucket`` (the order is given by the writer)."""
    return values.select("n").distinct().select("n", route_by_range("n", bounds).alias("bucket"))


def range_bucket_counts(values: DataFrame, bounds: Sequence[int] = RANGE_BOUNDS) -> DataFrame:
    """Per non-empty bucket: distinct values, smallest and largest."""
    distinct = values.select("n").distinct()
    return (
        distinct.groupBy(route_by_range("n", bounds).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("distinct_values"),
            F.min("n").alias("min_n"),
            F.max("n").alias("max_n"),
        )
    )


def checked_line_int() -> Column:
    """The whole line as a 32-bit integer; any other line fails the job."""
    value = strict_int("line")
    failure = F.raise_error(F.concat(F.lit("line is not an integer: "), F.col("line")))
    return F.when(value.isNotNull(), value).otherwise(failure.cast("int")).cast("bigint")


def line_parity_sums(numbered: DataFrame, labels: Sequence[str] = PARITY_LABELS) -> DataFrame:
    """Sum whole-line integers of odd lines into bucket 0 and even lines into bucket 1.

    ``numbered`` has ``line_no`` and ``line``. Each line must be exactly an
    integer; anything else fails the job. A parity with no lines gives no row.
    """
    bucket = F.pmod(F.col("line_no") + 1, F.lit(2)).cast("int")
    return (
        numbered.groupBy(bucket.alias("bucket"))
        .agg(F.sum(checked_line_int()).alias("total"))
        .select(
            "bucket",
            F.when(F.col("bucket") == 0, F.lit(labels[0])).otherwise(F.lit(labels[1])).alias("label"),
            "total",
        )
    )


def parity_rows(sums: DataFrame, labels: Sequence[str] = PARITY_LABELS) -> DataFrame:
    """``odd, lines, total`` per parity into labelled buckets; empty parities give no row."""
    return sums.where(F.col("lines") > 0).select(
        F.when(F.col("odd"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("bucket"),
        F.when(F.col("odd"), F.lit(labels[0])).otherwise(F.lit(labels[1])).alias("label"),
        "total",
    )
