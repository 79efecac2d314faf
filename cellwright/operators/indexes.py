"""Index builds over cell tables: inverted (all holders) and secondary (one key)."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The index family and qualifier of secondary-index entries.
INDEX_FAMILY = "f1"
INDEX_QUALIFIER = "ID"


def run_seq() -> Column:
    """The time of this run in microseconds, so that entries written later win, whether by a job or a stream."""
    return F.lit(time.time_ns() // 1000).cast("bigint")


def inverted_index(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """One index cell per source row holding a non-empty value: the value is the
    index row key, the source row key is both qualifier and value.

    Kept in cell form, so a popular value is many small rows, not one big one.
    """
    source = cells.where(
        (F.col("family") == family) & (F.col("qualifier") == qualifier) & (F.col("value") != "")
    )
    return source.select(
        F.col("value").alias("row_key"),
        F.lit(INDEX_FAMILY).alias("family"),
        F.col("row_key").alias("qualifier"),
        F.col("row_key").alias("value"),
    )


def inverted_list(cells: DataFrame, family: str, qualifier: str, name: str = "value") -> DataFrame:
    """List view: per value, the number of holders and all their row keys, sorted.

    ``collect_set`` is combined map-side; the list of a value is one output
    row, so its size is that of the answer itself.
    """
    source = cells.where(
        (F.col("family") == family) & (F.col("qualifier") == qualifier) & (F.col("value") != "")
    )
    return source.groupBy(F.col("value").alias(name)).agg(
        F.array_sort(F.collect_set("row_key")).alias("row_keys")
    ).select(name, F.size("row_keys").cast("bigint").alias("members"), "row_keys")


def secondary_index(cells: DataFrame, table: str, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One entry per (qualifier, non-empty value): the greatest row key holding it.

    One pass over the source serves every qualifier; ``max`` is combined
    map-side, so a value shared by many rows does not gather in one task.
    Output: ``table_name = <table>-<qualifier>, row_key = value, family, qualifier 'ID', value = row key``.
    """
    source = cells.where(
        (F.col("family") == family) & F.col("qualifier").isin(list(qualifiers)) & (F.col("value") != "")
    )
    return source.groupBy("qualifier", "value").agg(F.max("row_key").alias("kept")).select(
        F.concat(F.lit(table + "-"), F.col("qualifier")).alias("table_name"),
        F.col("value").alias("row_key"),
        F.lit(INDEX_FAMILY).alias("family"),
        F.lit(INDEX_QUALIFIER).alias("qualifier"),
        F.col("kept").alias("value"),
    )


def index_collisions(cells: DataFrame, table: str, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Values held by two or more rows, with the row the one-key index keeps."""
    source = cells.where(
        (F.col("family") == family) & F.col("qualifier").isin(list(qualifiers)) & (F.col("value") != "")
    )
    return (
        source.groupBy("qualifier", "value")
        .agg(F.count(F.lit(1)).alias("row_count"), F.max("row_key").alias("kept"))
        .where(F.col("row_count") >= 2)
        .select(
            F.concat(F.lit(table + "-"), F.col("qualifier")).alias("table_name"),
            F.col("value").alias("index_value"),
            "row_count",
            "kept",
        )
    )
