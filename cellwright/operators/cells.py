"""Wide-column cells: validating puts, resolving current cells, reading rows.

A store table is a sparse map from ``(row_key, family, qualifier)`` to a
value. The put log holds every write; a cell's current value is the write
with the highest ``seq``, ties going to the greatest value in binary order.
Resolution is ``max(struct(seq, value))`` per cell: an ordinary aggregate
that Spark pre-combines map-side, so a hot row with many versions shrinks in
each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.plans.joins import broadcast_if_small

CELL_KEYS = ["table_name", "row_key", "family", "qualifier"]

# Validation rules in the order they are checked; a put is quarantined with
# the first rule it breaks.
REASONS = (
    "undeclared_table",
    "null_family",
    "undeclared_family",
    "empty_row_key",
    "null_qualifier",
    "null_value",
)


def declared_families(families: DataFrame) -> DataFrame:
    """One row per declared table with the array of its families (a tiny catalog)."""
    return families.groupBy("table_name").agg(F.collect_set("family").alias("_families"))


def with_reason(puts: DataFrame, families: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule the put breaks, or null when it is valid."""
    catalog = broadcast_if_small(declared_families(families))
    joined = puts.join(catalog, "table_name", "left")
    reason = (
        F.when(F.col("_families").isNull(), F.lit(REASONS[0]))
        .when(F.col("family").isNull(), F.lit(REASONS[1]))
        .when(~F.array_contains(F.col("_families"), F.col("family")), F.lit(REASONS[2]))
        .when(F.col("row_key") == "", F.lit(REASONS[3]))
        .when(F.col("qualifier").isNull(), F.lit(REASONS[4]))
        .when(F.col("value").isNull(), F.lit(REASONS[5]))
    )
    return joined.withColumn("reason", reason).drop("_families")


def valid_puts(puts: DataFrame, families: DataFrame) -> DataFrame:
    """Puts whose table and family are declared together, with a non-empty row key
    and non-null qualifier and value. Empty qualifiers and values are valid."""
    declared = broadcast_if_small(families.select("table_name", "family").distinct())
    return puts.join(declared, ["table_name", "family"], "left_semi").where(
        (F.col("row_key") != "") & F.col("qualifier").isNotNull() & F.col("value").isNotNull()
    )


def quarantined_puts(puts: DataFrame, families: DataFrame) -> DataFrame:
    """``put_id, reason`` once per invalid put (repeated rows are copies)."""
    return with_reason(puts, families).where(F.col("reason").isNotNull()).select("put_id", "reason").distinct()


def resolve(cells: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Current cells: per key, the highest ``seq``, ties to the greatest value."""
    return (
        cells.groupBy(*keys)
        .agg(F.max(F.struct("seq", "value")).alias("_w"))
        .select(*keys, F.col("_w.value").alias("value"), F.col("_w.seq").alias("seq"))
    )


def current_cells(puts: DataFrame, families: DataFrame) -> DataFrame:
    """``table_name, row_key, family, qualifier, value, seq`` of every current cell."""
    return resolve(valid_puts(puts, families))


def table_cells(current: DataFrame, table: str) -> DataFrame:
    return current.where(F.col("table_name") == table).drop("table_name")


def row_get(cells: DataFrame, row_key: str) -> DataFrame:
    """All cells of one row key (exact match), or nothing."""
    return cells.where(F.col("row_key") == row_key)


def row_regex_filter(cells: DataFrame, pattern: str) -> DataFrame:
    """Cells of rows whose key contains a match of a Java regex.

    The match is a search anywhere in the key, case-sensitive, with ``.``
    matching line ends too (DOTALL); it is not a prefix test.
    """
    return cells.where(F.col("row_key").rlike("(?s)" + pattern))


def cell_project(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One wide row per row key: ``name -> (family, qualifier)`` cells as columns.

    Rows with any current cell appear; an absent cell is null. Each cell is
    picked by a conditional max, which Spark pre-aggregates map-side.
    """
    picks = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
        for name, (fam, qual) in columns.items()
    ]
    return cells.groupBy("row_key").agg(*picks)


def cell_flatten(wide: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Back from wide rows to one record per present cell: ``row_key, column, value``."""
    stacked = F.array(
        *[
            F.struct(F.lit(f"{fam}:{qual}").alias("column"), F.col(name).alias("value"))
            for name, (fam, qual) in columns.items()
        ]
    )
    return (
        wide.select("row_key", F.inline(stacked))
        .where(F.col("value").isNotNull())
    )


def cell_record() -> Column:
    """Printable record of one cell, without escaping."""
    return F.concat(
        F.lit("rowkey->"), F.col("row_key"),
        F.lit(",family->"), F.col("family"),
        F.lit(",qualifier->"), F.col("qualifier"),
        F.lit(",value->"), F.col("value"),
    )
