"""Field-based line jobs: "item quantity" totals, field-count audits, quarantine.

Lines are split into fields by ``functions.text.fields``; field 1 is the
item, field 2 the quantity (a strict 32-bit integer), further fields are
ignored. Totals are 64-bit, so they never wrap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.functions.text import fields, strict_int

# Items that the routing job sends to output 0; all others go to output 1.
DEFAULT_ROUTED_ITEMS = ("shoes", "hat")


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    return lines.withColumn("fields", fields(line)).withColumn("n_fields", F.size("fields"))


def parse_items(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``item``, ``qty`` (null when not an integer) and ``reason`` (null when valid)."""
    df = with_fields(lines, line)
    item = F.get(F.col("fields"), 0)
    qty_text = F.get(F.col("fields"), 1)
    qty = strict_int(qty_text)
    reason = (
        F.when(F.col("n_fields") < 2, F.lit("too_few_fields"))
        .when(item == "", F.lit("empty_item"))
        .when(qty.isNull(), F.lit("bad_quantity"))
    )
    return df.select("*", item.alias("item"), qty.alias("qty"), reason.alias("reason")).drop("fields")


def strict_items(lines: DataFrame, line: str = "line") -> DataFrame:
    """``item, qty`` of every line; a malformed line fails the job."""
    parsed = parse_items(lines, line)
    failure = F.raise_error(F.concat(F.lit("malformed item line: "), F.col(line)))
    return parsed.select(
        "*",
        F.when(F.col("reason").isNull(), F.col("qty")).otherwise(failure.cast("int")).alias("checked_qty"),
    ).select(*[c for c in parsed.columns if c != "qty"], F.col("checked_qty").alias("qty"))


def item_totals(items: DataFrame, by: Sequence[str] = ("item",)) -> DataFrame:
    """64-bit quantity totals per key; partial sums are combined map-side."""
    return items.groupBy(*by).agg(F.sum(F.col("qty").cast("bigint")).alias("total"))


def route_by_key(key: Column | str, routed: Sequence[str] = DEFAULT_ROUTED_ITEMS) -> Column:
    """0 for the listed keys (exact, case-sensitive), 1 for every other key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key.isin(list(routed)), F.lit(0)).otherwise(F.lit(1)).cast("int")


def field_audit(lines: DataFrame, expected: int = 2, line: str = "line") -> DataFrame:
    """One row: ``lines``, ``too_few`` and ``too_many`` against ``expected`` fields."""
    n = F.size(fields(line))
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n < expected).alias("too_few"),
        F.count_if(n > expected).alias("too_many"),
    )


def field_audit_by(lines: DataFrame, by: Sequence[str], expected: int = 2, line: str = "line") -> DataFrame:
    n = F.size(fields(line))
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n < expected).alias("too_few"),
        F.count_if(n > expected).alias("too_many"),
    )


def observed_field_audit(lines: DataFrame, name: str = "field_audit", expected: int = 2, line: str = "line"):
    """Pass ``lines`` through unchanged while counting like job counters.

    Returns ``(lines, observation)``; ``observation.get`` holds ``too_few`` and
    ``too_many`` once an action over the returned DataFrame has finished.
    """
    from pyspark.sql import Observation

    observation = Observation(name)
    n = F.size(fields(line))
    observed = lines.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n < expected).alias("too_few"),
        F.count_if(n > expected).alias("too_many"),
    )
    return observed, observation
