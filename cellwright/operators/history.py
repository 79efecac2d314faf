"""Put-history analyses: late writes, concurrent writes, changes between moments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.operators.cells import CELL_KEYS
from cellwright.plans.ordered import ordered_context

# Width of a time segment of the arrival-order scan: 2**32 microseconds,
# about 72 minutes of arrivals per window partition of one cell.
ARRIVAL_SEG_BITS = 32

# The same for versions of a cell: 2**36 microseconds of writes, about 19 hours.
VERSION_SEG_BITS = 36


def moment(value: str | dt.datetime) -> Column:
    """A wall-clock moment as a timestamp without time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def arrival_micros() -> Column:
    """``loaded_at`` in microseconds since 1970, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("loaded_at"))


def as_of(puts: DataFrame, at: str | dt.datetime) -> DataFrame:
    """Puts that had arrived by ``at`` (``loaded_at <= at``)."""
    return puts.where(F.col("loaded_at") <= moment(at))


def late_puts(valid: DataFrame, keep_all: bool = False) -> DataFrame:
    """Valid puts that arrived after a newer write to the same cell had arrived.

    For each put, the greatest ``seq`` among puts of the same cell that
    arrived strictly earlier is a running maximum in arrival order. Puts are
    first combined per (cell, arrival time), then scanned with
    ``ordered_context`` in arrival-time segments, so a hot cell with a large
    share of all writes is still spread over many tasks. With ``keep_all``
    every put is returned with its ``newer_seq`` (null when none arrived before).
    """
    micros = arrival_micros()
    # A put without an arrival time counts as the earliest of its cell. As the
    # order is never null, Spark adds no null filter to one branch of the prefix
    # scan only, and both branches read the same shuffle.
    order = F.coalesce(micros, F.lit(-(1 << 63)))
    arrivals = valid.groupBy(*CELL_KEYS, order.alias("t")).agg(F.max("seq").alias("arrived_max"))
    seen = ordered_context(
        arrivals, CELL_KEYS, ["t"], totals={"arrived_max": "max"}, seg_bits=ARRIVAL_SEG_BITS
    ).select(*CELL_KEYS, "t", F.col("arrived_max_before").alias("newer_seq"))
    flagged = valid.select("put_id", *CELL_KEYS, "seq", "loaded_at", micros.alias("t")).join(seen, [*CELL_KEYS, "t"])
    if keep_all:
        return flagged.drop("t")
    return (
        flagged.where(F.col("newer_seq") > F.col("seq"))
        .select("put_id", *CELL_KEYS, "seq", "newer_seq")
        .distinct()
    )


def cell_history(valid: DataFrame, seg_bits: int = VERSION_SEG_BITS) -> DataFrame:
    """Every version of every cell with the span of ``seq`` in which it held.

    The next version is the one before it in descending order, which
    ``ordered_context`` finds segment by segment, so a cell with very many
    versions is spread over many tasks. ``valid_to`` is null for the newest one.
    """
    versions = valid.groupBy(*CELL_KEYS, "seq").agg(F.max("value").alias("value"))
    newest_first = versions.withColumn("back", -F.col("seq"))
    spans = ordered_context(newest_first, CELL_KEYS, ["back"], carry=["seq"], seg_bits=seg_bits)
    return spans.select(*CELL_KEYS, F.col("seq").alias("valid_from"), F.col("prev_seq").alias("valid_to"), "value")


def values_at(asked: DataFrame, valid: DataFrame, cells: Mapping[str, tuple[str, str]], seg_bits: int = VERSION_SEG_BITS) -> DataFrame:
    """Add what cells of one table held at the moments that ``asked`` names.

    ``asked`` has ``row_key`` and ``seq``; ``valid`` holds the table's puts.
    ``cells`` maps each new column to a ``(family, qualifier)``. The column is the
    value of the highest ``seq`` up to the row's own, or null if there is none.

    Writes and questions are scanned together in order of ``seq``, segment by
    segment, so a row that very many ask about is spread over many tasks.
    """
    own = {name: (F.col("family") == family) & (F.col("qualifier") == qualifier) for name, (family, qualifier) in cells.items()}
    version = F.struct("seq", "value")
    writes = (
        valid.groupBy("row_key", "seq")
        .agg(*[F.max(F.when(condition, version)).alias(f"_{name}") for name, condition in own.items()])
        .where(F.coalesce(*[F.col(f"_{name}") for name in own]).isNotNull())
    )
    # No put has an empty row key, so null keys can pass as empty ones.
    questions = asked.select(F.coalesce("row_key", F.lit("")).alias("row_key"), "seq", F.lit(1).alias("_turn"), F.struct(*asked.columns).alias("_asked"))
    events = writes.withColumn("_turn", F.lit(0)).unionByName(questions, allowMissingColumns=True)
    met = ordered_context(events, ["row_key"], ["seq", "_turn", "_asked"], totals={f"_{name}": "max" for name in own}, seg_bits=seg_bits)
    return met.where("_turn = 1").select("_asked.*", *[F.col(f"_{name}_before.value").alias(name) for name in own])


def write_conflicts(valid: DataFrame) -> DataFrame:
    """Cells whose newest ``seq`` holds two or more distinct values."""
    per_seq = (
        valid.select(*CELL_KEYS, "seq", "value")
        .distinct()
        .groupBy(*CELL_KEYS, "seq")
        .agg(F.count(F.lit(1)).alias("n_values"), F.max("value").alias("winner"))
    )
    newest = per_seq.groupBy(*CELL_KEYS).agg(F.max(F.struct("seq", "n_values", "winner")).alias("_n"))
    return newest.select(*CELL_KEYS, "_n.seq", "_n.n_values", "_n.winner").where(F.col("n_values") >= 2)


def cell_changes(valid: DataFrame, t1: str | dt.datetime, t2: str | dt.datetime) -> DataFrame:
    """Cells present at ``t2`` whose value at ``t1`` was absent or different.

    Both states come out of one aggregation: each cell keeps its newest
    write among puts arrived by ``t1`` and among those arrived by ``t2``.
    """
    w = F.struct("seq", "value")
    states = valid.where(F.col("loaded_at") <= moment(t2)).groupBy(*CELL_KEYS).agg(
        F.max(F.when(F.col("loaded_at") <= moment(t1), w)).alias("_old"),
        F.max(w).alias("_new"),
    )
    return states.select(
        *CELL_KEYS, F.col("_old.value").alias("old_value"), F.col("_new.value").alias("new_value")
    ).where(F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value")))
