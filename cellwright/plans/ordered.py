"""Ordered prefix scans within a key, without putting a whole key in one task.

Stitching blocks of a file, numbering its lines or finding the newest write
seen so far for a cell all need, for every row, something about the rows
before it in order: the previous row's value, or a running total. A plain
window ``partitionBy(key).orderBy(order)`` does that in one task per key, so
one hot file or one hot cell would land on a single executor.

``ordered_context`` splits the order into segments of ``2**seg_bits``
consecutive order values. Rows are windowed per ``(key, segment)``, which
bounds every window partition by the segment width; each segment is then
summarised to one row, and the segment summaries are scanned per key (they
are ``2**seg_bits`` times fewer). The segment results are joined back on
``(key, segment)``. Every step is a built-in window, aggregate or equi-join,
so the plan stays in the JVM and AQE may broadcast the small segment side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max}


def ordered_context(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    totals: Mapping[str, str] | Sequence[str] = (),
    seg_bits: int = 16,
    depth: int = 1,
) -> DataFrame:
    """Add, for each row, values of the rows before it within its key.

    ``order`` lists the ordering columns; the first must be an integer and
    drives the segmentation, and the list must order rows uniquely within a
    key. For every ``c`` in ``carry`` the result has ``prev_c``: ``c`` of the
    preceding row (null for the first row). For every ``t`` in ``totals`` it has
    ``t_before``: the sum (or max, when ``totals`` maps ``t`` to ``"max"``) of
    ``t`` over all preceding rows; sums start at 0 and maxima at null.

    ``depth`` adds levels of segmentation: with depth ``d`` the top-level
    window holds one row per ``2**(d*seg_bits)`` order values of a key.
    """
    keys, order = list(keys), list(order)
    if not isinstance(totals, Mapping):
        totals = {t: "sum" for t in totals}
    if set(carry) & set(totals):
        raise ValueError("a column cannot be both carried and totalled")
    seg, first, last = f"_seg{depth}", f"_first{depth}", f"_last{depth}"
    out_cols = list(df.columns)

    # Everything below reads the rows through one shuffle on (keys, segment):
    # the segment summaries are taken from the last row of each window
    # partition rather than by a separate aggregate, which would scan again.
    data = df.withColumn(seg, F.shiftright(F.col(order[0]), seg_bits))
    w = Window.partitionBy(*keys, seg).orderBy(*order)
    whole = Window.partitionBy(*keys, seg)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # All window columns in one select, so the plan is analysed once.
    cols = [
        (F.row_number().over(w) == 1).alias(first),
        F.lead(F.lit(1)).over(w).isNull().alias(last),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
    ]
    for t, how in totals.items():
        local = _AGGS[how](t).over(before)
        cols.append((F.coalesce(local, F.lit(0)) if how == "sum" else local).alias(f"{t}_before"))
        cols.append(_AGGS[how](t).over(whole).alias(f"_segtot_{t}"))
    data = data.select("*", *cols)

    segments = data.where(F.col(last)).select(
        *keys,
        seg,
        *[F.col(c) for c in carry],
        *[F.col(f"_segtot_{t}").alias(t) for t in totals],
    )
    if depth > 1:
        seg_ctx = ordered_context(segments, keys, [seg], carry, totals, seg_bits, depth - 1)
    else:
        ws = Window.partitionBy(*keys).orderBy(seg)
        ws_before = ws.rowsBetween(Window.unboundedPreceding, -1)
        seg_ctx = segments.select(
            *keys,
            seg,
            *[F.lag(c).over(ws).alias(f"prev_{c}") for c in carry],
            *[
                (F.coalesce(F.sum(t).over(ws_before), F.lit(0)) if how == "sum" else F.max(t).over(ws_before)).alias(
                    f"{t}_before"
                )
                for t, how in totals.items()
            ],
        )
    seg_ctx = seg_ctx.select(
        *keys,
        seg,
        *[F.col(f"prev_{c}").alias(f"_sp_{c}") for c in carry],
        *[F.col(f"{t}_before").alias(f"_sb_{t}") for t in totals],
    )

    joined = data.join(seg_ctx, [*keys, seg])
    result = [F.col(c) for c in out_cols]
    for c in carry:
        result.append(F.when(F.col(first), F.col(f"_sp_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}"))
    for t, how in totals.items():
        if how == "sum":
            result.append((F.col(f"{t}_before") + F.col(f"_sb_{t}")).alias(f"{t}_before"))
        else:
            result.append(F.greatest(F.col(f"{t}_before"), F.col(f"_sb_{t}")).alias(f"{t}_before"))
    return joined.select(*result)
