"""Join helpers: broadcast a side only after checking its size.

``broadcast_if_small`` reads Catalyst's size estimate of the candidate side
(the stored bytes of its files, carried through filters and aggregates; the
same measure Spark's own broadcast threshold uses) and marks it for broadcast
only when it is below a limit that leaves room for decompression. Otherwise
the join stays a shuffle join, and AQE may still switch it at run time from
the measured shuffle size. No job runs for the check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimated bytes a side may have to be shipped whole to every task.
BROADCAST_MAX_BYTES = 8 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def map_side_join(large: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner",
                  max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join without shuffling ``large`` when ``small`` is proven small enough."""
    return large.join(broadcast_if_small(small, max_bytes), on, how)


def reduce_side_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Shuffle both sides on the key and merge them (sort-merge join).

    AQE splits a key with a large share of one side over several tasks, but
    only where both sides are shuffled right below the join. A side grouped by
    the key would keep the shuffle of its aggregate instead. The key's hash is
    therefore a join key too, which no earlier shuffle has.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left, right = (side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (left, right))
    return left.join(right.hint("merge"), [*keys, "_key_hash"], how).drop("_key_hash")
