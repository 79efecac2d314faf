"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellwright.session import work_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and a result
    used several times is computed once.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``limit`` bytes, but at least one row."""
    for batch in batches:
        rows, size = batch.num_rows, max(1, batch.nbytes)
        step = max(1, min(rows, rows * limit // size)) if rows else 1
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def fresh_rows(batches: Iterator[pa.RecordBatch], *columns: int) -> Iterator[pa.RecordBatch]:
    """Leave out the rows whose values in ``columns`` an earlier row of the task had."""
    seen = set()
    for batch in batches:
        fresh = []
        for i, row in enumerate(zip(*(batch.column(c).to_pylist() for c in columns))):
            if row not in seen:
                seen.add(row)
                fresh.append(i)
        yield batch.take(pa.array(fresh, pa.int64()))


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text counts as empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of the SplitMix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))
