"""Reading of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str, vector_col: str, *keep: str) -> DataFrame:
    """``vec_id, vector`` (doubles) and the columns ``keep`` of the rows that can be compared with others of their length.

    Vectors that are null or empty, or hold null or non-finite components, are
    left out.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *keep)
    return rows.where("size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity'))")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
