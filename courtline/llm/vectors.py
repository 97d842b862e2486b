"""Embedding columns as numpy matrices, for operators that work on batches of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(column: str) -> Column:
    return F.col(column).cast("array<double>")


def usable_rows(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values (rows x ``length``) of the vectors that can be computed with.

    Those are the vectors of that length without null, infinite or NaN entries.
    """
    right = pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False)
    rows = np.flatnonzero(right.to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(float).reshape(len(rows), length)  # null entries become NaN
    finite = np.isfinite(matrix).all(axis=1)
    return rows[finite], matrix[finite]
