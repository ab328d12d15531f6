"""Executor-side conversions between Arrow list columns and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType, DoubleType

VECTOR_TYPE = ArrayType(DoubleType())


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an array of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def group_values_by_row(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.Array:
    """Group `values` by row index into one list per row, preserving their order."""
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.take(order))
