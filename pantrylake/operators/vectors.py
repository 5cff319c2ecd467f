"""Helpers for fixed-length vectors, stored as `array<float>` columns in Spark and as matrix rows within a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, FloatType

from pantrylake.functions import ColumnOrName

VECTOR_TYPE = ArrayType(FloatType())

# Converts a non-empty Arrow array of vectors, or their compact encodings, to a matrix.
UnpackFn = Callable[[pa.Array], np.ndarray]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of vectors to a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def vector_sum(vector_col: str, dimensions: int) -> Column:
    """Sum a vector column element-wise. Built-in sums allow partial aggregation before the shuffle."""
    return expr(
        f"array({', '.join(f'sum({vector_col}[{i}])' for i in range(dimensions))})"
    ).cast(VECTOR_TYPE)


def unpack_vectors(packed: ColumnOrName, unpack: UnpackFn) -> Column:
    """Decode a column of packed values into vectors."""

    def unpack_batch(values: pa.Array) -> pa.Array:
        return as_lists(unpack(values))

    return arrow_udf(unpack_batch, VECTOR_TYPE)(packed)
