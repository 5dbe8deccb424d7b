"""Helpers for columns of embedding vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 32

_DOT_PRODUCT_BATCH_SIZE = 250_000


def is_valid_vector(vector: str, dimensions: int = DIMENSIONS) -> Column:
    """Check that a vector has exactly `dimensions` finite values and is not the zero vector."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return (
        (F.size(vector) == dimensions) & all_finite & F.exists(vector, lambda x: x != 0)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_dot_products(left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the pairwise dot products of left and right rows, in batches of left rows sized to fit the CPU cache."""
    rows_per_batch = max(1, _DOT_PRODUCT_BATCH_SIZE // len(right))
    for start in range(0, len(left), rows_per_batch):
        yield left[start : start + rows_per_batch] @ right.T
