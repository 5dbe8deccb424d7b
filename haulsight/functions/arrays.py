"""Helpers for building Arrow arrays and grouping their rows within a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_ARRAY_BYTES = 1 << 20

# Approximate memory overhead of a small Python tuple and its elements, excluding string contents.
OBJECT_OVERHEAD_BYTES = 200


def iter_bounded_arrays(
    values: Iterable, arrow_type: pa.DataType, size_fn: Callable[..., int]
) -> Iterator[pa.Array]:
    """Yield the values in order as Arrow arrays, flushing when a batch reaches `MAX_ARRAY_BYTES` to limit memory."""
    batch, batch_bytes = [], 0
    for value in values:
        batch.append(value)
        batch_bytes += OBJECT_OVERHEAD_BYTES + size_fn(value)
        if batch_bytes >= MAX_ARRAY_BYTES:
            yield pa.array(batch, arrow_type)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.array(batch, arrow_type)


def group_indices_by_value(column: pa.ChunkedArray) -> dict:
    """Map each distinct value to its row indices in ascending order. The column must not contain nulls."""
    encoded = column.combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    index_groups = np.split(
        codes.argsort(kind="stable"), np.bincount(codes).cumsum()[:-1]
    )
    return dict(zip(encoded.dictionary.to_pylist(), index_groups))


def compute_dense_ranks(keys: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's zero-based dense rank in ascending key order, and the index of the first row of each rank."""
    ranks = np.zeros(keys.num_rows, np.int64)
    for column in keys.columns:
        encoded = column.combine_chunks().dictionary_encode()
        column_ranks = (
            pc.rank(encoded.dictionary)
            .to_numpy()
            .astype(np.int64)[encoded.indices.to_numpy()]
        )
        _, first_indices, ranks = np.unique(
            ranks * len(encoded.dictionary) + column_ranks,
            return_index=True,
            return_inverse=True,
        )
    return ranks, first_indices
