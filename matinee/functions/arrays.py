"""Helpers for converting between Arrow columns and NumPy arrays inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return to_lists(pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))


def to_lists(values: pa.Array, lengths: ArrayLike) -> pa.Array:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_budget(costs: np.ndarray, budget: int) -> list[slice]:
    """Split items into consecutive slices that each cost at most ``budget``, excluding the slice's last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(costs)])]


def index_in(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is not found."""
    return np.asarray(
        pc.index_in(values, value_set).fill_null(len(value_set)), dtype=np.int64
    )
