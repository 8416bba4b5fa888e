"""Embeddings as columns and as matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_embedding() -> Column:
    """Whether ``embedding`` has a direction: it is not null or all zero, and no component is null or not finite."""
    finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return F.coalesce(
        finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """A column of lists as a matrix of doubles. A shorter list is continued with zeros."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Non-zero rows scaled to length 1."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Between each row of one matrix and each of another, up to the rounding error of their squared lengths."""
    return (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
