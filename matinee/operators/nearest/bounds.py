"""Cheap upper bounds for pruning queries whose score threshold (``floors``) no vector in a target block can reach."""

import numpy as np

from matinee.operators.nearest.selection import SCORES_PER_STEP

SKETCH_AXES = 16
# Sketching is only worth its cost with at least this many queries, and if it captures this share of the block's energy.
LEAST_SKETCHED_QUERIES = 100
LEAST_SKETCHED_SHARE = 0.6

# Tolerance for floating-point error, relative to the squared norm.
_ROUNDING_TOLERANCE = 1e-10


def within_cone(
    queries: np.ndarray, floors: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return a mask of the queries that may reach their threshold.

    The bound uses the vectors' components parallel and orthogonal to their mean direction.
    """
    mean_axis = np.linalg.qr(vectors.sum(axis=0)[:, None]).Q
    parallel, orthogonal = _sketch_vectors(vectors, mean_axis).T
    corners = np.array(
        [[parallel.min(), parallel.max()], [orthogonal.max(), orthogonal.max()]]
    )
    return (_sketch_vectors(queries, mean_axis) @ corners).max(axis=1) >= floors


def within_sketch(
    queries: np.ndarray, floors: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return a mask of the queries that may reach their threshold.

    The bound uses the vectors' projections onto a few approximate principal axes, plus the residual norm.
    """
    is_candidate = np.ones(len(queries), dtype=bool)
    if len(queries) < LEAST_SKETCHED_QUERIES or min(vectors.shape) < 4 * SKETCH_AXES:
        return is_candidate
    axes = vectors[:: len(vectors) // SKETCH_AXES][:SKETCH_AXES].T
    for _ in range(2):
        axes = np.linalg.qr(vectors.T @ (vectors @ axes)).Q
    sketches = _sketch_vectors(vectors, axes)
    if np.sum(sketches[:, :-1] ** 2) > LEAST_SKETCHED_SHARE * np.sum(sketches**2):
        chunk_size = max(1, SCORES_PER_STEP // len(vectors))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(queries), chunk_size)
        ):
            is_candidate[chunk] = (
                _sketch_vectors(queries[chunk], axes) @ sketches.T
            ).max(axis=1) >= floors[chunk]
    return is_candidate


def _sketch_vectors(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto orthonormal axes and append the residual norm.

    The dot product of two sketches is an upper bound on the dot product of the original vectors.
    """
    projections = vectors @ axes
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack(
        [
            projections,
            np.sqrt(
                np.maximum(
                    sq_norms * (1 + _ROUNDING_TOLERANCE) - (projections**2).sum(axis=1),
                    0,
                )
            ),
        ]
    )
