"""The E8 lattice, the densest sphere packing in eight dimensions (Conway and Sloane 1982).

A lattice point's coordinates have an even sum and are either all integers or all half-integers. They are stored doubled
so that they are always integers.
"""

from itertools import combinations, product

import numpy as np


def _shortest_vectors() -> np.ndarray:
    axes = 2 * np.eye(8, dtype=np.int64)
    integer = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer = [
        signs for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0
    ]
    return np.concatenate([integer, half_integer])


# Offsets from any lattice point to the 240 points with adjacent Voronoi cells, in doubled coordinates.
NEIGHBOUR_OFFSETS = _shortest_vectors()


def decode(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each eight-dimensional row, in doubled coordinates."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return (2 * np.where(is_integer_closer[:, None], integer, half_integer)).astype(
        np.int64
    )


def boundary_proximity(points: np.ndarray, decoded: np.ndarray) -> np.ndarray:
    """Score each point's proximity to the boundary with each neighbouring cell. Higher scores are closer."""
    return (2 * points - decoded).astype(np.float32) @ NEIGHBOUR_OFFSETS.T.astype(
        np.float32
    )


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round every coordinate. If the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(error[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        error[odd_rows, max_error_cols] >= 0, 1, -1
    )
    return rounded
