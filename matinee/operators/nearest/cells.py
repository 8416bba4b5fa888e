"""K-means partitioning of dense vectors into cells, with probe selection and per-cell score bounds."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import to_matrix
from matinee.operators.joins import spread
from matinee.sources.tables import materialize

# The centroids are sent to every executor, so cap their total number of values (256 MB).
MAX_CENTER_VALUES = 32_000_000
# Number of vector-centroid scores a task holds in memory at a time.
SCORES_AT_A_TIME = 250_000
# Quantization levels from 0 to a query's maximum possible score, leaving headroom in an int8 for the bounds' slack.
UPPER_BOUND_LEVELS = 125


class CellStats(NamedTuple):
    """Per-cell statistics: centroid, vector count, maximum distance from the centroid and maximum vector norm."""

    centers: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    longest: np.ndarray


def partition(
    vectors: DataFrame, cell_count_fn: Callable[[int], int]
) -> tuple[CellStats, DataFrame]:
    """Cluster a non-empty, materialized table of vectors (``id``, ``vec``) and return cell statistics and assignments.

    Each assignment is a vector with its ``cell``, its distance from the centroid (``radius``) and its norm
    (``length``). ``cell_count_fn`` maps the number of vectors to the number of cells. The centroids are fitted on all
    vectors, without sampling.
    """
    vector_count, dims = vectors.selectExpr("count(*)", "max(size(vec))").first()
    cell_count = max(2, cell_count_fn(vector_count))
    if cell_count * dims > MAX_CENTER_VALUES:
        raise ValueError(
            f"The centres of {cell_count} cells in {dims} dimensions are too large to send to every executor."
        )
    k_means = KMeans(k=cell_count, initMode="random", maxIter=4, seed=0)
    centers = np.array(
        k_means.fit(
            vectors.select(array_to_vector("vec").alias("features"))
        ).clusterCenters()
    )

    def assign_cells(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        points = to_matrix(batch["vec"])
        cell = (points @ centers.T - (centers**2).sum(axis=1) / 2).argmax(axis=1)
        radius = np.linalg.norm(points - centers[cell], axis=1)
        norm = np.linalg.norm(points, axis=1)
        return {"cell": cell, "radius": radius, "length": norm}

    column_types = {"cell": "bigint", "radius": "double", "length": "double"}
    assignments = materialize(
        _with_computed_columns(vectors, assign_cells, column_types, len(centers))
    )
    stats = np.zeros((3, len(centers)))
    for cell, *cell_stats in (
        assignments.groupBy("cell")
        .agg(F.count("*"), F.max("radius"), F.max("length"))
        .collect()
    ):
        stats[:, cell] = cell_stats
    return CellStats(centers, *stats), assignments


def group_queries_by_cell(
    select_cells: Callable[[np.ndarray], np.ndarray],
    queries: np.ndarray,
    cells: CellStats,
) -> list[np.ndarray]:
    """Return, for each cell, the sorted row indices of the queries that select it.

    ``select_cells`` is called on chunks of queries and returns a query-by-cell mask.
    """
    cell_count = len(cells.centers)
    chunk_size = max(1, SCORES_AT_A_TIME // cell_count)
    flat_indices = (
        start * cell_count + np.flatnonzero(select_cells(queries[start:][:chunk_size]))
        for start in range(0, len(queries), chunk_size)
    )
    query_rows, cell_ids = np.divmod(np.concatenate(list(flat_indices)), cell_count)
    return np.split(
        query_rows[np.argsort(cell_ids, kind="stable")],
        np.bincount(cell_ids, minlength=cell_count).cumsum()[:-1],
    )


def quantized_upper_bounds(
    queries: np.ndarray, cells: CellStats
) -> Callable[[int], np.ndarray]:
    """Return a function that maps a cell to each query's upper bound from ``ceilings``, rounded up and stored as int8."""
    scales = np.maximum(
        np.linalg.norm(queries, axis=1) * cells.longest.max() / UPPER_BOUND_LEVELS,
        np.finfo(float).tiny,
    )
    levels = np.empty((len(cells.centers), len(queries)), np.int8)
    chunk_size = max(1, SCORES_AT_A_TIME // len(cells.centers))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(queries), chunk_size)
    ):
        levels[:, chunk] = np.ceil(
            ceilings(queries[chunk], cells).T / scales[chunk]
        ).clip(-127, 127)
    return lambda cell: levels[cell] * scales


def select_probe_cells(
    queries: np.ndarray, cells: CellStats, min_cells: int, min_vectors: int
) -> np.ndarray:
    """Return a query-by-cell mask of the cells to probe, taken by descending centroid score until both minimums are met."""
    # Unlike matmul, einsum gives a query the same scores regardless of its batch, so cell selection is deterministic.
    order = np.argsort(
        -np.einsum("ij,kj->ik", queries, cells.centers), axis=1, kind="stable"
    )
    sizes = cells.sizes[order]
    mask = np.empty(order.shape, dtype=bool)
    is_selected = (np.arange(order.shape[1]) < min_cells) | (
        sizes.cumsum(axis=1) - sizes < min_vectors
    )
    np.put_along_axis(mask, order, is_selected, axis=1)
    return mask


def ceilings(queries: np.ndarray, cells: CellStats) -> np.ndarray:
    """Compute, for each query and cell, an upper bound on the score of any vector in the cell.

    A cell's vectors lie in a ball around its centroid. They also lie in a spherical cap: a ball around the origin, cut
    by the hyperplane bisecting the cell's centroid and the query's highest-scoring centroid. Each region gives a
    bound, and the tighter one is used.
    """
    center_scores = queries @ cells.centers.T
    query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
    sq_norms = (cells.centers**2).sum(axis=1)
    best_cell = center_scores.argmax(axis=1)
    center_dist = np.sqrt(
        np.maximum(
            sq_norms
            + sq_norms[best_cell, None]
            - 2 * cells.centers[best_cell] @ cells.centers.T,
            0,
        )
    )
    is_separated = center_dist > 1e-3 * cells.longest
    center_dist = np.where(is_separated, center_dist, 1.0)
    plane_offset = (sq_norms - sq_norms[best_cell, None]) / (2 * center_dist)
    projection = (
        center_scores - center_scores.max(axis=1, keepdims=True)
    ) / center_dist
    rim_bound = plane_offset * projection + np.sqrt(
        np.maximum(cells.longest**2 - plane_offset**2, 0)
        * np.maximum(query_norms**2 - projection**2, 0)
    )
    cap_bound = np.where(
        is_separated & (projection * cells.longest < plane_offset * query_norms),
        rim_bound,
        query_norms * cells.longest,
    )
    return (
        np.minimum(center_scores + query_norms * cells.radii, cap_bound)
        + 1e-5 * query_norms * cells.longest
    )


def _with_computed_columns(
    rows: DataFrame,
    compute_columns: Callable,
    column_types: dict[str, str],
    cell_count: int,
) -> DataFrame:
    chunk_size = max(1, SCORES_AT_A_TIME // cell_count)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                yield pa.record_batch(
                    {
                        **{name: chunk[name] for name in chunk.column_names},
                        **compute_columns(chunk),
                    }
                )

    schema = rows.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in column_types.items()}
    ).schema
    return spread(rows, "id").mapInArrow(append_columns, schema)
