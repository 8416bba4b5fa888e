"""Latent semantic analysis: a truncated, uncentred SVD of the movie-by-term TF-IDF matrix X.

MLlib's SVD holds a term-by-dimension matrix on one machine, but the vocabulary grows with the catalog. Here the
axes (right singular vectors) stay in a DataFrame with one row per term and are refined by subspace iteration (Halko,
Martinsson and Tropp, 2011). The leading axes are dominated by the heavy terms, those with the highest energy (sum of
squared weights), so one iteration is usually enough when initialized from the exact solution for those terms. Only
fixed-size square matrices are collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    lengths_to_offsets,
    index_in,
    split_by_budget,
    to_matrix,
    to_vectors,
)
from matinee.functions.numbers import order_by_scores_desc
from matinee.operators.joins import cogroup_tiles
from matinee.session import run_concurrently, task_slots
from matinee.sources.tables import materialize

MOST_DIMS, LEAST_DIMS = 128, 16
HEAVY_TERMS = 1024
# Oversampling: extra exact axes, plus random axes to pick up structure outside the heavy terms.
SPARE_AXES, RANDOM_AXES = 32, 16
# Stop iterating once the relative gain in captured energy falls to this threshold.
CONVERGENCE_TOLERANCE = 0.02
MOST_ITERATIONS = 20
# Capacity of a tile: the number of postings, and the number of vectors for each of movies and terms.
TILE_POSTINGS, TILE_VECTORS = 500_000, 50_000
# Limits how many per-posting vectors are held in memory at once.
POSTINGS_PER_BATCH = 5_000
NEGLIGIBLE_ENERGY = 1e-12

_AXES_SCHEMA = "term STRING, axes ARRAY<DOUBLE>"
_GRAM_ENTRIES_SCHEMA = "place BIGINT, value DOUBLE"


@dataclass(frozen=True)
class LatentSpace:
    """Orthonormal ``axes`` (one row per term) and their ``singular_values``. ``films`` counts the movies with terms."""

    axes: DataFrame
    singular_values: np.ndarray
    films: int

    @classmethod
    def fit(cls, postings: DataFrame, most_dims: int = MOST_DIMS) -> "LatentSpace":
        """Fit the latent space to the materialized output of ``ngram_tfidf``."""
        spark = postings.sparkSession
        vocabulary = postings.groupBy("term").agg(
            F.expr("sum(weight * weight) AS energy")
        )
        num_tiles, num_terms, num_movies, heavy_terms = run_concurrently(
            spark,
            lambda: _tile_count(postings),
            vocabulary.count,
            postings.select("movie_id").distinct().count,
            vocabulary.orderBy(*order_by_scores_desc("energy", tie="term"))
            .limit(HEAVY_TERMS)
            .select("term")
            .toArrow,
        )
        dims = min(most_dims, num_terms, max(LEAST_DIMS, num_terms - 1))
        eigenvalues, heavy_axes = _leading_eigenpairs(
            _compute_heavy_gram(postings, heavy_terms, num_tiles), dims + SPARE_AXES
        )
        initial_axes = _initialize_axes(vocabulary, heavy_terms, heavy_axes)
        eigenvalues, axes = _run_subspace_iteration(
            postings, initial_axes, eigenvalues[:dims].sum(), dims, num_tiles
        )
        return cls(axes, np.sqrt(eigenvalues[:dims]), num_movies)

    def project(self, movies: DataFrame, postings: DataFrame) -> DataFrame:
        """Return each movie's L2-normalized ``vec`` of size ``dims`` and the fraction of its energy ``captured``."""
        dims = len(self.singular_values)
        schema = "movie_id BIGINT, captured DOUBLE, vec ARRAY<DOUBLE>"
        vectors = _apply_per_tile(
            postings, self.axes, _tile_count(postings), _project_and_normalize, schema
        )
        without_terms = movies.join(
            postings.select("movie_id").distinct(), "movie_id", "left_anti"
        )
        zero_vectors = without_terms.selectExpr(
            "movie_id", "0D AS captured", f"array_repeat(0D, {dims}) AS vec"
        )
        return vectors.unionByName(zero_vectors).selectExpr(
            "movie_id", f"{dims} AS dims", "captured", "vec"
        )

    def spectrum(self) -> DataFrame:
        """Return each ``component``'s singular value and the cumulative fraction of total energy captured."""
        cumulative_shares = np.minimum(
            np.cumsum(self.singular_values**2) / max(self.films, 1), 1.0
        )
        components = np.arange(1, len(cumulative_shares) + 1, dtype=np.int32)
        table = pa.table(
            {
                "component": components,
                "singular_value": self.singular_values,
                "cumulative_share": cumulative_shares,
            }
        )
        return self.axes.sparkSession.createDataFrame(table)


def _compute_heavy_gram(
    postings: DataFrame, heavy_terms: pa.Table, num_tiles: int
) -> np.ndarray:
    """Compute the Gram matrix X'X restricted to the heavy terms."""
    size = len(heavy_terms)
    term_indices = postings.sparkSession.createDataFrame(
        heavy_terms.append_column("column", pa.array(np.arange(size)))
    )

    def to_dense_matrix(rows: pa.Table) -> np.ndarray:
        movie_ids, row_indices = np.unique(
            np.asarray(rows["movie_id"]), return_inverse=True
        )
        matrix = np.zeros((len(movie_ids), size))
        matrix[row_indices, np.asarray(rows["column"])] = np.asarray(rows["weight"])
        return matrix

    def compute_tile_gram(rows: pa.Table) -> pa.Table:
        return _gram_entries(map(to_dense_matrix, _iter_movie_batches(rows)))

    tiled = _with_tile(
        postings.join(F.broadcast(term_indices), "term"), num_tiles
    ).repartitionById(num_tiles, "tile")
    return _sum_gram_entries(
        tiled.groupBy("tile").applyInArrow(compute_tile_gram, _GRAM_ENTRIES_SCHEMA),
        size,
    )


def _initialize_axes(
    vocabulary: DataFrame, heavy_terms: pa.Table, heavy_axes: np.ndarray
) -> DataFrame:
    """Concatenate the exact axes of the heavy terms with axes that assign a random sign to every other term."""
    exact_axes = F.broadcast(
        vocabulary.sparkSession.createDataFrame(
            heavy_terms.append_column("exact", to_vectors(heavy_axes))
        )
    )
    random_expr = f"transform(sequence(1, {RANDOM_AXES}), axis -> if(exact IS NULL, sign(xxhash64(term, axis)), 0D))"
    axes_expr = f"concat(coalesce(exact, array_repeat(0D, {heavy_axes.shape[1]})), {random_expr}) AS axes"
    return vocabulary.join(exact_axes, "term", "left").selectExpr("term", axes_expr)


def _run_subspace_iteration(
    postings: DataFrame, axes: DataFrame, captured: float, dims: int, num_tiles: int
) -> tuple[np.ndarray, DataFrame]:
    """Multiply the axes by X'X until the captured energy converges. Return the eigenvalues and top ``dims`` axes."""
    num_axes = dims + SPARE_AXES + RANDOM_AXES
    axes_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("axes")))).alias(
        "axes"
    )
    for _ in range(MOST_ITERATIONS):
        product = materialize(
            _apply_per_tile(postings, axes, num_tiles, _back_project, _AXES_SCHEMA)
            .groupBy("term")
            .agg(axes_sum)
        )
        eigenvalues, rotation = _rayleigh_ritz(postings, product, num_axes, num_tiles)
        captured, prev_captured = eigenvalues[:dims].sum(), captured
        if captured - prev_captured <= CONVERGENCE_TOLERANCE * captured:
            return eigenvalues, _rotate_axes(product, rotation[:, :dims])
        axes = materialize(_rotate_axes(product, rotation))
    raise ArithmeticError(
        f"The latent axes did not settle in {MOST_ITERATIONS} iterations."
    )


def _rayleigh_ritz(
    postings: DataFrame, axes: DataFrame, num_axes: int, num_tiles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values and the transform that makes the axes orthonormal and maximises the captured energy."""

    def compute_axes_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _gram_entries([to_matrix(batch["axes"])]).to_batches()

    def compute_projection_gram(rows: pa.Table, tile_axes: pa.Table) -> pa.Table:
        return _gram_entries(
            projections for _, _, projections in _project_batches(rows, tile_axes)
        )

    axes_gram, projection_gram = run_concurrently(
        axes.sparkSession,
        lambda: _sum_gram_entries(
            axes.mapInArrow(compute_axes_gram, _GRAM_ENTRIES_SCHEMA), num_axes
        ),
        lambda: _sum_gram_entries(
            _apply_per_tile(
                postings, axes, num_tiles, compute_projection_gram, _GRAM_ENTRIES_SCHEMA
            ),
            num_axes,
        ),
    )
    scale = 1 / np.sqrt(np.maximum(np.diag(axes_gram), 1e-200))
    eigenvalues, eigenvectors = np.linalg.eigh(axes_gram * np.outer(scale, scale))
    is_independent = eigenvalues > 1e-9 * eigenvalues.max()
    whitening = (
        scale[:, None]
        * eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )
    ritz_values, coefficients = _leading_eigenpairs(
        whitening.T @ projection_gram @ whitening, num_axes
    )
    return ritz_values, whitening @ coefficients


def _leading_eigenpairs(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues and their eigenvectors, zero-padded if there are fewer."""
    values, vectors = np.linalg.eigh(gram)
    values = np.maximum(values[::-1][:k], 0)
    vectors = vectors[:, ::-1][:, :k]
    padding = k - len(values)
    return np.pad(values, (0, padding)), np.pad(vectors, ((0, 0), (0, padding)))


def _rotate_axes(axes: DataFrame, rotation: np.ndarray) -> DataFrame:
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "term": batch["term"],
                    "axes": to_vectors(to_matrix(batch["axes"]) @ rotation),
                }
            )

    return axes.mapInArrow(rotate, _AXES_SCHEMA)


def _tile_count(postings: DataFrame) -> int:
    """Choose a tile count close to the minimum that capacity allows, since each tile copies the axes it uses."""
    num_postings = postings.count()
    num_tiles = max(
        task_slots(postings.sparkSession), ceil(num_postings / TILE_POSTINGS)
    )
    vector_count = F.greatest(
        F.approx_count_distinct("movie_id"),
        F.approx_count_distinct(F.xxhash64("tile", "term")),
    )
    while num_postings > num_tiles * TILE_VECTORS:
        required_tiles = (
            _with_tile(postings, num_tiles).agg(vector_count).first()[0] / TILE_VECTORS
        )
        if required_tiles <= num_tiles:
            break
        num_tiles = ceil(1.25 * required_tiles)
    return num_tiles


def _with_tile(postings: DataFrame, num_tiles: int) -> DataFrame:
    return postings.withColumn("tile", F.expr(f"pmod(hash(movie_id), {num_tiles})"))


def _apply_per_tile(
    postings: DataFrame,
    axes: DataFrame,
    num_tiles: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile's postings and the axes rows for the terms in that tile."""
    rows = _with_tile(postings.select("movie_id", "term", "weight"), num_tiles)
    # Deduplicate before the join so that even a very common term is looked up only once per tile.
    tile_axes = rows.select("tile", "term").distinct().hint("merge").join(axes, "term")
    return cogroup_tiles(rows, tile_axes, num_tiles).applyInArrow(func, schema)


def _iter_movie_batches(rows: pa.Table) -> Iterator[pa.Table]:
    """Yield a tile's rows sorted by movie and term, in batches that never split a movie."""
    rows = rows.sort_by([("movie_id", "ascending"), ("term", "ascending")])
    lengths = np.unique(rows["movie_id"], return_counts=True)[1]
    offsets = lengths_to_offsets(lengths)
    return (
        rows[offsets[batch.start] : offsets[batch.stop]]
        for batch in split_by_budget(lengths, POSTINGS_PER_BATCH)
    )


def _project_batches(
    rows: pa.Table, axes: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each batch's rows (with ``place``, the term's index in the axes), its movie ids, and X times the axes.

    Terms are summed in sorted order, so identical rows produce identical results.
    """
    matrix = to_matrix(axes["axes"])
    for batch in _iter_movie_batches(
        rows.append_column("place", pa.array(index_in(rows["term"], axes["term"])))
    ):
        term_axes = matrix[np.asarray(batch["place"])]
        yield batch, *_weighted_sums(
            np.asarray(batch["movie_id"]), np.asarray(batch["weight"]), term_axes
        )


def _back_project(rows: pa.Table, axes: pa.Table) -> pa.Table:
    """Compute one tile's contribution to X'X times the axes."""
    partial_product = np.zeros((len(axes), len(axes["axes"][0])))
    for batch, movie_ids, projections in _project_batches(rows, axes):
        posting_projections = projections[
            np.searchsorted(movie_ids, np.asarray(batch["movie_id"]))
        ]
        term_indices, sums = _weighted_sums(
            np.asarray(batch["place"]), np.asarray(batch["weight"]), posting_projections
        )
        partial_product[term_indices] += sums
    return pa.table(
        {"term": axes["term"].combine_chunks(), "axes": to_vectors(partial_product)}
    )


def _project_and_normalize(rows: pa.Table, axes: pa.Table) -> pa.Table:
    return pa.concat_tables(
        _to_unit_vectors(movie_ids, projections)
        for _, movie_ids, projections in _project_batches(rows, axes)
    )


def _to_unit_vectors(movie_ids: np.ndarray, projections: np.ndarray) -> pa.Table:
    captured = (projections**2).sum(axis=1, keepdims=True)
    vectors = np.zeros_like(projections)
    np.divide(
        projections, np.sqrt(captured), out=vectors, where=captured >= NEGLIGIBLE_ENERGY
    )
    return pa.table(
        {
            "movie_id": movie_ids,
            "captured": np.minimum(captured.ravel(), 1.0),
            "vec": to_vectors(vectors),
        }
    )


def _weighted_sums(
    keys: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the weighted sum of the vectors for each key."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    return unique_keys, np.column_stack(
        [np.bincount(key_indices, weights * column) for column in vectors.T]
    )


def _gram_entries(matrices: Iterable[np.ndarray]) -> pa.Table:
    gram = sum(matrix.T @ matrix for matrix in matrices).ravel()
    nonzero_indices = np.flatnonzero(gram)
    return pa.table({"place": nonzero_indices, "value": gram[nonzero_indices]})


def _sum_gram_entries(entries: DataFrame, size: int) -> np.ndarray:
    totals = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(size * size)
    gram[np.asarray(totals["place"])] = np.asarray(totals["value"])
    return gram.reshape(size, size)
