"""Tests that compare the latent space and approximate neighbor search with exact reference results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matinee.operators import latent
from matinee.operators.latent import LatentSpace
from matinee.operators.nearest.sparse import approximate_lexical_neighbors
from matinee.plans.inputs import Inputs
from matinee.sources.tables import materialize
from tests.support import collect_ranked_lists, sorted_rows, run_reference_sql, table


@pytest.fixture(scope="module", params=["sample_export", "odd_export", "empty_export"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tfidf(export) -> tuple[dict[int, int], np.ndarray]:
    """Return a mapping from movie ID to row index, and the movie-by-term TF-IDF matrix."""
    movie_ids = sorted(
        run_reference_sql("clean_movies", export)["movie_id"].to_pylist()
    )
    return to_dense_matrix(movie_ids, run_reference_sql("ngram_tfidf", export))


def to_dense_matrix(
    movie_ids: list[int], postings: pa.Table
) -> tuple[dict[int, int], np.ndarray]:
    movie_index = {movie: row for row, movie in enumerate(movie_ids)}
    term_index = {
        term: column for column, term in enumerate(set(postings["term"].to_pylist()))
    }
    matrix = np.zeros((len(movie_index), len(term_index)))
    for movie, term, weight in sorted_rows(postings):
        matrix[movie_index[movie], term_index[term]] = weight
    return movie_index, matrix


def exact_latent_space(
    matrix: np.ndarray, most_dims: int = 128
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and the pairwise cosine similarities of the projected movies."""
    num_terms = matrix.shape[1]
    dims = (
        most_dims if num_terms > most_dims else min(num_terms, max(16, num_terms - 1))
    )
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    projections = left_vectors[:, :dims] * singular_values[:dims]
    norms = np.linalg.norm(projections, axis=1, keepdims=True)
    normalized = projections / np.where(norms < 1e-6, np.inf, norms)
    return (
        np.pad(singular_values[:dims], (0, dims - len(singular_values[:dims]))),
        normalized @ normalized.T,
    )


def assert_well_formed(neighbors_by_seed: dict[int, list[tuple]]) -> None:
    for seed, neighbors in neighbors_by_seed.items():
        assert neighbors == sorted(
            neighbors, key=lambda pair: (-round(pair[1] * 1e9), pair[0])
        )
        assert (
            len({seed, *(neighbor_id for neighbor_id, _ in neighbors)})
            == len(neighbors) + 1
        )


def test_approximate_lexical_neighbors_stay_accurate_with_short_champion_lists(
    spark, sample_export
):
    vectors = Inputs(spark, sample_export).sparse_vectors()
    assert (
        max(Counter(term for row in vectors.collect() for term in row.terms).values())
        > 5 * 30
    )
    approximate = approximate_lexical_neighbors(
        vectors, None, 12, champions_per_term=30
    ).collect()
    exact = collect_ranked_lists(run_reference_sql("lexical_neighbors", sample_export))
    assert sum(sum(row.scores) for row in approximate) >= 0.9 * sum(
        sim for pairs in exact.values() for _, sim in pairs[:12]
    )


def test_fit_raises_when_components_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(latent, "HEAVY_TERMS", 1)
    monkeypatch.setattr(latent, "MOST_ITERATIONS", 1)
    postings = table(
        spark,
        "movie_id BIGINT, term STRING, weight DOUBLE",
        [(n, f"word{n}", 1.0) for n in range(9)],
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        LatentSpace.fit(materialize(postings))


def test_iteration_finds_components_not_spanned_by_top_weighted_terms(
    spark, sample_export, monkeypatch
):
    monkeypatch.setattr(latent, "HEAVY_TERMS", 60)
    monkeypatch.setattr(latent, "TILE_POSTINGS", 700)
    duplicate_title_postings = [
        (-movie, f"word{n}", 0.1) for movie in range(1, 61) for n in range(100)
    ]
    rows = (
        sorted_rows(run_reference_sql("ngram_tfidf", sample_export))
        + duplicate_title_postings
    )
    postings = materialize(
        table(spark, "movie_id BIGINT, term STRING, weight DOUBLE", rows)
    )
    _, matrix = to_dense_matrix(
        sorted({movie for movie, _, _ in rows}), postings.toArrow()
    )
    expected_singular_values, expected_cosines = exact_latent_space(
        matrix, most_dims=24
    )

    space = LatentSpace.fit(postings, most_dims=24)
    vectors = np.array(
        [
            vec
            for *_, vec in sorted_rows(
                space.project(postings.select("movie_id").distinct(), postings)
            )
        ]
    )
    components = np.array([row for _, row in sorted_rows(space.axes)])
    assert np.allclose(components.T @ components, np.eye(24), atol=1e-6)
    assert (
        np.abs(space.singular_values - expected_singular_values).max()
        < 0.005 * expected_singular_values[0]
    )
    assert np.abs(vectors @ vectors.T - expected_cosines).mean() < 0.01
