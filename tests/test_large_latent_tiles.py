"""Tests that fitting the latent model uses as few tiles as possible and little memory per tile."""

import tracemalloc

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import to_matrix, to_vectors
from matinee.operators import latent
from matinee.session import task_slots


def test_back_project_does_not_allocate_a_vector_per_posting():
    rng = np.random.default_rng(0)
    terms = np.array([f"word{i}" for i in range(100)])
    matrix = rng.random((6000, 100)) * (rng.random((6000, 100)) < 0.1)
    components = rng.random((100, 64))
    movie_ids, term_ids = rng.permutation(np.argwhere(matrix)).T
    postings = pa.table(
        {
            "movie_id": movie_ids,
            "term": terms[term_ids],
            "weight": matrix[movie_ids, term_ids],
        }
    )
    tracemalloc.start()
    try:
        product = latent._back_project(
            postings, pa.table({"term": terms, "axes": to_vectors(components)})
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert product["term"].to_pylist() == terms.tolist()
    assert np.allclose(to_matrix(product["axes"]), matrix.T @ matrix @ components)
    assert peak_bytes < len(postings) * components[0].nbytes / 2


def test_tile_count_grows_only_when_vocabulary_exceeds_tile_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(latent, "TILE_VECTORS", 100)
    small_vocab_df, large_vocab_df = (
        spark.range(2000).selectExpr("id DIV 10 AS movie_id", f"id % {n} AS term")
        for n in (20, 2000)
    )
    assert latent._tile_count(small_vocab_df) == task_slots(spark)
    assert 18 <= latent._tile_count(large_vocab_df) <= 30
