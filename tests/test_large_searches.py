"""Tests that multi-tile nearest-neighbor search is exact and does not shuffle a vector copy or result list per cell."""

import numpy as np
import pytest

from matinee.operators import packs
from matinee.operators.nearest import dense, sparse, tiles
from matinee.sources.tables import materialize
from tests.support import assert_rows_equal, shuffled_rows, table

NUM_VECTORS = 400


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_TARGETS", 100)
    monkeypatch.setattr(tiles, "TILE_QUERIES", 100)


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    rng = np.random.default_rng(1)
    rows = rng.integers(1, 3, (NUM_VECTORS, 16)) * (
        rng.random((NUM_VECTORS, 16)) < 0.25
    )
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@pytest.fixture(scope="module", params=["dense", "sparse"])
def search(spark, matrix, request):
    if request.param == "dense":
        vectors_df = materialize(
            table(
                spark, "id BIGINT, vec ARRAY<DOUBLE>", list(enumerate(matrix.tolist()))
            )
        )
        return lambda k: dense.cosine_neighbors(vectors_df, None, k)
    rows = [
        (i, [f"t{term}" for term in np.flatnonzero(row)], row[row > 0].tolist())
        for i, row in enumerate(matrix)
    ]
    vectors_df = materialize(
        table(spark, "id BIGINT, terms ARRAY<STRING>, vec ARRAY<DOUBLE>", rows)
    )
    return lambda k: sparse.lexical_neighbors(vectors_df, None, k)


def test_each_vector_is_shuffled_only_a_few_times(spark, search):
    assert shuffled_rows(spark, lambda: search(9).collect()) < 6 * NUM_VECTORS


def test_top_k_is_exact_across_target_shards_and_tile_groups(
    search, matrix, monkeypatch
):
    monkeypatch.setattr(tiles, "SECTION_TARGETS", 250)
    monkeypatch.setattr(packs, "TILES_PER_CREW", 3)
    scores = matrix @ matrix.T - 2 * np.eye(NUM_VECTORS)
    top_k = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :9]
    expected = [
        (seed, position + 1, neighbor, scores[seed, neighbor])
        for (seed, position), neighbor in np.ndenumerate(top_k)
    ]
    assert_rows_equal(tiles.flatten(search(9), "seed", "other", "sim"), expected)
