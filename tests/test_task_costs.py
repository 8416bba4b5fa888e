"""Tests that per-task compute and memory usage stay bounded while results remain exact."""

import tracemalloc
from collections.abc import Callable
from inspect import currentframe
from traceback import walk_stack

import numpy as np
import pyarrow as pa
import pytest

from matinee.functions.arrays import to_vectors
from matinee.operators import packs, profiles
from matinee.operators.nearest import cells, dense, sparse
from matinee.operators.nearest.cells import CellStats
from matinee.operators.nearest.selection import TopKBuffer
from matinee.operators.packs import serialize_pack
from tests.support import configured


class CountingTopKBuffer(TopKBuffer):
    """A top-k buffer that separately counts scores received as matrices and as individual pairs."""

    in_matrices = singly = 0

    def offer_all(self, rows, ids, scores):
        self.in_matrices += scores.size
        super().offer_all(rows, ids, scores)

    def offer(self, rows, ids, scores):
        self.singly += scores.size
        super().offer(rows, ids, scores)

    def assert_best_of(self, scores: np.ndarray) -> None:
        expected = np.argsort(-scores.round(9), axis=1, kind="stable")[:, : self.k]
        assert (
            pa.concat_tables(self.lists())["neighbors"].to_pylist() == expected.tolist()
        )


@pytest.fixture
def rng():
    return np.random.default_rng(0)


def peak_bytes(action: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def make_dense_table(vectors: np.ndarray) -> pa.Table:
    ids = np.arange(len(vectors))
    norms = np.linalg.norm(vectors, axis=1)
    return pa.table(
        {"id": ids, "vec": to_vectors(vectors), "cell": 0 * ids, "length": norms}
    )


def fraction_scored_in_one_cell(targets: np.ndarray) -> float:
    """Query the first 200 targets against all targets, in packs of 200, and return the fraction of pairs scored."""
    rows = make_dense_table(targets)
    cell_stats = CellStats(
        targets[:1] * 0, np.array([len(targets)]), np.ones(1), np.ones(1)
    )
    top_k = CountingTopKBuffer(rows[:200], 5, cosines=True)
    dense._scan_cells_exact(
        cell_stats,
        top_k,
        iter([rows[start : start + 200] for start in range(0, len(rows), 200)] * 2),
    )
    top_k.assert_best_of(targets[:200] @ targets.T)
    return top_k.in_matrices / 200 / len(targets)


def test_packs_in_other_subspaces_are_pruned(rng):
    targets = normalize_rows(
        np.concatenate(
            [rng.normal(size=(200, 6)) @ rng.normal(size=(6, 64)) for _ in range(10)]
        )
    )
    targets[[7, 900]], targets[1500] = 0, targets[3]
    assert fraction_scored_in_one_cell(targets) < 0.2


def test_packs_in_distant_clusters_are_pruned(rng):
    targets = normalize_rows(
        np.eye(10).repeat(200, axis=0) + rng.normal(0, 0.05, (2000, 10))
    )
    targets[7], targets[1500] = 0, targets[3]
    assert fraction_scored_in_one_cell(targets) < 0.25


def test_exact_search_bounds_memory_per_query_and_cell(rng, monkeypatch):
    monkeypatch.setattr(cells, "SCORES_AT_A_TIME", 10_000)
    cell_stats = CellStats(
        normalize_rows(rng.normal(size=(500, 4))),
        np.full(500, 9),
        np.full(500, 0.1),
        np.ones(500),
    )
    queries = rng.normal(size=(4000, 4)) * rng.integers(0, 9, (4000, 1))
    top_k = TopKBuffer(make_dense_table(queries), 5, cosines=False)
    assert (
        peak_bytes(lambda: dense._scan_cells_exact(cell_stats, top_k, iter([])))
        < 4 * 500 * 4000
    )
    quantized_bounds = cells.quantized_upper_bounds(queries, cell_stats)
    exact_bounds = cells.ceilings(queries, cell_stats)
    assert all(
        np.all(quantized_bounds(cell) >= exact_bounds[:, cell]) for cell in range(500)
    )


def test_approximate_search_stores_only_probed_cells_per_query(rng, monkeypatch):
    monkeypatch.setattr(cells, "SCORES_AT_A_TIME", 10_000)
    cell_stats = CellStats(
        normalize_rows(rng.normal(size=(1000, 4))),
        np.full(1000, 9),
        np.full(1000, 0.1),
        np.ones(1000),
    )
    queries = normalize_rows(rng.normal(size=(3000, 4)))
    top_k = TopKBuffer(make_dense_table(queries), 5, cosines=True)
    target_packs = [make_dense_table(cell_stats.centers[:1])]
    assert (
        peak_bytes(
            lambda: dense._scan_probed_cells(cell_stats, 5, top_k, iter(target_packs))
        )
        < 1000 * 3000 / 2
    )
    probing_query_ids = np.flatnonzero(
        (np.argsort(-queries @ cell_stats.centers.T)[:, :5] == 0).any(axis=1)
    )
    assert (
        pa.concat_tables(top_k.lists())["id"].to_pylist()
        == probing_query_ids.tolist()
        != []
    )


def test_most_movies_sharing_only_one_term_are_pruned(rng, monkeypatch):
    monkeypatch.setattr(sparse, "BLOCK_BYTES", 1)
    matrix = normalize_rows(rng.random((4000, 100)) * (rng.random((4000, 100)) < 0.04))
    terms = [np.flatnonzero(row).astype(str).tolist() for row in matrix]
    weights = [row[row > 0] for row in matrix]
    rows = pa.table({"id": np.arange(4000), "terms": terms, "vec": weights})
    top_k = CountingTopKBuffer(rows[:200], 5, cosines=True)
    sparse._scan_with_pruning(
        top_k, (rows[start : start + 500] for start in range(3500, -1, -500))
    )
    top_k.assert_best_of(matrix[:200] @ matrix.T)
    assert top_k.singly < 0.15 * np.count_nonzero(matrix[:200] @ matrix.T)


def test_task_releases_first_batch_of_packs(spark):
    def generate_megabyte_packs(batches):
        for _ in range(sum(map(len, batches))):
            yield from serialize_pack(
                pa.table({"filler": np.zeros(125_000)}), 0
            ).to_batches()

    def count_retained_batches(_, streamed_packs):
        """Count Arrow binary scalars on the call stack, since each one keeps its whole batch in memory."""
        retained_counts = [
            sum(isinstance(value, pa.BinaryScalar) for value in get_stack_locals())
            for _ in streamed_packs
        ]
        yield pa.table({"held": retained_counts})

    def get_stack_locals():
        return [
            value
            for frame, _ in walk_stack(currentframe())
            for value in frame.f_locals.values()
        ]

    pack_stream = packs.stored_packs(
        spark.range(0, 12, 1, 1).mapInArrow(generate_megabyte_packs, packs.PACKS_SCHEMA)
    )
    tile = packs.Tiles.of(spark.range(1).selectExpr("id", "0 AS tile"), 1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert [
            row.held
            for row in tile.meet(
                pack_stream, count_retained_batches, "held BIGINT"
            ).collect()
        ] == [0] * 12


def test_tile_memory_is_close_to_one_term_id_and_weight_per_posting(rng):
    movie_ids = rng.integers(0, 500, 100_000)
    terms = rng.integers(0, 50, 100_000).astype(str)
    weights = rng.random(100_000)
    postings = pa.table({"movie_id": movie_ids, "term": terms, "weight": weights})
    loaded = profiles._load_movie_postings(
        (postings[start : start + 5000] for start in range(0, 100_001, 5000)),
        np.arange(400),
    )
    expected = postings.filter(movie_ids < 400).sort_by("movie_id")
    assert (
        loaded.vocabulary.take(loaded.terms).to_pylist() == expected["term"].to_pylist()
    )
    assert loaded.weights.tolist() == expected["weight"].to_pylist()
    assert sum(array.nbytes for array in loaded) < 13 * len(expected)
