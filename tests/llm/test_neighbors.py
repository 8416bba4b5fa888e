import numpy as np
import pytest

from matinee.llm import neighbors, queries
from matinee.llm.dimension_scan import ColumnBlocks, TopKNeighbors
from matinee.llm.neighbors import nearest_neighbors
from tests.llm.support import INVALID_VECTORS, embeddings


def recall(results: list, points: np.ndarray) -> float:
    """Validate each query's ranks and scores, and return mean recall@10 against the exact nearest neighbors."""
    hits = []
    for query_id in {row.query_id for row in results}:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        ground_truth = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )[:10]
        retrieved = sorted(
            (row.score, row.vec_id, row.rank)
            for row in results
            if row.query_id == query_id
        )
        assert [rank for _, _, rank in retrieved] == list(range(1, 11))
        assert all(
            score == pytest.approx(distances[vec_id], rel=1e-12) and vec_id != query_id
            for score, vec_id, _ in retrieved
        )
        hits.append(
            len(
                {vec_id for _, vec_id, _ in retrieved}
                & {vec_id for _, vec_id in ground_truth}
            )
        )
    return np.mean(hits) / 10


def test_scan_prunes_most_candidates_and_keeps_nearest():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 96))[rng.integers(40, size=4_000)] + 0.3 * rng.normal(
        size=(4_000, 96)
    )
    rotated = points @ np.linalg.qr(rng.normal(size=(96, 96)))[0]
    ids = np.arange(4_000)
    top_k = TopKNeighbors(
        ColumnBlocks(ids[:50], points[:50], rotated[:50]), k=10, significance=2.1
    )
    assert (
        top_k.scan(ids[:50], ColumnBlocks(ids, points, rotated), ids) > 0.8 * 50 * 4_000
    )
    ground_truth = [
        np.linalg.norm(points - point, axis=1).argsort()[1:11] for point in points[:50]
    ]
    assert np.mean(top_k.ids == ground_truth) > 0.98


def test_recall_with_split_lists_query_blocks_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "VALUES_PER_TILE", 48 * 100)
    points = (
        np.random.default_rng(1)
        .normal(size=(1_500, 48))
        .astype(np.float32)
        .astype(float)
    )
    points[1_000:] = points[1_000]
    vectors_df = embeddings(spark, list(enumerate(points.tolist())))
    actual = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 10 = 0")
    ).collect()
    assert len(actual) == 1_500
    assert recall([row for row in actual if row.query_id < 1_000], points) >= 0.9
    assert recall([row for row in actual if row.query_id >= 1_000], points) == 1


def test_handles_edge_case_rows_and_ties(spark):
    rows = [
        (0, [1.0, 1.0]),
        *[(5, [1.0, 2.0])] * 2,
        (4, [2.0, 1.0]),
        (3, [1.0]),
        (2, [4.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = embeddings(spark, rows + list(enumerate(INVALID_VECTORS, 10)))
    actual = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    ).collect()
    assert sorted(actual) == [
        (0, 1, 3, 1.0),
        (0, 2, 4, 1.0),
        (0, 3, 5, 1.0),
        (0, 4, 2, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    result_df = nearest_neighbors(embeddings(spark, rows), embeddings(spark, rows))
    assert result_df.isEmpty() and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_recall_on_sample_corpus(spark, sample_export):
    rows = sorted(spark.read.parquet(f"{sample_export}/embeddings.parquet").collect())
    actual = queries.embedding_neighbors(spark, sample_export).collect()
    assert {row.query_id for row in actual} == {
        row.vec_id for row in rows if row.vec_id % 100 == 0
    }
    assert recall(actual, np.array([row.embedding for row in rows])) >= 0.9
