"""Tests for the ALS model and its downstream jobs, checked against dot products of the saved factors."""

import numpy as np
import pytest

from matinee.jobs import ingest, training
from matinee.operators.als import FactorModel
from matinee.operators.splits import split_by_time
from tests.support import sorted_rows


def load_factors(
    spark, model_dir: str
) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    rows = sorted_rows(FactorModel.load(spark, model_dir).factors)
    return tuple(
        {id_: np.array(vec) for side, id_, _, vec in rows if side == target_side}
        for target_side in ("user", "movie")
    )


def compute_predictions(spark, model_dir: str) -> dict[int, dict[int, float]]:
    user_factors, movie_factors = load_factors(spark, model_dir)
    movie_matrix = np.array(list(movie_factors.values()))
    return {
        user_id: dict(zip(movie_factors, (movie_matrix @ vec).tolist()))
        for user_id, vec in user_factors.items()
    }


def assert_top_k(
    actual: list[tuple[int, float]], scores: dict[int, float], k: int
) -> None:
    assert len(dict(actual)) == len(actual) == min(k, len(scores))
    assert np.allclose(
        [score for _, score in actual], [scores[movie_id] for movie_id, _ in actual]
    )
    assert np.allclose(
        [score for _, score in actual], sorted(scores.values(), reverse=True)[:k]
    )


def assert_nnls_optimal(
    vector: np.ndarray, observations: list[tuple[np.ndarray, float]]
) -> None:
    """Assert the NNLS KKT conditions: the factors and gradient are non-negative, with zero gradient at positive factors."""
    movie_factors, ratings = map(np.array, zip(*observations))
    gradient = (
        movie_factors.T @ (movie_factors @ vector - ratings) / len(observations)
        + 0.08 * vector
    )
    assert (
        vector.min() >= 0
        and gradient.min() > -1e-4
        and np.abs(gradient[vector > 0]).max(initial=0) < 1e-4
    )


def test_retrain_als_reports_rmse_of_saved_factors_and_beats_mean_baseline(
    spark, sample_export, tmp_path
):
    processed_dir = f"{tmp_path}/processed"
    model_dir = f"{tmp_path}/model"
    ingest.clean_export(spark, sample_export, processed_dir, ("ratings",))
    merged = sorted_rows(
        ingest.merge_rating_events(
            spark, processed_dir, f"{sample_export}/rating_events.parquet"
        )
    )
    report = training.retrain_als(spark, processed_dir, model_dir).first()
    predictions = compute_predictions(spark, model_dir)
    ratings, predicted = np.array(
        [
            (rating, predictions[user_id][movie_id])
            for user_id, movie_id, rating, _ in merged
        ]
    ).T
    assert report.train_rmse == pytest.approx(
        np.sqrt(np.mean((ratings - predicted) ** 2))
    )
    assert (
        report.baseline_rmse == pytest.approx(ratings.std())
        and report.train_rmse <= 0.7 * report.baseline_rmse
    )
