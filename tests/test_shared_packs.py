"""Tests that shared packs give the same results for any partitioning, without replicating tables per tile."""

import numpy as np

from matinee.operators import als, least_squares, packs
from matinee.operators.als import AlsSettings, TrainingSet
from matinee.sources.tables import materialize
from tests.support import assert_rows_equal, configured, sorted_rows, shuffled_rows


def make_ratings(spark):
    columns = [
        "id % 200 AS user_id",
        "pmod(xxhash64(id), 150) AS movie_id",
        "1D + id % 7 / 2 AS rating",
        "id AS ts",
    ]
    return materialize(spark.range(6000).selectExpr(*columns))


def test_fit_does_not_shuffle_factors(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "RATINGS_PER_TILE", 1500)
    training_set = TrainingSet.of(make_ratings(spark))
    assert (
        shuffled_rows(
            spark, lambda: training_set.fit(AlsSettings(rank=3, iterations=2))
        )
        < 150
    )


def test_factors_and_predictions_are_independent_of_tile_grouping(spark, monkeypatch):
    ratings = make_ratings(spark)
    settings = AlsSettings(rank=3, iterations=1)
    baseline_model = TrainingSet.of(ratings).fit(settings)
    monkeypatch.setattr(least_squares, "RATINGS_PER_TILE", 2000)
    monkeypatch.setattr(als, "PAIRS_PER_TILE", 2000)
    monkeypatch.setattr(packs, "TILES_PER_CREW", 2)
    partitioned_model = TrainingSet.of(ratings).fit(settings)
    assert_rows_equal(partitioned_model.factors, baseline_model.factors)
    vectors = {
        (side, id_): np.array(vec)
        for side, id_, _, vec in sorted_rows(baseline_model.factors)
    }
    expected = [
        (*row, vectors["user", row[0]] @ vectors["movie", row[1]])
        for row in sorted_rows(ratings)
    ]
    assert_rows_equal(partitioned_model.predict(ratings), expected)


def test_ratings_are_shuffled_to_tiles_in_batches(spark):
    ratings = make_ratings(spark)
    assert shuffled_rows(spark, lambda: TrainingSet.of(ratings)) < ratings.count() / 4


def test_factors_match_with_small_shuffle_batches_and_without_batching(
    spark, monkeypatch
):
    ratings = make_ratings(spark)
    settings = AlsSettings(rank=3, iterations=1)
    monkeypatch.setattr(least_squares, "RATINGS_PER_TILE", 2000)
    monkeypatch.setattr(packs, "BUNDLED_BYTES", 20_000)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        batched_model = TrainingSet.of(ratings).fit(settings)
    monkeypatch.setattr(packs, "MOST_BUNDLED_TILES", 2)
    assert sorted_rows(TrainingSet.of(ratings).fit(settings).factors) == sorted_rows(
        batched_model.factors
    )
