"""Tests for holdout splits with too many users to broadcast."""

import pytest

from matinee.operators import recommenders
from matinee.operators.catalog import build_catalog
from matinee.operators.splits import Holdout, leave_last_out
from matinee.sources.tables import materialize
from tests.support import assert_rows_equal, configured, shuffled_rows

NUM_RATINGS = 20_000


@pytest.fixture(scope="module")
def holdout(spark):
    columns = [
        "id % 20 AS user_id",
        "id DIV 5 AS movie_id",
        "1D + id % 3 AS rating",
        "id AS ts",
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield leave_last_out(materialize(spark.range(NUM_RATINGS).selectExpr(*columns)))


@pytest.fixture(scope="module")
def ranking(spark):
    return materialize(
        spark.range(4000).selectExpr("id AS movie_id", "id + 1 AS global_rank")
    )


def test_recommend_popular_shuffles_only_ratings_of_top_ranked_movies(
    spark, holdout: Holdout, ranking
):
    assert (
        shuffled_rows(
            spark, lambda: recommenders.recommend_popular(holdout, ranking).collect()
        )
        < NUM_RATINGS / 4
    )


def test_catalog_from_rating_counts_matches_catalog_from_training_ratings(
    holdout: Holdout, ranking
):
    movies_df = ranking.selectExpr("movie_id", "'Film' AS title", "'X' AS genres")
    assert_rows_equal(
        build_catalog(movies_df, holdout.remaining_stars),
        build_catalog(movies_df, holdout.remaining),
    )


def test_fusion_shuffles_ratings_of_users_without_candidates_only_once(
    spark, holdout: Holdout, ranking
):
    candidates_df = spark.range(30).selectExpr(
        "3L AS user_id", "'chart' AS recommender", "id AS movie_id", "1D AS score"
    )
    num_shuffled = shuffled_rows(
        spark,
        lambda: recommenders.fuse_candidates(candidates_df, holdout, ranking).collect(),
    )
    assert num_shuffled < 1.5 * NUM_RATINGS
