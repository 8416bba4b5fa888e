"""Tests for the shuffle volume of operators whose inputs are too large to broadcast."""

import pytest

from matinee.operators import feedback, joins, profiles, recommenders
from matinee.operators.als import FactorModel
from matinee.operators.joins import lookup_join
from matinee.operators.splits import Holdout, leave_last_out
from matinee.sources.layout import ratings_table
from matinee.sources.schemas import BROWSE_REQUESTS
from matinee.sources.tables import materialize
from tests.support import (
    assert_rows_equal,
    configured,
    sorted_rows,
    shuffled_bytes,
    shuffled_rows,
    table,
)


@pytest.fixture(autouse=True)
def few_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        yield


@pytest.fixture(scope="module")
def ratings(spark):
    """Return 40 ratings for each of 2,000 users."""
    columns = [
        "xxhash64(id DIV 40) AS user_id",
        "pmod(xxhash64(id), 1500) AS movie_id",
        "1D + id % 5 AS rating",
    ]
    return materialize(spark.range(80_000).selectExpr(*columns, "id AS ts"))


@pytest.fixture(scope="module")
def model(spark):
    """Return a model of the first 1,500 users, in which movies with higher IDs always score higher."""
    users = spark.range(1500).selectExpr(
        "'user' AS side", "xxhash64(id) AS id", "array(1F) AS factors"
    )
    movies = spark.range(1490).selectExpr("'movie'", "id", "array(float(id))")
    return FactorModel(
        materialize(
            users.union(movies).selectExpr(
                "side", "id", "1L AS train_ratings", "factors"
            )
        )
    )


def test_lookup_join_shuffle_size_is_close_to_plain_join(spark):
    pairs = materialize(
        spark.range(50_000).selectExpr(
            "id DIV 20 AS user_id", "pmod(xxhash64(id), 50000) AS movie_id"
        )
    )
    movies = materialize(
        spark.range(50_000).selectExpr("id AS movie_id", "id % 9 AS terms")
    )
    plain_join_bytes = shuffled_bytes(spark, pairs.join(movies, "movie_id").toArrow)
    assert (
        shuffled_bytes(spark, lookup_join(pairs, movies, "movie_id").toArrow)
        < 1.2 * plain_join_bytes
    )


def test_fusion_shuffles_lists_once_by_movie_and_once_by_user(spark):
    ranking = materialize(
        spark.range(5000).selectExpr("id AS movie_id", "id + 1 AS global_rank")
    )
    personalized = materialize(
        spark.range(10_000).selectExpr(
            "id DIV 2 AS user_id", "id % 2 + 2 AS movie_id", "id % 2 + 1 AS rank"
        )
    )
    popular = personalized.selectExpr("user_id", "movie_id - 2 AS movie_id")
    fused = recommenders.fuse_with_popular(personalized, popular, ranking, k=3).select(
        "user_id", "rank", "movie_id"
    )
    expected = [
        (user, rank, movie)
        for user in range(5000)
        for rank, movie in enumerate((2, 3, 0), 1)
    ]
    assert (
        shuffled_rows(spark, lambda: assert_rows_equal(fused, expected))
        <= 2 * 20_000 + 5000
    )


def test_recommend_similar_is_exact_and_shuffles_ratings_once(spark, monkeypatch):
    monkeypatch.setattr(recommenders, "HISTORY_CHUNK", 60)
    ratings_by_user = {
        user: [
            ((user + 7 * ts * ts) % 211, 1.0 + (user + ts) % 5, ts)
            for ts in range(50 if user % 200 else 300)
        ]
        for user in range(600)
    }
    rows = [
        (user, *rating)
        for user, user_ratings in ratings_by_user.items()
        for rating in user_ratings
    ]
    holdout = leave_last_out(
        materialize(
            table(
                spark, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT", rows
            )
        )
    )
    expected = []
    for user, (*history, _) in ratings_by_user.items():
        seed, seen = max((rating >= 4, ts, movie) for movie, rating, ts in history)[
            2
        ], {movie for movie, _, _ in history}
        unseen = [
            movie
            for movie in range(seed + 1, seed + 13)
            if movie not in seen and seed < 200
        ]
        expected += [
            (user, rank, seed, movie, 1 / (movie - seed))
            for rank, movie in enumerate(unseen[:8], 1)
        ]

    def fake_neighbors(seeds, pool):
        scores_expr = f"transform(sequence(1, {pool}), place -> 1 / place) AS scores"
        return seeds.distinct().selectExpr(
            "id", f"sequence(id + 1, id + {pool}) AS neighbors", scores_expr
        )

    def check_recommendations():
        seeded = recommenders.with_known_seeds(
            holdout, spark.range(200).toDF("movie_id")
        )
        assert_rows_equal(
            recommenders.recommend_similar(seeded, fake_neighbors, k=8, pool=12),
            expected,
        )

    assert shuffled_rows(spark, check_recommendations) < 1.3 * len(rows)


def test_fold_in_shuffles_only_new_user_ratings(spark, ratings, model):
    def check_fold_in():
        users = (
            model.folded_in(ratings)
            .factors.filter("side = 'user'")
            .select("id", "train_ratings")
        )
        assert_rows_equal(users, expected)

    expected = (
        ratings.filter("ts >= 60000 AND movie_id < 1490")
        .groupBy("user_id")
        .count()
        .toArrow()
    )
    assert shuffled_rows(spark, check_fold_in) < 60_000


def test_semi_join_has_no_false_positives_when_prefilter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 64)
    df = spark.range(10_000).selectExpr("int(nullif(id, 3)) AS key")
    join_keys = materialize(
        spark.range(0, 30_000, 3).selectExpr("nullif(id, 3) AS key")
    )
    assert_rows_equal(
        joins.semi_join(df, join_keys, "key"),
        [(key,) for key in range(0, 10_000, 3) if key != 3],
    )


def test_upsert_shuffles_rewritten_rows_only_once(spark, ratings, tmp_path):
    target_table = ratings_table(spark, str(tmp_path))
    target_table.replace(ratings)
    updates = ratings.filter("ts % 50 = 0").selectExpr(
        "user_id", "movie_id", "rating + 1 AS rating", "ts"
    )
    inserts = updates.selectExpr("user_id", "movie_id", "rating", "ts + 100000 AS ts")
    assert (
        shuffled_rows(spark, lambda: target_table.upsert(updates.union(inserts)))
        < 1.5 * 80_000
    )
    assert_rows_equal(
        target_table.read(), ratings.filter("ts % 50 > 0").union(updates).union(inserts)
    )


def test_error_metrics_do_not_shuffle_timestamps(spark, ratings, model):
    hashed_ts_ratings = ratings.selectExpr(
        "user_id", "movie_id", "rating", "xxhash64(ts) AS ts"
    )
    predict_bytes = shuffled_bytes(
        spark, lambda: model.predict(hashed_ts_ratings).toArrow()
    )
    assert (
        shuffled_bytes(spark, lambda: model.errors(hashed_ts_ratings, 3.0).first())
        < 0.7 * predict_bytes
    )


def test_seen_movies_are_excluded_without_shuffling_ratings_by_movie(
    spark, ratings, model
):
    seen = set(sorted_rows(ratings.select("user_id", "movie_id")))
    users = sorted_rows(model.vectors("user"))
    expected = [
        (user, next(movie for movie in range(1489, 0, -1) if (user, movie) not in seen))
        for user, _ in users
    ]

    def check_recommendations():
        assert_rows_equal(
            model.candidates(1, seen=ratings).select("user_id", "movie_id"), expected
        )

    assert shuffled_rows(spark, check_recommendations) < 40_000


def test_fusion_shuffles_popular_lists_only_once(spark):
    ranking = materialize(
        spark.range(5000).selectExpr("id AS movie_id", "id + 1 AS global_rank")
    )
    personalized = materialize(
        spark.range(1, 2000).selectExpr("id AS user_id", "25L AS movie_id", "1 AS rank")
    )
    popular = materialize(
        spark.range(40_000).selectExpr(
            "id DIV 20 user_id", "id % 20 movie_id", "id % 20 + 1 global_rank"
        )
    )
    fused = recommenders.recommend_fused(
        Holdout(personalized, personalized.select("user_id")),
        personalized,
        popular,
        ranking,
        k=3,
    )
    expected = [
        (user, rank, movie)
        for user in range(1, 2000)
        for rank, movie in enumerate((25, 0, 1), 1)
    ]
    assert (
        shuffled_rows(
            spark,
            lambda: assert_rows_equal(
                fused.select("user_id", "rank", "movie_id"), expected
            ),
        )
        < 60_000
    )


def test_fusion_shuffles_lists_once_per_list_length(spark, ratings):
    stat_exprs = ["3D AS weighted_score", "3D AS avg_rating", "id AS rating_count"]
    catalog = materialize(spark.range(1500).selectExpr("id AS movie_id", *stat_exprs))
    postings = catalog.selectExpr(
        "movie_id", "string(movie_id % 9) AS term", "1D AS weight", "2L AS df"
    )

    def fake_neighbors(seeds, pool):
        return seeds.distinct().selectExpr(
            "id", f"sequence(1L, {pool}) neighbors", f"array_repeat(1D, {pool}) scores"
        )

    _, build_fused_lists = recommenders.recommend_all(
        leave_last_out(ratings), catalog, postings, fake_neighbors, k=6
    )
    rows = []
    assert (
        shuffled_rows(spark, lambda: rows.extend(sorted_rows(build_fused_lists(5))))
        <= 2 * 10_000 + 2000
    )
    assert len(rows) == 10_000


def test_user_profile_sizes_are_estimated_without_shuffling_likes(
    spark, ratings, monkeypatch
):
    monkeypatch.setattr(profiles, "LONGEST_FILMS", 100, raising=False)
    monkeypatch.setattr(profiles, "HEAVIEST_USER_IN_TILE", 385)
    likes = materialize(ratings.selectExpr("user_id", "movie_id", "1L AS times"))
    postings = materialize(
        spark.range(1599).selectExpr(
            "id % 1500 AS movie_id", "id % 7 AS term", "1D AS weight"
        )
    )
    expected = (
        likes.join(postings, "movie_id")
        .groupBy("user_id", "term")
        .sum("weight")
        .toArrow()
    )
    assert (
        shuffled_rows(
            spark,
            lambda: assert_rows_equal(
                profiles.build_user_profiles(likes, postings), expected
            ),
        )
        < 40_000
    )


def test_candidate_pools_are_truncated_before_shuffle(spark, ratings):
    seeded = recommenders.with_known_seeds(
        leave_last_out(ratings), spark.range(1500).toDF("movie_id")
    )
    results = []

    def fake_neighbors(seeds, pool):
        scores_expr = (
            f"transform(sequence(1, {pool}), place -> sin(id * place)) AS scores"
        )
        return seeds.distinct().selectExpr(
            "id", f"sequence(1L, {pool}) AS neighbors", scores_expr
        )

    def measure_shuffle_bytes(pool_size: int) -> int:
        return shuffled_bytes(
            spark,
            lambda: results.append(
                recommenders.recommend_similar(
                    seeded, fake_neighbors, 5, pool_size
                ).toArrow()
            ),
        )

    assert measure_shuffle_bytes(299) < 1.2 * measure_shuffle_bytes(5 + 39)
    assert_rows_equal(*results)
