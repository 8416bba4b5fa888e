"""Tests against hand-computed results, to catch logic errors shared by a query and its reference SQL."""

from fractions import Fraction
from math import ceil, log, log2, sqrt

import pytest

from matinee.operators import catalog, metrics, ranking, recommenders, splits
from matinee.operators.content import term_weights
from matinee.operators.feedback import Feedback, compute_feedback_state
from matinee.operators.ngrams import ngram_tfidf
from matinee.operators.profiles import with_content_score
from matinee.sources import schemas
from tests.support import assert_rows_equal, table

LISTS_SCHEMA = "recommender STRING, user_id BIGINT, movie_id BIGINT, rank INT"
PAIRS_SCHEMA = "user_id BIGINT, movie_id BIGINT"


@pytest.fixture
def films(spark):
    movies = [
        (1, "A (1995)", "X"),
        (2, "B (1980) ", "X|Y"),
        (3, "(1995) C", "Y"),
        (4, "2001", None),
    ]
    movie_ratings = [
        (1, 5.0),
        (1, 4.0),
        (1, 3.0),
        (2, 2.0),
        (2, 4.0),
        (3, 5.0),
        (99, 1.0),
    ]
    ratings = table(
        spark,
        schemas.RATINGS,
        [(user, *movie_rating, 0) for user, movie_rating in enumerate(movie_ratings)],
    )
    return catalog.build_catalog(table(spark, schemas.MOVIES, movies), ratings)


def test_bayesian_score_priors_include_unrated_movies(films):
    expected = [
        (1, 1995, 18.75 / 5.25),
        (2, 1980, 3.0),
        (3, None, 11.75 / 3.25),
        (4, None, 3.0),
    ]
    assert_rows_equal(
        films.select("movie_id", "release_year", "weighted_score"), expected
    )


def test_reason_rules_apply_in_priority_order(spark):
    rows = [(7, 5.0, 5000), (None, 4.2, 2000), (None, 4.19, 2000), (None, 4.2, 999)]
    reasons = catalog.with_reason(
        table(spark, "seed_id BIGINT, avg_rating DOUBLE, rating_count BIGINT", rows)
    )
    assert [row.reason for row in reasons.collect()] == [
        "similar",
        "highly_rated",
        "popular",
        "general",
    ]


def test_boosts_apply_once_each_and_are_summed(spark, films):
    reactions = [
        (4, "like"),
        (None, "reset"),
        (1, "like"),
        (2, "like"),
        (2, "dislike"),
        (3, "like"),
        (3, "clear"),
    ]
    events = table(
        spark,
        schemas.FEEDBACK_EVENTS,
        [(event_id, 1, *reaction) for event_id, reaction in enumerate(reactions)],
    )
    feedback = Feedback.of(compute_feedback_state(events), films)
    candidates = table(
        spark, PAIRS_SCHEMA, [(1, movie) for movie in (1, 2, 3, 4)]
    ).join(films, "movie_id")
    boosted = feedback.personalise(candidates, "avg_rating")
    assert_rows_equal(
        boosted.select("movie_id", "boost"),
        [(1, 0.57), (2, -0.83), (3, -0.15), (4, 0.0)],
    )


@pytest.mark.parametrize(
    ("first_stars", "seed"), [(5.0, (1, 1, 1, True)), (3.0, (1, 3, 3, False))]
)
def test_seed_is_latest_like_before_holdout(spark, first_stars, seed):
    ratings = [
        (1, n, rating, n) for n, rating in enumerate([first_stars, 2.0, 3.0, 5.0], 1)
    ]
    holdout = splits.leave_last_out(
        table(spark, schemas.RATINGS, ratings), least_ratings=4
    )
    assert_rows_equal(holdout.truth, [(1, 4)])
    assert_rows_equal(holdout.seeds(), [seed])


@pytest.mark.parametrize(
    "share", [Fraction(1, 20), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)
def test_quantile_is_exact_over_full_bigint_range(spark, share):
    values = [-(2**63), -1, 0, 5, 5, 5, 6, 2**40, 2**40 + 1, 2**63 - 1]
    df = table(spark, "value BIGINT", [(value,) for value in values])
    assert (
        ranking.exact_quantile(df, "value", share)
        == values[ceil(share * len(values)) - 1]
    )


def test_unigram_and_ngram_tfidf_weights(spark):
    movies = table(
        spark,
        schemas.MOVIES,
        [(1, "Cold of Ring x (1999)", ""), (2, "Ring", ""), (3, "of", "")],
    )
    stop_words = table(spark, schemas.STOP_WORDS, [("of",)])
    unigrams = (
        term_weights(movies, None, stop_words)
        .filter("movie_id = 1")
        .select("term", "weight")
    )
    assert_rows_equal(
        unigrams,
        [("cold", log(2)), ("ring", log(4 / 3)), ("x", log(2)), ("1999", log(2))],
    )

    rare_idf, common_idf = log(2) + 1, log(4 / 3) + 1
    norm = sqrt(2 * rare_idf**2 + common_idf**2)
    ngrams = (
        ngram_tfidf(movies, stop_words, least_films=1)
        .filter("movie_id = 1")
        .select("term", "weight")
    )
    assert_rows_equal(
        ngrams,
        [
            ("cold", rare_idf / norm),
            ("cold ring", rare_idf / norm),
            ("ring", common_idf / norm),
        ],
    )


def test_content_score_is_zero_without_profile_or_vector(spark):
    postings = [(1, 0, 1.0), (2, 0, 1.0), (2, 1, 1.0), (3, 0, 0.0)]
    scored = with_content_score(
        table(spark, PAIRS_SCHEMA, [(1, 2), (1, 3), (1, 4), (2, 1)]),
        table(spark, f"{PAIRS_SCHEMA}, times BIGINT", [(1, 1, 3)]),
        table(spark, "movie_id BIGINT, term INT, weight DOUBLE", postings),
    )
    assert_rows_equal(
        scored, [(1, 2, sqrt(0.5)), (1, 3, 0.0), (1, 4, 0.0), (2, 1, 0.0)]
    )


def test_fusion_weights_zero_based_ranks(spark):
    personalized, popular = (
        table(spark, LISTS_SCHEMA, [("", 1, top_movie, 1), ("", 1, 2, 2)])
        for top_movie in (1, 3)
    )
    global_ranking = table(
        spark, "movie_id BIGINT, global_rank BIGINT", [(3, 1), (2, 2), (1, 51)]
    )
    fused = recommenders.fuse_with_popular(
        personalized, popular, global_ranking
    ).select("rank", "movie_id", "fused_score")
    assert_rows_equal(fused, [(1, 2, 1.0), (2, 1, 27.5), (3, 3, 4500.0)])


@pytest.mark.parametrize(
    ("k", "hits", "gain"), [(3, 1, 1 / log2(3)), (5, 2, 1 / log2(3) + 1 / log2(5))]
)
def test_list_metrics(spark, k, hits, gain):
    lists = table(spark, LISTS_SCHEMA, [("r", 1, n, n) for n in (1, 2, 3, 4)])
    ground_truth = table(spark, PAIRS_SCHEMA, [(1, 2), (1, 4)])
    ideal_dcg = 1 + 1 / log2(3)
    assert_rows_equal(
        metrics.compute_list_metrics(lists, ground_truth, k),
        [(1, "r", 2, hits, hits / k, hits / 2, gain / ideal_dcg)],
    )


def test_list_metrics_are_zero_when_k_is_zero(spark):
    lists = table(spark, LISTS_SCHEMA, [("r", 1, 2, 1)])
    ground_truth = table(spark, PAIRS_SCHEMA, [(1, 2)])
    assert_rows_equal(
        metrics.compute_list_metrics(lists, ground_truth, 0),
        [(1, "r", 1, 0, 0.0, 0.0, 0.0)],
    )


def test_user_without_recommendations_counts_as_miss(spark):
    lists = table(spark, LISTS_SCHEMA, [("r", 1, 5, 2)])
    ground_truth = table(spark, PAIRS_SCHEMA, [(1, 5), (2, 5)])
    curves = metrics.compute_hit_curves(
        lists, ground_truth, lists.select("recommender"), [1, 2]
    )
    assert_rows_equal(
        curves,
        [("r", 1, 2, 0, 0.0, 0.0, 0.0), ("r", 2, 2, 1, 0.5, 0.25, 0.5 / log2(3))],
    )


def test_lift_uses_best_baseline_per_metric(spark):
    metric_rows = [
        ("new", 0.3, 0.1, 0.5, None),
        ("a", 0.2, 0.1, 0.0, 0.5),
        ("b", 0.1, 0.4, 0.0, 0.5),
    ]
    summary = table(
        spark,
        "recommender STRING, hit_rate DOUBLE, mrr DOUBLE, ndcg DOUBLE, coverage DOUBLE",
        metric_rows,
    )
    lifts = metrics.compute_lift(summary, "new").select("metric", "lift_percent")
    assert_rows_equal(
        lifts, [("hit_rate", 50.0), ("mrr", -75.0), ("ndcg", None), ("coverage", None)]
    )
