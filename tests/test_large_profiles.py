"""Tests for building profiles when the users span multiple tiles."""

from matinee.operators import profiles
from matinee.sources.tables import materialize
from tests.support import assert_rows_equal, shuffled_rows


def test_postings_are_not_replicated_to_every_tile(spark, monkeypatch):
    monkeypatch.setattr(profiles, "TILE_LOAD", 10_000)
    likes_df = materialize(
        spark.range(120).selectExpr(
            "id DIV 3 AS user_id", "id % 3 AS movie_id", "2L AS times"
        )
    )
    postings_df = materialize(
        spark.range(1500).selectExpr(
            "id % 3 AS movie_id", "id DIV 3 AS term", "0.5D AS weight"
        )
    )
    expected = [(user_id, term, 3.0) for user_id in range(40) for term in range(500)]
    assert (
        shuffled_rows(
            spark,
            lambda: assert_rows_equal(
                profiles.build_user_profiles(likes_df, postings_df), expected
            ),
        )
        < 1500
    )
