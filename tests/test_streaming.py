"""Tests for streaming queries under checkpoint restarts, replayed events and mid-batch failures."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from matinee.operators.als import FactorModel
from matinee.sources import schemas
from matinee.sources.events import parse_rating_events
from matinee.sources.keyed_table import KeyedTable
from matinee.streaming import activity, feedback, movie_stats, recommendations
from matinee.streaming.runner import StreamConfig
from tests.support import assert_rows_equal, table


class StreamHarness:
    """Feeds a streaming query one input file at a time, restarting it from its checkpoint for each file."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        start,
        fields=("user_id", "movie_id", "rating", "timestamp", "drop_no"),
    ):
        self.inbox = base_dir / "in"
        self.out_dir = str(base_dir / "out")
        self.fields = fields
        self.inbox.mkdir()
        self.start = partial(
            start,
            spark,
            StreamConfig(str(self.inbox), str(base_dir / "checkpoint")),
            out_dir=self.out_dir,
        )

    def deliver(self, *events: tuple) -> None:
        lines = (json.dumps(dict(zip(self.fields, event))) for event in events)
        (self.inbox / f"{len(list(self.inbox.iterdir()))}.json").write_text(
            "\n".join(lines)
        )
        self.start().awaitTermination()

    def deliver_with_crash(
        self, target, write_fn_name: str, fail_after: int, *events: tuple
    ) -> None:
        """Deliver events, inject a failure after ``fail_after`` calls to the write function, then restart."""
        original_write = getattr(target, write_fn_name)
        calls = []

        def failing_write(*args):
            calls.append(original_write(*args))
            if len(calls) == fail_after:
                raise OSError("the cluster went away")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(target, write_fn_name, failing_write)
            self.deliver(*events)
        self.start().awaitTermination()


@pytest.fixture
def processed_dir(spark, tmp_path) -> str:
    """Write processed tables for four movies whose popularity order is 1, 2, 3, 4."""
    ratings = [(1, 1, 5.0, 0), (2, 2, 4.0, 0), (2, 3, 3.0, 0), (3, 4, 1.0, 0)]
    table(spark, schemas.RATINGS, ratings).write.parquet(
        f"{tmp_path}/processed/ratings"
    )
    movies = [(movie, "Film", None) for movie in (1, 2, 3, 4)]
    table(spark, schemas.MOVIES, movies).write.parquet(f"{tmp_path}/processed/movies")
    return f"{tmp_path}/processed"


def test_events_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, activity.ingest_events)
    stream.deliver((1, 2, 3, 4), (1, 2, 3, 4), ("guest",))
    stream.start().awaitTermination()
    stream.deliver((5,))
    assert_rows_equal(
        spark.read.parquet(stream.out_dir),
        [(1, 2, 3.0, 4), (1, 2, 3.0, 4), (5, None, None, None)],
    )


def test_parser_rejects_lines_with_trailing_content(spark):
    # Synthetic input that imitates the parser's end-of-line sentinel.
    lines = [
        '{"user_id": 1}, "end of line"] junk',
        '{"user_id": 2}] junk',
        '{"user_id": 3} {}',
        ' {"user_id": 4} ',
    ]
    events = parse_rating_events(
        table(spark, "value STRING", [(line,) for line in lines])
    )
    assert_rows_equal(events.select("user_id"), [(4,)])


def test_new_users_are_deduplicated_across_batches(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, activity.record_new_users, ("user_id", "drop_no")
    )
    stream.deliver((1, 2), (1, 1), (2, 2), (None, 1))
    stream.deliver_with_crash(activity, "append_batch", 1, (2, 3), (3, 3))
    stream.deliver((1, 4), (3, 4))
    assert_rows_equal(
        activity.read_new_users(spark, stream.out_dir), [(1, 1), (2, 2), (3, 3)]
    )


def test_active_users_are_recorded_per_delivery(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, activity.record_active_users, ("user_id", "drop_no")
    )
    stream.deliver((1, 1), (1, 1), (2, 1))
    stream.deliver_with_crash(activity, "append_batch", 1, (2, 2), (None, 2))
    stream.deliver((2, 2))
    assert_rows_equal(
        activity.read_active_users(spark, stream.out_dir),
        [(1, 1, 2), (1, 2, 1), (2, 2, 2)],
    )


def test_known_users_are_scored_on_first_event_with_initial_model(spark, tmp_path):
    vectors_by_side = {
        "user": np.eye(2).tolist(),
        "movie": [[3.0, 1.0], [2.0, 2.0], [1.0, 4.0]],
    }
    rows = [
        (side, id_, 1, factors)
        for side, vectors in vectors_by_side.items()
        for id_, factors in enumerate(vectors, 1)
    ]
    factors = table(
        spark,
        "side STRING, id BIGINT, train_ratings BIGINT, factors ARRAY<FLOAT>",
        rows,
    )
    FactorModel(factors).save(f"{tmp_path}/model")

    stream = StreamHarness(
        spark,
        tmp_path,
        partial(recommendations.score_new_users, model_dir=f"{tmp_path}/model", k=2),
    )
    stream.deliver((1,), (99,))
    stream.deliver((1,))
    retrained_factors = factors.selectExpr(
        "side", "id", "train_ratings", "array(9F, 0F) AS factors"
    )
    FactorModel(retrained_factors).save(f"{tmp_path}/model")
    stream.deliver_with_crash(recommendations, "append_batch", 1, (1,), (2,))
    scored_users = recommendations.read_scored_users(spark, stream.out_dir)
    actual = scored_users.select(
        "user_id", "recommendations.movie_id", "recommendations.als_score"
    )
    assert_rows_equal(actual, [(1, [1, 2], [3.0, 2.0]), (2, [3, 2], [4.0, 2.0])])
    assert sorted(folder.name for folder in Path(stream.out_dir).iterdir()) == [
        "batch_id=0",
        "batch_id=2",
    ]


def test_popular_lists_exclude_seen_movies_across_batches(
    spark, tmp_path, processed_dir
):
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(
            recommendations.maintain_popular_lists, processed_dir=processed_dir, k=2
        ),
    )
    read_lists = partial(recommendations.read_popular_lists, spark, stream.out_dir)
    stream.deliver((1, 2), (2, 1), (9, None))
    assert_rows_equal(read_lists(), [(1, [3, 4]), (2, [4]), (9, [1, 2])])
    stream.deliver_with_crash(KeyedTable, "upsert", 2, (1, 3), (2, 4))
    assert_rows_equal(read_lists(), [(1, [4]), (2, []), (9, [1, 2])])


@pytest.mark.parametrize("writes_before_crash", [1, 2])
def test_movie_stats_count_each_rating_once(
    spark, tmp_path, processed_dir, writes_before_crash
):
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(movie_stats.maintain_movie_stats, processed_dir=processed_dir),
    )
    lower_rating = (1, 1, 2.0, 0)
    higher_rating = (3, 4, 2.0, 0)
    new_rating = (5, 8, 1.0, 7)
    stream.deliver_with_crash(
        KeyedTable,
        "upsert",
        writes_before_crash,
        lower_rating,
        higher_rating,
        new_rating,
        new_rating,
        (5, 2, None, 7),
    )
    stream.deliver(higher_rating, (5, 8, 3.0, 7), (5, 8, 4.0, 8))
    expected = [(1, 1, 5.0), (2, 1, 4.0), (3, 1, 3.0), (4, 1, 2.0), (8, 2, 3.5)]
    assert_rows_equal(movie_stats.read_movie_stats(spark, stream.out_dir), expected)


def test_late_events_do_not_restore_cleared_feedback(spark, tmp_path):
    stream = StreamHarness(
        spark,
        tmp_path,
        feedback.maintain_feedback_state,
        ("event_id", "user_id", "movie_id", "reaction"),
    )
    stream.deliver(
        (10, 1, 1, "clear"),
        (20, 2, None, "reset"),
        (30, 3, 1, "like"),
        (32, 3, 2, "dislike"),
    )
    late_events = (
        (9, 1, 1, "like"),
        (19, 2, 5, "like"),
        (21, 2, 6, "like"),
        (31, 3, None, "reset"),
    )
    stream.deliver_with_crash(KeyedTable, "upsert", 1, *late_events)
    assert_rows_equal(
        feedback.read_feedback_state(spark, stream.out_dir),
        [(2, 6, "liked", 21), (3, 2, "disliked", 32)],
    )
    stream.deliver_with_crash(
        KeyedTable,
        "upsert",
        2,
        (30, 3, 1, "like"),
        (22, 2, 6, "dislike"),
        (5, 2, None, "reset"),
    )
    assert_rows_equal(
        feedback.read_feedback_state(spark, stream.out_dir),
        [(2, 6, "disliked", 22), (3, 2, "disliked", 32)],
    )
