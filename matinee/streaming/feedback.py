"""Streaming job that maintains each user's liked and disliked movies from out-of-order feedback events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.feedback import (
    get_latest_feedback,
    get_latest_resets,
    filter_after_reset,
)
from matinee.operators.joins import lookup_join
from matinee.sources.events import read_feedback_event_stream
from matinee.sources.tables import read_optional_table, materialize
from matinee.streaming.runner import StreamConfig

_STATE_SCHEMA = "user_id BIGINT, movie_id BIGINT, state STRING, event_id BIGINT"


def maintain_feedback_state(
    spark: SparkSession, feed: StreamConfig, out_dir: str
) -> StreamingQuery:
    """Upsert each micro-batch of feedback events into the state table, keeping the row with the higher ``event_id``.

    Deletes are stored as tombstones (null ``state``), and each user's latest reset is also stored, so late-arriving
    events cannot restore deleted feedback.
    """
    state_table = feed.table(
        spark,
        f"{out_dir}/state",
        _STATE_SCHEMA,
        "user_id",
        "movie_id",
        precedence="event_id",
    )
    resets_table = feed.table(
        spark,
        f"{out_dir}/resets",
        "user_id BIGINT, reset_id BIGINT",
        "user_id",
        precedence="reset_id",
    )

    def process_batch(events: DataFrame, _: int) -> None:
        new_resets = materialize(get_latest_resets(events))
        resets_table.upsert(new_resets)
        updates = materialize(
            filter_after_reset(
                get_latest_feedback(events),
                resets_table.read(among=events.select("user_id").distinct()),
            )
        )
        state_with_resets = lookup_join(
            state_table.read(among=new_resets.select("user_id")), new_resets, "user_id"
        )
        tombstones = state_with_resets.filter(
            "state IS NOT NULL AND event_id < reset_id"
        ).selectExpr(
            "user_id", "movie_id", "string(NULL) AS state", "reset_id AS event_id"
        )
        state_table.upsert(
            updates.unionByName(
                tombstones.join(updates, ["user_id", "movie_id"], "left_anti")
            )
        )

    return feed.for_each_batch(
        read_feedback_event_stream(spark, feed.in_dir, feed.files_per_batch),
        process_batch,
    )


def read_feedback_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the likes and dislikes written by ``maintain_feedback_state``, excluding tombstones."""
    state_df = read_optional_table(spark, f"{out_dir}/state", _STATE_SCHEMA)
    return state_df.filter("state IS NOT NULL").select(
        "user_id", "movie_id", "state", "event_id"
    )
