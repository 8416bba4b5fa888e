"""Backfills that replay an export's recorded events through the streaming jobs until all input is processed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.plans.inputs import Inputs
from matinee.session import run_concurrently, task_slots
from matinee.sources.archives import restore_raw_files
from matinee.sources.events import write_rating_events
from matinee.sources.folders import scratch_folder
from matinee.sources.layout import Export
from matinee.sources.schemas import RATINGS
from matinee.sources.tables import read_table
from matinee.streaming import activity, feedback, movie_stats, recommendations
from matinee.streaming.runner import StreamConfig


def stream_read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw JSON Lines input and return the parsed rating events."""
    raw_dir = restore_raw_files(
        Export(spark, data_dir).table("text_lines"), "jsonl", "events"
    )
    scratch_dir = scratch_folder(spark, "stream")
    feed = StreamConfig(f"{raw_dir}/events.jsonl", f"{scratch_dir}/checkpoint")
    activity.ingest_events(spark, feed, f"{scratch_dir}/out").awaitTermination()
    return read_table(spark, f"{scratch_dir}/out", RATINGS)


def stream_first_seen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user in the event stream, with the file drop in which they first appeared."""
    return activity.read_new_users(
        spark, _backfill(Export(spark, data_dir), activity.record_new_users)
    )


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count per file drop and user in the event stream."""
    return activity.read_active_users(
        spark, _backfill(Export(spark, data_dir), activity.record_active_users)
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 ALS recommendations for each user in the event stream, excluding cold-start users."""
    inputs = Inputs(spark, data_dir)
    out_dir = _backfill(
        inputs.export,
        partial(recommendations.score_new_users, model_dir=inputs.model_dir()),
    )
    exploded = recommendations.read_scored_users(spark, out_dir).selectExpr(
        "user_id", "posexplode(recommendations)"
    )
    return exploded.selectExpr("user_id", "pos + 1 AS rank", "col.*")


def stream_popular_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most popular unseen movies for each user in the event stream, as of their last event."""
    inputs = Inputs(spark, data_dir)
    run_concurrently(spark, inputs.ratings, inputs.movies)
    start_query = partial(
        recommendations.maintain_popular_lists, processed_dir=inputs.processed.folder
    )
    out_dir = _backfill(inputs.export, start_query)
    exploded = recommendations.read_popular_lists(spark, out_dir).selectExpr(
        "user_id", "posexplode(movie_ids)"
    )
    return exploded.selectExpr("user_id", "pos + 1 AS rank", "col AS movie_id")


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean, deduplicated across the cleaned ratings and the event stream."""
    inputs = Inputs(spark, data_dir, by_period=True)
    inputs.ratings()
    out_dir = _backfill(
        inputs.export,
        partial(
            movie_stats.maintain_movie_stats, processed_dir=inputs.processed.folder
        ),
    )
    return movie_stats.read_movie_stats(spark, out_dir)


def stream_feedback_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feedback log in arbitrary order and return each user's liked and disliked movies."""
    scratch_dir = scratch_folder(spark, "stream")
    files_per_batch = task_slots(spark)
    feed = StreamConfig(
        f"{scratch_dir}/in",
        f"{scratch_dir}/checkpoint",
        files_per_batch=files_per_batch,
    )
    Export(spark, data_dir).table("feedback_events").repartition(
        2 * files_per_batch
    ).write.json(feed.in_dir)
    feedback.maintain_feedback_state(
        spark, feed, f"{scratch_dir}/out"
    ).awaitTermination()
    return feedback.read_feedback_state(spark, f"{scratch_dir}/out")


def _backfill(export: Export, start_query: Callable[..., StreamingQuery]) -> str:
    """Stream the earlier file drops, restart from the checkpoint with the later ones, and return the output path."""
    spark = export.spark
    events = export.table("rating_events")
    scratch_dir = scratch_folder(spark, "stream")
    feed = StreamConfig(f"{scratch_dir}/in", f"{scratch_dir}/checkpoint")
    is_early = (
        F.col("drop_no")
        <= events.selectExpr(
            "coalesce(min(drop_no) / 2 + max(drop_no) / 2, 0)"
        ).first()[0]
    )
    for run_events in (events.filter(is_early), events.filter(~is_early)):
        write_rating_events(run_events, feed.in_dir)
        start_query(spark, feed, out_dir=f"{scratch_dir}/out").awaitTermination()
    return f"{scratch_dir}/out"
