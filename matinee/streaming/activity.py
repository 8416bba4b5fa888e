"""Streaming jobs that ingest rating events and track user activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.sources.events import read_rating_event_stream
from matinee.streaming.runner import StreamConfig, append_batch, read_batches


def first_seen_users(events: DataFrame) -> DataFrame:
    """Emit each user once, with their ``first_drop``, in the micro-batch where they first appear (update mode).

    Uses an aggregation rather than ``dropDuplicates`` so a hot user's events are pre-aggregated before the shuffle.
    A user is new if and only if all their events have the same micro-batch timestamp.
    """
    timestamped_events = events.select(
        "user_id", "drop_no", F.current_timestamp().alias("batch_time")
    )
    users = timestamped_events.groupBy("user_id").agg(
        F.min("drop_no").alias("first_drop"),
        F.expr("min(batch_time) = max(batch_time) AS is_new"),
    )
    return users.filter("is_new").drop("is_new")


def ingest_events(
    spark: SparkSession, feed: StreamConfig, out_dir: str
) -> StreamingQuery:
    """Append every parseable rating event to a Parquet table, exactly once."""
    events = read_rating_event_stream(spark, feed.in_dir, feed.files_per_batch).drop(
        "drop_no"
    )
    return feed.start(events.writeStream.format("parquet").option("path", out_dir))


def record_new_users(
    spark: SparkSession, feed: StreamConfig, out_dir: str
) -> StreamingQuery:
    """Append each user to a table when they are first seen."""
    users = first_seen_users(
        read_rating_event_stream(spark, feed.in_dir, feed.files_per_batch)
    )
    return feed.for_each_batch(
        users, lambda batch_df, batch_id: append_batch(batch_df, out_dir, batch_id)
    )


def read_new_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the users written by ``record_new_users``."""
    return read_batches(spark, out_dir, "user_id BIGINT, first_drop INT")


def record_active_users(
    spark: SparkSession, feed: StreamConfig, out_dir: str
) -> StreamingQuery:
    """Append event counts per file drop and user. The query is stateless."""

    def process_batch(events: DataFrame, batch_id: int) -> None:
        append_batch(
            events.groupBy("drop_no", "user_id").agg(F.count("*").alias("event_count")),
            out_dir,
            batch_id,
        )

    events = read_rating_event_stream(spark, feed.in_dir, feed.files_per_batch)
    return feed.for_each_batch(events.select("drop_no", "user_id"), process_batch)


def read_active_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the output of ``record_active_users``, summing counts for file drops that span several micro-batches."""
    counts = read_batches(
        spark, out_dir, "drop_no INT, user_id BIGINT, event_count BIGINT"
    )
    return counts.groupBy("drop_no", "user_id").agg(
        F.sum("event_count").alias("event_count")
    )
