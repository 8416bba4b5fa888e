"""Streaming job that incrementally updates each movie's rating count and mean."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.cleaning import RATING_KEY, clean_ratings, is_valid_rating
from matinee.sources.events import read_rating_event_stream
from matinee.sources.layout import ProcessedTables, ratings_table
from matinee.sources.tables import read_optional_table, materialize
from matinee.streaming.runner import StreamConfig

_TOTALS_SCHEMA = (
    "movie_id BIGINT, rating_count BIGINT, rating_sum DOUBLE, batch_id BIGINT"
)


def maintain_movie_stats(
    spark: SparkSession, feed: StreamConfig, processed_dir: str, out_dir: str
) -> StreamingQuery:
    """Initialize per-movie totals from the cleaned ratings, then upsert the movies that each micro-batch changes.

    Ratings are deduplicated by user, movie and timestamp. Duplicates can arrive arbitrarily late, so counted events
    are looked up in a table and no watermark is used. The cleaned ratings must not change for the life of the
    checkpoint.
    """
    base_table = ProcessedTables(spark, processed_dir).ratings_table()
    counted_table = ratings_table(spark, f"{out_dir}/counted")
    totals_table = feed.table(spark, f"{out_dir}/totals", _TOTALS_SCHEMA, "movie_id")
    totals_table.start_with(lambda: _initial_totals(base_table.read()))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        keys = events.select(*RATING_KEY).distinct()
        changes = materialize(
            _filter_new_or_higher_ratings(
                events,
                base_table.read(among=keys).unionByName(counted_table.read(among=keys)),
            )
        )
        # Write the totals first, tagged with the batch ID, so a replay after either write does not double-count.
        totals_table.upsert(
            _update_totals(
                totals_table.read(among=changes.select("movie_id").distinct()),
                changes,
                batch_id,
            )
        )
        counted_table.upsert(changes.drop("earlier"))

    events = read_rating_event_stream(spark, feed.in_dir, feed.files_per_batch)
    return feed.for_each_batch(events.filter(is_valid_rating()), process_batch)


def read_movie_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each movie's ``rating_count`` and ``avg_rating`` from the totals written by ``maintain_movie_stats``."""
    totals = read_optional_table(spark, f"{out_dir}/totals", _TOTALS_SCHEMA)
    return totals.selectExpr(
        "movie_id", "rating_count", "rating_sum / rating_count AS avg_rating"
    )


def _initial_totals(ratings: DataFrame) -> DataFrame:
    totals = ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )
    return totals.selectExpr("*", "-1L AS batch_id")


def _filter_new_or_higher_ratings(
    events: DataFrame, existing_ratings: DataFrame
) -> DataFrame:
    """Return events that add a new rating or increase an existing one, with any previous rating in ``earlier``."""
    previous = clean_ratings(existing_ratings).withColumnRenamed("rating", "earlier")
    return (
        clean_ratings(events)
        .join(previous, list(RATING_KEY), "left")
        .filter("earlier IS NULL OR rating > earlier")
    )


def _update_totals(totals: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
    deltas = changes.groupBy("movie_id").agg(
        F.expr("count_if(earlier IS NULL) AS added"),
        F.expr("sum(rating - coalesce(earlier, 0)) AS raised"),
    )
    unapplied_deltas = deltas.join(totals, "movie_id", "left").filter(
        f"batch_id IS NULL OR batch_id < {batch_id}"
    )
    return unapplied_deltas.fillna(0).selectExpr(
        "movie_id",
        "rating_count + added AS rating_count",
        "rating_sum + raised AS rating_sum",
        f"{batch_id}L AS batch_id",
    )
