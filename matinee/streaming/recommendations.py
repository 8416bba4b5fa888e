"""Streaming jobs that precompute recommendations for users in the rating event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.als import FactorModel
from matinee.operators.catalog import build_catalog, rank_by_popularity
from matinee.operators.nearest.dense import DenseIndex
from matinee.operators.popularity import first_unseen
from matinee.operators.recommenders import LIST_LENGTH
from matinee.sources.events import read_rating_event_stream
from matinee.sources.folders import exists
from matinee.sources.layout import ProcessedTables
from matinee.sources.tables import read_optional_table, materialize
from matinee.streaming.activity import first_seen_users
from matinee.streaming.runner import StreamConfig, append_batch, read_batches

_SCORED_MOVIES_TYPE = "ARRAY<STRUCT<movie_id: BIGINT, als_score: DOUBLE>>"
_LISTS_SCHEMA = "user_id BIGINT, movie_ids ARRAY<BIGINT>"


def score_new_users(
    spark: SparkSession,
    feed: StreamConfig,
    model_dir: str,
    out_dir: str,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Append each user's top ``k`` movies as one nested row when they are first seen, skipping cold-start users.

    The first run snapshots the model into the checkpoint directory and restarts reuse that snapshot, so retraining
    never mixes two models in one output. The movie index is built once per run.
    """
    snapshot_dir = f"{feed.checkpoint_dir}/model"
    if not exists(spark, f"{snapshot_dir}/_SUCCESS"):
        FactorModel.load(spark, model_dir).save(snapshot_dir)
    model = FactorModel.load(spark, snapshot_dir)
    movie_index = DenseIndex.of(model.vectors("movie"))

    def process_batch(users: DataFrame, batch_id: int) -> None:
        top_k = movie_index.best_matches(model.vectors("user", users), k)
        recommendations_expr = f"CAST(arrays_zip(neighbors, scores) AS {_SCORED_MOVIES_TYPE}) AS recommendations"
        append_batch(
            top_k.selectExpr("id AS user_id", recommendations_expr), out_dir, batch_id
        )

    return feed.for_each_batch(
        first_seen_users(
            read_rating_event_stream(spark, feed.in_dir, feed.files_per_batch)
        ),
        process_batch,
    )


def read_scored_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the nested recommendations written by ``score_new_users``."""
    return read_batches(
        spark, out_dir, f"user_id BIGINT, recommendations {_SCORED_MOVIES_TYPE}"
    )


def maintain_popular_lists(
    spark: SparkSession,
    feed: StreamConfig,
    processed_dir: str,
    out_dir: str,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Upsert the ``k`` most popular unseen movies for each user active in a micro-batch.

    The popularity ranking is computed on the first run and then fixed. The first run also seeds the seen-movies table
    from the ratings. That table is stored alongside the lists and bucketed by user, so a micro-batch reads only its
    users' buckets and no user's history has to fit in a single row.
    """
    processed = ProcessedTables(spark, processed_dir)
    lists_table = feed.table(spark, f"{out_dir}/lists", _LISTS_SCHEMA, "user_id")
    ranking_table = feed.table(
        spark, f"{out_dir}/ranking", "movie_id BIGINT, global_rank BIGINT", "movie_id"
    )
    ranking_table.start_with(
        lambda: rank_by_popularity(
            build_catalog(processed.movies(), processed.ratings())
        )
    )
    seen_table = feed.table(
        spark,
        f"{out_dir}/seen",
        "user_id BIGINT, movie_id BIGINT",
        "user_id",
        "movie_id",
    )
    seen_table.start_with(
        lambda: processed.ratings().select("user_id", "movie_id").distinct()
    )
    ranking = ranking_table.read()

    def process_batch(events: DataFrame, _: int) -> None:
        seen_table.upsert(events.dropna().distinct())
        users = materialize(events.select("user_id").distinct())
        seen = materialize(seen_table.read(among=users))
        ranked_ids = F.expr(
            "sort_array(collect_list(struct(rank, movie_id))).movie_id AS movie_ids"
        )
        updates = users.join(
            first_unseen(users, seen, ranking, k).groupBy("user_id").agg(ranked_ids),
            "user_id",
            "left",
        )
        lists_table.upsert(
            updates.selectExpr("user_id", "coalesce(movie_ids, array()) AS movie_ids")
        )

    events = read_rating_event_stream(spark, feed.in_dir, feed.files_per_batch)
    return feed.for_each_batch(events.select("user_id", "movie_id"), process_batch)


def read_popular_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the recommendation lists written by ``maintain_popular_lists``."""
    return read_optional_table(spark, f"{out_dir}/lists", _LISTS_SCHEMA).select(
        "user_id", "movie_ids"
    )
