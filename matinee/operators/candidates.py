"""Candidate movies from external recommenders. A list holds one user's candidates from one recommender."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numbers import order_by_scores_desc, is_finite, min_max_scale
from matinee.operators.catalog import with_genre_list
from matinee.operators.feedback import Feedback
from matinee.operators.joins import lookup_join
from matinee.operators.ranking import top_k_per_group, with_global_row_number
from matinee.session import task_slots
from matinee.sources.tables import materialize

LIST_KEY = ("user_id", "recommender")
MAX_WINDOW_LIST_SIZE = 50_000
ROWS_PER_SORT = 400_000


def clean_candidates(scores: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate each list by movie, keeping the highest finite score."""
    valid = scores.filter("movie_id IS NOT NULL").filter(is_finite("score"))
    return valid.groupBy(*LIST_KEY, "movie_id").agg(F.max("score").alias("score"))


def rank_candidates(scores: DataFrame) -> DataFrame:
    """Clean materialized raw ``scores`` and add each candidate's ``rank`` and min-max scaled score within its list.

    Lists are not truncated and can be any length. Those too large for one task are ranked with a distributed sort.
    The rest are repartitioned so that the number of rows per task stays constant as the input grows.
    """
    oversized_lists = materialize(
        scores.groupBy(*LIST_KEY)
        .count()
        .filter(f"count > {MAX_WINDOW_LIST_SIZE}")
        .select(*LIST_KEY)
    )
    num_partitions = max(
        task_slots(scores.sparkSession), ceil(scores.count() / ROWS_PER_SORT)
    )
    ranked = _rank_within_partitions(
        lookup_join(scores, oversized_lists, LIST_KEY, "left_anti"), num_partitions
    )
    if not oversized_lists.isEmpty():
        ranked = ranked.unionByName(
            _rank_across_partitions(
                lookup_join(scores, oversized_lists, LIST_KEY, "left_semi")
            )
        )
    scaled_score = min_max_scale("score", "low", "high", F.expr("high > low")).alias(
        "scaled_score"
    )
    return ranked.select(*LIST_KEY, "movie_id", "score", scaled_score, "rank")


def top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates in each list, with their ``rank``."""
    return top_k_per_group(candidates, LIST_KEY, _ranking_order(), k)


def exclude_seen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop rows whose user-movie pair appears in ``seen``."""
    # Use a sort-merge join: both sides grow with the user count, and neither has hot keys after deduplication.
    return rows.join(
        seen.select("user_id", "movie_id").distinct().hint("merge"),
        ["user_id", "movie_id"],
        "left_anti",
    )


def build_serving_lists(
    candidates: DataFrame, ratings: DataFrame, movies: DataFrame, k: int = 20
) -> DataFrame:
    """Return one row per list with the ``movie_ids`` and ``titles`` of the top ``k`` movies the user has not rated."""
    top_k = top_candidates(exclude_seen(candidates, ratings), k)
    with_titles = lookup_join(
        top_k, movies.select("movie_id", "title"), "movie_id", "left"
    )
    nested = with_titles.groupBy(*LIST_KEY).agg(
        F.expr("sort_array(collect_list(struct(rank, movie_id, title))) AS films")
    )
    return nested.selectExpr(
        *LIST_KEY, "films.movie_id AS movie_ids", "films.title AS titles"
    )


def rerank_by_feedback(
    candidates: DataFrame, movies: DataFrame, feedback: Feedback, k: int = 10
) -> DataFrame:
    """Return the top ``k`` candidates in each list after adjusting scores for the user's likes and dislikes."""
    with_genres = lookup_join(
        candidates,
        with_genre_list(movies).select("movie_id", "genre_list"),
        "movie_id",
        "left",
    )
    top_k = top_k_per_group(
        feedback.personalise(with_genres, "score"),
        LIST_KEY,
        order_by_scores_desc("personal_score"),
        k,
    )
    return top_k.select(*LIST_KEY, "rank", "movie_id", "boost", "personal_score")


def _rank_within_partitions(scores: DataFrame, num_partitions: int) -> DataFrame:
    rank_window = Window.partitionBy(*LIST_KEY).orderBy(*_ranking_order())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return clean_candidates(scores.repartition(num_partitions, *LIST_KEY)).withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "low": F.min("score").over(full_window),
            "high": F.max("score").over(full_window),
        }
    )


def _rank_across_partitions(scores: DataFrame) -> DataFrame:
    numbered = with_global_row_number(
        clean_candidates(scores), [*LIST_KEY, *_ranking_order()], "position"
    )
    list_stats = numbered.groupBy(*LIST_KEY).agg(
        F.min("position").alias("start"),
        F.min("score").alias("low"),
        F.max("score").alias("high"),
    )
    ranked = lookup_join(numbered, materialize(list_stats), LIST_KEY).withColumn(
        "rank", F.expr("int(position - start + 1)")
    )
    return ranked.drop("position", "start")


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc("movie_id")]
