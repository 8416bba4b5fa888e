"""Queries for dashboard page views and the user feedback that personalizes them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import dashboard
from matinee.operators import feedback
from matinee.operators.cleaning import clean_movies
from matinee.operators.nearest.dense import cosine_neighbors
from matinee.operators.nearest.sparse import lexical_neighbors
from matinee.plans.inputs import Inputs
from matinee.session import run_concurrently
from matinee.sources.folders import scratch_folder
from matinee.sources.layout import Export


def feedback_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that each user currently likes or dislikes."""
    return feedback.compute_feedback_state(
        Export(spark, data_dir).table("feedback_events")
    )


def feedback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies that each user currently likes and dislikes."""
    return feedback.count_feedback(Export(spark, data_dir).table("feedback_events"))


def feedback_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's liked and disliked genres, derived from their movie feedback."""
    movies = clean_movies(Export(spark, data_dir).table("movies"))
    return feedback.aggregate_genre_feedback(feedback_state(spark, data_dir), movies)
