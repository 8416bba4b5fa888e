"""Train/test splits of the ratings."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import splits
from matinee.plans.inputs import Inputs


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cleaned rating as ``train`` (the oldest 80%) or ``test`` (the rest)."""
    return splits.split_by_time(Inputs(spark, data_dir).ratings()).labelled()


def approx_time_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 80/20 cutoff timestamp (within 0.1% of rows) and the exact row count on each side."""
    return splits.split_by_approximate_time(Inputs(spark, data_dir).ratings()).sizes()


def leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each active user's latest rating as ``holdout`` and their other ratings as ``history``."""
    return Inputs(spark, data_dir).holdout().labelled()


def seed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's seed movie for content-based recommendations."""
    return Inputs(spark, data_dir).holdout().seeds()
