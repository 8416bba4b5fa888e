"""Queries that train the ALS collaborative filtering model and recommend with it."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import ingest, training
from matinee.operators.recommenders import LIST_LENGTH
from matinee.operators.splits import split_by_time
from matinee.plans.inputs import Inputs
from matinee.session import run_concurrently
from matinee.sources.folders import scratch_folder
from matinee.sources.layout import Export


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on the oldest 80% of ratings and report its test error on the rest alongside the mean baseline's."""
    inputs = Inputs(spark, data_dir)
    inputs.ratings()
    return training.train_als(
        spark, inputs.processed.folder, scratch_folder(spark, "model")
    )


def tune_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two ALS ranks and two regularization strengths, reporting each test error and the best combination."""
    inputs = Inputs(spark, data_dir)
    inputs.ratings()
    return training.tune_als(
        spark, inputs.processed.folder, scratch_folder(spark, "model")
    )


def retrain_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain ALS on all ratings plus the rating events, and report its coverage, training error and new user count."""
    inputs = Inputs(spark, data_dir, by_period=True)
    previous_user_count = (
        split_by_time(inputs.ratings()).train.select("user_id").distinct().count()
    )
    ingest.merge_rating_events(
        spark, inputs.processed.folder, inputs.export.path("rating_events")
    )
    report = training.retrain_als(
        spark, inputs.processed.folder, scratch_folder(spark, "model")
    )
    new_users_expr = f"users - {previous_user_count} AS new_users"
    return report.selectExpr(
        "train_rows", "users", "films", new_users_expr, "train_rmse", "baseline_rmse"
    )


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's latent factors for every user and movie in its training set."""
    return Inputs(spark, data_dir).model().factors


def als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's predictions for the test set, excluding cold-start users and movies."""
    inputs = Inputs(spark, data_dir)
    model, split = run_concurrently(
        spark, inputs.model, lambda: split_by_time(inputs.ratings())
    )
    return model.predict(split.test.select("user_id", "movie_id", "ts", "rating"))
