"""Jobs that train the ALS collaborative filtering model."""

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.als import AlsSettings, FactorModel, TrainingSet
from matinee.operators.splits import TRAIN_FRACTION, split_by_time
from matinee.session import run_concurrently
from matinee.sources.folders import scratch_folder, scratch_scope
from matinee.sources.layout import ProcessedTables

TUNING_GRID = tuple(
    AlsSettings(rank, reg_param) for rank in (10, 40) for reg_param in (0.08, 0.2)
)


class SavedModel(NamedTuple):
    """A saved model with the count and mean of its training ratings."""

    model: FactorModel
    size: int
    mean: float | None


def fit_and_save(
    ratings: DataFrame, settings: AlsSettings, model_dir: str
) -> SavedModel:
    """Fit a model on materialized ratings, save it and clean up all intermediate files."""
    with scratch_scope(ratings.sparkSession):
        training_set = TrainingSet.of(ratings)
        return SavedModel(
            training_set.fit(settings).save(model_dir),
            training_set.size,
            training_set.mean,
        )


def train_als(
    spark: SparkSession,
    processed_dir: str,
    model_dir: str,
    settings: AlsSettings = AlsSettings(),
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Fit the model on the training set of a time-based split and save it.

    Returns the split sizes and the test error of both the saved model and the global-mean baseline.
    """
    split = split_by_time(ProcessedTables(spark, processed_dir).ratings(), train_share)
    model, _, mean = fit_and_save(split.train, settings, model_dir)
    metrics = model.errors(split.test, mean)
    sizes = (
        split.sizes().select(F.struct("cutoff_ts", "train_rows", "test_rows")).scalar()
    )
    return metrics.withColumn("sizes", sizes).select("sizes.*", *metrics.columns)


def retrain_als(
    spark: SparkSession,
    processed_dir: str,
    model_dir: str,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit the model on all ratings, including merged events, and overwrite the previous model.

    Returns the number of ratings, users and movies that the saved model covers, and its training error.
    """
    ratings = ProcessedTables(spark, processed_dir).ratings()
    model, _, mean = fit_and_save(ratings, settings, model_dir)
    return model.errors(ratings, mean).selectExpr(
        "scored_rows AS train_rows",
        f"{model.vectors('user').count()}L AS users",
        f"{model.vectors('movie').count()}L AS films",
        "rmse AS train_rmse",
        "baseline_rmse",
    )


def tune_als(
    spark: SparkSession,
    processed_dir: str,
    model_dir: str,
    grid: tuple[AlsSettings, ...] = TUNING_GRID,
) -> DataFrame:
    """Run a grid search on a single time-based split and save the model with the lowest test RMSE.

    Ties go to the earlier grid entry. If no test rating can be scored, no model is marked as best or saved.
    """
    split = split_by_time(ProcessedTables(spark, processed_dir).ratings())
    training_set = TrainingSet.of(split.train)

    def run_trial(settings: AlsSettings) -> tuple[FactorModel, dict]:
        trial_dir = scratch_folder(spark, "model")
        with scratch_scope(spark):
            model = training_set.fit(settings).save(trial_dir)
            metrics = model.errors(split.test, training_set.mean).first()
        return model, {"setting": settings.name, **metrics.asDict(), "best": False}

    trials = run_concurrently(
        spark, *(partial(run_trial, settings) for settings in grid)
    )
    if scored_trials := [
        (model, report) for model, report in trials if report["rmse"] is not None
    ]:
        model, report = min(scored_trials, key=lambda trial: trial[1]["rmse"])
        model.save(model_dir)
        report["best"] = True
    reports = pa.Table.from_pylist([report for _, report in trials])
    return spark.createDataFrame(reports).selectExpr(
        "setting",
        "scored_rows",
        "double(baseline_rmse) AS baseline_rmse",
        "double(rmse) AS rmse",
        "best",
    )
