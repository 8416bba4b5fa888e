"""Queries that evaluate stored recommendations and simple baselines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from matinee.operators import metrics
from matinee.operators.candidates import top_candidates
from matinee.operators.metrics import CURVE_KS, SLIDER_KS, SUMMARY_K
from matinee.operators.recommenders import LIST_LENGTH
from matinee.operators.splits import split_by_time
from matinee.plans.inputs import Inputs
from matinee.session import run_concurrently
from matinee.sources.folders import scratch_folder
from matinee.sources.tables import materialize

TRIAL_RECOMMENDER = "trial"


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the mean-rating baselines that the ALS model should outperform."""
    return metrics.compute_baseline_errors(
        split_by_time(Inputs(spark, data_dir).ratings())
    )


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG at k=20 for each stored list, against all movies its user rated in the test set."""
    inputs = Inputs(spark, data_dir)
    ground_truth = (
        split_by_time(inputs.ratings()).test.select("user_id", "movie_id").distinct()
    )
    return metrics.compute_list_metrics(
        top_candidates(inputs.entries(), LIST_LENGTH), ground_truth, LIST_LENGTH
    )


def metric_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, MRR and NDCG for each recommender at four values of k."""
    inputs = Inputs(spark, data_dir)
    recommendations = top_candidates(inputs.entries(), max(CURVE_KS))
    return metrics.compute_hit_curves(
        recommendations, inputs.holdout().truth, inputs.recommenders()
    ).drop("hits")


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recommender's catalog coverage across the active users' top-10 lists."""
    inputs = Inputs(spark, data_dir)
    recommendations = _active_user_lists(inputs, SUMMARY_K)
    return metrics.compute_coverage_curves(
        recommendations, inputs.movies(), inputs.recommenders(), [SUMMARY_K]
    ).drop("k")


def metric_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recommender's summary metrics for every k on the list-size slider."""
    return _metric_snapshots(Inputs(spark, data_dir), SLIDER_KS).drop("users_evaluated")


def lift_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trial recommender's percentage lift over the best other recommender for each metric at k=10."""
    return metrics.compute_lift(
        _metric_snapshots(Inputs(spark, data_dir), [SUMMARY_K]), TRIAL_RECOMMENDER
    )


def metric_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the best metrics across recommenders at k=10."""
    inputs = Inputs(spark, data_dir)
    return metrics.summarize_best_metrics(
        _metric_snapshots(inputs, [SUMMARY_K]), inputs.holdout().users.count()
    )


def _active_user_lists(inputs: Inputs, k: int) -> DataFrame:
    recommendations, holdout, _ = run_concurrently(
        inputs.spark,
        lambda: materialize(top_candidates(inputs.entries(), k)),
        inputs.holdout,
        inputs.movies,
    )
    return recommendations.join(holdout.users, "user_id", "left_semi")


def _metric_snapshots(inputs: Inputs, k_values: Sequence[int]) -> DataFrame:
    recommendations = _active_user_lists(inputs, max(*k_values, *CURVE_KS))
    return metrics.compute_metrics_at_k(
        recommendations,
        inputs.holdout().truth,
        inputs.movies(),
        inputs.recommenders(),
        k_values,
    )
