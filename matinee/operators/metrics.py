"""Evaluation metrics for recommendation quality.

``recommendations`` has ``recommender``, ``user_id``, ``movie_id`` and a 1-based ``rank``. ``ground_truth`` has the
distinct relevant (``user_id``, ``movie_id``) pairs. ``recommenders`` has the distinct names to report on, so that a
recommender with no usable recommendations still gets a row.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import lookup_join
from matinee.operators.ranking import top_k_per_group
from matinee.operators.splits import TimeSplit
from matinee.session import run_concurrently
from matinee.sources.tables import materialize

CURVE_KS = (5, 10, 15, 20)
SLIDER_KS = tuple(range(5, 26))
SUMMARY_K = 10
METRIC_NAMES = ("hit_rate", "mrr", "ndcg", "coverage")


def discounted_gain() -> Column:
    """Return the discounted gain that a hit at ``rank`` contributes to NDCG."""
    return F.expr("1 / log2(rank + 1)")


def rmse(prediction: Column | str) -> Column:
    """Return an aggregate expression for the root mean squared error between ``rating`` and ``prediction``."""
    error = F.col("rating") - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )
    return F.sqrt(F.avg(error * error))


def compute_baseline_errors(split: TimeSplit) -> DataFrame:
    """Compute the RMSE of the global, per-movie and per-user training mean baselines.

    Only test rows whose movie and user both appear in the training set are scored.
    """
    train = split.train
    global_mean, movie_means, user_means = run_concurrently(
        train.sparkSession,
        lambda: train.agg(F.avg("rating")).first()[0],
        lambda: materialize(
            train.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
        ),
        lambda: materialize(
            train.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
        ),
    )
    predictions = lookup_join(
        lookup_join(split.test, movie_means, "movie_id"), user_means, "user_id"
    )
    errors = predictions.agg(
        F.count("*").alias("scored_rows"),
        rmse(F.lit(global_mean)).alias("global_mean"),
        rmse("movie_mean").alias("movie_mean"),
        rmse("user_mean").alias("user_mean"),
    )
    return errors.unpivot("scored_rows", None, "predictor", "rmse").select(
        "predictor", "scored_rows", "rmse"
    )


def get_latest_rated_movies(ratings: DataFrame, n: int = 1) -> DataFrame:
    """Return the distinct movies in each user's ``n`` latest cleaned ratings, for use as ground truth."""
    latest_ratings = top_k_per_group(
        ratings, ["user_id"], [F.desc("ts"), F.desc("movie_id")], n
    )
    return latest_ratings.select("user_id", "movie_id").distinct()


def compute_list_metrics(
    recommendations: DataFrame, ground_truth: DataFrame, k: int
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for each recommendation list whose user has ground truth.

    Lists shorter than ``k`` are still evaluated at ``k``, so missing positions count as misses.
    """
    ground_truth = materialize(
        ground_truth.selectExpr("user_id", "movie_id", "true AS relevant")
    )
    labeled = recommendations.filter(f"rank <= {max(k, 1)}").join(
        ground_truth, ["user_id", "movie_id"], "left"
    )
    is_hit = F.expr(f"relevant AND rank <= {k}")
    list_totals = labeled.groupBy("user_id", "recommender").agg(
        F.count_if(is_hit).alias("hits"),
        F.sum(F.when(is_hit, discounted_gain()).otherwise(0)).alias("gain"),
    )
    relevant_counts = ground_truth.groupBy("user_id").agg(
        F.count("*").alias("truth_size")
    )
    ideal_dcg_by_size = accumulate(
        (1 / log2(rank + 1) for rank in range(1, k + 1)), initial=0.0
    )
    ideal_dcg = F.lit(list(ideal_dcg_by_size))[F.expr(f"int(least(truth_size, {k}))")]
    return list_totals.join(
        relevant_counts.withColumn("ideal", ideal_dcg), "user_id"
    ).selectExpr(
        "user_id",
        "recommender",
        "truth_size",
        "hits",
        f"hits / {max(k, 1)} AS precision_at_k",
        "hits / truth_size AS recall_at_k",
        "if(hits = 0, 0D, least(1D, gain / ideal)) AS ndcg_at_k",
    )


def build_ranking_report(
    recommendations: DataFrame, ground_truth: DataFrame, recommenders: DataFrame, k: int
) -> DataFrame:
    """Average ``compute_list_metrics`` per recommender. The means are null if there are no users to evaluate."""
    mean_exprs = [
        F.avg(name).alias(name)
        for name in ("precision_at_k", "recall_at_k", "ndcg_at_k")
    ]
    metrics = compute_list_metrics(recommendations, ground_truth, k).unionByName(
        recommenders, allowMissingColumns=True
    )
    return metrics.groupBy("recommender").agg(
        F.count("user_id").alias("users_evaluated"), *mean_exprs
    )


def compute_hit_curves(
    recommendations: DataFrame,
    ground_truth: DataFrame,
    recommenders: DataFrame,
    ks: Sequence[int] = CURVE_KS,
) -> DataFrame:
    """Compute hits, hit rate, MRR and NDCG per recommender and cutoff ``k``, given one held-out movie per user.

    Every user in ``ground_truth`` is evaluated, so a user with no recommendations counts as a miss.
    """
    user_count = ground_truth.count()
    matched = recommendations.join(ground_truth, ["user_id", "movie_id"], "left_semi")
    totals = _sum_up_to_k(
        matched,
        recommenders,
        ks,
        hits=F.lit(1),
        reciprocal=1 / F.col("rank"),
        gain=discounted_gain(),
    )
    return totals.selectExpr(
        "recommender",
        "k",
        f"{user_count}L AS users_evaluated",
        "hits",
        f"try_divide(hits, {user_count}) AS hit_rate",
        f"try_divide(reciprocal, {user_count}) AS mrr",
        f"try_divide(gain, {user_count}) AS ndcg",
    )


def compute_coverage_curves(
    recommendations: DataFrame,
    movies: DataFrame,
    recommenders: DataFrame,
    ks: Sequence[int] = CURVE_KS,
) -> DataFrame:
    """Compute, per recommender, the number and fraction of catalog movies that appear in any user's top ``k``."""
    catalog_size = movies.count()
    best_ranks = recommendations.groupBy("recommender", "movie_id").agg(
        F.min("rank").alias("rank")
    )
    movie_counts = _sum_up_to_k(
        best_ranks.join(movies, "movie_id", "left_semi"),
        recommenders,
        ks,
        films_shown=F.lit(1),
    )
    return movie_counts.selectExpr(
        "*",
        f"{catalog_size}L AS catalog_size",
        f"films_shown / {max(catalog_size, 1)} AS coverage",
    )


def compute_metrics_at_k(
    recommendations: DataFrame,
    ground_truth: DataFrame,
    movies: DataFrame,
    recommenders: DataFrame,
    ks: Sequence[int] = SLIDER_KS,
) -> DataFrame:
    """Compute coverage at each ``requested_k``, and hit rate, MRR and NDCG at the nearest cutoff in ``CURVE_KS``.

    ``recommendations`` is read twice, so it should be materialized.
    """
    hit_curves, coverage_curves = run_concurrently(
        recommendations.sparkSession,
        lambda: compute_hit_curves(
            recommendations, ground_truth, recommenders
        ).withColumnRenamed("k", "grid_k"),
        lambda: compute_coverage_curves(recommendations, movies, recommenders, ks),
    )
    distances_sql = ", ".join(
        f"named_struct('distance', abs(k - {cutoff}), 'size', {cutoff})"
        for cutoff in CURVE_KS
    )
    coverage = coverage_curves.selectExpr(
        "recommender",
        "k AS requested_k",
        f"least({distances_sql}).size AS grid_k",
        "coverage",
    )
    return coverage.join(hit_curves, ["recommender", "grid_k"]).select(
        "recommender", "requested_k", "grid_k", "users_evaluated", *METRIC_NAMES
    )


def compute_lift(
    summary: DataFrame, model: str, baselines: Sequence[str] | None = None
) -> DataFrame:
    """Compute the percentage lift of ``model`` over the best baseline for each metric.

    By default, all other recommenders are baselines.
    """
    recommender = F.col("recommender")
    is_baseline = (
        recommender != model if baselines is None else recommender.isin(*baselines)
    )
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.max(F.when(recommender == model, F.col(metric))).alias("model_value"),
            F.max(F.when(is_baseline, F.col(metric))).alias("baseline_value"),
        )
        for metric in METRIC_NAMES
    ]
    comparison = summary.agg(F.array(*metric_structs).alias("values")).select(
        F.inline("values")
    )
    return comparison.selectExpr(
        "*",
        "try_divide(100 * (model_value - baseline_value), baseline_value) AS lift_percent",
    )


def summarize_best_metrics(summary: DataFrame, user_count: int) -> DataFrame:
    """Return one row with the best hit rate, MRR and coverage across recommenders, and the hit rate spread."""
    return summary.selectExpr(
        f"{user_count}L AS users_evaluated",
        "max(hit_rate) AS best_hit_rate",
        "max(hit_rate) - min(hit_rate) AS hit_rate_spread",
        "max(mrr) AS best_mrr",
        "max(coverage) AS best_coverage",
    )


def _sum_up_to_k(
    ranked: DataFrame, recommenders: DataFrame, ks: Sequence[int], **rank_exprs: Column
) -> DataFrame:
    """Sum each expression of ``rank`` over the rows with ``rank <= k``, per recommender and ``k``."""
    histogram = recommenders.join(
        ranked.groupBy("recommender", "rank").count(), "recommender", "left"
    )
    in_top_k = F.expr("rank <= k")
    sum_exprs = [
        F.sum(F.when(in_top_k, F.col("count") * expr).otherwise(0)).alias(name)
        for name, expr in rank_exprs.items()
    ]
    return (
        histogram.withColumn("k", F.explode(F.lit(list(ks))))
        .groupBy("recommender", "k")
        .agg(*sum_exprs)
    )
