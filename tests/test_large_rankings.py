"""Tests for ranking candidate sets too large to sort in a few partitions."""

from pyspark.sql import functions as F

from matinee.operators import candidates
from matinee.sources.tables import materialize


def test_rank_candidates_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(candidates, "ROWS_PER_SORT", 1000)
    columns = [
        "id DIV 5 AS user_id",
        "'a' AS recommender",
        "id AS movie_id",
        "1D AS score",
    ]
    scores_df = materialize(spark.range(30_000).selectExpr(*columns))
    partition_stats_df = (
        candidates.rank_candidates(scores_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("rank"))
    )
    partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1500
