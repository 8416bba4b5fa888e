"""Queries that run and compare the popular, lexical, semantic and fused recommenders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from matinee.operators import recommenders
from matinee.operators.nearest.dense import cosine_neighbors
from matinee.operators.nearest.sparse import lexical_neighbors
from matinee.plans.inputs import Inputs
from matinee.session import run_concurrently
from matinee.sources.folders import scratch_folder
from matinee.sources.tables import read_table


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 20 highest-scoring movies that each active user has not seen."""
    inputs = Inputs(spark, data_dir)
    return recommenders.recommend_popular(
        *run_concurrently(spark, inputs.holdout, inputs.ranking)
    ).drop("weighted_score")


def recommend_lexical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 unseen movies similar in title and genres to each active user's last liked movie."""
    inputs = Inputs(spark, data_dir)
    seeded, vectors = run_concurrently(spark, inputs.seeded, inputs.sparse_vectors)
    return recommenders.recommend_similar(seeded, partial(lexical_neighbors, vectors))


def recommend_semantic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 20 unseen movies nearest in the latent space to each active user's last liked movie."""
    return _semantic_lists(Inputs(spark, data_dir))


def recommend_fused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 movies per active user by fusing their semantic list with the popularity ranking."""
    inputs = Inputs(spark, data_dir)
    semantic, popular = run_concurrently(
        spark,
        lambda: _semantic_lists(inputs),
        lambda: recommenders.recommend_popular(inputs.holdout(), inputs.ranking()),
    )
    return recommenders.recommend_fused(
        inputs.seeded(), semantic, popular, inputs.ranking()
    ).selectExpr(
        "user_id",
        "rank",
        "movie_id",
        "own_position AS semantic_position",
        "popular_position",
        "fused_score",
    )


def _semantic_lists(inputs: Inputs) -> DataFrame:
    seeded, vectors = run_concurrently(
        inputs.spark, inputs.seeded, inputs.latent_vectors
    )
    return recommenders.recommend_similar(seeded, partial(cosine_neighbors, vectors))
