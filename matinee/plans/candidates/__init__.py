"""Queries that rank and re-rank candidates from external recommenders."""

from pyspark.sql import DataFrame, SparkSession
from matinee.operators import candidates
from matinee.operators.candidates import LIST_KEY
from matinee.operators.joins import lookup_join
from matinee.operators.profiles import with_content_score
from matinee.operators.recommenders import fuse_candidates
from matinee.plans.inputs import Inputs
from matinee.session import run_concurrently
from matinee.sources.folders import scratch_folder
from matinee.sources.layout import Export


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid candidate with its rank within its list and its score normalized to [0, 1]."""
    return candidates.rank_candidates(Export(spark, data_dir).table("candidate_scores"))


def feedback_rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 candidates of each list after re-ranking by the user's likes and dislikes."""
    inputs = Inputs(spark, data_dir)
    return candidates.rerank_by_feedback(
        inputs.entries(), inputs.movies(), inputs.feedback()
    )


def score_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate movie against the user's content profile."""
    inputs = Inputs(spark, data_dir)
    pairs = inputs.entries().select("user_id", "movie_id").distinct()
    return with_content_score(
        pairs, *run_concurrently(spark, inputs.likes, inputs.word_postings)
    )


def fuse_candidate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each active user's candidate lists with their popular list using weighted rank fusion."""
    inputs = Inputs(spark, data_dir)
    fused = fuse_candidates(
        inputs.entries(), *run_concurrently(spark, inputs.holdout, inputs.ranking)
    )
    return fused.select(*LIST_KEY, "rank", "movie_id", "fused_score")
