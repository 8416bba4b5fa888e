"""Queries for content features from movie titles, genres and tags, and the user profiles built from them."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import features, ingest
from matinee.operators import content, profiles
from matinee.operators.cleaning import clean_movies, clean_tags
from matinee.plans.inputs import Inputs
from matinee.session import run_concurrently
from matinee.sources.archives import restore_raw_files
from matinee.sources.folders import scratch_folder
from matinee.sources.layout import Export


def content_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's title, genres and all its tags into one text."""
    export = Export(spark, data_dir)
    return content.content_text(
        clean_movies(export.table("movies")), clean_tags(export.table("movie_tags"))
    )


def content_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each term in each movie's text."""
    return Inputs(spark, data_dir).term_weights()


def build_content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and return the entries of each movie's hashed TF-IDF vector."""
    return features.read_feature_postings(spark, Inputs(spark, data_dir).features_dir())


def featurize_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashed TF-IDF entries for the movies in the raw CSV, using the model fitted on the exported movies."""
    inputs = Inputs(spark, data_dir)
    new_movies_dir = scratch_folder(spark, "delivered")
    features_dir, _ = run_concurrently(
        spark,
        inputs.features_dir,
        lambda: ingest.load_csv(
            spark,
            restore_raw_files(inputs.raw("text_lines"), "csv", "movies"),
            new_movies_dir,
            "movies",
        ),
    )
    vectors = features.featurize_movies(
        spark, new_movies_dir, features_dir, scratch_folder(spark, "features")
    )
    return content.to_feature_postings(vectors)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's content profile by summing the term weights of the movies they liked."""
    inputs = Inputs(spark, data_dir)
    return profiles.build_user_profiles(
        *run_concurrently(spark, inputs.likes, inputs.word_postings)
    )
