"""Jobs that build the content features and the similarity index."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.operators.content import (
    FeatureModel,
    to_feature_postings,
    with_feature_vectors,
)
from matinee.operators.latent import LatentSpace
from matinee.operators.ngrams import ngram_tfidf
from matinee.session import run_concurrently
from matinee.sources.layout import ProcessedTables, read_stop_words
from matinee.sources.schemas import MOVIES
from matinee.sources.tables import read_table, write_table


def build_content_features(
    spark: SparkSession,
    processed_dir: str,
    out_dir: str,
    stop_words_path: str | None = None,
) -> DataFrame:
    """Write each movie's hashed TF-IDF vector to ``vectors`` and the fitted feature model to ``model``."""
    processed = ProcessedTables(spark, processed_dir)
    movies = processed.movies()
    model, postings = FeatureModel.fit_transform(
        movies, processed.tags(), read_stop_words(spark, stop_words_path)
    )
    run_concurrently(
        spark,
        lambda: write_table(
            with_feature_vectors(movies, postings, model.buckets), f"{out_dir}/vectors"
        ),
        lambda: model.save(f"{out_dir}/model"),
    )
    return read_features(spark, out_dir)


def featurize_movies(
    spark: SparkSession, processed_dir: str, features_dir: str, out_dir: str
) -> DataFrame:
    """Write ``vectors`` for new movies using the feature model saved by ``build_content_features``."""
    processed = ProcessedTables(spark, processed_dir)
    model = FeatureModel.load(spark, f"{features_dir}/model")
    movies = processed.movies()
    postings = model.transform(movies, processed.tags())
    write_table(
        with_feature_vectors(movies, postings, model.buckets), f"{out_dir}/vectors"
    )
    return read_features(spark, out_dir)


def read_features(spark: SparkSession, features_dir: str) -> DataFrame:
    """Read the saved movies with their ``features`` as MLlib vectors."""
    return read_table(
        spark,
        f"{features_dir}/vectors",
        StructType.fromDDL(MOVIES).add("features", VectorUDT()),
    )


def read_feature_postings(spark: SparkSession, features_dir: str) -> DataFrame:
    """Read the saved features as postings, with one ``weight`` per movie and ``bucket``."""
    return to_feature_postings(read_features(spark, features_dir))


def build_similarity_index(
    spark: SparkSession,
    processed_dir: str,
    out_dir: str,
    stop_words_path: str | None = None,
) -> DataFrame:
    """Write the movies' TF-IDF rows to ``tfidf`` and their latent vectors to ``vectors``."""
    movies = ProcessedTables(spark, processed_dir).movies()
    postings = write_table(
        ngram_tfidf(movies, read_stop_words(spark, stop_words_path)), f"{out_dir}/tfidf"
    )
    return write_table(
        LatentSpace.fit(postings).project(movies, postings), f"{out_dir}/vectors"
    )


def read_tfidf_rows(spark: SparkSession, index_dir: str) -> DataFrame:
    """Read the TF-IDF rows of a saved similarity index."""
    return read_table(
        spark,
        f"{index_dir}/tfidf",
        "movie_id BIGINT, term STRING, weight DOUBLE, df BIGINT",
    )


def read_latent_vectors(spark: SparkSession, index_dir: str) -> DataFrame:
    """Read the latent vectors of a saved similarity index as ``id`` and ``vec`` columns."""
    return read_table(
        spark, f"{index_dir}/vectors", "movie_id BIGINT, vec ARRAY<DOUBLE>"
    ).toDF("id", "vec")
