"""Queries for the movie catalog, the poster cache and non-personalized lists."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import dashboard
from matinee.operators import catalog
from matinee.operators.cleaning import clean_movies
from matinee.plans.inputs import Inputs
from matinee.session import run_concurrently
from matinee.sources.folders import scratch_folder
from matinee.sources.layout import Export
from matinee.sources.tables import read_table, write_table


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog table with each movie's year, genres, rating statistics, Bayesian score and search text."""
    return read_table(spark, Inputs(spark, data_dir).catalog_dir())


def popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by Bayesian score."""
    return catalog.rank_by_popularity(
        Inputs(spark, data_dir).catalog()
    ).withColumnRenamed("global_rank", "rank")


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explanation shown on each movie's card when it is recommended without a seed movie."""
    return catalog.with_reason(
        Inputs(spark, data_dir)
        .catalog()
        .select("movie_id", "avg_rating", "rating_count")
    )


def genre_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered labels for the genre filter."""
    return catalog.build_genre_facets(
        clean_movies(Export(spark, data_dir).table("movies"))
    )


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper bounds for the year filter."""
    return catalog.year_bounds(clean_movies(Export(spark, data_dir).table("movies")))


def update_poster_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing movies to a copy of the exported poster cache, flagging new rows as ``added``."""
    inputs = Inputs(spark, data_dir)
    cache_dir = scratch_folder(spark, "posters")
    exported_cache = inputs.raw("poster_cache")
    run_concurrently(
        spark, inputs.movies, lambda: write_table(exported_cache, cache_dir)
    )
    cache = dashboard.update_poster_cache(
        spark, inputs.processed.folder, inputs.export.path("poster_results"), cache_dir
    )
    return cache.join(
        exported_cache.selectExpr("movie_id", "false AS added"), "movie_id", "left"
    ).fillna(True, "added")


def rebuild_poster_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on a copy of the exported poster cache, reporting each entry's ``change``."""
    inputs = Inputs(spark, data_dir)
    cache_dir = scratch_folder(spark, "posters")
    run_concurrently(
        spark, inputs.movies, lambda: write_table(inputs.raw("poster_cache"), cache_dir)
    )
    return dashboard.rebuild_poster_cache(
        spark, inputs.processed.folder, inputs.export.path("poster_results"), cache_dir
    )
