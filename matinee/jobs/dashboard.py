"""Jobs that build the tables for the browsing dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs.features import read_latent_vectors
from matinee.operators import catalog, shelves
from matinee.operators.feedback import Feedback, compute_feedback_state
from matinee.operators.nearest.dense import (
    approximate_cosine_neighbors,
    cosine_neighbors,
)
from matinee.operators.posters import (
    PosterHosts,
    find_posters,
    find_uncached_posters,
    resolve_posters,
)
from matinee.operators.shelves import PageLayout
from matinee.session import run_concurrently
from matinee.sources import schemas
from matinee.sources.layout import Export, ProcessedTables
from matinee.sources.tables import (
    read_optional_table,
    read_table,
    materialize,
    write_table,
)

_CARD_COLUMNS = [
    *("request_id", "shelf", "rank", "movie_id", "personal_score"),
    *(
        "title",
        "genres",
        "release_year",
        "avg_rating",
        "rating_count",
        "poster_url",
        "reason",
        "seed_title",
    ),
]


def build_catalog(spark: SparkSession, processed_dir: str, out_dir: str) -> DataFrame:
    """Write the movie catalog that the other dashboard jobs read."""
    processed = ProcessedTables(spark, processed_dir)
    return write_table(
        catalog.build_catalog(processed.movies(), processed.ratings()), out_dir
    )


def answer_page_views(
    spark: SparkSession,
    catalog_dir: str,
    index_dir: str,
    export_dir: str,
    out_dir: str,
    layout: PageLayout = PageLayout(),
    hosts: PosterHosts = PosterHosts(),
    approximate: bool = False,
) -> DataFrame:
    """Write the cards for the four shelves of each page view in an export, including reasons and poster URLs.

    Feedback events, the poster cache and poster search results are also read from the export. If ``approximate`` is
    set, similar-movie candidates come from approximate nearest neighbor search.
    """
    export = Export(spark, export_dir)
    movies = read_table(spark, catalog_dir)
    latent_vectors = read_latent_vectors(spark, index_dir)
    find_neighbors = partial(
        approximate_cosine_neighbors if approximate else cosine_neighbors,
        latent_vectors,
    )
    posters = resolve_posters(
        movies, export.table("poster_cache"), export.table("poster_results"), hosts
    )
    # Join posters before assigning movies to shelves, to avoid shuffling the final cards.
    feedback, movies_with_posters = run_concurrently(
        spark,
        lambda: Feedback.of(
            compute_feedback_state(export.table("feedback_events")), movies
        ),
        lambda: materialize(
            movies.join(posters.select("movie_id", "poster_url"), "movie_id")
        ),
    )
    cards = shelves.page_cards(
        export.table("browse_requests"),
        movies_with_posters,
        feedback,
        find_neighbors,
        layout,
    )
    return write_table(cards.select(_CARD_COLUMNS), out_dir)


def update_poster_cache(
    spark: SparkSession,
    processed_dir: str,
    results_path: str,
    cache_dir: str,
    hosts: PosterHosts = PosterHosts(),
) -> DataFrame:
    """Add a poster to the cache for every uncached movie. A missing cache is treated as empty.

    Writes are append-only, so an interrupted run loses no data and the next run adds the remaining entries.
    """
    movies = ProcessedTables(spark, processed_dir).movies()
    results = read_table(spark, results_path, schemas.POSTER_RESULTS)
    cache = read_optional_table(spark, cache_dir, schemas.POSTER_CACHE)
    find_uncached_posters(movies, cache, results, hosts).drop("tier").write.mode(
        "append"
    ).parquet(cache_dir)
    return read_table(spark, cache_dir, schemas.POSTER_CACHE)


def rebuild_poster_cache(
    spark: SparkSession,
    processed_dir: str,
    results_path: str,
    cache_dir: str,
    hosts: PosterHosts = PosterHosts(),
) -> DataFrame:
    """Overwrite the cache with a fresh lookup for every movie, replacing placeholders and stale posters.

    Returns the new entries with their ``tier`` and ``change``: ``added``, ``unchanged`` or ``replaced``. A missing
    cache is treated as empty.
    """
    movies = ProcessedTables(spark, processed_dir).movies()
    results = read_table(spark, results_path, schemas.POSTER_RESULTS)
    old_cache = read_optional_table(
        spark, cache_dir, schemas.POSTER_CACHE
    ).withColumnRenamed("poster_url", "earlier")
    change = F.expr(
        "if(earlier IS NULL, 'added', if(earlier = poster_url, 'unchanged', 'replaced'))"
    )
    posters = materialize(
        find_posters(movies, results, hosts)
        .join(old_cache, "movie_id", "left")
        .withColumn("change", change)
    )
    cache = write_table(posters.select("movie_id", "poster_url"), cache_dir)
    return cache.join(posters.drop("poster_url"), "movie_id").select(
        "movie_id", "tier", "poster_url", "change"
    )
