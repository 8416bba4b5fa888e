"""The movie catalog served by the dashboard, and the tables derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import text
from matinee.functions.numbers import order_by_scores_desc
from matinee.operators.ranking import with_global_row_number
from matinee.sources.tables import materialize

PRIOR_VOTES_QUANTILE = 0.75
# Default range for the year filter when no movie has a release year.
FALLBACK_YEARS = (1900, 2100)
# Thresholds for labelling a movie card as highly rated or popular.
HIGHLY_RATED_AVG = 4.2
HIGHLY_RATED_VOTES = 1000
POPULAR_VOTES = 2000


def with_genre_list(movies: DataFrame) -> DataFrame:
    """Add each movie's genre labels as ``genre_list``."""
    return movies.withColumn("genre_list", text.genre_list("genres"))


def build_catalog(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per cleaned movie with its year, genres, rating statistics, Bayesian average and search text.

    ``weighted_score`` shrinks a movie's average towards the mean of all movie averages, using the 75th percentile of
    rating counts as the prior weight. This prevents a movie with only a few high ratings from ranking first.

    If ``ratings`` has a ``times`` column, it is used as each row's frequency weight.
    """
    weight = "times" if "times" in ratings.columns else "1"
    rating_stats = ratings.groupBy("movie_id").agg(
        F.expr(
            f"sum(rating * {weight}) / sum({weight}) FILTER (WHERE rating IS NOT NULL) AS avg_rating"
        ),
        F.expr(f"sum({weight}) AS rating_count"),
    )
    with_stats = materialize(
        movies.join(rating_stats, "movie_id", "left").fillna(
            0, ["avg_rating", "rating_count"]
        )
    )
    # An exact percentile is cheap: it keeps one counter per distinct count, and n ratings give at most sqrt(2n) of them.
    priors = with_stats.agg(
        F.avg("avg_rating"), F.percentile("rating_count", PRIOR_VOTES_QUANTILE)
    ).first()
    prior_mean, prior_votes = (F.lit(prior or 0.0) for prior in priors)
    votes = F.col("rating_count")
    weighted_score = F.try_divide(
        votes * F.col("avg_rating") + prior_votes * prior_mean, votes + prior_votes
    )
    return with_stats.select(
        "movie_id",
        "title",
        text.fill_missing_genres("genres").alias("genres"),
        text.genre_list("genres").alias("genre_list"),
        text.release_year("title").alias("release_year"),
        "avg_rating",
        "rating_count",
        F.coalesce(weighted_score, prior_mean).alias("weighted_score"),
        text.search_text("title", "genres").alias("search_text"),
    )


def rank_by_popularity(catalog: DataFrame) -> DataFrame:
    """Return each movie's 1-based ``global_rank`` by descending Bayesian average."""
    scores = catalog.select("movie_id", "weighted_score")
    return materialize(
        with_global_row_number(
            scores, order_by_scores_desc("weighted_score"), "global_rank"
        )
    )


def build_genre_facets(movies: DataFrame) -> DataFrame:
    """Return the distinct non-blank genres, each with its position (``place``) in code point order."""
    genres = movies.select(
        F.explode(text.genre_list("genres")).alias("genre")
    ).distinct()
    non_blank = genres.filter(text.trim_whitespace("genre") != "")
    return with_global_row_number(non_blank, ["genre"], "place").selectExpr(
        "genre", "int(place) AS place"
    )


def year_bounds(movies: DataFrame) -> DataFrame:
    """Return the minimum and maximum release year, and the number of movies without one."""
    return movies.select(text.release_year("title").alias("year")).selectExpr(
        f"coalesce(min(year), {FALLBACK_YEARS[0]}) AS min_year",
        f"coalesce(max(year), {FALLBACK_YEARS[1]}) AS max_year",
        "count_if(year IS NULL) AS undated_films",
    )


def build_title_index(movies: DataFrame) -> DataFrame:
    """Return each movie with its position (``place``) in title order. Duplicate titles are kept."""
    numbered = with_global_row_number(
        movies.select("movie_id", "title"), ["title", "movie_id"], "place"
    )
    return numbered.select("place", "movie_id", "title")


def with_reason(movies: DataFrame) -> DataFrame:
    """Add the recommendation ``reason`` shown on a movie card. Rows with a ``seed_id`` are labelled ``similar``."""
    has_seed = "seed_id IS NOT NULL" if "seed_id" in movies.columns else "false"
    reason = f"""
        CASE WHEN {has_seed} THEN 'similar'
             WHEN avg_rating >= {HIGHLY_RATED_AVG} AND rating_count >= {HIGHLY_RATED_VOTES} THEN 'highly_rated'
             WHEN rating_count >= {POPULAR_VOTES} THEN 'popular'
             ELSE 'general' END"""
    return movies.withColumn("reason", F.expr(reason))
