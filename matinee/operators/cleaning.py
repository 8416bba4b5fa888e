"""Row validation, deduplication and data quality reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import is_finite

RATING_KEY = ("user_id", "movie_id", "ts")
LOWEST_STARS, HIGHEST_STARS = 1, 5


def is_valid_rating() -> Column:
    """Check that a rating row has all required fields and a finite rating."""
    return _all_not_null(*RATING_KEY, "rating") & is_finite("rating")


def is_valid_movie() -> Column:
    """Check that a movie has an id and a title. Genres may be null."""
    return _all_not_null("movie_id", "title")


def is_valid_tag() -> Column:
    """Check that a tag row has all required fields."""
    return _all_not_null("user_id", "movie_id", "tag", "ts")


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the highest valid rating per user, movie and timestamp. Re-ratings and out-of-range values are retained."""
    deduplicated = (
        ratings.filter(is_valid_rating())
        .groupBy(*RATING_KEY)
        .agg(F.max("rating").alias("rating"))
    )
    return deduplicated.select("user_id", "movie_id", "rating", "ts")


def clean_movies(movies: DataFrame) -> DataFrame:
    """Deduplicate valid movies by id, keeping the maximum (title, genres) so the result is independent of row order."""
    deduplicated = (
        movies.filter(is_valid_movie())
        .groupBy("movie_id")
        .agg(F.expr("max(struct(title, genres)) AS kept"))
    )
    return deduplicated.select("movie_id", "kept.*")


def clean_tags(tags: DataFrame) -> DataFrame:
    """Return the valid tags. Duplicates are kept because a frequent tag is a stronger signal about a movie."""
    return tags.filter(is_valid_tag())


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count raw ratings by data quality finding, using the first that applies. ``movies`` must already be cleaned."""
    per_key = ratings.groupBy(*RATING_KEY).agg(
        F.count("*").alias("delivered"),
        F.count_if(_all_not_null(*RATING_KEY, "rating")).alias("complete"),
        F.count_if(is_valid_rating()).alias("valid"),
        F.max(F.when(is_valid_rating(), F.col("rating"))).alias("rating"),
    )
    per_movie = per_key.groupBy("movie_id").agg(
        F.expr("sum(delivered - complete) AS missing_field"),
        F.expr("sum(complete - valid) AS not_finite"),
        F.expr("sum(valid) - count(rating) AS duplicate"),
        F.expr(
            f"count_if(rating NOT BETWEEN {LOWEST_STARS} AND {HIGHEST_STARS}) AS out_of_range"
        ),
        F.expr(
            f"count_if(rating BETWEEN {LOWEST_STARS} AND {HIGHEST_STARS}) AS in_range"
        ),
    )
    classified = per_movie.join(
        movies.selectExpr("movie_id", "true AS known"), "movie_id", "left"
    ).selectExpr(
        "*", "if(known, 0, in_range) AS unknown_movie", "if(known, in_range, 0) AS ok"
    )
    findings = [
        "missing_field",
        "not_finite",
        "duplicate",
        "out_of_range",
        "unknown_movie",
        "ok",
    ]
    totals = classified.selectExpr(
        *(f"coalesce(sum({finding}), 0) AS {finding}" for finding in findings)
    )
    return totals.unpivot([], findings, "finding", "row_count")


def compare_raw_and_clean_stats(ratings: DataFrame) -> DataFrame:
    """Compute each movie's count and mean of finite ratings before and after cleaning, in one pass over the raw rows."""
    finite_ratings = ratings.filter("movie_id IS NOT NULL").withColumn(
        "rating", F.when(is_finite("rating"), F.col("rating"))
    )
    per_key = finite_ratings.groupBy(*RATING_KEY).agg(
        F.count("rating").alias("copies"),
        F.sum("rating").alias("total"),
        F.max(F.when(is_valid_rating(), F.col("rating"))).alias("kept"),
    )
    return per_key.groupBy("movie_id").agg(
        F.expr("sum(copies) AS raw_count"),
        F.expr("try_divide(sum(total), sum(copies)) AS raw_avg"),
        F.expr("count(kept) AS clean_count"),
        F.expr("avg(kept) AS clean_avg"),
    )


def _all_not_null(*columns: str) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
