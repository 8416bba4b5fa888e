"""Train/test and leave-last-out splits of cleaned ratings.

These functions scan the ratings more than once, so the input should be materialized.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import lookup_join, anti_join
from matinee.operators.ranking import exact_quantile
from matinee.sources.tables import materialize

TRAIN_FRACTION = 0.8
MIN_RATINGS_PER_USER = 8
MIN_LIKED_RATING = 4.0

_IS_HELD_OUT = "ts = holdout_ts AND movie_id = holdout_id"
_SEED_SORT_KEY = f"struct(rating >= {MIN_LIKED_RATING} AS liked, ts, movie_id)"


@dataclass(frozen=True)
class TimeSplit:
    """Ratings split at one global timestamp. ``cutoff`` is the last second included in the training set."""

    ratings: DataFrame
    cutoff: int | None

    @property
    def train(self) -> DataFrame:
        """The ratings at or before the cutoff."""
        return self.ratings.filter(self._trains())

    @property
    def test(self) -> DataFrame:
        """The ratings after the cutoff."""
        return self.ratings.filter(~self._trains())

    def labelled(self) -> DataFrame:
        """Return all ratings with a ``split`` column of ``train`` or ``test``."""
        split = F.when(self._trains(), "train").otherwise("test")
        return self.ratings.select(
            "user_id", "movie_id", "ts", "rating", split.alias("split")
        )

    def sizes(self) -> DataFrame:
        """Return a single row with the total row count, the cutoff, and the train and test row counts."""
        return self.ratings.agg(
            F.count("*").alias("total_rows"),
            F.lit(self.cutoff).cast("bigint").alias("cutoff_ts"),
            F.count_if(self._trains()).alias("train_rows"),
            F.count_if(~self._trains()).alias("test_rows"),
        )

    def _trains(self) -> Column:
        return F.col("ts") <= F.lit(self.cutoff)


def split_by_time(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> TimeSplit:
    """Split at the earliest timestamp that puts at least ``train_fraction`` of the ratings in the training set."""
    return TimeSplit(
        ratings, exact_quantile(ratings, "ts", Fraction(str(train_fraction)))
    )


def split_by_approximate_time(
    ratings: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    relative_error: float = 0.0005,
) -> TimeSplit:
    """Split at an approximate timestamp quantile, computed in one pass and off by at most ``relative_error`` of the rows."""
    return TimeSplit(
        ratings,
        ratings.agg(
            F.percentile_approx("ts", train_fraction, int(1 / relative_error))
        ).first()[0],
    )


@dataclass(frozen=True)
class Holdout:
    """Ratings with each active user's latest rating held out.

    ``users`` has one row per active user: the held-out movie, timestamp and rating (``holdout_id``, ``holdout_ts``,
    ``holdout_rating``) and the number of remaining ratings (``history_size``).
    """

    ratings: DataFrame
    users: DataFrame

    @property
    def truth(self) -> DataFrame:
        """The ground truth: each active user's held-out movie."""
        return self.users.selectExpr("user_id", "holdout_id AS movie_id")

    @property
    def history(self) -> DataFrame:
        """The active users' ratings that are not held out, joined with ``users``."""
        return lookup_join(self.ratings, self.users, "user_id").filter(
            f"NOT ({_IS_HELD_OUT})"
        )

    @property
    def remaining(self) -> DataFrame:
        """All ratings that are not held out, including those of inactive users."""
        held_out = self.users.selectExpr(
            "user_id", "holdout_id AS movie_id", "holdout_ts AS ts"
        )
        return anti_join(self.ratings, held_out, *held_out.columns)

    @property
    def remaining_stars(self) -> DataFrame:
        """The row count (``times``) per movie and ``rating`` in ``remaining``, computed without shuffling the ratings."""
        increments = self.ratings.selectExpr("movie_id", "rating", "1 AS times")
        deltas = increments.union(
            self.users.selectExpr("holdout_id", "holdout_rating", "-1")
        )
        return (
            deltas.groupBy("movie_id", "rating")
            .agg(F.sum("times").alias("times"))
            .filter("times > 0")
        )

    def labelled(self) -> DataFrame:
        """Return the active users' ratings with a ``split`` column of ``holdout`` or ``history``."""
        split = f"if({_IS_HELD_OUT}, 'holdout', 'history') AS split"
        return lookup_join(self.ratings, self.users, "user_id").selectExpr(
            "user_id", "movie_id", "ts", "rating", split
        )

    def chunks(self, chunk_size: int) -> DataFrame:
        """Materialize each user's history in chunks of about ``chunk_size`` ratings, shuffling the ratings only once.

        Each row has the chunk's distinct movie IDs (``films``), its best ``seed``, and the user's chunk count (``chunks``).
        """
        users = self.users.withColumn(
            "chunks", F.expr(f"greatest(1, ceil(history_size / {chunk_size}))")
        )
        heavy_users = materialize(
            users.filter("chunks > 1").select("user_id", "chunks")
        )
        chunk_id = F.expr("pmod(hash(movie_id, ts), coalesce(chunks, 1))")
        salted_ratings = (
            lookup_join(self.ratings, heavy_users, "user_id", "left")
            .withColumn("chunk", chunk_id)
            .drop("chunks")
        )
        salted_users = users.withColumn(
            "chunk", F.expr("explode(sequence(0, chunks - 1))")
        )
        history = salted_ratings.join(
            salted_users.hint("merge"), ["user_id", "chunk"]
        ).filter(f"NOT ({_IS_HELD_OUT})")
        agg_exprs = F.expr(f"max({_SEED_SORT_KEY}) AS seed"), F.collect_set(
            "movie_id"
        ).alias("films")
        return materialize(
            history.groupBy("user_id", "chunk", "chunks").agg(*agg_exprs)
        )

    def seeds(self, chunks: DataFrame | None = None) -> DataFrame:
        """Return each active user's last liked movie, falling back to the last rated one and excluding the holdout.

        Pass the history ``chunks`` to avoid rescanning the ratings.
        """
        seed_candidates = (
            self.history.withColumn("seed", F.expr(_SEED_SORT_KEY))
            if chunks is None
            else chunks
        )
        seeds = seed_candidates.groupBy("user_id").agg(F.max("seed").alias("seed"))
        return seeds.selectExpr(
            "user_id", "seed.movie_id AS seed_id", "seed.ts", "seed.liked"
        )


def leave_last_out(
    ratings: DataFrame, least_ratings: int = MIN_RATINGS_PER_USER
) -> Holdout:
    """Hold out the latest rating of each user with at least ``least_ratings`` ratings. Ties go to the highest movie ID."""
    latest_rating = F.max(F.struct("ts", "movie_id", "rating")).alias("newest")
    user_stats = ratings.groupBy("user_id").agg(
        latest_rating, F.count("*").alias("given")
    )
    users = user_stats.filter(f"given >= {least_ratings}").selectExpr(
        "user_id",
        "newest.movie_id AS holdout_id",
        "newest.ts AS holdout_ts",
        "newest.rating AS holdout_rating",
        "given - 1 AS history_size",
    )
    return Holdout(ratings, materialize(users))
