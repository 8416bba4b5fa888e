"""Derive each user's liked and disliked movies from feedback events, and use them to personalise scores."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.catalog import with_genre_list
from matinee.operators.joins import lookup_join
from matinee.sources.tables import materialize

# Score adjustments for a liked or disliked movie, and for movies that share a genre with one.
LIKED_FILM = 0.6
DISLIKED_FILM = -0.8
LIKED_GENRE = 0.12
DISLIKED_GENRE = -0.15


def get_latest_feedback(events: DataFrame) -> DataFrame:
    """Return the latest like, dislike or clear per user and movie: its ``event_id`` and ``state`` (null if cleared)."""
    reactions = events.filter(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND reaction IN ('like', 'dislike', 'clear')"
    )
    latest = reactions.groupBy("user_id", "movie_id").agg(
        F.expr(
            "max_by(if(reaction = 'clear', NULL, reaction = 'like'), event_id) AS liked"
        ),
        F.max("event_id").alias("event_id"),
    )
    state_expr = (
        "CASE WHEN liked THEN 'liked' WHEN NOT liked THEN 'disliked' END AS state"
    )
    return latest.selectExpr("user_id", "movie_id", state_expr, "event_id")


def get_latest_resets(events: DataFrame) -> DataFrame:
    """Return the event id of each user's latest reset as ``reset_id``."""
    resets = events.filter("user_id IS NOT NULL AND reaction = 'reset'")
    return resets.groupBy("user_id").agg(F.max("event_id").alias("reset_id"))


def filter_after_reset(reactions: DataFrame, resets: DataFrame) -> DataFrame:
    """Keep the reactions that follow their user's latest reset, or all of them if the user has no reset."""
    return (
        lookup_join(reactions, resets, "user_id", "left")
        .filter("reset_id IS NULL OR event_id > reset_id")
        .drop("reset_id")
    )


def compute_feedback_state(events: DataFrame) -> DataFrame:
    """Return the movies each user likes or dislikes after applying all their events in ``event_id`` order.

    Only the latest reaction per movie and the latest reset per user matter, so the log is aggregated without sorting.
    """
    return filter_after_reset(
        get_latest_feedback(events).filter("state IS NOT NULL"),
        get_latest_resets(events),
    )


def count_feedback(events: DataFrame) -> DataFrame:
    """Count the movies that each user in the event log currently likes and dislikes."""
    all_users = events.filter("user_id IS NOT NULL").select("user_id")
    combined = compute_feedback_state(events).unionByName(
        all_users, allowMissingColumns=True
    )
    return combined.groupBy("user_id").agg(
        F.expr("count_if(state = 'liked') AS liked"),
        F.expr("count_if(state = 'disliked') AS disliked"),
    )


def aggregate_genre_feedback(state: DataFrame, movies: DataFrame) -> DataFrame:
    """Flag whether any movie is ``liked`` and whether any is ``disliked``, per user and genre with feedback."""
    genre_feedback = _explode_genres(state, movies).filter("genre IS NOT NULL")
    return genre_feedback.groupBy("user_id", "genre").agg(
        F.expr("bool_or(state = 'liked') AS liked"),
        F.expr("bool_or(state = 'disliked') AS disliked"),
    )


def genre_boost() -> Column:
    """Return the score adjustment for ``genre_list`` overlapping ``liked_genres`` and ``disliked_genres``."""
    return F.expr(
        f"if(arrays_overlap(genre_list, liked_genres), {LIKED_GENRE}D, 0D)"
        f" + if(arrays_overlap(genre_list, disliked_genres), {DISLIKED_GENRE}D, 0D)"
    )


@dataclass(frozen=True)
class Feedback:
    """The current feedback of all users, used to adjust scores.

    ``state`` has one row per user and movie. ``tastes`` has one row per user, with the distinct ``liked_genres`` and
    ``disliked_genres``. The size of these arrays is bounded by the catalog's genre vocabulary.
    """

    state: DataFrame
    tastes: DataFrame

    @classmethod
    def of(cls, state: DataFrame, movies: DataFrame) -> "Feedback":
        """Build from the output of ``compute_feedback_state``."""
        state = materialize(state.select("user_id", "movie_id", "state"))
        genre_preferences = (
            _explode_genres(state, movies)
            .groupBy("user_id")
            .agg(
                F.expr(
                    "collect_set(genre) FILTER (WHERE state = 'liked') AS liked_genres"
                ),
                F.expr(
                    "collect_set(genre) FILTER (WHERE state = 'disliked') AS disliked_genres"
                ),
            )
        )
        return cls(state, materialize(genre_preferences))

    def personalise(self, df: DataFrame, score_col: str) -> DataFrame:
        """Add ``state``, ``boost`` and ``personal_score`` to rows with ``user_id``, ``movie_id`` and ``genre_list``."""
        df = lookup_join(df, self.state, ["user_id", "movie_id"], "left")
        df = lookup_join(df, self.tastes, "user_id", "left")
        movie_boost = F.expr(
            f"CASE state WHEN 'liked' THEN {LIKED_FILM}D WHEN 'disliked' THEN {DISLIKED_FILM}D ELSE 0D END"
        )
        boosted = df.withColumn("boost", movie_boost + genre_boost()).drop(
            "liked_genres", "disliked_genres"
        )
        return boosted.selectExpr("*", f"{score_col} + boost AS personal_score")


def _explode_genres(state: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode the state into one row per genre. A movie missing from the catalog gets one row with a null ``genre``."""
    with_genres = lookup_join(
        state,
        with_genre_list(movies).select("movie_id", "genre_list"),
        "movie_id",
        "left",
    )
    return with_genres.selectExpr(
        "user_id", "state", "explode_outer(genre_list) AS genre"
    )
