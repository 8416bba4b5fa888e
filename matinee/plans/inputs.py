"""Intermediate results shared by several named queries."""

from collections.abc import Callable
from functools import wraps
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import dashboard, features, training
from matinee.jobs.ingest import clean_export
from matinee.operators.als import FactorModel
from matinee.operators.candidates import clean_candidates
from matinee.operators.catalog import build_catalog, rank_by_popularity
from matinee.operators.cleaning import clean_movies, clean_ratings, clean_tags
from matinee.operators.content import term_weights
from matinee.operators.feedback import Feedback, compute_feedback_state
from matinee.operators.nearest.sparse import sparse_vectors
from matinee.operators.ngrams import ngram_tfidf
from matinee.operators.profiles import count_likes
from matinee.operators.recommenders import SeededHoldout, with_known_seeds
from matinee.operators.splits import MIN_LIKED_RATING, Holdout, leave_last_out
from matinee.session import run_concurrently
from matinee.sources.folders import scratch_folder, scratch_scope
from matinee.sources.layout import Export, ProcessedTables
from matinee.sources.tables import SCRATCH_CODEC, materialize, write_table

Result = TypeVar("Result")


def _memoize(build: Callable[["Inputs"], Result]) -> Callable[["Inputs"], Result]:
    """Cache a method's result per instance. Concurrent callers block until it has been computed."""

    @wraps(build)
    def wrapper(inputs: "Inputs") -> Result:
        with inputs._locks.setdefault(build, Lock()):
            if build not in inputs._results:
                inputs._results[build] = build(inputs)
            return inputs._results[build]

    return wrapper


class Inputs:
    """The inputs of one query, derived from an export. Each result is built lazily in its own scratch directory.

    Partitioning the ratings ``by_period`` costs a second shuffle, which only pays off for upserts and key lookups.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, by_period: bool = False
    ) -> None:
        self.spark = spark
        self.by_period = by_period
        self.export = Export(spark, data_dir)
        self.processed = ProcessedTables(spark, scratch_folder(spark, "processed"))
        self._locks: dict[Callable, Lock] = {}
        self._results: dict[Callable, object] = {}

    def raw(self, name: str) -> DataFrame:
        """Read a raw table from the export."""
        return self.export.table(name)

    @_memoize
    def ratings(self) -> DataFrame:
        """Write the cleaned ratings to the processed directory and return them."""
        if not self.by_period:
            return write_table(
                clean_ratings(self.raw("ratings")),
                self.processed.path("ratings"),
                codec=SCRATCH_CODEC,
            )
        clean_export(
            self.spark, self.export.folder, self.processed.folder, ("ratings",)
        )
        return self.processed.ratings()

    @_memoize
    def movies(self) -> DataFrame:
        """Write the cleaned movies to the processed directory and return them."""
        clean_export(self.spark, self.export.folder, self.processed.folder, ("movies",))
        return self.processed.movies()

    @_memoize
    def tags(self) -> DataFrame:
        """Write the cleaned tags to the processed directory and return them."""
        clean_export(self.spark, self.export.folder, self.processed.folder, ("tags",))
        return self.processed.tags()

    def catalog(self) -> DataFrame:
        """Build the catalog directly from the export, for queries that do not reuse the ratings."""
        return build_catalog(
            clean_movies(self.raw("movies")), clean_ratings(self.raw("ratings"))
        )

    @_memoize
    def catalog_dir(self) -> str:
        """Write the catalog and return its directory."""
        run_concurrently(self.spark, self.movies, self.ratings)
        output_dir = scratch_folder(self.spark, "catalog")
        dashboard.build_catalog(self.spark, self.processed.folder, output_dir)
        return output_dir

    @_memoize
    def ranking(self) -> DataFrame:
        """Return the popularity ranking."""
        return rank_by_popularity(
            build_catalog(*run_concurrently(self.spark, self.movies, self.ratings))
        )

    @_memoize
    def holdout(self) -> Holdout:
        """Return the ratings with each active user's latest rating held out."""
        return leave_last_out(self.ratings())

    @_memoize
    def seeded(self) -> SeededHoldout:
        """Return the holdout filtered to users whose seed movie is in the catalog."""
        return with_known_seeds(
            *run_concurrently(self.spark, self.holdout, self.movies)
        )

    def likes(self) -> DataFrame:
        """Count likes per user and movie. Deduplication keeps the highest rating, so it is safe to filter first."""
        return materialize(
            count_likes(
                clean_ratings(
                    self.raw("ratings").filter(f"rating >= {MIN_LIKED_RATING}")
                )
            )
        )

    def feedback(self) -> Feedback:
        """Return all users' current likes and dislikes."""
        return Feedback.of(
            compute_feedback_state(self.raw("feedback_events")), self.movies()
        )

    def entries(self) -> DataFrame:
        """Return the cleaned rows of the stored candidate lists."""
        return clean_candidates(self.raw("candidate_scores"))

    def recommenders(self) -> DataFrame:
        """Return the names of all recommenders with stored candidates, valid or not."""
        return self.raw("candidate_scores").select("recommender").distinct()

    def term_weights(self) -> DataFrame:
        """Compute TF-IDF weights for the terms in each movie's title, genres and tags."""
        return term_weights(
            self.movies(), clean_tags(self.raw("movie_tags")), self.raw("stop_words")
        )

    def word_postings(self) -> DataFrame:
        """Materialize ``term_weights`` as postings."""
        return materialize(self.term_weights().select("movie_id", "term", "weight"))

    def tfidf_rows(self) -> DataFrame:
        """Compute L2-normalized TF-IDF weights for unigrams and bigrams."""
        return ngram_tfidf(self.movies(), self.raw("stop_words"))

    def sparse_vectors(self) -> DataFrame:
        """Materialize ``tfidf_rows`` as one sparse vector per movie."""
        return materialize(sparse_vectors(self.movies(), self.tfidf_rows()))

    @_memoize
    def index_dir(self) -> str:
        """Build the similarity index and return its directory."""
        self.movies()
        output_dir = scratch_folder(self.spark, "index")
        features.build_similarity_index(
            self.spark,
            self.processed.folder,
            output_dir,
            self.export.path("stop_words"),
        )
        return output_dir

    def latent_vectors(self) -> DataFrame:
        """Return the movies' L2-normalized latent vectors."""
        return features.read_latent_vectors(self.spark, self.index_dir())

    @_memoize
    def features_dir(self) -> str:
        """Build the hashed content features and their model, and return their directory."""
        run_concurrently(self.spark, self.movies, self.tags)
        output_dir = scratch_folder(self.spark, "features")
        features.build_content_features(
            self.spark,
            self.processed.folder,
            output_dir,
            self.export.path("stop_words"),
        )
        return output_dir

    @_memoize
    def model_dir(self) -> str:
        """Train the ALS model on the training split and return its directory."""
        self.ratings()
        output_dir = scratch_folder(self.spark, "model")
        with scratch_scope(self.spark):
            training.train_als(self.spark, self.processed.folder, output_dir)
        return output_dir

    def model(self) -> FactorModel:
        """Load the ALS model from ``model_dir``."""
        return FactorModel.load(self.spark, self.model_dir())
