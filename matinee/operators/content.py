"""TF-IDF features from each movie's title, genres and tags.

Vectors are stored as postings, one row per movie and term, so that a heavily tagged movie is distributed across
tasks like any other rows.
"""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.text import tokenize_ascii
from matinee.operators.joins import lookup_join
from matinee.session import run_concurrently
from matinee.sources.schemas import STOP_WORDS
from matinee.sources.tables import read_table, materialize, write_table

NUM_HASH_BUCKETS = 1 << 18


def content_text(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each movie's ``tag_count`` and ``content_text`` (title, genres and sorted tags).

    Duplicate tags are counted before the shuffle and only expanded in the result. The feature jobs do not use
    this text, so they have no limit on the number of tags per movie.
    """
    tag_counts = tags.groupBy("movie_id", "tag").agg(F.count("*").alias("times"))
    movie_tags = tag_counts.groupBy("movie_id").agg(
        F.sum("times").alias("tag_count"),
        F.expr("sort_array(collect_list(struct(tag, times))) AS tags"),
    )
    tags_expr = "coalesce(array_join(transform(tags, given -> repeat(' ' || given.tag, int(given.times))), ''), ' ')"
    return movies.join(movie_tags, "movie_id", "left").selectExpr(
        "movie_id",
        "coalesce(tag_count, 0) AS tag_count",
        f"concat(title, ' ', translate(coalesce(genres, ''), '|', ' '), {tags_expr}) AS content_text",
    )


def count_terms(
    movies: DataFrame, tags: DataFrame | None, stop_words: DataFrame
) -> DataFrame:
    """Return the frequency (``tf``) of each ``term`` in each movie's title, genres and tags."""
    texts = movies.selectExpr("movie_id", "concat_ws(' ', title, genres) AS text")
    if tags is not None:
        texts = texts.unionByName(tags.selectExpr("movie_id", "tag AS text"))
    tokens = texts.select("movie_id", F.explode(tokenize_ascii("text")).alias("term"))
    counts = tokens.groupBy("movie_id", "term").agg(F.count("*").alias("tf"))
    counts = lookup_join(
        counts, stop_words.selectExpr("word AS term"), "term", "left_anti"
    )
    return (
        counts
        if tags is None
        else lookup_join(counts, movies.select("movie_id"), "movie_id", "left_semi")
    )


def term_weights(
    movies: DataFrame, tags: DataFrame | None, stop_words: DataFrame
) -> DataFrame:
    """Return the output of ``count_terms`` with each term's document frequency (``df``) and TF-IDF ``weight``."""
    counts, num_movies = run_concurrently(
        movies.sparkSession,
        lambda: materialize(count_terms(movies, tags, stop_words)),
        movies.count,
    )
    joined = lookup_join(counts, _document_frequencies(counts, "term"), "term")
    return joined.select("movie_id", "term", "tf", "df", _tf_idf(num_movies))


@dataclass(frozen=True)
class FeatureModel:
    """A fitted hashed TF-IDF model: the stop words and the document frequency of each hash bucket."""

    stop_words: DataFrame
    frequencies: DataFrame
    films: int
    buckets: int = NUM_HASH_BUCKETS

    @classmethod
    def fit_transform(
        cls,
        movies: DataFrame,
        tags: DataFrame | None,
        stop_words: DataFrame,
        num_buckets: int = NUM_HASH_BUCKETS,
    ) -> tuple["FeatureModel", DataFrame]:
        """Fit a model and return it with the postings of the input movies, reading their text only once."""
        counts, num_movies = run_concurrently(
            movies.sparkSession,
            lambda: materialize(
                _count_hashed_terms(movies, tags, stop_words, num_buckets)
            ),
            movies.count,
        )
        model = cls(
            stop_words, _document_frequencies(counts, "bucket"), num_movies, num_buckets
        )
        return model, model._weigh(counts)

    def transform(self, movies: DataFrame, tags: DataFrame | None = None) -> DataFrame:
        """Return the ``weight`` per movie and ``bucket``. Unseen buckets have a document frequency of zero."""
        return self._weigh(
            _count_hashed_terms(movies, tags, self.stop_words, self.buckets)
        )

    def save(self, path: str) -> None:
        """Write the model to ``path``, overwriting any existing model."""
        spark = self.frequencies.sparkSession
        settings = spark.range(1, numPartitions=1).selectExpr(
            f"{self.films}L AS films", f"{self.buckets} AS buckets"
        )
        run_concurrently(
            spark,
            lambda: write_table(self.stop_words, f"{path}/stop_words"),
            lambda: write_table(self.frequencies, f"{path}/frequencies"),
            lambda: write_table(settings, f"{path}/settings"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        """Load a saved model."""
        num_movies, num_buckets = read_table(
            spark, f"{path}/settings", "films BIGINT, buckets INT"
        ).first()
        frequencies = read_table(spark, f"{path}/frequencies", "bucket INT, df BIGINT")
        return cls(
            read_table(spark, f"{path}/stop_words", STOP_WORDS),
            frequencies,
            num_movies,
            num_buckets,
        )

    def _weigh(self, counts: DataFrame) -> DataFrame:
        joined = lookup_join(counts, self.frequencies, "bucket", "left").fillna(0, "df")
        return joined.select("movie_id", "bucket", _tf_idf(self.films))


def with_feature_vectors(
    movies: DataFrame, postings: DataFrame, num_buckets: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Add a sparse ``features`` vector to every movie, with at most one entry per bucket.

    The struct matches the MLlib vector schema, so the written column can be read back as vectors.
    """
    entries = postings.groupBy("movie_id").agg(
        F.expr("sort_array(collect_list(struct(bucket, weight))) AS entries")
    )
    features_expr = f"""named_struct(
        'type', 0Y, 'size', {num_buckets},
        'indices', coalesce(entries.bucket, array()), 'values', coalesce(entries.weight, array())) AS features"""
    return movies.join(entries, "movie_id", "left").selectExpr(
        *movies.columns, features_expr
    )


def to_feature_postings(features: DataFrame) -> DataFrame:
    """Explode the sparse MLlib vectors in ``features`` into one row per movie and bucket."""
    unwrapped = features.select("movie_id", F.unwrap_udt("features").alias("vector"))
    return unwrapped.selectExpr(
        "movie_id",
        "inline(arrays_zip(vector.indices, vector.values)) AS (bucket, weight)",
    )


def _count_hashed_terms(
    movies: DataFrame, tags: DataFrame | None, stop_words: DataFrame, num_buckets: int
) -> DataFrame:
    # MLlib uses standard MurmurHash3; the SQL hash function handles a string's trailing bytes differently.
    single_terms = count_terms(movies, tags, stop_words).withColumn(
        "terms", F.array("term")
    )
    hashed = HashingTF(
        inputCol="terms", outputCol="hashed", numFeatures=num_buckets
    ).transform(single_terms)
    bucket = F.unwrap_udt("hashed")["indices"][0].alias("bucket")
    return hashed.groupBy("movie_id", bucket).agg(F.sum("tf").alias("tf"))


def _document_frequencies(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(F.count("*").alias("df"))


def _tf_idf(num_movies: int) -> Column:
    return F.expr(f"tf * ln({num_movies + 1} / (df + 1)) AS weight")
