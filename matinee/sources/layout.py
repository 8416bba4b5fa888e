"""Directory layout of the raw export and the processed tables."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from matinee.sources import schemas
from matinee.sources.folders import require_path
from matinee.sources.keyed_table import KeyedTable, Partitioning
from matinee.sources.tables import read_optional_table, read_table, write_table

EXPORT_SCHEMAS = {
    "ratings": schemas.RATINGS,
    "movies": schemas.MOVIES,
    "movie_tags": schemas.TAGS,
    "rating_events": schemas.RATING_EVENTS,
    "feedback_events": schemas.FEEDBACK_EVENTS,
    "browse_requests": schemas.BROWSE_REQUESTS,
    "candidate_scores": schemas.CANDIDATE_SCORES,
    "poster_results": schemas.POSTER_RESULTS,
    "poster_cache": schemas.POSTER_CACHE,
    "stop_words": schemas.STOP_WORDS,
    "embeddings": schemas.EMBEDDINGS,
    "text_lines": schemas.TEXT_LINES,
    "dat_lines": schemas.DAT_LINES,
}
OPTIONAL_EXPORT_TABLES = ("movie_tags", "poster_cache")
# Each partition spans 2^23 seconds (~97 days). Timestamps before 1970 or after 2106 are clamped to the edge partitions.
RATINGS_PARTITIONING = Partitioning(
    "period", "least(greatest(shiftright(ts, 23), -1), 512)"
)


@dataclass(frozen=True)
class Export:
    """A directory of raw tables, each stored at ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table. Tags and the poster cache are optional and read as empty if missing."""
        read_fn = read_optional_table if name in OPTIONAL_EXPORT_TABLES else read_table
        return read_fn(self.spark, self.path(name), EXPORT_SCHEMAS[name])


@dataclass(frozen=True)
class ProcessedTables:
    """A directory containing the cleaned ``ratings``, ``movies`` and optional ``tags`` tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        path = self.path(name)
        return (
            ratings_table(self.spark, path).replace(df)
            if name == "ratings"
            else write_table(df, path)
        )

    def ratings_table(self) -> KeyedTable:
        """Return the ratings as a ``KeyedTable`` that supports upserts."""
        return ratings_table(self.spark, require_path(self.spark, self.path("ratings")))

    def ratings(self) -> DataFrame:
        """Read the cleaned ratings, including any later upserts."""
        return self.ratings_table().read()

    def movies(self) -> DataFrame:
        """Read the cleaned movies."""
        return read_table(self.spark, self.path("movies"), schemas.MOVIES)

    def tags(self) -> DataFrame:
        """Read the cleaned tags, or return an empty DataFrame if the table is missing."""
        return read_optional_table(self.spark, self.path("tags"), schemas.TAGS)


def ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a cleaned ratings table keyed by user, movie and timestamp that keeps the higher rating on conflict."""
    return KeyedTable(
        spark,
        path,
        schemas.RATINGS,
        ("user_id", "movie_id", "ts"),
        RATINGS_PARTITIONING,
        precedence="rating",
    )


def read_stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the lowercase stop words at ``path``, or use MLlib's English list if no path is given."""
    if path is None:
        return spark.createDataFrame(
            pa.table({"word": StopWordsRemover.loadDefaultStopWords("english")})
        )
    return read_table(spark, path, schemas.STOP_WORDS)
