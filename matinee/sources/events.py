"""Streaming sources for directories of JSON Lines event files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.sources.folders import require_path
from matinee.sources.schemas import FEEDBACK_EVENTS

# Wire format of a rating event. Only feeds delivered as numbered file drops include drop_no.
RATING_EVENT_JSON_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating DOUBLE, timestamp BIGINT, drop_no INT"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_objects(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each line that contains exactly one JSON object. Missing or mistyped fields are null."""
    # from_json ignores trailing content after the first value, so first check that each line parses with a sentinel
    # directly after it. The sentinel is the line's own MD5 hash, which the line cannot contain.
    sentinel = F.md5("value")
    wrapped = F.from_json(
        F.format_string('[%s, "%s"]', "value", sentinel),
        "ARRAY<STRING>",
        _STRICT_JSON_OPTIONS,
    )
    valid_lines = lines.filter(F.slice(wrapped, 2, 2) == F.array(sentinel))
    return valid_lines.select(
        F.inline(F.array(F.from_json("value", schema, _STRICT_JSON_OPTIONS)))
    )


def parse_rating_events(lines: DataFrame) -> DataFrame:
    """Parse rating events from JSON lines. Only ``user_id`` is required."""
    return (
        parse_json_objects(lines, RATING_EVENT_JSON_SCHEMA)
        .filter("user_id IS NOT NULL")
        .withColumnRenamed("timestamp", "ts")
    )


def read_rating_event_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of rating events from a directory."""
    return parse_rating_events(_read_text_stream(spark, folder, files_per_batch))


def read_feedback_event_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of feedback events from a directory."""
    return parse_json_objects(
        _read_text_stream(spark, folder, files_per_batch), FEEDBACK_EVENTS
    ).filter("event_id IS NOT NULL")


def write_rating_events(events: DataFrame, folder: str) -> None:
    """Append rating events as JSON to a stream's input directory."""
    events.withColumnRenamed("ts", "timestamp").write.mode("append").json(folder)


def _read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataFrame:
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.options(**options).text(
        require_path(spark, folder), lineSep="\n"
    )
