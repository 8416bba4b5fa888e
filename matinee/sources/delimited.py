"""Delimited text I/O: headerless ``::``-delimited Latin-1 files, and UTF-8 CSV with headers.

An input directory has one entry per dataset, such as ``ratings.csv``, which is either a file or a directory of
part files. There is one record per line, so Spark can split large files across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.numbers import parse_double, parse_integer
from matinee.sources.folders import exists, require_safe_to_overwrite, require_path
from matinee.sources.schemas import TAGS
from matinee.sources.tables import empty_table

# Each dataset's field names as they appear in its header, in file order.
FIELDS = {
    "ratings": ("userId", "movieId", "rating", "timestamp"),
    "movies": ("movieId", "title", "genres"),
    "tags": ("userId", "movieId", "tag", "timestamp"),
    "users": ("userId", "gender", "age", "occupation", "zip"),
}
DAT_DATASETS = ("ratings", "movies", "users")

_CSV_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,]*+(?:,|\z)'
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_HEADER_OPTIONS = {**_CSV_OPTIONS, "header": "true", "lineSep": "\n"}


def read_dat(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Parse the non-empty lines of ``<dataset>.dat`` into the raw ``line``, an ``accepted`` flag and string fields.

    Lines with too many fields are flagged as not accepted. Missing and empty fields are null, and quotes are literal.
    """
    fields = FIELDS[dataset]
    lines = _read_lines(spark, f"{folder}/{dataset}.dat", latin1=True).filter(
        "line != ''"
    )
    return lines.withColumn("parts", F.split("line", "::")).selectExpr(
        "line",
        f"size(parts) <= {len(fields)} AS accepted",
        *(
            f"nullif(get(parts, {index}), '') AS {name}"
            for index, name in enumerate(fields)
        ),
    )


def read_csv(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read ``<dataset>.csv`` as string columns. Missing and empty fields are null; extra fields are ignored.

    Blank lines are skipped, as are header lines anywhere in the file, since inputs are often several files
    concatenated together.
    """
    fields = FIELDS[dataset]
    lines = _read_lines(spark, f"{folder}/{dataset}.csv").filter(
        f"trim(line) != '' AND line != '{','.join(fields)}'"
    )
    # Spark's CSV parser fails on lines with very many fields, so strip the extra fields first.
    record = F.regexp_extract(
        "line", rf"\A(?:{_CSV_FIELD_PATTERN}){{{len(fields)}}}", 0
    )
    # The inline() generator blocks predicate pushdown into the parser, which would parse each line once per field.
    return lines.select(
        F.inline(F.array(F.from_csv(record, _text_schema(dataset), _CSV_OPTIONS)))
    )


def write_csv(df: DataFrame, folder: str, dataset: str) -> None:
    """Overwrite ``<dataset>.csv``, writing a header in each part file."""
    path = require_safe_to_overwrite(df.sparkSession, f"{folder}/{dataset}.csv")
    df.write.mode("overwrite").options(**_CSV_HEADER_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read back exactly the records written by ``write_csv``, as string columns."""
    return (
        spark.read.schema(_text_schema(dataset))
        .options(**_CSV_HEADER_OPTIONS)
        .csv(f"{folder}/{dataset}.csv")
    )


def read_ratings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``ratings.csv`` into typed columns. Unparseable fields are null."""
    return read_csv(spark, folder, "ratings").select(
        parse_integer("userId").alias("user_id"),
        parse_integer("movieId").alias("movie_id"),
        parse_double("rating").alias("rating"),
        parse_integer("timestamp").alias("ts"),
    )


def read_movies_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``movies.csv`` into typed columns. Unparseable IDs are null."""
    return read_csv(spark, folder, "movies").select(
        parse_integer("movieId").alias("movie_id"), "title", "genres"
    )


def read_tags_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the optional ``tags.csv`` into typed columns, or return an empty DataFrame if it is missing."""
    if not exists(spark, f"{folder}/tags.csv"):
        return empty_table(spark, TAGS)
    return read_csv(spark, folder, "tags").select(
        parse_integer("userId").alias("user_id"),
        parse_integer("movieId").alias("movie_id"),
        "tag",
        parse_integer("timestamp").alias("ts"),
    )


def read_users_dat(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted lines of ``users.dat`` into typed columns. ZIP codes stay strings to keep leading zeros."""
    accepted = read_dat(spark, folder, "users").filter("accepted")
    return accepted.select(
        parse_integer("userId").alias("user_id"),
        "gender",
        parse_integer("age", "int").alias("age"),
        parse_integer("occupation", "int").alias("occupation"),
        "zip",
    )


def _read_lines(spark: SparkSession, path: str, latin1: bool = False) -> DataFrame:
    text = F.expr("decode(binary(value), 'ISO-8859-1')") if latin1 else F.col("value")
    return spark.read.text(require_path(spark, path), lineSep="\n").select(
        F.rtrim(text, F.lit("\r")).alias("line")
    )


def _text_schema(dataset: str) -> str:
    return ", ".join(f"{name} STRING" for name in FIELDS[dataset])
