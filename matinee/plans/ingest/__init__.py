"""Queries that ingest and clean raw data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import ingest
from matinee.operators import cleaning
from matinee.plans.inputs import Inputs
from matinee.sources import delimited
from matinee.sources.archives import restore_raw_files
from matinee.sources.folders import scratch_folder
from matinee.sources.layout import Export


def convert_dat_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ``::``-delimited files to CSV and read back the fields of every accepted line."""
    raw_dir = restore_raw_files(
        Export(spark, data_dir).table("dat_lines"), "dat", *delimited.DAT_DATASETS
    )
    out_dir = scratch_folder(spark, "csv")
    ingest.convert_dat_to_csv(spark, raw_dir, out_dir)

    def read_positional_fields(dataset: str) -> DataFrame:
        fields = (
            f"{name} AS field_{position}"
            for position, name in enumerate(delimited.FIELDS[dataset], 1)
        )
        return delimited.read_written_csv(spark, out_dir, dataset).selectExpr(
            f"'{dataset}' AS dataset", *fields
        )

    dfs = map(read_positional_fields, delimited.DAT_DATASETS)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def dat_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the written and rejected line counts from converting each ``::``-delimited file to CSV."""
    raw_dir = restore_raw_files(
        Export(spark, data_dir).table("dat_lines"), "dat", *delimited.DAT_DATASETS
    )
    return ingest.convert_dat_to_csv(spark, raw_dir, scratch_folder(spark, "csv"))


def prepare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV files and report the read, invalid, duplicate and written line counts per table."""
    raw_dir = restore_raw_files(
        Export(spark, data_dir).table("text_lines"), "csv", "ratings", "movies", "tags"
    )
    return ingest.prepare_data(spark, raw_dir, scratch_folder(spark, "processed"))


def load_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the ratings from the raw CSV."""
    return _load_csv(spark, data_dir, "ratings")


def load_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the movies from the raw CSV."""
    return _load_csv(spark, data_dir, "movies")


def load_tags_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid tags from the raw CSV, keeping duplicates."""
    return _load_csv(spark, data_dir, "tags")


def load_users_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user demographics from the ``::``-delimited file into typed columns."""
    return delimited.read_users_dat(
        spark,
        restore_raw_files(Export(spark, data_dir).table("dat_lines"), "dat", "users"),
    )


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported ratings with no missing fields, deduplicated by user, movie and timestamp."""
    return Inputs(spark, data_dir).ratings()


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported movies that have a title, deduplicated by ID."""
    return Inputs(spark, data_dir).movies()


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported ratings that cleaning drops and the suspicious ones that it keeps."""
    export = Export(spark, data_dir)
    return cleaning.audit_ratings(
        export.table("ratings"), cleaning.clean_movies(export.table("movies"))
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean, before and after cleaning."""
    return cleaning.compare_raw_and_clean_stats(
        Export(spark, data_dir).table("ratings")
    )


def merge_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every batch of rating events into the cleaned ratings table and return the result."""
    inputs = Inputs(spark, data_dir, by_period=True)
    inputs.ratings()
    return ingest.merge_rating_events(
        spark, inputs.processed.folder, inputs.export.path("rating_events")
    )


def _load_csv(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    raw_dir = restore_raw_files(
        Export(spark, data_dir).table("text_lines"), "csv", table
    )
    return ingest.load_csv(spark, raw_dir, scratch_folder(spark, "processed"), table)
