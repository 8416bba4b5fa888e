"""Jobs that ingest raw files, events and exports into the cleaned tables read by all other jobs."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import cleaning
from matinee.session import run_concurrently
from matinee.sources import delimited
from matinee.sources.layout import Export, ProcessedTables
from matinee.sources.schemas import RATING_EVENTS
from matinee.sources.tables import read_table, write_table


class _TableSpec(NamedTuple):
    exported_as: str
    read_csv: Callable[[SparkSession, str], DataFrame]
    is_valid: Callable[[], Column]
    clean: Callable[[DataFrame], DataFrame]


_TABLE_SPECS = {
    "ratings": _TableSpec(
        "ratings",
        delimited.read_ratings_csv,
        cleaning.is_valid_rating,
        cleaning.clean_ratings,
    ),
    "movies": _TableSpec(
        "movies",
        delimited.read_movies_csv,
        cleaning.is_valid_movie,
        cleaning.clean_movies,
    ),
    "tags": _TableSpec(
        "movie_tags",
        delimited.read_tags_csv,
        cleaning.is_valid_tag,
        cleaning.clean_tags,
    ),
}


def convert_dat_to_csv(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Convert ratings.dat, movies.dat and users.dat to UTF-8 CSV with headers.

    Lines with too many fields go to the ``rejected`` table. Returns the written and rejected line counts per dataset.
    """
    raw_dfs = {
        dataset: delimited.read_dat(spark, raw_dir, dataset)
        for dataset in delimited.DAT_DATASETS
    }

    def convert(dataset: str) -> None:
        delimited.write_csv(
            raw_dfs[dataset].filter("accepted").select(*delimited.FIELDS[dataset]),
            out_dir,
            dataset,
        )

    def select_and_union(*expressions: str) -> DataFrame:
        dfs = (
            df.selectExpr(f"'{dataset}' AS dataset", *expressions)
            for dataset, df in raw_dfs.items()
        )
        return reduce(DataFrame.union, dfs)

    rejected = (
        select_and_union("line", "accepted").filter("NOT accepted").drop("accepted")
    )
    conversions = [partial(convert, dataset) for dataset in raw_dfs]
    run_concurrently(
        spark, *conversions, lambda: write_table(rejected, f"{out_dir}/rejected")
    )
    return select_and_union(
        "count_if(accepted) AS lines_written",
        "count_if(NOT accepted) AS lines_rejected",
    )


def load_csv(spark: SparkSession, raw_dir: str, out_dir: str, table: str) -> DataFrame:
    """Clean one of ratings.csv, movies.csv or tags.csv and write it as a Parquet table."""
    spec = _TABLE_SPECS[table]
    return ProcessedTables(spark, out_dir).write(
        table, spec.clean(spec.read_csv(spark, raw_dir))
    )


def prepare_data(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Clean ratings.csv, movies.csv and the optional tags.csv into Parquet tables and report reconciled row counts.

    Nothing is written unless both required files exist. Counts are computed in separate passes because accumulators
    would double-count on stage retries.
    """
    raw_dfs = {
        name: spec.read_csv(spark, raw_dir) for name, spec in _TABLE_SPECS.items()
    }

    def prepare_table(name: str) -> dict[str, str | int]:
        (read_count, valid_count), written_count = run_concurrently(
            spark,
            raw_dfs[name]
            .agg(F.count("*"), F.count_if(_TABLE_SPECS[name].is_valid()))
            .first,
            lambda: load_csv(spark, raw_dir, out_dir, name).count(),
        )
        return {
            "table_name": name,
            "lines_read": read_count,
            "invalid": read_count - valid_count,
            "duplicates": valid_count - written_count,
            "rows_written": written_count,
        }

    report = run_concurrently(
        spark, *(partial(prepare_table, name) for name in raw_dfs)
    )
    return spark.createDataFrame(pa.Table.from_pylist(report))


def clean_export(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    tables: tuple[str, ...] = tuple(_TABLE_SPECS),
) -> None:
    """Clean the ratings, movies and optional tags of a Parquet export."""
    export = Export(spark, export_dir)
    processed = ProcessedTables(spark, out_dir)
    cleaned_dfs = {
        name: _TABLE_SPECS[name].clean(export.table(_TABLE_SPECS[name].exported_as))
        for name in tables
    }
    run_concurrently(
        spark, *(partial(processed.write, name, df) for name, df in cleaned_dfs.items())
    )


def merge_rating_events(
    spark: SparkSession,
    processed_dir: str,
    events_path: str,
    drop_no: int | None = None,
) -> DataFrame:
    """Upsert all event batches from the live feed, or only batch ``drop_no``, into the cleaned ratings.

    The merge is order-independent, so all available batches are applied in one pass over the affected partitions. It
    is also idempotent: merging a batch again writes nothing, so an interrupted job can be rerun safely.
    """
    table = ProcessedTables(spark, processed_dir).ratings_table()
    events = read_table(spark, events_path, RATING_EVENTS)
    table.upsert(
        cleaning.clean_ratings(
            events if drop_no is None else events.filter(F.col("drop_no") == drop_no)
        )
    )
    return table.read()
