"""Restore raw input files that were archived as a table of lines, so they can be re-ingested."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.session import run_concurrently
from matinee.sources.folders import scratch_folder


def restore_raw_files(lines: DataFrame, suffix: str, *datasets: str) -> str:
    """Write each dataset's lines verbatim to ``<dataset>.<suffix>`` in a new scratch directory and return its path."""
    spark = lines.sparkSession
    out_dir = scratch_folder(spark, "delivery")

    def write_dataset(dataset: str) -> None:
        dataset_lines = lines.filter(F.col("dataset") == dataset)
        dataset_lines.select(F.col("raw_line").cast("string")).write.text(
            f"{out_dir}/{dataset}.{suffix}"
        )

    run_concurrently(spark, *(partial(write_dataset, dataset) for dataset in datasets))
    return out_dir
