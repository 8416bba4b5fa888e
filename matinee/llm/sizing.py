"""Partition sizing for an operator's intermediate tables."""

from math import ceil

from pyspark.sql import DataFrame

from matinee.session import task_slots

ROWS_PER_TASK = 10_000


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the maximum useful task (and file) count for tables derived from ``df``, ignoring shuffle settings."""
    return max(task_slots(df.sparkSession), ceil(df.count() / ROWS_PER_TASK))
