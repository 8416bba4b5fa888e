"""Top-k selection, global row numbers and exact quantiles, without sorting a whole group in a single task."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.sources.tables import materialize

HISTOGRAM_BITS = 14

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies the limit before
    the shuffle, so even a heavily skewed group shuffles only ``k`` rows per input partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {k}"
    )


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank`` column."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based global row number following the total order ``order_by``.

    Rows are range-partitioned and numbered within each partition, then offset by the preceding partitions' row counts.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    # Collects only one row per partition, regardless of the input size.
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.count("*"), F.max("_row")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    cumulative_count = 0
    for partition_id, row_count, max_row_id in partition_stats:
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_row_id
    return numbered.select(
        *df.columns,
        (F.col("_row") + F.lit(np.array(offsets))[F.col("_range")]).alias(output_col),
    )


def exact_quantile(df: DataFrame, column: str, quantile: Fraction) -> int | None:
    """Return the exact quantile of an integer column, or None if there are no rows.

    The result is the smallest value with at least a ``quantile`` fraction of the rows at or below it. Each pass
    builds a histogram of about 16,000 buckets and narrows the search to the bucket containing the target rank.
    Two passes cover eight years of timestamps in seconds, and five cover any 64-bit range.
    """
    total, low, high = df.agg(F.count(column), F.min(column), F.max(column)).first()
    target_rank = max(1, ceil(quantile * total))
    while low != high:
        shift = max(0, (high - low).bit_length() - HISTOGRAM_BITS)
        in_range = df.filter(F.col(column).between(low, high))
        buckets = in_range.groupBy(F.shiftright(column, shift)).agg(
            F.count("*"), F.min(column), F.max(column)
        )
        for _, row_count, low, high in sorted(buckets.collect()):
            if target_rank <= row_count:
                break
            target_rank -= row_count
    return low
