"""Join and partitioning helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from matinee.session import is_skew_join_enabled, task_slots
from matinee.sources.tables import materialize

ROWS_PER_SALT = 25_000
SAMPLES_PER_SALT = 50
MAX_HOT_KEYS = 1_000
SMALL_SCAN_BYTES_PER_TASK = 2 << 20
# Maximum size, in 64-bit words, of the broadcast bitmap of hashed keys used to prefilter joins.
SCREEN_WORDS = 1 << 19


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to a ``lookup`` table with few rows per key.

    The lookup table is broadcast if its size is within the session's broadcast threshold. Otherwise both sides are
    shuffled and hot keys are split by adaptive query execution (AQE), or by salting if AQE skew joins are disabled.
    In all cases ``rows`` is computed only once.

    The lookup table should be materialized, or be a projection, filter or aggregate of a materialized table, so that
    its size is known. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    spark, keys = rows.sparkSession, [keys] if isinstance(keys, str) else list(keys)
    if _can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if is_skew_join_enabled(spark):
        # AQE splits a partition only if both sides come directly from a shuffle and nothing downstream relies on its
        # partitioning. The extra join key ensures both, and is almost constant, so it compresses to nearly nothing.
        rows, lookup = (
            side.withColumn("_key", F.xxhash64(*keys) == 0) for side in (rows, lookup)
        )
        return rows.join(lookup.hint("merge"), [*keys, "_key"], how).drop("_key")
    rows, lookup = (
        side.withColumn("_key", F.xxhash64(*keys)) for side in (rows, lookup)
    )
    return _salted_join(materialize(rows), lookup, keys, how)


def semi_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Semi join to a materialized table that few rows match. Most unmatched rows are dropped before the shuffle."""
    if not _can_broadcast(lookup):
        rows, _ = _prefilter_by_keys(rows, lookup, keys)
    return lookup_join(rows, lookup, keys, "left_semi")


def anti_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Return the rows that ``semi_join`` drops, without shuffling most of them. ``rows`` may be read twice."""
    if _can_broadcast(lookup):
        return lookup_join(rows, lookup, keys, "left_anti")
    candidates, unmatched = _prefilter_by_keys(rows, lookup, keys)
    return lookup_join(candidates, lookup, keys, "left_anti").unionByName(unmatched)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a materialized table across all task slots if too small for Spark to split. Use before costly work."""
    num_slots = task_slots(rows.sparkSession)
    return (
        rows.repartition(num_slots, *keys)
        if _size_in_bytes(rows) < num_slots * SMALL_SCAN_BYTES_PER_TASK
        else rows
    )


def group_by_tile(rows: DataFrame, num_tiles: int) -> GroupedData:
    """Group rows by their zero-based ``tile``, with one partition per tile."""
    # Fresh attribute ids avoid ambiguous references when two groupings derive from the same DataFrame.
    return rows.toDF(*rows.columns).repartitionById(num_tiles, "tile").groupBy("tile")


def cogroup_tiles(
    left: DataFrame, right: DataFrame, num_tiles: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``tile``."""
    return group_by_tile(left, num_tiles).cogroup(group_by_tile(right, num_tiles))


def _prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches, using a single-hash Bloom filter of the lookup keys."""
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), SCREEN_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.where(might_match).select(rows.columns), joined.where(
        ~might_match
    ).select(rows.columns)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join by salting each hot key's rows and replicating its lookup rows for every salt value."""
    hot_keys = F.broadcast(_find_hot_keys(rows))
    salted, replicated = (
        side.join(hot_keys, "_key", "left").drop("_key").fillna(1, "_lanes")
        for side in (rows, lookup)
    )
    # The salt must be deterministic across task retries, so it excludes float and collection columns.
    salt_columns = [
        name
        for name, data_type in salted.dtypes
        if data_type in ("int", "bigint", "string")
    ]
    salted = salted.withColumn("_lane", F.pmod(F.hash(*salt_columns), "_lanes")).drop(
        "_lanes"
    )
    replicated = replicated.withColumn(
        "_lane", F.expr("explode(sequence(0, _lanes - 1))")
    ).drop("_lanes")
    return salted.join(replicated.hint("merge"), [*keys, "_lane"], how).drop("_lane")


def _find_hot_keys(rows: DataFrame) -> DataFrame:
    """Return salt counts for the most frequent keys in a sample. Any other key has under 0.1% of the rows."""
    sample = rows.select("_key").sample(
        min(1.0, SAMPLES_PER_SALT / ROWS_PER_SALT), seed=0
    )
    counts = sample.groupBy("_key").count().where(f"count > {SAMPLES_PER_SALT}")
    num_salts_expr = f"int(least(ceil(count / {SAMPLES_PER_SALT}), {8 * task_slots(rows.sparkSession)})) AS _lanes"
    return materialize(
        counts.orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .selectExpr("_key", num_salts_expr)
    )


def _can_broadcast(df: DataFrame) -> bool:
    return _size_in_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _size_in_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
