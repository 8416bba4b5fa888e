"""Group hash-bucketed rows into bounded-size comparison tiles without enumerating the pairs in any bucket.

Each row that shares a bucket is assigned to a block by its leader, the minimum id across all of its buckets. Oversized
blocks are split further by salting. Similar rows usually have the same leader, so comparing within blocks covers nearly
all candidate pairs with a single copy of each row. The remaining pairs span two blocks and form cross-block tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import to_lists
from matinee.llm.key_counts import KeyCounter, KeyFunction, HashPartitions
from matinee.operators.joins import lookup_join
from matinee.sources.tables import materialize


def assign_blocks(
    df: DataFrame,
    key_fn: KeyFunction,
    keys_per_row: int,
    max_block_weight: int,
    num_partitions: int,
) -> DataFrame:
    """Return the ``id``, ``block`` and shared ``buckets`` of every row that shares a bucket with another row.

    ``df`` must be materialized and have a unique ``id`` and a ``weight``. ``key_fn`` maps a batch of rows to a matrix
    of bucket keys. ``max_block_weight`` is an approximate limit on the total weight of a block. The ``envoy`` column
    holds a pseudo-random representative of the row's largest bucket, so the rows of a large cluster share a few
    representatives regardless of their blocks.
    """

    def find_shared_keys(partition: pa.Table, count_keys: KeyCounter) -> pa.Table:
        keys = key_fn(partition)
        is_shared = count_keys(keys) > 1
        buckets = to_lists(
            pa.array(keys[is_shared].view(np.int64)), is_shared.sum(axis=1)
        )
        return (
            partition.select(["id", "weight"])
            .append_column("buckets", buckets)
            .filter(is_shared.any(axis=1))
        )

    partitions = HashPartitions(df, "id", df.count() * keys_per_row)
    candidates = materialize(
        partitions.with_key_counts(
            key_fn, find_shared_keys, "id long, weight long, buckets array<long>"
        )
    )
    leader = F.min("id").alias("leader")
    representative = F.min_by("id", F.xxhash64("id")).alias("drawn")
    buckets = (
        explode_buckets(candidates)
        .groupBy("bucket")
        .agg(leader, representative, F.count("*").alias("members"))
    )
    with_leader = lookup_join(
        explode_buckets(candidates),
        materialize(buckets.filter("members > 1").coalesce(num_partitions)),
        "bucket",
    )
    with_leader = with_leader.groupBy("id", "weight").agg(
        F.min("leader").alias("leader"),
        F.max_by("drawn", "members").alias("envoy"),
        F.collect_list("bucket").alias("buckets"),
    )
    with_leader = materialize(with_leader.coalesce(num_partitions))

    skewed_leaders = (
        with_leader.groupBy("leader")
        .agg(F.ceil(F.sum("weight") / max_block_weight).alias("lanes"))
        .filter("lanes > 1")
    )
    salt = F.coalesce(F.pmod(F.xxhash64("id"), "lanes"), F.lit(0))
    blocks = lookup_join(
        with_leader,
        materialize(skewed_leaders.coalesce(num_partitions)),
        "leader",
        "left",
    )
    return blocks.select(
        "id", F.struct("leader", salt.alias("lane")).alias("block"), "envoy", "buckets"
    )


def explode_buckets(df: DataFrame) -> DataFrame:
    """Explode the ``buckets`` array into one row per ``bucket``."""
    return df.withColumn("bucket", F.explode("buckets")).drop("buckets")


def cross_tiles(cells: DataFrame) -> DataFrame:
    """Return one row per ``id`` in each cross-block tile, keyed by the tile's ``low`` and ``high`` blocks.

    ``cells`` must be materialized and hold, per ``bucket`` and ``block``, the member ``ids`` and their ``open_ids``
    subset. Two rows from different blocks both appear in the tile for those blocks if they share a bucket in which at
    least one of them is in ``open_ids``.
    """
    probes = cells.filter("size(open_ids) > 0").select(
        "bucket", F.col("block").alias("asker"), "open_ids"
    )
    block_pairs = cells.drop("open_ids").join(probes, "bucket").filter("block <> asker")
    tiles = block_pairs.groupBy(
        F.least("block", "asker").alias("low"),
        F.greatest("block", "asker").alias("high"),
    )
    tiles = tiles.agg(
        F.array_distinct(F.flatten(F.collect_set(F.concat("ids", "open_ids")))).alias(
            "ids"
        )
    )
    return tiles.select("low", "high", F.explode("ids").alias("id"))
