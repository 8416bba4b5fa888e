"""Table-wide key counts for each partition of rows, at a shuffle cost of about four bytes per key.

Deduplication derives hundreds of keys from each row, nearly all of them unique. Shuffling every key with its row id
would move several times the table's size. Instead, rows are hashed into logical partitions of a few megabytes (the
``pack`` column). A partition sends 32 bits of each distinct key to the shard selected by the other 32 bits. Shards
respond only for keys that also occur in other partitions. A hot key costs one entry per partition, regardless of how
many rows contain it.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from matinee.functions.arrays import lengths_to_offsets
from matinee.llm.arrays import (
    encode_segments,
    find_equal_runs,
    segment_sums,
    decode_segments,
)
from matinee.session import task_slots

KEYS_PER_PACK = 300_000
KEYS_PER_SHARD = 1_500_000
PACKS_PER_TASK = 4

_MESSAGE_SCHEMA = "pack int, shard int, tails binary, counts binary"
_MAX_COUNT = np.iinfo(np.uint16).max

KeyFunction = Callable[[pa.Table], np.ndarray]
KeyCounter = Callable[[np.ndarray], np.ndarray]


class HashPartitions:
    """Rows hash-partitioned by id. They are shuffled only once, even if a query plan uses them several times."""

    def __init__(self, rows: DataFrame, id_column: str, expected_keys: int):
        slots = task_slots(rows.sparkSession)
        n_partitions = max(slots, ceil(expected_keys / KEYS_PER_PACK))
        self._tasks = max(slots, ceil(n_partitions / PACKS_PER_TASK))
        self._shards = max(slots, ceil(expected_keys / KEYS_PER_SHARD))
        self._rows = rows.withColumn(
            "pack", F.pmod(F.xxhash64(id_column), n_partitions).cast("int")
        )

    def with_key_counts(
        self,
        key_func: KeyFunction,
        func: Callable[[pa.Table, KeyCounter], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each partition and a lookup function that returns the table-wide counts of its keys.

        ``key_func`` returns a partition's keys as uniformly distributed unsigned 64-bit hashes, and ``func`` must look
        up the same keys. Counts saturate at 65,535. About 1 key in 3,000 collides with another and is overcounted, so a
        count above one only marks a candidate duplicate. Keys are never undercounted, and all partitions see the same
        counts.
        """
        shards = self._shards

        def build_requests(partition: pa.Table) -> pa.Table:
            keys = np.sort(_to_sharded_keys(key_func(partition), shards), axis=None)
            key_starts, counts = find_equal_runs(keys)
            shard_starts, lengths = find_equal_runs(keys[key_starts] >> 32)
            partition_ids = np.full(len(shard_starts), partition["pack"][0].as_py())
            return _encode_messages(
                partition_ids,
                keys[key_starts[shard_starts]] >> 32,
                lengths,
                keys[key_starts],
                counts,
            )

        def apply_with_counts(partition: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                partition,
                lambda keys: _lookup_counts(
                    _to_sharded_keys(keys, shards).ravel(), responses
                ).reshape(keys.shape),
            )

        requests = self._by_pack(self._rows).applyInArrow(
            build_requests, _MESSAGE_SCHEMA
        )
        responses = (
            requests.repartitionById(shards, "shard")
            .groupBy("shard")
            .applyInArrow(_answer_count_requests, _MESSAGE_SCHEMA)
        )
        return self.with_notes(responses, apply_with_counts, schema)

    def with_notes(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the partitions with ``side_input`` on the ``pack`` column and apply ``func`` to each pair."""
        return (
            self._by_pack(self._rows)
            .cogroup(self._by_pack(side_input))
            .applyInArrow(func, schema)
        )

    def _by_pack(self, rows: DataFrame) -> GroupedData:
        return (
            rows.toDF(*rows.columns)
            .repartitionById(self._tasks, "pack")
            .groupBy("pack")
        )


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Assign each unsigned 64-bit key to one of ``shards`` equal-width ranges."""
    return (keys >> 32) * np.uint64(shards) >> 32


def _to_sharded_keys(keys: np.ndarray, shards: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its shard id."""
    return get_shard_ids(keys, shards) << 32 | keys.astype(np.uint32)


def _encode_messages(
    partition_ids: np.ndarray,
    shards: np.ndarray,
    lengths: np.ndarray,
    sharded_keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    bounds = lengths_to_offsets(lengths)
    low_bits = encode_segments(sharded_keys.astype(np.uint32), bounds)
    counts = encode_segments(np.minimum(counts, _MAX_COUNT).astype(np.uint16), bounds)
    columns = {
        "pack": partition_ids.astype(np.int32),
        "shard": shards.astype(np.int32),
        "tails": low_bits,
        "counts": counts,
    }
    return pa.table(columns).filter(lengths > 0)


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode messages into flat arrays of sharded keys and counts, plus each message's offsets into them."""
    lengths = np.asarray(pc.binary_length(messages["tails"])) // 4
    shards = np.repeat(np.asarray(messages["shard"]).astype(np.uint64), lengths)
    sharded_keys = shards << 32 | decode_segments(messages["tails"], np.uint32)
    return (
        sharded_keys,
        decode_segments(messages["counts"], np.uint16),
        lengths_to_offsets(lengths),
    )


def _answer_count_requests(questions: pa.Table) -> pa.Table:
    keys, counts, bounds = _decode_messages(questions)
    # The low 32 bits identify a key within a shard, which leaves room to pack each entry's index into the sort key.
    sorted_entries = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
    order, (_, run_lengths) = sorted_entries.astype(np.uint32), find_equal_runs(
        sorted_entries >> 32
    )
    totals = np.empty(len(keys), dtype=np.int64)
    totals[order] = np.repeat(
        segment_sums(counts[order], lengths_to_offsets(run_lengths)), run_lengths
    )
    is_shared = totals > counts
    partition_ids = np.asarray(questions["pack"])
    shards = np.asarray(questions["shard"])
    return _encode_messages(
        partition_ids,
        shards,
        segment_sums(is_shared, bounds),
        keys[is_shared],
        totals[is_shared],
    )


def _lookup_counts(sharded_keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    distinct_keys, inverse, counts = np.unique(
        sharded_keys, return_inverse=True, return_counts=True
    )
    shared_keys, totals, _ = _decode_messages(responses)
    counts[np.searchsorted(distinct_keys, shared_keys)] = totals
    return np.minimum(counts, _MAX_COUNT)[inverse]
