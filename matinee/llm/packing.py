"""Pack document pieces into training sequences using minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002).

Pieces of equal length are interchangeable, so bins are planned from the length histogram, which has at most
``capacity`` entries for any corpus. The packing is therefore global and independent of partitioning. Spark then
assigns row numbers in length order, and each piece's row number determines its position in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import lengths_to_offsets
from matinee.operators.ranking import with_global_row_number
from matinee.sources.tables import materialize


class PackingPattern(NamedTuple):
    """A bin layout: ``pieces`` maps each length to its count per bin, and ``bins`` is the number of such bins."""

    pieces: Counter[int]
    bins: int


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``; pieces in a sequence are contiguous from offset 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; all its columns are preserved. Duplicate rows are packed
    separately, and empty input produces no sequences. Pieces of equal length are ordered by hash, which makes results
    deterministic and scatters adjacent documents. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    sort_keys = {
        "length": F.col("length"),
        "draw": F.xxhash64("doc_id", "piece"),
        "row": F.monotonically_increasing_id(),
    }
    rows = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            *(column.alias(name) for name, column in sort_keys.items()),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    length, pieces_per_bin, n_bins, first_bin, first_offset = _build_slot_table(
        minimum_slack_patterns(histogram, capacity)
    )
    first_row_number = lengths_to_offsets(pieces_per_bin * n_bins) + 1

    @F.arrow_udf("sequence_id long, offset long")
    def assign_position(row_numbers: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_row_number, row_numbers, side="right") - 1
        bin_index, piece_index = np.divmod(
            np.asarray(row_numbers) - first_row_number[slot], pieces_per_bin[slot]
        )
        columns = [
            first_bin[slot] + bin_index,
            first_offset[slot] + piece_index * length[slot],
        ]
        return pa.StructArray.from_arrays(columns, names=["sequence_id", "offset"])

    packed = with_global_row_number(rows, list(sort_keys), "number").withColumn(
        "place", assign_position("number")
    )
    return packed.withColumn(
        "piece", F.col("piece").dropFields("sequence_id", "offset")
    ).select("piece.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per sequence.

    ``offsets`` holds the start offset of each piece, and ``doc_ids`` holds the document each piece came from.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = (
        packed.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .withColumn("ids", ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.offset AS offsets", "parts.doc_id AS doc_ids"
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that fill each bin with the longest remaining piece plus the subset of others that minimizes slack.

    A pattern remains optimal while enough of its pieces remain, so it is computed once and repeated.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        piece_counts = Counter([longest]) + _solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        n_bins = min(
            remaining[length] // count for length, count in piece_counts.items()
        )
        for length, count in piece_counts.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(piece_counts, n_bins)


def _solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Solve subset sum with a bitset, where bit ``s`` is set if a subset of the pieces seen so far sums to ``s``.

    Lengths must be in descending order. The search stops at the first exact fit, which saves short pieces for later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, reachable_before in reversed(history):
        if not (reachable_before >> total) & 1:
            selected[length] += 1
            total -= length
    return selected


def _build_slot_table(patterns: Iterator[PackingPattern]) -> np.ndarray:
    """Return arrays of length, pieces per bin, bin count, first bin and first offset.

    There is one entry for each length in each pattern, sorted by length.
    """
    slots, first_bin = [], 0
    for piece_counts, n_bins in patterns:
        offset = 0
        for length, count in piece_counts.items():
            slots.append((length, count, n_bins, first_bin, offset))
            offset += length * count
        first_bin += n_bins
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T
