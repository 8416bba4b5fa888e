"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye 2007), for a few megabytes of data per task."""

import numpy as np

from matinee.functions.arrays import concat_ranges
from matinee.llm.arrays import find_equal_runs, slice_by_size

GRAM_BYTES = 8
SUFFIXES_PER_STEP = 1 << 15


def encode_byte_ngrams(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Encode the 8-byte n-gram at each position, plus ``padding`` extra positions, as an order-preserving integer."""
    padded = np.concatenate([data, np.zeros(padding + GRAM_BYTES, dtype=np.uint8)])
    return np.ndarray(
        len(data) + padding, dtype=">u8", buffer=padded, strides=(1,)
    ).astype(np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, comparing at least the first ``depth`` bytes of each suffix.

    Suffixes are first bucketed by their leading eight bytes, and each has a pointer to its bucket. A bucket is refined
    by sorting it on the pointers eight bytes ahead, and remaining ties are refined recursively at the next offset.
    Pointers are updated immediately, so each refinement benefits from all earlier ones.
    """
    prefixes = encode_byte_ngrams(data)
    order = np.argsort(prefixes)
    starts, sizes = find_equal_runs(prefixes[order])
    # A pointer is the bucket's start index plus one; positions past the end of the data have pointer 0.
    pointers = np.zeros(len(data) + depth, dtype=np.int32)
    pointers[order] = np.repeat(starts + 1, sizes)

    def refine_buckets(starts: np.ndarray, sizes: np.ndarray, offset: int) -> None:
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]
        for batch in slice_by_size(sizes, SUFFIXES_PER_STEP) if offset < depth else ():
            slots = concat_ranges(starts[batch], sizes[batch])
            suffixes = order[slots]
            keys = (
                np.repeat(starts[batch], sizes[batch]) << 32
                | pointers[suffixes + offset]
            )
            key_order = np.argsort(keys)
            run_starts, run_sizes = find_equal_runs(keys[key_order])
            order[slots] = suffixes = suffixes[key_order]
            pointers[suffixes] = np.repeat(slots[run_starts] + 1, run_sizes)
            refine_buckets(slots[run_starts], run_sizes, offset + GRAM_BYTES)

    refine_buckets(starts, sizes, GRAM_BYTES)
    return order


def group_equal_substrings(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and group the substrings of ``length`` bytes (at least eight) at the distinct positions ``starts``.

    Returns the indices into ``starts`` in sorted order, and the offset in that order of each run of equal substrings.
    """
    index_by_position = np.full(len(data), -1, dtype=np.int32)
    index_by_position[starts] = np.arange(len(starts))
    order = index_by_position[sort_suffixes(data, length)]
    order = order[order >= 0]
    positions = starts[order]
    ngrams = encode_byte_ngrams(data)
    tied = np.arange(1, len(order))
    for offset in (length - GRAM_BYTES, *range(0, length - GRAM_BYTES, GRAM_BYTES)):
        tied = tied[
            ngrams[positions[tied] + offset] == ngrams[positions[tied - 1] + offset]
        ]
    return order, np.delete(np.arange(len(order)), tied)
