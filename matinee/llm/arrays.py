"""NumPy helpers for processing ragged arrays inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from matinee.functions.arrays import lengths_to_offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def find_masked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment id, segment-relative start and length of each maximal run of true values within a segment."""
    indices = np.flatnonzero(mask)
    segment_ids = np.searchsorted(offsets, indices, side="right") - 1
    starts, lengths = find_equal_runs(indices - np.arange(len(indices)) + segment_ids)
    return segment_ids[starts], indices[starts] - offsets[segment_ids[starts]], lengths


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. ``offsets`` must cover all rows, and empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), dtype=np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices whose total size, excluding the slice's last item, is below ``limit``."""
    starts, _ = find_equal_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer key in ascending order, with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    starts, lengths = find_equal_runs(keys[order])
    return (
        (int(keys[order[start]]), order[start : start + length])
        for start, length in zip(starts, lengths)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary column over ``data``, split at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(byte_offsets, dtype=np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def concat_bytes(
    values: pa.Array | pa.ChunkedArray, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into a byte array and offsets, appending ``terminator`` to each value."""
    binary_type = pa.large_binary()
    values = values.cast(binary_type)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    terminated = pc.binary_join_element_wise(
        values, pa.scalar(b"", binary_type), pa.scalar(terminator, binary_type)
    )
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(terminated)))
    return (
        np.frombuffer(terminated.buffers()[2] or b"", dtype=np.uint8)[: offsets[-1]],
        offsets,
    )


def encode_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each numeric segment as one binary value, so Spark can shuffle it without per-element overhead."""
    return to_binary_array(values, values.itemsize * offsets).cast(pa.binary())


def decode_segments(
    encoded: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> np.ndarray:
    """Decode a column of binary-encoded segments into one flat array of ``dtype``."""
    return concat_bytes(encoded)[0].view(dtype)
