"""Exact substring deduplication using a suffix array built one range of buckets at a time.

A window is a substring of ``min_bytes`` bytes. Sorting all windows would shuffle dozens of times the corpus size, so
each window is first bucketed by its minimizer: the q-gram in the window whose prefix has the smallest hash. Equal
windows have equal minimizers, and adjacent windows usually share one, so they are shuffled together as a single text
fragment. Single-member buckets are eliminated using counts alone. Fragments in the remaining buckets are suffix-sorted
by bucket-pointer refinement, which compares the actual bytes, so hash collisions cannot cause false matches.
"""

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from matinee.functions.arrays import lengths_to_offsets, concat_ranges, to_lists
from matinee.llm.arrays import (
    encode_segments,
    to_binary_array,
    find_equal_runs,
    group_indices_by_key,
    concat_bytes,
    find_masked_runs,
    slice_by_size,
    mix64,
    decode_segments,
)
from matinee.llm.key_counts import KeyCounter, HashPartitions, get_shard_ids
from matinee.llm.suffix_array import (
    GRAM_BYTES,
    group_equal_substrings,
    encode_byte_ngrams,
)
from matinee.session import task_slots

# Larger buckets are split to limit skew: each window is rebucketed by its full hash, which keeps duplicates together.
MAX_BUCKET_FRAGMENTS = 20_000
CORPUS_BYTES_PER_SHARD = 12 << 20
BYTES_PER_SORT = 1 << 17
BYTES_PER_GATHER = 1 << 20
WINDOWS_PER_SCAN = 1 << 14

_PAYLOAD_DTYPES = {
    "doc_ids": np.int64,
    "starts": np.int32,
    "windows": np.uint16,
    "buckets": np.uint32,
    "settled": bool,
}


class _Fragments(NamedTuple):
    """Runs of adjacent windows, each with its start offset in the partition, window count and bucket."""

    starts: np.ndarray
    windows: np.ndarray
    buckets: np.ndarray

    def take(self, indices: np.ndarray) -> "_Fragments":
        return _Fragments(*(column[indices] for column in self))


class _PartitionTexts:
    """The texts of one partition (``pack``) as a single byte array whose layout is independent of input row order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["pack"][0].as_py()
        self.doc_ids = np.asarray(rows["doc_id"])
        self.data, self.bounds = concat_bytes(rows["text"])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original texts and never crosses document boundaries. Returns ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans (``start`` and exclusive ``end`` byte offsets) and the ``kept`` bytes. A
    span can end inside a character, so ``kept`` is binary; use ``make_valid_utf8`` to convert it to text.

    Null texts are treated as empty. Repeats within a document are retained, as are repeats between rows with the same
    id, each of which produces its own output row. Rows with a null id are dropped.
    """
    if not 16 <= min_bytes <= 4096:
        raise ValueError("min_bytes must be between 16 and 4096.")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text")).dropna()
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    estimated_minimizers = 2 * total_bytes // (_minimizer_window_size(min_bytes) + 1)
    shards = max(
        task_slots(docs.sparkSession), ceil(total_bytes / CORPUS_BYTES_PER_SHARD)
    )

    partitions = HashPartitions(texts, "doc_id", estimated_minimizers)
    payloads = partitions.with_key_counts(
        lambda rows: _build_fragments(_PartitionTexts(rows), min_bytes).buckets,
        partial(_build_shard_payloads, min_bytes=min_bytes, shards=shards),
        ", ".join(
            [
                "shard int",
                *(f"{name} binary" for name in _PAYLOAD_DTYPES),
                "texts binary",
                "pack int",
            ]
        ),
    )
    repeats = payloads.repartitionById(shards, "shard").groupBy("shard")
    repeats = repeats.applyInArrow(
        lambda rows: _find_repeats(rows, min_bytes),
        "pack int, starts binary, windows binary",
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return partitions.with_notes(
        repeats,
        lambda rows, matches: _remove_repeated_bytes(
            _PartitionTexts(rows), matches, min_bytes
        ),
        schema,
    )


def _minimizer_window_size(min_bytes: int) -> int:
    """Return the number of candidate offsets per window. More offsets give fewer but shorter, more common minimizers."""
    return min_bytes * 9 // 16


def _hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words = np.ndarray(
        max(0, len(data) - GRAM_BYTES + 1), dtype=np.uint64, buffer=data, strides=(1,)
    )
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in (*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES):
        hashes = mix64(hashes ^ words[starts + offset])
    return hashes


def _find_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the leftmost position with the lowest 8-byte hash in each sliding window of ``window_size`` positions."""
    minima = encode_byte_ngrams(data, padding=window_size - 1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    minima = minima & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(minima), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        stride = min(covered, window_size - covered)
        minima = np.minimum(minima[:-stride], minima[stride:])
        covered = covered + stride
    return minima.astype(np.uint32)


def _build_fragments(pack: _PartitionTexts, min_bytes: int) -> _Fragments:
    """Group adjacent windows that share a minimizer into fragments, skipping windows that cross a document boundary."""
    window_size = _minimizer_window_size(min_bytes)
    minimizers = np.empty(len(pack.data), dtype=np.int32)
    for start in range(0, len(pack.data), WINDOWS_PER_SCAN):
        chunk_minimizers = _find_minimizers(
            pack.data[start : start + WINDOWS_PER_SCAN + min_bytes], window_size
        )
        minimizers[start : start + WINDOWS_PER_SCAN] = (
            start + chunk_minimizers[:WINDOWS_PER_SCAN]
        )
    tail_lengths = np.minimum(np.diff(pack.bounds), min_bytes - 1)
    minimizers[concat_ranges(pack.bounds[1:] - tail_lengths, tail_lengths)] = -1
    starts, windows = find_equal_runs(minimizers)
    is_valid = minimizers[starts] >= 0
    buckets = _hash_substrings(
        pack.data, minimizers[starts[is_valid]], min_bytes - window_size + 1
    )
    return _Fragments(starts[is_valid], windows[is_valid], buckets)


def _build_shard_payloads(
    rows: pa.Table, count: KeyCounter, min_bytes: int, shards: int
) -> pa.Table:
    """Serialise a partition's fragments from multi-member buckets into one payload row per shard.

    A fragment that also occurs in an earlier document of the same partition is a known duplicate (``settled``). It is
    shuffled without its text and routed by partition instead of by bucket, so very common passages do not cause skew.
    """
    pack = _PartitionTexts(rows)
    fragments = _find_shared_fragments(pack, count, min_bytes)
    doc_ids = pack.doc_ids[pack.rows_at(fragments.starts)]
    lengths = fragments.windows + min_bytes - 1
    is_duplicate = np.zeros(len(doc_ids), dtype=bool)
    texts = [np.empty(0, dtype=np.uint8)]
    for chunk in slice_by_size(lengths, BYTES_PER_GATHER):
        data = pack.data[concat_ranges(fragments.starts[chunk], lengths[chunk])]
        _, text_ids, min_doc_ids = _deduplicate_texts(
            to_binary_array(data, lengths_to_offsets(lengths[chunk])), doc_ids[chunk]
        )
        is_duplicate[chunk] = doc_ids[chunk] > min_doc_ids[text_ids]
        texts.append(data[np.repeat(~is_duplicate[chunk], lengths[chunk])])

    shard_ids = np.where(
        is_duplicate,
        pack.number % shards,
        get_shard_ids(fragments.buckets, shards).astype(np.int32),
    )
    payloads = _encode_payloads_by_key(
        "shard", shard_ids, doc_ids=doc_ids, **fragments._asdict(), settled=is_duplicate
    )
    # Fragments are sorted by bucket, so the texts are already in shard order.
    shard_bytes = np.bincount(
        np.searchsorted(payloads["shard"], shard_ids), lengths * ~is_duplicate
    ).astype(np.int64)
    compress = ZstdCompressor().compress
    compressed = [
        compress(chunk.as_buffer())
        for chunk in to_binary_array(
            np.concatenate(texts), lengths_to_offsets(shard_bytes)
        )
    ]
    payloads = payloads.append_column("texts", pa.array(compressed, pa.binary()))
    return payloads.append_column(
        "pack", pa.array(np.full(len(payloads), pack.number, dtype=np.int32))
    )


def _find_shared_fragments(
    pack: _PartitionTexts, count: KeyCounter, min_bytes: int
) -> _Fragments:
    """Return fragments from multi-member buckets, sorted by bucket, with oversized buckets split into single windows."""
    fragments = _build_fragments(pack, min_bytes)
    bucket_sizes = count(fragments.buckets)
    oversized = fragments.take(bucket_sizes > MAX_BUCKET_FRAGMENTS)
    window_starts = concat_ranges(oversized.starts, oversized.windows)
    rebucketed = _Fragments(
        window_starts,
        np.ones_like(window_starts),
        _hash_substrings(pack.data, window_starts, min_bytes),
    )
    unsplit = fragments.take(
        (bucket_sizes > 1) & (bucket_sizes <= MAX_BUCKET_FRAGMENTS)
    )
    shared = _Fragments(*map(np.concatenate, zip(unsplit, rebucketed)))
    return shared.take(np.argsort(shared.buckets, kind="stable"))


def _deduplicate_texts(
    texts: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each input's index into them, and the minimum document id per distinct text."""
    encoded = texts.dictionary_encode()
    text_ids = np.asarray(encoded.indices)
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    return encoded.dictionary, text_ids, min_doc_ids


def _find_repeats(payloads: pa.Table, min_bytes: int) -> pa.Table:
    """Find the runs of windows in a shard that also occur in an earlier document, grouped by source partition.

    A fragment duplicated from an earlier document is one such run. Only first occurrences are checked window by window.
    """
    doc_ids, starts, windows, buckets, is_duplicate = _decode_payload_columns(
        payloads, *_PAYLOAD_DTYPES
    )
    decompress = ZstdDecompressor().decompress
    unresolved = np.flatnonzero(is_duplicate == 0)
    data = np.frombuffer(
        b"".join(decompress(chunk.as_buffer()) for chunk in payloads["texts"]),
        dtype=np.uint8,
    )
    texts, text_ids, min_doc_ids = _deduplicate_texts(
        to_binary_array(data, lengths_to_offsets(windows[unresolved] + min_bytes - 1)),
        doc_ids[unresolved],
    )
    is_first = doc_ids[unresolved] == min_doc_ids[text_ids]
    originals = unresolved[is_first]
    duplicates = np.delete(np.arange(len(doc_ids)), unresolved[is_first])

    text_buckets = np.empty(len(texts), dtype=buckets.dtype)
    text_buckets[text_ids] = buckets[unresolved]
    is_repeated, bounds = _mark_repeated_windows(
        texts, min_doc_ids, text_buckets, min_bytes
    )
    repeated_in_originals = is_repeated[
        concat_ranges(bounds[text_ids[is_first]], windows[originals])
    ]
    run_fragments, run_offsets, run_lengths = find_masked_runs(
        repeated_in_originals, lengths_to_offsets(windows[originals])
    )

    partition_ids = np.repeat(
        np.asarray(payloads["pack"]), pc.binary_length(payloads["settled"])
    )
    return _encode_payloads_by_key(
        "pack",
        np.concatenate(
            [partition_ids[duplicates], partition_ids[originals[run_fragments]]]
        ),
        starts=np.concatenate(
            [starts[duplicates], starts[originals[run_fragments]] + run_offsets]
        ),
        windows=np.concatenate([windows[duplicates], run_lengths]),
    )


def _encode_payloads_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Serialise payload columns into one row per distinct key, sorted by key and preserving order within each key."""
    order = np.argsort(keys, kind="stable")
    bounds = np.append(find_equal_runs(keys[order])[0], len(order))
    typed = {
        column: values[order].astype(_PAYLOAD_DTYPES[column])
        for column, values in columns.items()
    }
    encoded = {
        column: encode_segments(values, bounds) for column, values in typed.items()
    }
    return pa.table({name: keys[order[bounds[:-1]]], **encoded})


def _decode_payload_columns(rows: pa.Table, *columns: str) -> list[np.ndarray]:
    return [
        decode_segments(rows[column], _PAYLOAD_DTYPES[column]).astype(np.int64)
        for column in columns
    ]


def _mark_repeated_windows(
    texts: pa.Array, doc_ids: np.ndarray, buckets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows that occur in an earlier document, and each distinct fragment's offsets into it."""
    windows = np.asarray(pc.binary_length(texts)) - min_bytes + 1
    bounds = lengths_to_offsets(windows)
    is_repeated = np.zeros(bounds[-1], dtype=bool)
    _, bucket_indices, bucket_sizes = np.unique(
        buckets, return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(bucket_sizes[bucket_indices] > 1)
    for _, indices in group_indices_by_key(
        buckets[candidates] % (1 + len(candidates) * min_bytes // BYTES_PER_SORT)
    ):
        batch = candidates[indices]
        data, text_bounds = concat_bytes(texts.take(batch))
        order, group_starts = group_equal_substrings(
            data, concat_ranges(text_bounds[:-1], windows[batch]), min_bytes
        )
        window_doc_ids = np.repeat(doc_ids[batch], windows[batch])[order]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(window_doc_ids, group_starts),
            np.diff(group_starts, append=len(order)),
        )
        is_repeated[concat_ranges(bounds[batch], windows[batch])[order]] = (
            min_doc_ids < window_doc_ids
        )
    return is_repeated, bounds


def _remove_repeated_bytes(
    pack: _PartitionTexts, repeats: pa.Table, min_bytes: int
) -> pa.Table:
    starts, windows = _decode_payload_columns(repeats, "starts", "windows")
    rows = pack.rows_at(starts)
    # Offset each document by its row index so that adjacent runs are not merged across a document boundary.
    starts, ends, rows = (
        np.sort(starts + rows),
        np.sort(starts + rows + windows + min_bytes - 1),
        np.sort(rows),
    )
    is_run_start = np.ones(len(starts), dtype=bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    rows = rows[is_run_start]
    runs = np.stack([starts[is_run_start], ends[np.roll(is_run_start, -1)]]) - rows

    segment_lengths = np.diff(runs.T.ravel(), prepend=0, append=len(pack.data))
    kept_bytes = pack.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    run_bounds = np.searchsorted(rows, np.arange(len(pack.bounds)))
    removed_spans = pa.StructArray.from_arrays(
        list(runs - pack.bounds[rows]), ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": pack.doc_ids,
            "n_bytes": np.diff(pack.bounds),
            "removed": to_lists(removed_spans, np.diff(run_bounds)),
            "kept": encode_segments(
                kept_bytes,
                pack.bounds - lengths_to_offsets(runs[1] - runs[0])[run_bounds],
            ),
        }
    )
