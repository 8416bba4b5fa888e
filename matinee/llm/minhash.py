"""Shingle sets, b-bit MinHash signatures (Li and König 2010) and multi-index hashing (Norouzi and others 2012)."""

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np

from matinee.functions.arrays import lengths_to_offsets, concat_ranges
from matinee.llm.arrays import (
    lengths_to_segment_ids,
    slice_by_size,
    segment_sums,
    mix64,
)
from matinee.llm.texts import TextBatch

SYMBOLS_PER_CHUNK = 8
SHINGLES_PER_BATCH = 1 << 16

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Distinct 64-bit shingle hashes for a batch of texts. Text ``i`` has ``shingles[bounds[i]:bounds[i + 1]]``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, words_per_shingle: int) -> "ShingleSets":
        """Build word n-gram shingles, with A-Z lower-cased. A text with too few words becomes a single shingle."""
        word_hashes, word_bounds = _hash_words(texts)
        word_counts = np.diff(word_bounds)
        shingle_counts = np.maximum(
            word_counts - words_per_shingle + 1, np.minimum(word_counts, 1)
        )
        # Zero-pad each text so that short texts still fill one shingle.
        padded = np.insert(
            word_hashes, np.repeat(word_bounds[1:], words_per_shingle - 1), 0
        )
        starts = concat_ranges(
            word_bounds[:-1] + np.arange(len(word_counts)) * (words_per_shingle - 1),
            shingle_counts,
        )
        shingles = padded[starts]
        bounds = lengths_to_offsets(shingle_counts)
        for offset in range(1, words_per_shingle):
            shingles = mix64(shingles * _GOLDEN_RATIO + padded[starts + offset])
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_distinct = shingles != np.roll(shingles, 1)
        is_distinct[bounds[:-1][shingle_counts > 0]] = True
        return cls(
            shingles[is_distinct], lengths_to_offsets(segment_sums(is_distinct, bounds))
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set, as a row of two 64-bit integers."""
        halves = (self.shingles, mix64(self.shingles))
        return np.column_stack(
            [segment_sums(half.view(np.int64), self.bounds) for half in halves]
        )


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing of MinHash signatures, each made of ``chunks`` chunks of eight 8-bit symbols.

    By the pigeonhole principle, two signatures that differ in at most ``radius`` symbols have a chunk that differs in
    at most ``chunk_errors``. Each chunk is indexed under every way of masking that many symbols, so such signatures are
    guaranteed to share a key. Most slightly more distant pairs do too: with the defaults, the false negative rate is
    about 1 in 70,000 at a Jaccard similarity of exactly 0.8, and 1 in 30 million at 0.85.
    """

    chunks: int = 16
    chunk_errors: int = 1
    seed: int = 0

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * comb(SYMBOLS_PER_CHUNK, self.chunk_errors)

    def signatures(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Compute one MinHash signature row per set. Empty sets get all zeros."""
        n_symbols = self.chunks * SYMBOLS_PER_CHUNK
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=n_symbols, dtype=np.uint32
        )
        values = shingle_sets.shingles.astype(np.uint32) | 1
        sizes = np.diff(shingle_sets.bounds)
        bounds = lengths_to_offsets(sizes[sizes > 0])
        min_hashes = np.empty((len(multipliers), len(bounds) - 1), dtype=np.uint32)
        for batch in slice_by_size(np.diff(bounds), SHINGLES_PER_BATCH):
            batch_values = values[bounds[batch.start] : bounds[batch.stop]]
            starts = bounds[batch] - bounds[batch.start]
            for row, multiplier in zip(min_hashes, multipliers | 1):
                row[batch] = np.minimum.reduceat(batch_values * multiplier, starts)
        signatures = np.zeros((len(sizes), len(multipliers)), dtype=np.uint8)
        signatures[sizes > 0] = mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8)
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per signature, with a key for each chunk and combination of masked symbols."""
        chunks = (
            np.ascontiguousarray(signatures).view("<u8").reshape(-1, self.chunks, 1)
        )
        error_positions = combinations(range(SYMBOLS_PER_CHUNK), self.chunk_errors)
        masks = np.array(
            [
                sum(0xFF << 8 * pos for pos in positions)
                for positions in error_positions
            ],
            dtype=np.uint64,
        )
        table_salts = mix64(np.arange(1, self.keys_per_signature + 1, dtype=np.uint64))
        return mix64(
            (chunks | masks).reshape(-1, self.keys_per_signature) ^ table_salts
        )


def _hash_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash each whitespace-separated word in 8-byte blocks. Return the 64-bit hashes and each text's word offsets."""
    boundaries = np.flatnonzero(np.diff(texts.non_blank(), prepend=False))
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    lowercased = texts.data.tobytes().lower() + bytes(8)
    byte_windows = np.ndarray(
        len(texts.data), dtype="<u8", buffer=lowercased, strides=(1,)
    )

    def hash_blocks(
        word_idx: np.ndarray | slice, offsets: np.ndarray | int
    ) -> np.ndarray:
        remaining = lengths[word_idx] - offsets
        unused_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (byte_windows[starts[word_idx] + offsets] << unused_bits)
            ^ (remaining.view(np.uint64) * _GOLDEN_RATIO)
        )

    hashes = hash_blocks(slice(None), 0)
    long_words = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_words] - 1) // 8
    extra_hashes = hash_blocks(
        long_words[lengths_to_segment_ids(n_extra)],
        8 * concat_ranges(np.ones_like(n_extra), n_extra),
    )
    hashes[long_words] += segment_sums(
        extra_hashes.view(np.int64), lengths_to_offsets(n_extra)
    ).view(np.uint64)
    return hashes, np.searchsorted(starts, texts.bounds)
