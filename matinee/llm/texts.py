"""Vectorised word splitting for batches of texts within a task, avoiding a Python object per word occurrence."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.functions.arrays import concat_ranges
from matinee.llm.arrays import (
    to_binary_array,
    concat_bytes,
    lengths_to_segment_ids,
    slice_by_size,
)
from matinee.llm.memory import release_memory

TEXT_BATCH_BYTES = 3 << 19
MAX_CACHE_BYTES = 64 << 20
CACHE_BYTES_PER_ENTRY = 120


def text_column() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


class WordBatch(NamedTuple):
    """The words in a batch of texts. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_segment_ids(np.diff(self.bounds))


class TextBatch:
    """Texts concatenated into one UTF-8 byte array. Each is newline-terminated so that words cannot span texts."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.bounds = concat_bytes(texts, b"\n")

    def non_blank(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def in_categories(self, categories: str) -> np.ndarray:
        """Return a byte mask of the characters in the given major Unicode categories, such as ``L`` for letters."""
        ascii_table = bytes(
            code < 0x80 and unicodedata.category(chr(code))[0] in categories
            for code in range(256)
        )
        mask = np.frombuffer(bytearray(self.data).translate(ascii_table), dtype=bool)
        lead_offsets = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2
            + (self.data[lead_offsets] >= 0xE0).astype(int)
            + (self.data[lead_offsets] >= 0xF0)
        )
        characters = self._strings(
            lead_offsets, lead_offsets + widths
        ).dictionary_encode()
        in_category = [
            unicodedata.category(character)[0] in categories
            for character in characters.dictionary.to_pylist()
        ]
        is_match = np.array(in_category, dtype=bool)[np.asarray(characters.indices)]
        mask[concat_ranges(lead_offsets[is_match], widths[is_match])] = True
        return mask

    def words(self, mask: np.ndarray) -> WordBatch:
        """Return each maximal run of bytes selected by ``mask`` as a word."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        return WordBatch(
            self._strings(starts, ends),
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
        )

    def terms(self) -> WordBatch:
        """Return the runs of letters, marks and digits."""
        return self.words(self.in_categories("LMN"))

    def code_points_before(
        self, offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within the corresponding texts."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.bounds[text_indices]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuation_offsets, offsets)
                - np.searchsorted(continuation_offsets, text_starts)
            )
        )

    def _strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = np.zeros(2 * len(starts) + 1, dtype=np.int64)
        offsets[1::2], offsets[2::2] = starts, ends
        return (
            to_binary_array(self.data, offsets)
            .take(np.arange(1, len(offsets) - 1, 2))
            .view(pa.large_string())
        )


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield (row slice, batch) pairs of about ``batch_bytes`` bytes each, without splitting any text."""
    sizes = np.asarray(pc.binary_length(texts), dtype=np.int64) + 1
    for rows in slice_by_size(sizes, batch_bytes):
        yield rows, TextBatch(texts[rows])
    release_memory()


class WordCache:
    """Caches the result of an expensive function per distinct word. All entries are evicted when it grows too large."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._places: dict[bytes, int] = {}
        self._values = compute(pa.array([], pa.large_string()))
        self._word_bytes = 0

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._word_bytes + self._values.nbytes > MAX_CACHE_BYTES:
            self._places, self._word_bytes = {}, 0
        encoded = words.dictionary_encode()
        index_by_word = self._places
        num_cached = len(self._places)
        distinct_words = np.asarray(encoded.dictionary.view(pa.large_binary()))
        indices = np.array(
            [
                index_by_word.setdefault(word, len(index_by_word))
                for word in distinct_words
            ],
            dtype=np.int64,
        )
        new_words = encoded.dictionary.filter(indices >= num_cached)
        self._values = pa.concat_arrays(
            [self._values[:num_cached], self._compute(new_words)]
        )
        self._word_bytes += new_words.nbytes + CACHE_BYTES_PER_ENTRY * len(new_words)
        return self._values.take(indices).take(encoded.indices)
