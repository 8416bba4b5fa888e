"""Tokenize documents and split their token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matinee.functions.arrays import lengths_to_offsets, concat_ranges
from matinee.llm.arrays import encode_segments, to_binary_array, lengths_to_segment_ids
from matinee.llm.memory import with_memory_release
from matinee.llm.texts import TextBatch, WordCache, text_column, iter_text_batches
from matinee.operators.joins import spread

# An optional space followed by Basic Multilingual Plane letters, which are stable across recent Unicode versions.
_PLAIN_WORD_PATTERN = r"^ ?[^\P{L}\x{10000}-\x{10FFFF}]+$"
# Byte-level vocabularies map bytes with no visible Latin-1 character to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {byte: byte for byte in range(256)} | {
    byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def get_vocabulary_path(name: str) -> str:
    """Return the path of a public vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and only their first piece may be short. Returns ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32).

    A null or empty text produces one piece containing only ``end_id``. Each row is a separate document, even if its id
    is null or duplicated. The tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        by_word = _supports_word_caching(tokenizer)
        cache = WordCache(partial(_encode_words, tokenizer, by_word))
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                ids, token_counts = _tokenize_texts(texts, cache, by_word, end_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids, token_counts, capacity
                )

    texts = spread(
        docs.select(F.col("doc_id").cast("long"), text_column().alias("text")), "doc_id"
    )
    return texts.mapInArrow(
        with_memory_release(tokenize_partition),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is known to encode a word identically regardless of context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_contextual_tokens = any(
        token.rstrip or token.single_word or set(token.content) & set(" \n.,")
        for token in added_tokens
    )
    return (
        is_plain_byte_level
        and tokenizer.normalizer is None
        and not has_contextual_tokens
    )


def _mark_word_starts(texts: TextBatch) -> np.ndarray:
    """Return a mask of safe split points, where byte-level BPE always starts a new token and never looks across.

    These are a space or newline after a visible character, a period or comma after an ASCII letter, and a letter after
    a single newline.
    """
    data = texts.data
    is_letter = texts.in_categories("L")
    is_printable = (data > 0x20) & (data < 0x7F)
    is_newline = data == ord("\n")
    is_whitespace = is_newline | (data == ord(" "))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_word_start = np.zeros(len(data), dtype=bool)
    is_word_start[1:] = (is_whitespace[1:] & (is_letter | is_printable)[:-1]) | (
        is_punctuation[1:] & (is_letter & is_printable)[:-1]
    )
    is_word_start[1:] |= is_letter[1:] & (is_word_start & is_newline)[:-1]
    return is_word_start


def _tokenize_texts(
    texts: TextBatch, cache: WordCache, by_word: bool, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` after each text, and the token count per text."""
    is_word_start = (
        _mark_word_starts(texts) if by_word else np.zeros(len(texts.data), dtype=bool)
    )
    is_word_start[texts.bounds[:-1]] = True
    terminator_offsets = texts.bounds[1:] - 1
    data = np.delete(texts.data, terminator_offsets)
    word_offsets = np.append(
        np.flatnonzero(np.delete(is_word_start, terminator_offsets)), len(data)
    )
    encoded = cache(to_binary_array(data, word_offsets).view(pa.large_string()))
    bounds = np.asarray(encoded.offsets)[
        np.searchsorted(word_offsets, texts.bounds - np.arange(len(texts.bounds)))
    ]
    return (
        np.insert(np.asarray(encoded.values), bounds[1:], end_id),
        np.diff(bounds).astype(np.int64) + 1,
    )


def _encode_words(tokenizer: Tokenizer, by_word: bool, words: pa.Array) -> pa.Array:
    """Return the token ids of each word. Plain words need no pre-tokenization and are passed directly to the model."""
    model_tokenize = tokenizer.model.tokenize
    plain_mask = (
        np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)) & by_word
    )
    ids = [
        (
            [
                token.id
                for token in model_tokenize(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
            if is_plain
            else tokenizer.encode(word.decode(), add_special_tokens=False).ids
        )
        for word, is_plain in zip(
            np.asarray(words.view(pa.large_binary())), plain_mask.tolist()
        )
    ]
    return pa.array(ids, pa.list_(pa.uint32()))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = lengths_to_segment_ids(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    payload = encode_segments(
        ids.astype("<u4", copy=False), lengths_to_offsets(end - start)
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        start,
        end - start,
        payload,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
