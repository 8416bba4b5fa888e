"""Language identification with unigram models that marginalise over segmentations (after Kudo 2018).

All languages share one fixed public vocabulary of subword pieces, and each has its own piece probabilities. A word's
likelihood is the sum over all of its segmentations, computed with the forward algorithm. Pieces never span words, so a
text's likelihood is the product of its word likelihoods, and each distinct word is scored only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matinee.functions.arrays import concat_ranges
from matinee.llm.arrays import (
    group_indices_by_key,
    concat_bytes,
    lengths_to_segment_ids,
    slice_by_size,
    segment_sums,
)
from matinee.llm.sampling import sample_per_label
from matinee.llm.texts import (
    TEXT_BATCH_BYTES,
    TextBatch,
    WordCache,
    WordBatch,
    text_column,
    iter_text_batches,
)
from matinee.operators.joins import spread
from matinee.sources.tables import materialize

MAX_LANGUAGES = 1_000
# Longer words are scored in segments of this many bytes. Pieces never cross a segment boundary.
MAX_SEGMENT_BYTES = 512
MAX_LATTICE_CELLS = 1 << 19
# Weight of the uniform distribution over pieces that is mixed into every model, so no text has zero probability.
SMOOTHING = 0.01


class PieceTrie:
    """A byte-level trie of vocabulary pieces. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = {
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        # With nodes numbered in this order, the edge into node n has the n-th smallest key.
        self._edges = np.array(
            [
                -1,
                *(nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix),
                1 << 62,
            ]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceTrie":
        """Build a trie from the pieces of a SentencePiece model that can occur in a lower-case word."""
        model = SentencePieceProcessor(model_file=path)
        pieces = (
            model.id_to_piece(piece_id).replace("▁", " ")
            for piece_id in range(model.get_piece_size())
        )
        return cls(
            [
                piece.encode()
                for piece in pieces
                if piece == piece.lower() and not piece.startswith("<")
            ]
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, ends, piece ids) of the matches in ``data`` by length. No match ends past ``limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), dtype=np.int64)
        length = 0
        while len(starts):
            edge_keys = nodes << 8 | data[starts + length]
            nodes = np.searchsorted(self._edges, edge_keys)
            length = length + 1
            has_edge = self._edges[nodes] == edge_keys
            starts, nodes = starts[has_edge], nodes[has_edge]
            is_piece = self._piece_at[nodes] >= 0
            yield starts[is_piece], starts[is_piece] + length, self._piece_at[
                nodes[is_piece]
            ]
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]


class _Edges(NamedTuple):
    tails: np.ndarray
    heads: np.ndarray
    pieces: np.ndarray


class SegmentationLattice:
    """All segmentations of a batch of words, with one node per byte boundary and one edge per matching piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, bounds = concat_bytes(pc.utf8_lower(words), b" ")
        data = np.roll(data, 1)  # Vocabularies mark the start of a word with a space.
        n_segments = -(-np.diff(bounds) // MAX_SEGMENT_BYTES)
        self._word = lengths_to_segment_ids(n_segments)
        starts = bounds[self._word] + MAX_SEGMENT_BYTES * concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        ends = np.append(starts[1:], len(data))
        self._first = starts + np.arange(len(starts))
        self._last = ends + np.arange(len(starts))

        byte_to_segment = lengths_to_segment_ids(ends - starts)
        src, dst, pieces = map(
            np.concatenate, zip(*trie.matches(data, ends[byte_to_segment]))
        )
        segment = byte_to_segment[src]
        # Edges with the same start and end offsets in their segments share no node, so they can be processed together.
        offsets = (dst - starts[segment]) * MAX_SEGMENT_BYTES + src - starts[segment]
        self._steps = [
            _Edges(src[idx] + segment[idx], dst[idx] + segment[idx], pieces[idx])
            for _, idx in group_indices_by_key(offsets)
        ]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log likelihood under each column of piece log probabilities."""
        segment_scores = self._forward(log_probabilities)[self._last]
        return segment_sums(
            segment_scores, np.searchsorted(self._word, np.arange(self._word[-1] + 2))
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under one model with the forward-backward algorithm."""
        forward = self._forward(log_probabilities)
        backward = np.full_like(forward, -np.inf)
        counts = np.zeros_like(log_probabilities)
        backward[self._last] = np.log(word_counts[self._word]) - forward[self._last]
        for src, dst, pieces in reversed(self._steps):
            suffix_scores = log_probabilities[pieces] + backward[dst]
            backward[src] = np.logaddexp(backward[src], suffix_scores)
            np.add.at(counts, pieces, np.exp(forward[src] + suffix_scores))
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full(
            (self._last[-1] + 1, *log_probabilities.shape[1:]),
            -np.inf,
            dtype=log_probabilities.dtype,
        )
        forward[self._first] = 0
        for src, dst, pieces in self._steps:
            old = forward.take(dst, axis=0)
            new = forward.take(src, axis=0) + log_probabilities.take(pieces, axis=0)
            forward[dst] = np.maximum(old, new) + np.log1p(np.exp(-np.abs(old - new)))
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """Piece log probabilities, with one row per piece in ``trie`` and one column per entry in ``languages``."""

    languages: list[str]
    trie: PieceTrie
    log_probabilities: np.ndarray

    def word_log_likelihoods(self, words: pa.Array) -> pa.Array:
        """Return a list of per-language log likelihoods for each word."""
        scores = np.zeros(
            (len(words), len(self.languages)), dtype=self.log_probabilities.dtype
        )
        for chunk in _slice_lattice_batches(words, len(self.languages)):
            scores[chunk] = SegmentationLattice(
                words[chunk], self.trie
            ).log_likelihoods(self.log_probabilities)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))


def fit_language_model(
    docs: DataFrame, trie: PieceTrie, docs_per_language: int = 1_000, steps: int = 3
) -> LanguageModel:
    """Fit a model for each non-null ``lang`` with ``steps`` expectation-maximisation iterations over all segmentations.

    Each language is trained on the full text of at most ``docs_per_language`` documents, sampled by a hash of their
    ids. Languages whose sample contains no letters are skipped.
    """
    words = materialize(_count_words(_sample_documents(docs, docs_per_language)))
    languages = sorted(row.lang for row in words.select("lang").distinct().collect())
    log_probabilities = np.full(
        (len(trie.pieces), len(languages)), -np.log(len(trie.pieces))
    )
    for _ in range(steps):
        counts = _compute_expected_counts(
            spread(words, "word"), LanguageModel(languages, trie, log_probabilities)
        )
        log_probabilities = np.log(
            (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(trie.pieces)
        )
    return LanguageModel(languages, trie, log_probabilities.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and its posterior probability (``score``).

    The full text is scored under a uniform prior over languages, and ties go to the first language in code point order.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Every input row gets a result, including rows with null or duplicate ids.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    if not model.languages:
        return texts.select(
            "doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(broadcast_model.value.word_log_likelihoods)
        languages = pa.array(broadcast_model.value.languages)
        for batch in batches:
            for rows, text_batch in iter_text_batches(
                batch["text"], TEXT_BATCH_BYTES // ceil(len(languages) / 8)
            ):
                words = _split_words(text_batch)
                totals = segment_sums(
                    np.asarray(cache(words.strings).values).reshape(-1, len(languages)),
                    words.bounds,
                )
                posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(
                    axis=1
                )
                has_letters = batch["lettered"][rows]
                predictions = pc.if_else(
                    has_letters, languages.take(totals.argmax(axis=1)), "und"
                )
                columns = [
                    batch["doc_id"][rows],
                    predictions,
                    pc.if_else(has_letters, posterior, 0.0),
                ]
                yield pa.record_batch(columns, names=["doc_id", "lang_pred", "score"])

    texts = spread(texts, "doc_id").withColumn(
        "lettered", F.col("text").rlike(r"\p{L}")
    )
    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _split_words(texts: TextBatch) -> WordBatch:
    return texts.words(texts.in_categories("LM"))


def _slice_lattice_batches(words: pa.Array, n_models: int) -> Iterator[slice]:
    return slice_by_size(
        np.asarray(pc.binary_length(words)), MAX_LATTICE_CELLS // max(n_models, 4)
    )


def _sample_documents(docs: DataFrame, docs_per_language: int) -> DataFrame:
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), text_column().alias("text")
    )
    labelled = labelled.dropna(subset=["doc_id", "lang"])
    sampled = materialize(
        sample_per_label(labelled.drop("text"), "lang", docs_per_language)
    )
    if sampled.filter("rank = 1").count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    return labelled.join(F.broadcast(sampled), ["doc_id", "lang"], "semi")


def _count_words(texts: DataFrame) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_batch in iter_text_batches(batch["text"]):
                words = _split_words(text_batch)
                occurrences = pa.table(
                    {
                        "lang": batch["lang"][rows].take(words.text_numbers()),
                        "word": words.strings,
                    }
                )
                counts = occurrences.group_by(
                    ["lang", "word"], use_threads=False
                ).aggregate([([], "count_all")])
                yield from counts.set_column(
                    1, "word", counts["word"].cast(pa.string())
                ).to_batches()

    partial_counts = texts.mapInArrow(
        compute_partial_counts, "lang string, word string, count_all long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count_all").alias("uses"))


def _compute_expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the expectation step. At most one row per piece and language is collected to the driver."""
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        sums = np.zeros_like(local_model.log_probabilities)
        for batch in batches:
            for lang_idx, rows in group_indices_by_key(
                np.asarray(pc.index_in(batch["lang"], pa.array(local_model.languages)))
            ):
                lang_words = batch["word"].take(rows)
                word_counts = np.asarray(batch["uses"])[rows]
                log_probabilities = local_model.log_probabilities[:, lang_idx].copy()
                for chunk in _slice_lattice_batches(lang_words, 1):
                    lattice = SegmentationLattice(lang_words[chunk], local_model.trie)
                    sums[:, lang_idx] += lattice.expected_counts(
                        log_probabilities, word_counts[chunk]
                    )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "uses": sums[sums != 0]})

    partial_sums = words.mapInArrow(compute_partial_sums, "cell long, uses double")
    totals = partial_sums.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.destroy()
    counts = np.zeros_like(model.log_probabilities)
    counts.flat[np.asarray(totals["cell"])] = np.asarray(totals["uses"])
    return counts
