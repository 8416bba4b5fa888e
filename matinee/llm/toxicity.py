"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on labelled tokens. When only document labels are available, token labels are inferred first: a token
in a toxic document is labelled toxic if its word or stem is frequent in toxic documents and rare elsewhere.
A document's score is a logistic function of its aggregated forward-backward marginals.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    lengths_to_offsets,
    index_in,
    concat_ranges,
    to_lists,
)
from matinee.llm.arrays import (
    find_equal_runs,
    find_masked_runs,
    lengths_to_segment_ids,
    segment_sums,
)
from matinee.llm.crf import ForwardBackward, CrfWeights, fit_weights
from matinee.llm.sampling import sample_per_label
from matinee.llm.texts import (
    TextBatch,
    WordCache,
    WordBatch,
    text_column,
    iter_text_batches,
)
from matinee.operators.joins import spread

STEM_LENGTHS = (4, 5, 6, 7)
# Minimum fraction of a cue's occurrences that must be in toxic documents, and the expected number of false positives.
CUE_PRECISION = 0.7
EXPECTED_FALSE_CUES = 0.05
# The CRF is trained on token windows from the sample: up to TRAINING_WINDOWS each with and without a cue.
WINDOW_TOKENS = 8
TRAINING_WINDOWS = 12_000
L2_PENALTY = 0.3


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF whose features are each lower-cased word and its stems."""

    features: pa.Array
    weights: CrfWeights

    def word_scores(self, words: pa.Array) -> pa.Array:
        """Return the sum of the feature weights for each word."""
        weights = np.append(self.weights.features, 0.0)[
            index_in(_build_feature_strings(words), self.features)
        ]
        return pa.array(weights.reshape(1 + len(STEM_LENGTHS), -1).sum(axis=0))

    def reader(self) -> Callable[[WordBatch], np.ndarray]:
        """Return a function that computes the toxicity probability of each word in a batch."""
        cache = WordCache(self.word_scores)
        return lambda words: ForwardBackward(
            np.asarray(cache(words.strings)), words.bounds, self.weights.transitions
        ).marginals()


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression weights that map a document's marginals to its score."""

    tagger: SpanTagger
    calibration: np.ndarray


def fit_tagger(tokens: pa.Array, labels: np.ndarray, bounds: np.ndarray) -> SpanTagger:
    """Fit the CRF to labelled tokens, where sequence ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``."""
    encoded = tokens.dictionary_encode()
    features, word_features = _build_feature_table(encoded.dictionary)
    return SpanTagger(
        features,
        fit_weights(
            word_features, np.asarray(encoded.indices), labels, bounds, L2_PENALTY
        ),
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 1_000,
    bytes_per_label: int = 4 << 20,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1. Conflicting labels resolve to toxic.

    Whole documents are sampled by id hash, up to ``docs_per_label`` documents and ``bytes_per_label`` total bytes for
    each label. If there are no toxic examples, the model flags nothing as toxic.
    """
    sample = _sample_training_docs(docs, labels, docs_per_label, bytes_per_label)
    words = TextBatch(sample["text"]).terms()
    is_toxic = np.asarray(sample["toxic"]) == 1
    cue_mask = _mark_cue_tokens(words, is_toxic)
    token_indices, bounds = _select_training_windows(words, cue_mask)
    tagger = fit_tagger(
        words.strings.take(token_indices),
        (cue_mask & is_toxic[words.text_numbers()])[token_indices],
        bounds,
    )
    doc_features = _build_document_features(tagger.reader()(words), words.bounds)
    return ToxicityModel(tagger, _fit_logistic(doc_features, is_toxic))


def toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    """Return a struct column for ``docs`` with each document's ``score`` (0 to 1) and toxic ``spans``.

    A span is a run of words with toxicity probability above 0.5. ``start`` and ``end`` are code point offsets, and
    ``end`` is exclusive. A text that is null or has no words scores 0 and has no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, spans array<struct<start: long, end: long>>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict_marginals = broadcast_model.value.tagger.reader()
        calibration = broadcast_model.value.calibration
        for batch in batches:
            for _, texts in iter_text_batches(batch):
                words = texts.terms()
                marginals = predict_marginals(words)
                scores = _sigmoid(
                    _build_document_features(marginals, words.bounds) @ calibration
                ) * (np.diff(words.bounds) > 0)
                yield pa.StructArray.from_arrays(
                    [scores, _build_flagged_spans(texts, words, marginals > 0.5)],
                    ["score", "spans"],
                )

    return score_batches(text_column())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``spans`` for every row, including rows with null or duplicate ids."""
    texts = spread(docs.select("doc_id", "text"), "doc_id")
    return texts.select("doc_id", toxicity(docs, model).alias("toxicity")).select(
        "doc_id", "toxicity.*"
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, docs_per_label: int, bytes_per_label: int
) -> pa.Table:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled = sample_per_label(valid_labels, "toxic", docs_per_label)
    texts = docs.select("doc_id", text_column().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    num_bytes = F.octet_length("text")
    window = Window.partitionBy("toxic").orderBy("rank")
    texts = texts.groupBy("toxic", "rank").agg(
        F.max(F.when(num_bytes <= bytes_per_label, F.col("text"))).alias("text")
    )
    texts = (
        texts.dropna()
        .withColumn("bytes", F.sum(num_bytes).over(window))
        .filter(F.col("bytes") <= bytes_per_label)
    )
    return texts.toArrow().sort_by([("toxic", "ascending"), ("rank", "ascending")])


def _build_feature_strings(words: pa.Array) -> pa.Array:
    """Return the lower-cased, space-terminated words, followed by one block of stems per length in ``STEM_LENGTHS``."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(words.cast(pa.string())), "", " "
    )
    return pa.concat_arrays(
        [
            terminated,
            *(
                pc.utf8_slice_codeunits(terminated, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
    )


def _build_feature_table(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the feature vocabulary and a matrix with one row of feature indices per word."""
    features = _build_feature_strings(words).dictionary_encode()
    return (
        features.dictionary,
        np.asarray(features.indices).reshape(1 + len(STEM_LENGTHS), -1).T,
    )


def _mark_cue_tokens(words: WordBatch, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens with a cue: a feature significantly overrepresented in toxic documents.

    Occurrences are counted by distinct neighbouring words, so duplicate documents or passages add no evidence.
    """
    encoded = pc.utf8_lower(words.strings).dictionary_encode()
    features, word_features = _build_feature_table(encoded.dictionary)
    word_ids = np.asarray(encoded.indices, dtype=np.int64)
    doc_indices = words.text_numbers()
    in_toxic_doc = is_toxic[doc_indices]
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return np.zeros(len(word_ids), dtype=bool)

    def count_distinct(context_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        pairs = np.sort(
            word_features[word_ids[mask]].astype(np.int64) << 32
            | context_ids[mask, None],
            axis=None,
        )
        return np.bincount(
            pairs[find_equal_runs(pairs)[0]] >> 32, minlength=len(features)
        )

    positives, negatives = (
        np.minimum(
            count_distinct(np.roll(word_ids, 1), mask),
            count_distinct(np.roll(word_ids, -1), mask),
        )
        for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    precision = positives / (positives + negatives)
    base_rate = in_toxic_doc.mean()
    # By the Chernoff bound, the probability of this overrepresentation arising by chance is below exp(-log_ratio).
    log_ratio = positives * np.log(
        (precision + 1e-12) / base_rate
    ) + negatives * np.log((1 - precision + 1e-12) / (1 - base_rate))
    num_tests = len(features) - np.searchsorted(
        np.sort(positives + negatives), positives + negatives
    )
    is_cue = (
        (precision >= CUE_PRECISION)
        & (precision > base_rate)
        & (log_ratio >= np.log(num_tests / EXPECTED_FALSE_CUES))
    )
    return (is_cue & (count_distinct(doc_indices, in_toxic_doc) > 1))[
        word_features
    ].any(axis=1)[word_ids]


def _select_training_windows(
    words: WordBatch, cue_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample CRF training windows and return their token indices and each window's offsets into those indices."""
    window_counts = -(-np.diff(words.bounds) // WINDOW_TOKENS)
    starts = words.bounds[
        lengths_to_segment_ids(window_counts)
    ] + WINDOW_TOKENS * concat_ranges(np.zeros_like(window_counts), window_counts)
    bounds = np.append(starts, len(cue_mask))
    shuffled = np.random.default_rng(0).permutation(len(starts))
    has_cue = segment_sums(cue_mask, bounds)[shuffled] > 0
    selected = np.concatenate(
        [shuffled[has_cue][:TRAINING_WINDOWS], shuffled[~has_cue][:TRAINING_WINDOWS]]
    )
    lengths = np.diff(bounds)[selected]
    return concat_ranges(starts[selected], lengths), lengths_to_offsets(lengths)


def _build_document_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one feature row per document: intercept, log toxic mass and log length.

    Toxic mass is the sum of squared marginals. Squaring stops the small marginals of many benign words from adding up.
    """
    mass = segment_sums(marginals**2, bounds)
    length = np.diff(bounds)
    return np.column_stack(
        [np.ones(len(length)), np.log1p(mass), np.log1p(length / 1000)]
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method. Its weak prior treats a text with two clearly toxic words as toxic."""
    prior_mean = np.array([-5.0, 6.0, 0.0])
    prior_precision = np.diag([0.1, 0.1, 1.0])
    weights = np.zeros(3)
    for _ in range(50):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (labels - predicted) - prior_precision @ (
            weights - prior_mean
        )
        step = np.linalg.solve(
            (features.T * predicted * (1 - predicted)) @ features + prior_precision,
            gradient,
        )
        weights += step / max(1.0, np.linalg.norm(step))
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _build_flagged_spans(
    texts: TextBatch, words: WordBatch, flagged: np.ndarray
) -> pa.Array:
    """Return a list of spans for each text, one span per run of consecutive flagged words."""
    doc_indices, run_starts, lengths = find_masked_runs(flagged, words.bounds)
    first_tokens = words.bounds[doc_indices] + run_starts
    offsets = texts.code_points_before(
        np.stack([words.starts[first_tokens], words.ends[first_tokens + lengths - 1]]),
        doc_indices,
    )
    spans = pa.StructArray.from_arrays(list(offsets), ["start", "end"])
    return to_lists(spans, np.bincount(doc_indices, minlength=len(words.bounds) - 1))
