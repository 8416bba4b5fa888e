import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import queries
from matinee.llm.language import (
    SegmentationLattice,
    PieceTrie,
    fit_language_model,
    identify_languages,
)
from matinee.llm.tokens import get_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words

SYLLABLES = {
    "north": "sk ru th en or ald",
    "south": "la mi os ci ón ar",
    "east": "жи да ко ст во ни",
}


@pytest.fixture(scope="module")
def trie():
    return PieceTrie.from_sentencepiece(get_vocabulary_path("piece_bpe_32k.model"))


def segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in segmentations(word[len(piece) :], pieces)
    ]


def test_forward_backward_matches_exhaustive_enumeration():
    small_trie = PieceTrie(
        [
            piece.encode()
            for piece in (" a", " ab", "ab", "ba", "aba", "bab", "é", " é", "éa")
        ]
    )
    words = ["abab", "A", "babababa", "éaé", "xyz"]
    word_counts = np.array([1, 2, 3, 4, 5])
    probabilities = (
        np.random.default_rng(0).dirichlet(np.ones(len(small_trie.pieces)), size=2).T
    )
    lattice = SegmentationLattice(pa.array(words), small_trie)
    piece_counts = np.zeros(len(small_trie.pieces))
    for word, count, actual in zip(
        words, word_counts, lattice.log_likelihoods(np.log(probabilities))
    ):
        paths = segmentations(f" {word.lower()}".encode(), small_trie.pieces)
        likelihood = sum(probabilities[path].prod(axis=0) for path in paths)
        assert actual == pytest.approx(np.log(likelihood))
        for path in paths:
            np.add.at(
                piece_counts,
                path,
                count * probabilities[path, 0].prod() / likelihood[0],
            )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), word_counts
    ) == pytest.approx(piece_counts)


def test_scores_full_text_and_handles_edge_case_rows(spark, trie):
    rng = random.Random(1)

    def generate_text(language: str, num_words: int) -> str:
        return " ".join(generate_words(rng, num_words, SYLLABLES[language]))

    training_rows = [
        (doc_id, generate_text(language, 40), language)
        for doc_id, language in enumerate([*SYLLABLES] * 8)
    ]
    training_rows += [
        (90, generate_text("north", 40), None),
        (91, None, "north"),
        (92, "123", "digits"),
    ]
    model = fit_language_model(
        documents(spark, training_rows), trie, docs_per_language=5, steps=2
    )
    assert model.languages == ["east", "north", "south"]

    mixed_language_text = (
        generate_text("north", 3_000) + " " + generate_text("south", 9_000)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mixed_language_text),
        (20, mixed_language_text),
        (None, generate_text("east", 3).upper()),
    ]
    actual = identify_languages(documents(spark, rows), model).collect()
    assert len(actual) == len(rows) and all(
        0 <= row.score <= 1 and math.isfinite(row.score) for row in actual
    )
    assert {
        row.doc_id for row in actual if (row.lang_pred, row.score) == ("und", 0)
    } == {0, 1, 2, 4}
    assert {
        (row.doc_id, row.lang_pred) for row in actual if row.doc_id in (20, None)
    } == {(20, "south"), (None, "east")}
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_ties_resolve_to_first_language_alphabetically(spark, trie):
    model = fit_language_model(
        documents(spark, [(1, "same", "b"), (2, "same", "a")]), trie, steps=1
    )
    assert identify_languages(documents(spark, [(1, "same")]), model).collect() == [
        (1, "a", 0.5)
    ]


def test_empty_training_set_predicts_und(spark, trie):
    model = fit_language_model(documents(spark, []), trie, steps=1)
    assert identify_languages(
        documents(spark, [(1, "some text")]), model
    ).collect() == [(1, "und", 0.0)]


def test_held_out_accuracy(spark, sample_export):
    labels = dict(
        spark.read.parquet(f"{sample_export}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = queries.language_predictions(spark, sample_export).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
