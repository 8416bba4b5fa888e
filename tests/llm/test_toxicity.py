"""Tests for toxicity scoring and span tagging. The insults are made-up words."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import crf, queries
from matinee.llm.texts import TextBatch
from matinee.llm.toxicity import fit_tagger, fit_toxicity_model, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, table

INSULTS = ["grobnik", "snäfflewit", "quexhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def test_crf_marginals_match_brute_force(monkeypatch):
    monkeypatch.setattr(crf, "LANE_TOKENS", 2)
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 14)
    offsets = np.array([0, 9, 10, 14])
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    for start, end in pairwise(offsets):
        paths = np.array(
            [(0, *labels, 0) for labels in product((0, 1), repeat=end - start)]
        )
        weights = np.exp(
            paths[:, 1:-1] @ scores[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals.extend(weights @ paths[:, 1:-1] / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    chain = crf.ForwardBackward(scores, offsets, transitions)
    assert chain.marginals() == pytest.approx(
        marginals
    ) and chain.expected_transitions() == pytest.approx(transition_counts)


def test_token_toxicity_depends_on_context():
    sequences = [("you grobnik face", [0, 1, 1]), ("your kind face", [0, 0, 0])] * 40
    tokens = " ".join(text for text, _ in sequences).split()
    labels = np.concatenate([tags for _, tags in sequences])
    tagger = fit_tagger(pa.array(tokens), labels, np.arange(0, len(tokens) + 1, 3))
    marginals = tagger.reader()(
        TextBatch(pa.array(["Grobnik face", "kind face"])).terms()
    )
    assert list(marginals > 0.5) == [True, True, False, False]


def test_returns_scores_and_spans_and_handles_edge_cases(spark):
    rng = random.Random(5)

    def generate_text(num_words: int, num_insults: int) -> str:
        tokens = generate_words(rng, num_words) + rng.choices(INSULTS, k=num_insults)
        return " ".join(rng.sample(tokens, len(tokens)))

    train_rows = [
        (doc_id, generate_text(rng.randint(10, 300), 3 * (doc_id % 5 == 0)))
        for doc_id in range(200)
    ]
    train_rows += enumerate(EDGE_CASE_TEXTS, 300)
    labels = [
        (doc_id, int(doc_id % 5 == 0 and doc_id < 300)) for doc_id, _ in train_rows
    ]
    labels += [(0, 1), (0, 0), (1, None), (None, 1), (999, 1)]
    model = fit_toxicity_model(
        documents(spark, train_rows + train_rows[:3]),
        table(spark, labels, LABELS_SCHEMA),
    )

    toxic_text = "é東 bado GROBNIK, snäfflewit lume ki quexhead"
    toxic_suffix_text = generate_text(20_000, 0) + " " + generate_text(10, 6)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, toxic_text),
        (20, toxic_text),
        (None, toxic_suffix_text),
        (22, generate_text(20_000, 0)),
    ]
    actual = score_toxicity(documents(spark, rows), model).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert (
        {row.doc_id for row in actual if row.score >= 0.7}
        == {row.doc_id for row in actual if row.spans}
        == {20, None}
    )
    assert {row.doc_id for row in actual if row.score == 0} == {0, 1, 2}
    spans = next(row.spans for row in actual if row.doc_id == 20)
    assert [toxic_text[start:end] for start, end in spans] == [
        "GROBNIK, snäfflewit",
        "quexhead",
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    actual = score_toxicity(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))), model
    ).collect()
    assert all(row.score < 0.5 and not row.spans for row in actual)


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels = dict(
        spark.read.parquet(f"{corpus_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    actual = queries.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    held_out = [row for row in actual if row.held_out and row.doc_id in labels]
    y_pred, y_true = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9 and y_pred[y_true == 0].mean() <= 0.01
