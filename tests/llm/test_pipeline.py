"""End-to-end tests for the corpus pipeline. All addresses are synthetic."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from matinee.sources.tables import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import (
    BYTE_LEVEL_TOKENIZER,
    validate_sequences,
    expected_pieces,
)


def test_each_stage_transforms_edge_case_rows(spark, sample_export):
    base_text = " ".join(f"word{i}" for i in range(100))
    injected_texts = {
        20: "stupid idiot, you worthless pathetic moron and disgusting loser",
        21: base_text,
        22: base_text.upper(),
        23: base_text + " more",
        24: "write to nobody@example.org today",
    }
    texts = [*enumerate(EDGE_CASE_TEXTS), *injected_texts.items(), (21, base_text)]
    rows = [
        (doc_id, text, None, [None, "a"][doc_id % 2], None) for doc_id, text in texts
    ]
    docs_df = table(spark, [*rows, (None, "no id")], DOCUMENTS_SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), sample_export)
        )
        stage_outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in output)
        for name, output in stage_outputs.items()
    }

    assert id_counts["toxicity"] == Counter(
        [*range(len(EDGE_CASE_TEXTS)), 21, 21, 22, 23, 24, None]
    )
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([*range(len(EDGE_CASE_TEXTS)), 21, 24])
    )
    redacted = set(stage_outputs["personal_data"]) - set(
        stage_outputs["near_duplicates"]
    )
    assert redacted == {(24, "write to <EMAIL> today", None, None, 22)}
    assert (
        set(stage_outputs["mixing"]) <= set(stage_outputs["personal_data"])
        and max(id_counts["mixing"].values()) == 2
    )
    assert (
        Counter(row.doc_id for row in stage_outputs["packing"] if row.piece == 0)
        == id_counts["mixing"]
    )
    validate_sequences(stage_outputs["packing"], 2048)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_empty_input(spark, sample_export, name, stage):
    assert stage(spark, documents(spark, []), sample_export).isEmpty(), name


def test_packing_efficiency_on_sample_corpus(spark, sample_export):
    pieces = corpus_pipeline.run(spark, sample_export).collect()
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        validate_sequences(pieces, 2048)
    )


def test_written_sequences_match_tokenized_output_documents(spark, data_root, tmp_path):
    corpus_pipeline.write_training_data(
        spark, str(data_root / "sf0.001"), str(tmp_path)
    )
    texts = (
        spark.read.parquet(f"{tmp_path}/documents").select("doc_id", "text").collect()
    )
    actual = Counter()
    for sequence in spark.read.parquet(f"{tmp_path}/sequences").collect():
        assert len(sequence.ids) <= 4 * 2048
        byte_ranges = pairwise(
            [*(4 * offset for offset in sequence.offsets), len(sequence.ids)]
        )
        actual.update(
            zip(
                sequence.doc_ids,
                (bytes(sequence.ids[start:end]) for start, end in byte_ranges),
                strict=True,
            )
        )
    expected = expected_pieces(texts, BYTE_LEVEL_TOKENIZER, 2048).elements()
    assert texts and actual == Counter(
        (doc_id, token_ids) for doc_id, *_, token_ids in expected
    )
