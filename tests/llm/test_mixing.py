import random
from collections import Counter

import numpy as np
import pytest

from matinee.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)

SIZES_SCHEMA = "doc_id long, source string, size long"
TARGETS_SCHEMA = "source string, source_size long, target double"


def expected_targets(sizes: dict) -> dict:
    weights = {
        name: (5, 2, 1)[i % 3]
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[name] for name in capped
        )
        uncapped_weight = sum(map(weights.get, sizes.keys() - capped))
        allocations = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in sizes.keys() - capped
        }
        if not (
            over_cap := {
                name
                for name, allocation in allocations.items()
                if allocation > 2 * sizes[name]
            }
        ):
            return allocations | {name: 2 * sizes[name] for name in capped}
        capped |= over_cap


def assert_mix_matches_targets(rows: list) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = expected_targets(sizes)
    assert all(row.source_size == sizes[row.source] for row in rows)
    assert all(row.target == pytest.approx(targets[row.source]) for row in rows)
    assert all(row.copies in (0, 1, 2) for row in rows)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= 1 + max(row.size for row in rows if row.source == source) / 2
        )


def test_word_counts(spark):
    counts_df = documents(spark, list(enumerate(EDGE_CASE_TEXTS))).select(
        "doc_id", mixing.word_count()
    )
    assert [size for _, size in sorted(counts_df.collect())] == [
        0,
        0,
        0,
        1,
        2,
        4,
        1,
        20_000,
        1,
    ]


def test_meets_targets_with_skewed_source_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BANDS_PER_UNIT", 2)
    monkeypatch.setattr(mixing, "BANDS_PER_ZONE", 3)
    rng = random.Random(6)
    sources = ["hot"] * 5 + ["Z", "a", "é", "\uff21", "🙂", "", None]
    rows = [
        (doc_id, rng.choice(sources), int(rng.expovariate(0.01)))
        for doc_id in range(3_000)
    ]
    rows += [(7_000, "wordless", 0), (None, "a", 5), (7_001, "a", 3), (7_001, "a", 3)]
    docs_df = with_conflicting_columns(table(spark, rows, SIZES_SCHEMA))
    mixed_df = mixing.with_copy_counts(docs_df, queries.build_mix_plan(docs_df))
    actual = mixed_df.collect()
    assert len(actual) == len(rows) and all(row.rank == "extra" for row in actual)
    assert_mix_matches_targets(actual)
    assert mixing.explode_copies(mixed_df).count() == sum(row.copies for row in actual)
    reordered_df = table(spark, rows[::-1], SIZES_SCHEMA).repartition(5)
    actual_reordered = mixing.with_copy_counts(
        reordered_df, queries.build_mix_plan(reordered_df)
    ).collect()
    assert Counter((row.doc_id, row.copies) for row in actual_reordered) == Counter(
        (row.doc_id, row.copies) for row in actual
    )


def test_sample_has_fixed_size_and_probability_proportional_to_size(spark):
    # After one full copy, each source needs 1,300 more words: the longest document is always sampled, and the others
    # have an inclusion probability of size / 100.
    sizes = [10, 20, 30, 40] * 10 + [1_000]
    rows = [
        (100 * source + i, str(source), size)
        for source in range(200)
        for i, size in enumerate(sizes)
    ]
    docs_df = table(spark, rows, SIZES_SCHEMA)
    targets_df = table(
        spark, [(str(source), 2_000, 3_300.0) for source in range(200)], TARGETS_SCHEMA
    )
    actual = mixing.with_copy_counts(
        docs_df, mixing.plan_mix(docs_df, targets_df, fixed="documents")
    ).collect()
    assert set(Counter(row.source for row in actual if row.copies == 2).values()) == {
        11
    }
    for size in set(sizes):
        mean_copies = np.mean([row.copies for row in actual if row.size == size])
        assert mean_copies == pytest.approx(1 + min(1, size / 100), abs=0.04)


@pytest.mark.parametrize(("target", "copies"), [(36_000.0, 1), (54_000.0, 2)])
def test_source_of_identical_rows_rounds_to_nearest_copy_count(spark, target, copies):
    docs_df = table(spark, [(1, "a", 10)] * 3_000, SIZES_SCHEMA)
    targets_df = table(spark, [("a", 30_000, target)], TARGETS_SCHEMA)
    actual = mixing.with_copy_counts(
        docs_df, mixing.plan_mix(docs_df.repartition(4), targets_df)
    ).collect()
    assert Counter(row.copies for row in actual) == {copies: 3_000}


def test_empty_input_returns_no_rows(spark):
    sizes_df = queries.compute_document_sizes(documents(spark, []))
    assert mixing.with_copy_counts(sizes_df, queries.build_mix_plan(sizes_df)).isEmpty()


def test_meets_targets_on_sample_corpus(spark, sample_export):
    actual = queries.source_mix(spark, sample_export).collect()
    texts = dict(
        spark.read.parquet(f"{sample_export}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert {row.doc_id: row.size for row in actual} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert all(row.taken == row.size * row.copies for row in actual)
    assert_mix_matches_targets(actual)
