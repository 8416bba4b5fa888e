import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import components, near_duplicates, queries
from matinee.llm.minhash import MultiIndex, ShingleSets
from matinee.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from matinee.llm.texts import TextBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_words,
    table,
)


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    words_by_doc = {
        doc_id: (text or "").encode().lower().split()
        for doc_id, text in rows
        if doc_id is not None
    }
    shingle_sets = {
        doc_id: {
            b" ".join(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for doc_id, words in words_by_doc.items()
    }

    def is_similar(left: set, right: set) -> bool:
        passes_size_filter = left and 5 * min(len(left), len(right)) >= 4 * max(
            len(left), len(right)
        )
        return passes_size_filter and 9 * len(left & right) >= 4 * (
            len(left) + len(right)
        )

    component_ids = reference_connected_components(
        list(shingle_sets),
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    )


@pytest.mark.parametrize(
    "index",
    [MultiIndex(), MultiIndex(4, chunk_errors=2), MultiIndex(5, chunk_errors=0)],
)
def test_signatures_within_hamming_radius_share_a_key(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(255, size=(300, index.chunks, 8), dtype=np.uint8)
    # Errors that are spread evenly over the chunks are the worst case.
    errors = rng.permuted(
        np.broadcast_to(np.arange(8) <= index.chunk_errors, signatures.shape), axis=2
    )
    assert not (index.keys(signatures) == index.keys(signatures + errors)).any()
    for error_mask in errors:
        error_mask.flat[rng.choice(np.flatnonzero(error_mask))] = False
    assert (errors.sum(axis=(1, 2)) == index.radius).all()
    assert (index.keys(signatures) == index.keys(signatures + errors)).any(axis=1).all()


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [
        " ".join(f"w{pair}_{i}" for i in range(shift, shift + 90))
        for pair in range(500)
        for shift in (0, 10)
    ]
    signatures = MultiIndex().signatures(ShingleSets.of(TextBatch(pa.array(texts)), 1))
    agreement = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert (agreement.mean(), agreement.std()) == pytest.approx(
        (0.8, np.sqrt(0.8 * 0.2 / 128)), abs=0.006
    )


@pytest.mark.parametrize("width", [2, 5])
def test_matches_brute_force_when_large_cluster_spans_blocks(spark, monkeypatch, width):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 12_000)
    rng = random.Random(width)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"new{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    cluster_base = generate_words(rng, 50 * width)
    chain = [generate_words(rng, 50 * width)]
    for _ in range(40):
        chain.append(replace_random_words(chain[-1], 4))
    pair_bases = [generate_words(rng, 50 * width) for _ in range(40)]
    variants = [
        replace_random_words(cluster_base, rng.randint(1, 7)) for _ in range(120)
    ] + chain
    variants += pair_bases + [replace_random_words(base, 6) for base in pair_bases]
    texts = (
        [" ".join(words) for words in variants]
        + [" \n".join(pair_bases[0]).upper()] * 30
        + EDGE_CASE_TEXTS * 2
        + ["É", "é"]
    )
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [rows[0], (None, texts[0])]
    actual = find_near_duplicates(
        documents(spark, rows), SimilaritySettings(width)
    ).collect()
    assert sorted(actual) == brute_force(rows, width)


def test_large_cluster_skips_cross_block_comparisons(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    monkeypatch.delattr(near_duplicates, "cross_tiles")
    shared_text = " ".join(generate_words(random.Random(8), 200))
    actual = find_near_duplicates(
        documents(spark, [(doc_id, f"{shared_text} {doc_id}") for doc_id in range(600)])
    ).collect()
    assert {row.component_id for row in actual} == {0}


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    rows = [
        (2, "a b c d e f"),
        *[(1, "a b c d e")] * 2,
        (3, "p q r s t"),
        (4, "p q r s"),
        (5, None),
        (6, None),
    ]
    deduplicated = (
        drop_near_duplicates(documents(spark, rows), SimilaritySettings(2))
        .select("doc_id", "text", "version")
        .collect()
    )
    assert sorted(deduplicated) == [
        (doc_id, text, "extra") for doc_id, text in rows[2:]
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    path_nodes = random.Random(7).sample(range(1_000), 50)
    star_edges = [(5_000, leaf) for leaf in range(2_000, 2_060)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        (7_000, 7_001),
        (7_001, 7_000),
        (8, 8),
    ]
    component_ids = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    actual = components.connected_components(
        table(spark, edges, "id long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_matches_brute_force_on_sample_corpus(spark, sample_export):
    rows = (
        spark.read.parquet(f"{sample_export}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        queries.near_duplicates(spark, sample_export).collect()
    ) == brute_force(rows, 2)
