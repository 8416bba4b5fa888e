import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from matinee.llm import queries
from matinee.llm.packing import assemble_sequences, minimum_slack_patterns, pack
from matinee.llm.tokens import tokenize_into_pieces, get_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def expected_pieces(rows: list[tuple], tokenizer_name: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            pieces[
                doc_id, piece_index, start, end - start, token_ids[start:end].tobytes()
            ] += 1
    return pieces


def validate_sequences(packed_pieces: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


@pytest.mark.parametrize("seed", range(20))
def test_each_bin_contains_longest_remaining_piece_with_minimum_slack(seed):
    rng = random.Random(seed)
    remaining = Counter(rng.randint(1, 30) for _ in range(11))
    for pattern, num_bins in minimum_slack_patterns(dict(remaining), 30):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 30
            )
            remaining -= pattern
    assert not remaining


def test_outperforms_best_fit_decreasing():
    # Best-fit decreasing pairs up the length-3 pieces, so it needs more bins than the 3 + 2 + 2 pattern.
    assert list(minimum_slack_patterns({3: 2 * 10**12, 2: 4 * 10**12}, 7)) == [
        ({3: 1, 2: 2}, 2 * 10**12)
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(2)
    parts = [
        *"ab Z.,'!7\n\t\r é東🙂\u00a0\u2028\x85\x1c\u0301",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1_500)
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    actual = tokenize_into_pieces(
        documents(spark, rows), get_vocabulary_path(name), capacity=32
    ).collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in actual) == expected_pieces(
        rows, name, 32
    )


def test_sequences_concatenate_their_pieces(spark):
    rows = (
        [(i % 40, "word " * (i % 40)) for i in range(120)]
        + [(7, None)] * 50
        + [(None, "no id")]
    )
    packed_df = pack(
        with_conflicting_columns(
            tokenize_into_pieces(
                documents(spark, rows), get_vocabulary_path(BYTE_LEVEL_TOKENIZER), 16
            )
        ),
        16,
    )
    pieces = packed_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in pieces) == expected_pieces(
        rows, BYTE_LEVEL_TOKENIZER, 16
    )
    expected = {
        sequence_id: b"".join(piece.ids for piece in sequence)
        for sequence_id, sequence in validate_sequences(pieces, 16).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(table(spark, [(1, 0, length)], "doc_id long, piece int, length long"), 16)


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_packing_manifest(documents(spark, [])).isEmpty()


def test_packing_is_near_optimal_on_sample_corpus(spark, sample_export):
    rows = (
        spark.read.parquet(f"{sample_export}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.packed_pieces(spark, sample_export).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, BYTE_LEVEL_TOKENIZER, 2048)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        len(validate_sequences(actual, 2048))
        <= 1.005 * sum(row.length for row in actual) / 2048 + 1
    )
