import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import key_counts, passages, queries, suffix_array
from matinee.llm.passages import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words


def brute_force(rows: list[tuple], min_bytes: int) -> list[tuple]:
    first_seen, results = {}, []
    for doc_id, data in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if first_seen.setdefault(data[start : start + min_bytes], doc_id) < doc_id:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return sorted(results)


def make_overlapping_documents(seed: int) -> list[tuple]:
    """Generate documents that mix random words with substrings of a shared text, plus edge-case rows."""
    rng = random.Random(seed)
    shared_text = " ".join(generate_words(rng, 400, "ba dö ki lu 東 na"))

    def generate_segment() -> str:
        start = rng.randrange(len(shared_text))
        random_text = " ".join(generate_words(rng, rng.randint(0, 12)))
        return random_text + rng.choice(
            [
                shared_text[start : start + rng.randint(10, 120)],
                shared_text[:70],
                "ab" * rng.randint(20, 40),
            ]
        )

    texts = [
        "".join(generate_segment() for _ in range(rng.randint(0, 6)))
        for _ in range(200)
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    return [*rows, rows[0], rows[1], (rows[2][0], shared_text), (None, shared_text)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"a" * 9, b"ab" * 13]),
        max_size=60,
    ),
    st.integers(8, 70),
)
def test_suffixes_are_sorted_up_to_depth(parts, depth):
    data = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "SUFFIXES_PER_STEP", 5)
        order = suffix_array.sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\x00") for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    ("min_bytes", "fullest_bucket"), [(50, 20_000), (50, 3), (16, 10), (71, 10)]
)
def test_matches_brute_force(spark, monkeypatch, min_bytes, fullest_bucket):
    monkeypatch.setattr(passages, "MAX_BUCKET_FRAGMENTS", fullest_bucket)
    monkeypatch.setattr(passages, "BYTES_PER_SORT", 4_000)
    monkeypatch.setattr(key_counts, "KEYS_PER_PACK", 5_000)
    rows = make_overlapping_documents(min_bytes + fullest_bucket)
    assert sorted(
        remove_repeated_passages(documents(spark, rows), min_bytes).collect()
    ) == brute_force(rows, min_bytes)


def test_min_bytes_is_inclusive_and_matches_do_not_span_documents(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, passage[:25]),
        (2, passage[25:]),
        (3, passage + passage),
        (4, "!" + passage[:49]),
        (5, f"#{passage}#"),
        (6, passage),
    ]
    removed_spans = {
        row.doc_id: row.removed
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert removed_spans == {1: [], 2: [], 3: [], 4: [], 5: [(1, 51)], 6: [(0, 50)]}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert sorted(
        remove_repeated_passages(documents(spark, rows)).collect()
    ) == brute_force(rows, 50)


def test_matches_brute_force_on_sample_corpus(spark, sample_export):
    rows = (
        spark.read.parquet(f"{sample_export}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(rows, 50)
    ]
    assert sorted(queries.repeated_passages(spark, sample_export).collect()) == expected


def test_texts_are_shuffled_once(spark, sample_export, capsys):
    result_df = queries.repeated_passages(spark, sample_export)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        final_plan.count("ReusedExchange") == 2
        and "ENSURE_REQUIREMENTS" not in final_plan
    )
