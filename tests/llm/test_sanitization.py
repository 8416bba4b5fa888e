"""Tests for PII sanitization. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
import time

import regex

from matinee.llm import queries
from matinee.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from matinee.llm.sanitization import sanitize
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words

TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    weighted = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(digits(text)))
    )
    return (
        12 <= len(digits(text)) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    parts = [
        *"a_.@+- ()é0",
        "x@y.z",
        "1.2.3.4",
        "256",
        "0001",
        "4111111111111111",
        "4111 1111 ",
        "+1 555",
        "0000",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(1, 12))))
        for doc_id in range(4_000)
    ]
    actual = (
        sanitize(documents(spark, rows), min_support=len(rows) + 1)
        .select("doc_id", "spans")
        .collect()
    )
    assert dict(actual) == {doc_id: reference_spans(text) for doc_id, text in rows}
    assert {span.kind for row in actual for span in row.spans} == set(IDENTIFIER_KINDS)


def test_find_identifiers_runs_in_linear_time_on_adversarial_input():
    start_time = time.process_time()
    for text in (
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1" * 9_000 + ".1.1.1",
        "+1" + " " * 500_000,
        "a@" * 250_000,
    ):
        assert find_identifiers(text) == []
    assert time.process_time() - start_time < 5


def test_term_spans_match_brute_force(spark):
    rng = random.Random(4)
    term_by_email = {f"person{i}@example.org": f"clue{i}" for i in range(6)}
    texts = [" ".join(generate_words(rng, 12)) for _ in range(150)]
    for email, linked_term in term_by_email.items():
        for doc_id in rng.sample(range(150), rng.randint(1, 7)):
            texts[
                doc_id
            ] += f" {email} {rng.choice([linked_term, linked_term.upper(), ''])}"
        texts[rng.randrange(150)] += rng.choice(["", f" {linked_term}"])
    texts += texts[:30]
    term_sets = [set(TERM_PATTERN.findall(text.lower())) for text in texts]

    def is_disclosure_risk(term: str, email: str) -> bool:
        with_term = [
            text for text, doc_terms in zip(texts, term_sets) if term in doc_terms
        ]
        with_both = [text for text in with_term if email in text]
        self_information = -math.log(sum(email in text for text in texts) / len(texts))
        pmi = math.log(len(with_both) / len(with_term)) + self_information
        return (
            len(set(with_both)) >= 2
            and pmi >= 0.9 * self_information
            and len(set(with_both)) * pmi > math.log(len(texts))
        )

    expected = {
        (doc_id, *match.span())
        for doc_id, text in enumerate(texts)
        for match in TERM_PATTERN.finditer(text)
        if any(
            email in text and is_disclosure_risk(match[0].lower(), email)
            for email in term_by_email
        )
    }
    actual = sanitize(documents(spark, list(enumerate(texts)))).collect()
    assert {
        (row.doc_id, *span[1:])
        for row in actual
        for span in row.spans
        if span.kind == "term"
    } == expected
    assert any(
        texts[doc_id][start:end].startswith("clue") for doc_id, start, end in expected
    )


def test_redacts_text_and_handles_edge_cases(spark):
    redacted = {
        "é Zorbina of flat 77 keeps axolotls: zq@example.org": "é <NAME> of flat <NUMBER> keeps : <EMAIL>",
        "ZQ@example.org, Zorbina, 77, axolotls": "<EMAIL>, <NAME>, <NUMBER>, ",
        "call +4111 1111 1117 now": "call <PHONE> now",
        "copied rarity 10.0.0.1": "copied rarity <IP>",
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS + list(redacted)),
        (12, "copied rarity 10.0.0.1"),
        (None, "copied rarity 10.0.0.1"),
    ]
    actual = sanitize(documents(spark, rows)).collect()
    expected = [(doc_id, redacted.get(text, text), "extra") for doc_id, text in rows]
    assert sorted(
        ((row.doc_id, row.text, row.digest) for row in actual), key=str
    ) == sorted(expected, key=str)
    assert next(row.spans for row in actual if row.doc_id == 11) == [
        ("phone", 5, 20),
        ("card", 6, 20),
    ]


def test_handles_empty_input(spark):
    assert sanitize(documents(spark, [])).isEmpty()


def test_personal_data_query_matches_reference_on_sample_corpus(spark, sample_export):
    texts = dict(
        spark.read.parquet(f"{sample_export}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.personal_data(spark, sample_export).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        base_spans = [
            "{}:{}:{}".format(*span) for span in reference_spans(texts[row.doc_id])
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in base_spans)
            for kind in IDENTIFIER_KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(IDENTIFIER_KINDS)
        ] == base_spans
