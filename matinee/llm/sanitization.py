"""Information-theoretic sanitisation of personal data (Sánchez and Batet 2016).

Redacting an identifier is not enough if it can be inferred from other terms in the document. A protected entity ``c``
has information content ``IC(c) = -log p(c)``, of which a term ``t`` discloses ``PMI(c, t) = log(p(c | t) / p(c))``.
Probabilities are relative document frequencies in the corpus. Terms that disclose too much are redacted with the entity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import to_lists
from matinee.llm.arrays import find_equal_runs
from matinee.llm.identifiers import Span, find_identifiers, may_contain_identifiers
from matinee.llm.sizing import estimate_task_count
from matinee.llm.texts import TextBatch, text_column, iter_text_batches
from matinee.operators.joins import lookup_join, spread
from matinee.sources.tables import materialize

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def sanitize(
    docs: DataFrame, max_disclosure: float = 0.9, min_support: int = 2
) -> DataFrame:
    """Redact personal data from the ``text`` column of ``docs`` and add the redacted ``spans``.

    The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in the corpus. Each
    is replaced by a placeholder for its kind, such as ``<EMAIL>``. In documents that mention an entity, a term that
    discloses at least the fraction ``max_disclosure`` of its information becomes a span of kind ``term``. The term is
    replaced by ``<NUMBER>`` or ``<NAME>`` if it looks like one, and is otherwise removed. The term and entity must
    co-occur in at least ``min_support`` distinct texts, and more often than expected by chance; duplicates count once.

    Spans are code point offsets into the original text, end-exclusive, and sorted by start and then kind. Texts with no
    entities, including null or empty texts, are returned unchanged with no spans. Ids are not used, so every input row
    produces an output row.
    """
    rows = docs.drop("spans").select(
        F.struct("*").alias("doc"), text_column().alias("text")
    )
    is_candidate = may_contain_identifiers(F.col("text"))
    candidates = rows.filter(is_candidate).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    terms = _find_disclosing_terms(
        rows.select("text"), candidates, max_disclosure, min_support
    )

    redact_udf = F.arrow_udf(_redact_texts, f"text string, spans {_SPANS_SCHEMA}")
    redacted = lookup_join(candidates, terms, "digest", "left").select(
        "doc", redact_udf("text", "terms").alias("hidden")
    )
    redacted = redacted.select(
        F.col("doc").withField("text", F.col("hidden.text")).alias("doc"),
        "hidden.spans",
    )
    return redacted.union(
        rows.filter(~is_candidate).select("doc", F.array().cast(_SPANS_SCHEMA))
    ).select("doc.*", "spans")


def document_frequencies(texts: DataFrame) -> DataFrame:
    """Return each lower-cased ``term`` and the number of rows whose ``text`` contains it (``with_term``)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_batch in iter_text_batches(batch["text"]):
                terms, _, term_ids = _distinct_terms(text_batch)
                yield pa.record_batch(
                    {"term": terms, "rows": np.bincount(term_ids, minlength=len(terms))}
                )

    partial_counts = spread(texts).mapInArrow(count_terms, "term string, rows long")
    return partial_counts.groupBy("term").agg(F.sum("rows").alias("with_term"))


def _find_disclosing_terms(
    corpus: DataFrame, candidates: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return, per text ``digest``, the ``terms`` that disclose one of its entities. Texts with none are omitted."""
    num_tasks = estimate_task_count(corpus)
    entities_udf, terms_udf = (
        F.arrow_udf(func, "array<string>")
        for func in (_extract_entities, _extract_terms)
    )
    texts = candidates.groupBy("digest").agg(
        F.count("*").alias("copies"), F.any_value("text").alias("text")
    )
    texts = materialize(
        texts.coalesce(num_tasks).withColumn("entities", entities_udf("text"))
    )
    terms = texts.join(
        _group_recurring_entities(texts, min_support, num_tasks), "digest"
    ).coalesce(num_tasks)
    terms = terms.withColumn("term", F.explode(terms_udf("text")))
    cooccurrences = materialize(
        terms.select("digest", "copies", "term", F.inline("circles"))
    )

    pairs = cooccurrences.groupBy("circle", "with_entity", "term")
    pairs = pairs.agg(F.sum("copies").alias("with_both"), F.count("*").alias("support"))
    frequencies = materialize(
        document_frequencies(corpus)
        .filter(F.col("with_term") >= min_support)
        .coalesce(num_tasks)
    )
    pairs = lookup_join(
        pairs.filter(F.col("support") >= min_support), frequencies, "term"
    )
    disclosing_pairs = materialize(
        pairs.filter(_is_disclosing(corpus.count(), max_disclosure))
        .select("circle", "term")
        .coalesce(num_tasks)
    )
    flagged = lookup_join(
        cooccurrences, disclosing_pairs, ["circle", "term"], "left_semi"
    )
    return materialize(
        flagged.groupBy("digest")
        .agg(F.collect_set("term").alias("terms"))
        .coalesce(num_tasks)
    )


def _group_recurring_entities(
    texts: DataFrame, min_support: int, num_tasks: int
) -> DataFrame:
    """Return each text's recurring entities as a set of group ids (``circle``) and document counts (``with_entity``).

    Entities that occur in exactly the same texts have identical statistics and share a group id. A directory listing
    thousands of addresses therefore pairs its terms with a few groups rather than with every address.
    """
    mentions = texts.select("digest", "copies", F.explode("entities").alias("entity"))
    aggregations = {
        "circle": F.bit_xor(F.xxhash64("digest")),
        "with_entity": F.sum("copies"),
        "texts": F.count("*"),
    }
    entities = mentions.groupBy("entity").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    recurring = lookup_join(
        mentions,
        materialize(entities.filter(F.col("texts") >= min_support).coalesce(num_tasks)),
        "entity",
    )
    return recurring.groupBy("digest").agg(
        F.collect_set(F.struct("circle", "with_entity")).alias("circles")
    )


def _is_disclosing(num_docs: int, max_disclosure: float) -> Column:
    """Check that PMI reaches the threshold, with co-occurrences expected less than once per corpus by chance."""
    information_content = F.log(F.lit(num_docs) / F.col("with_entity"))
    pmi = F.log(F.col("with_both") / F.col("with_term")) + information_content
    return (pmi >= max_disclosure * information_content) & (
        F.col("support") * pmi > F.log(F.lit(num_docs))
    )


def _distinct_terms(texts: TextBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lower-cased terms, and the distinct (text index, term index) pairs as two arrays."""
    words = texts.terms()
    encoded_words = words.strings.dictionary_encode()
    terms = pc.utf8_lower(encoded_words.dictionary).dictionary_encode()
    pairs = np.sort(
        words.text_numbers() << 32
        | np.asarray(terms.indices)[np.asarray(encoded_words.indices)]
    )
    pairs = pairs[find_equal_runs(pairs)[0]]
    return terms.dictionary.cast(pa.string()), pairs >> 32, pairs & 0xFFFFFFFF


def _extract_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for rows, text_batch in iter_text_batches(batch):
            terms, text_ids, term_ids = _distinct_terms(text_batch)
            yield to_lists(
                terms.take(term_ids),
                np.bincount(text_ids, minlength=rows.stop - rows.start),
            )


def _extract_entities(texts: pa.Array) -> pa.Array:
    entity_sets = (
        {f"{span.kind}:{span.value}" for span in find_identifiers(text.as_py())}
        for text in texts
    )
    return pa.array(
        [sorted(entities) for entities in entity_sets], pa.list_(pa.string())
    )


def _redact_texts(texts: pa.Array, terms: pa.Array) -> pa.Array:
    results = []
    for row, row_terms in enumerate(terms):
        text = texts[row].as_py()
        spans = find_identifiers(text) + (
            _find_term_spans(texts[row : row + 1], row_terms.values)
            if row_terms.is_valid
            else []
        )
        spans.sort(key=lambda span: span.start)
        results.append((_replace_spans(text, spans), [span[:3] for span in spans]))
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
    )


def _find_term_spans(text: pa.Array, disclosing_terms: pa.Array) -> list[Span]:
    texts = TextBatch(text)
    words = texts.terms()
    indices = np.flatnonzero(
        pc.is_in(pc.utf8_lower(words.strings), disclosing_terms.cast(pa.large_string()))
    )
    starts, ends = texts.code_points_before(
        np.stack([words.starts[indices], words.ends[indices]]), np.zeros_like(indices)
    ).tolist()
    return [
        Span("term", *fields)
        for fields in zip(starts, ends, words.strings.take(indices).to_pylist())
    ]


def _replace_spans(text: str, spans: list[Span]) -> str:
    """Replace each group of overlapping spans with the placeholder for its first span."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], _generalise_span(span)]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _generalise_span(span: Span) -> str:
    if span.kind != "term":
        return f"<{span.kind.upper()}>"
    if span.value.isdigit():
        return "<NUMBER>"
    return "<NAME>" if span.value.istitle() else ""
