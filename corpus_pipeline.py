"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing ``documents.parquet``
and ``labels.parquet``. Every stage except the last returns exactly the document columns. All stages accept an empty
DataFrame and produce empty output for it.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import mixing, queries
from matinee.llm.near_duplicates import drop_near_duplicates
from matinee.llm.sanitization import sanitize
from matinee.llm.toxicity import toxicity
from matinee.session import session_builder
from matinee.sources.tables import read_table, materialize, write_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by the corpus's toxicity model. Null texts, empty texts and duplicate rows are retained."""
    score = toxicity(docs, queries.train_toxicity_model(spark, sf_dir))["score"]
    return docs.select(DOCUMENT_COLUMNS).filter(score < queries.TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% overlap of five-word shingles).

    Duplicate rows collapse to one. Texts with no words are all retained, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact identifiers and the terms that disclose them. Keeps all rows and updates ``n_chars`` for changed texts."""
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        sanitize(docs.select(DOCUMENT_COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the source mix, emitting each at most twice.

    A null text has zero words, and a null source is treated as a source of its own.
    """
    plan = queries.build_mix_plan(queries.compute_document_sizes(docs))
    docs_with_size = docs.select(*DOCUMENT_COLUMNS, mixing.word_count().alias("size"))
    return mixing.explode_copies(mixing.with_copy_counts(docs_with_size, plan)).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its position in a packed sequence. A null text yields only the end token."""
    return queries.build_packing_manifest(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result to shared storage for the next stage to read."""
    return _apply_stages(PIPELINE_STAGES, spark, sf_dir)


def write_training_data(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Write the cleaned and mixed texts to the ``documents`` table and their packed token ids to ``sequences``."""
    mixed_docs = write_table(
        _apply_stages(PIPELINE_STAGES[:-1], spark, sf_dir), f"{out_dir}/documents"
    )
    write_table(queries.build_training_sequences(mixed_docs), f"{out_dir}/sequences")


def _apply_stages(
    stages: list[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, f"{sf_dir}/documents.parquet")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into clean texts and packed training sequences."
    )
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--out-dir", required=True)
    options = parser.parse_args()
    write_training_data(
        session_builder("corpus pipeline").getOrCreate(),
        options.data_dir,
        options.out_dir,
    )
