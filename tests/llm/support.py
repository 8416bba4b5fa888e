"""Helpers for building small test corpora. All words, names, addresses and numbers in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """band block bucket buckets chance component component_id content copies count digest doc draw envoy
    hidden host id ids kept lang_pred leader length list n_bytes number offset pack path piece place rank row rule rules
    scope score seed sequence_id signature spans start stratum target term terms tile toxic toxicity turn verdict
    version weight""".split()

EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n ", "x", "1234 !!", "naïve café 東京 🙂 é", "a\x00b"),
    *("word " * 20_000, "z" * 30_000),
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    return with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))


def generate_words(
    rng: random.Random,
    count: int,
    syllables: str = "ba do ki lu me na po ri sa tu ve zo",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def reference_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, using naive label propagation."""
    labels = {node: node for node in ids}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
