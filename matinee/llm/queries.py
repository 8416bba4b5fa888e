"""Named queries that run each operator with its production settings on a full table from a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import mixing
from matinee.llm.embedding_duplicates import find_embedding_duplicates
from matinee.llm.identifiers import IDENTIFIER_KINDS
from matinee.llm.language import PieceTrie, fit_language_model, identify_languages
from matinee.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from matinee.llm.neighbors import nearest_neighbors
from matinee.llm.packing import assemble_sequences, pack
from matinee.llm.passages import remove_repeated_passages
from matinee.llm.sanitization import sanitize
from matinee.llm.tokens import tokenize_into_pieces, get_vocabulary_path
from matinee.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from matinee.llm.url_filter import classify_urls
from matinee.sources.tables import read_table, materialize

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are excluded from training and marked ``held_out``."""
    docs = _load_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = fit_language_model(
        docs.filter(~held_out),
        PieceTrie.from_sentencepiece(get_vocabulary_path("piece_bpe_32k.model")),
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = _load_table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_packing_manifest(_load_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for 50-byte substring deduplication and a digest of the remaining bytes."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(
        _load_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of its identifier spans, and all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitize(
        _load_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(
            _format_spans(filter_spans(*IDENTIFIER_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of embeddings with the same label and a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(
        _load_table(spark, data_dir, "embeddings"), min_cosine=0.98, within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. One third of the labels are held out and marked."""
    scored = score_toxicity(
        _load_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    held_out = _fold_id(3) == 1
    spans = _format_spans(F.col("spans"), "start", "end")
    return scored.withColumns(
        {"held_out": held_out, "predicted": predicted, "spans": spans}
    ).select("doc_id", "held_out", "score", "predicted", "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    sizes = compute_document_sizes(_load_table(spark, data_dir, "documents"))
    mixed = mixing.with_copy_counts(sizes, build_mix_plan(sizes)).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of documents that share at least 80% of their two-word shingles."""
    return find_near_duplicates(
        _load_table(spark, data_dir, "documents"),
        SimilaritySettings(words_per_shingle=2),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the rule or scores behind the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(_load_table(spark, data_dir, "pages"), rules)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training split (two thirds of the corpus labels)."""
    return fit_toxicity_model(
        _load_table(spark, data_dir, "documents"),
        _load_table(spark, data_dir, "labels").filter(_fold_id(3) != 1),
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's id, source and ``size`` in words."""
    return materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the total word count, with cyclic source weights 5, 2, 1 and at most two copies."""
    sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(sizes), SOURCE_WEIGHTS
    )
    return mixing.plan_mix(sizes, mixing.with_targets(sources, MIX_SHARE, MAX_COPIES))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece with its position in the sequences and a checksum in place of its token ids."""
    return pack(
        _tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences described by ``build_packing_manifest``, including their token ids."""
    return assemble_sequences(pack(_tokenize_documents(docs), SEQUENCE_TOKENS))


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokenize_into_pieces(
        docs, get_vocabulary_path("byte_bpe_50k.json"), SEQUENCE_TOKENS
    )


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
