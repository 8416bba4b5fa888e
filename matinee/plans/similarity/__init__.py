"""Similarity and nearest-neighbor queries over movies and precomputed embeddings."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.latent import LatentSpace
from matinee.operators.nearest import dense, sparse
from matinee.operators.nearest.tiles import flatten
from matinee.operators.recommenders import NEIGHBOR_POOL_SIZE
from matinee.plans.inputs import Inputs
from matinee.sources.layout import Export
from matinee.sources.tables import read_table, materialize


def ngram_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for the unigrams and bigrams in each movie's title and genres."""
    return Inputs(spark, data_dir).tfidf_rows().drop("df")


def lexical_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 299 nearest neighbors by TF-IDF similarity of titles and genres."""
    neighbor_lists = sparse.lexical_neighbors(
        Inputs(spark, data_dir).sparse_vectors(), None, NEIGHBOR_POOL_SIZE
    )
    return flatten(neighbor_lists, "seed_id", "movie_id", "sim")


def build_similarity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the similarity index and return each movie's L2-normalized latent vector."""
    return read_table(spark, f"{Inputs(spark, data_dir).index_dir()}/vectors")


def latent_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading singular values of the TF-IDF matrix and the share of the matrix they explain."""
    return LatentSpace.fit(materialize(Inputs(spark, data_dir).tfidf_rows())).spectrum()


def semantic_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 299 nearest neighbors in the latent space, which can match movies with no terms in common."""
    neighbor_lists = dense.cosine_neighbors(
        Inputs(spark, data_dir).latent_vectors(), None, NEIGHBOR_POOL_SIZE
    )
    return flatten(neighbor_lists, "seed_id", "movie_id", "sim")


def vector_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 299 nearest neighbors of each precomputed embedding by cosine similarity."""
    neighbor_lists = dense.find_neighbors_by_dimension(
        _load_embeddings(spark, data_dir), NEIGHBOR_POOL_SIZE
    )
    return flatten(neighbor_lists, "seed_id", "neighbor_id", "sim")


def _load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        dense.normalize_vectors(
            Export(spark, data_dir).table("embeddings"), "vec_id", "embedding"
        )
    )
