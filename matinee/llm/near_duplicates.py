"""Find near-duplicate documents with a multi-index Hamming join on their MinHash signatures.

Documents with identical shingle sets are deduplicated first. Remaining documents that share an index key are candidate
pairs, and a pair becomes an edge if its full shingle sets meet the similarity threshold. Every candidate pair is either
verified or already connected by verified edges, so a large cluster takes linear work without capping bucket sizes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from matinee.functions.arrays import lengths_to_offsets, concat_ranges
from matinee.llm.arrays import (
    encode_segments,
    find_equal_runs,
    slice_by_size,
    segment_sums,
    decode_segments,
)
from matinee.llm.buckets import assign_blocks, cross_tiles, explode_buckets
from matinee.llm.components import connected_components
from matinee.llm.minhash import MultiIndex, ShingleSets
from matinee.llm.sizing import estimate_task_count
from matinee.llm.texts import TextBatch, text_column, iter_text_batches
from matinee.operators.joins import lookup_join, spread
from matinee.sources.tables import materialize

BLOCK_BYTES = 1 << 20
# Added to each document's text size, which also bounds the number of short documents per block.
DOCUMENT_OVERHEAD_BYTES = 512


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents are near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    words_per_shingle: int = 5
    threshold: Fraction = Fraction(4, 5)
    index: MultiIndex = MultiIndex()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, its component's minimum id (``component_id``) and a ``kept`` flag.

    Words are split on ASCII whitespace. A null or blank text has an empty shingle set and matches no other document.
    Rows with the same id are deduplicated, keeping the text with the highest hash. Rows with a null id
    are dropped.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_column().alias("text")
    ).dropna()
    num_tasks = estimate_task_count(docs)
    signatures = materialize(_compute_signatures(texts, similarity).coalesce(num_tasks))
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest", "signature")
    unique_docs = materialize(
        by_digest.agg(
            F.min("id").alias("id"), F.max("weight").alias("weight")
        ).coalesce(num_tasks)
    )
    groups = unique_docs.join(
        _find_components(unique_docs.drop("digest"), texts, similarity, num_tasks),
        "id",
        "left",
    )
    groups = materialize(
        groups.select("digest", F.coalesce("component", "id").alias("least")).coalesce(
            num_tasks
        )
    )
    component = F.coalesce("least", "id")
    columns = [
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
    ]
    return lookup_join(signatures, groups, "digest", "left").select(
        *columns, (F.col("id") == component).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the minimum id for each group from ``find_near_duplicates``."""
    kept_ids = materialize(
        find_near_duplicates(docs, similarity).filter("kept").select("doc_id")
    )
    rows = docs.select(
        F.col("doc_id").cast("long"),
        _text_hash().alias("version"),
        F.struct("*").alias("doc"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("version"))
    )
    return (
        rows.join(kept_ids, "doc_id", "semi")
        .withColumn("turn", row_number)
        .filter("turn = 1")
        .select("doc.*")
    )


def _text_hash() -> Column:
    return F.xxhash64(text_column())


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each id's shingle count, ``digest``, MinHash ``signature`` and ``weight`` (text bytes plus overhead)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_batch in iter_text_batches(batch["text"]):
                shingle_sets = ShingleSets.of(text_batch, similarity.words_per_shingle)
                columns = {name: batch[name][rows] for name in ("id", "version")} | {
                    "n_shingles": np.diff(shingle_sets.bounds)
                }
                for name, matrix in (
                    ("digest", shingle_sets.digests()),
                    ("signature", similarity.index.signatures(shingle_sets)),
                ):
                    columns[name] = encode_segments(
                        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
                    )
                yield pa.record_batch(
                    columns
                    | {"weight": np.diff(text_batch.bounds) + DOCUMENT_OVERHEAD_BYTES}
                )

    schema = "id long, version long, n_shingles long, digest binary, signature binary, weight long"
    rows = (
        spread(texts, "id")
        .withColumn("version", _text_hash())
        .mapInArrow(hash_batches, schema)
    )
    return (
        rows.groupBy("id")
        .agg(F.max(F.struct(*rows.columns[1:])).alias("row"))
        .select("id", "row.*")
        .drop("version")
    )


def _find_components(
    unique_docs: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    num_tasks: int,
) -> DataFrame:
    """Find the connected components of near-duplicate documents, first within blocks and then across them.

    In the first pass, representative documents (``envoy``) are replicated to other blocks to connect the blocks of a
    large cluster. The second pass only needs to verify pairs that are still in different components.
    """
    index = similarity.index

    def compute_index_keys(rows: pa.Table) -> np.ndarray:
        return index.keys(decode_segments(rows["signature"], np.uint8))

    blocks = assign_blocks(
        unique_docs,
        compute_index_keys,
        index.keys_per_signature,
        BLOCK_BYTES,
        num_tasks,
    )
    candidates = texts.join(blocks.drop("buckets"), "id").groupBy("id", "block")
    candidates = materialize(
        candidates.agg(F.max_by("text", _text_hash()).alias("text")).coalesce(num_tasks)
    )
    representatives = blocks.select("block", F.col("envoy").alias("id")).distinct()
    replicas = (
        lookup_join(
            representatives, candidates.withColumnRenamed("block", "home"), "id"
        )
        .filter("block <> home")
        .drop("home")
    )
    local_components = connected_components(
        _find_verified_links(
            candidates.unionByName(replicas).groupBy("block"), similarity, num_tasks
        )
    )

    labeled = blocks.join(local_components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    members = explode_buckets(materialize(labeled.coalesce(num_tasks)))
    unresolved_buckets = materialize(
        _find_unresolved_buckets(members).coalesce(num_tasks)
    )
    if unresolved_buckets.isEmpty():
        return local_components
    cells = members.groupBy("bucket", "block").agg(
        F.collect_list(F.struct("id", "component")).alias("docs")
    )
    unresolved_docs = F.filter("docs", lambda doc: doc["component"] != F.col("main"))
    cells = lookup_join(cells, unresolved_buckets, "bucket").withColumns(
        {"ids": F.col("docs.id"), "open_ids": unresolved_docs["id"]}
    )
    tiles = lookup_join(
        cross_tiles(materialize(cells.drop("docs").coalesce(num_tasks))),
        candidates,
        "id",
    ).groupBy("low", "high")
    return connected_components(
        _find_verified_links(tiles, similarity, num_tasks).union(local_components)
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that span multiple blocks and components, with each bucket's largest component as ``main``."""
    block_range = [F.min("low").alias("low"), F.max("high").alias("high")]
    by_component = members.withColumns(
        dict.fromkeys(["low", "high"], F.xxhash64("block"))
    ).groupBy("bucket", "component")
    by_bucket = by_component.agg(F.count("*").alias("members"), *block_range).groupBy(
        "bucket"
    )
    largest_component = F.max_by("component", F.struct("members", "component")).alias(
        "main"
    )
    unresolved = by_bucket.agg(
        largest_component, F.count("*").alias("components"), *block_range
    ).filter("components > 1 AND low < high")
    return unresolved.select("bucket", "main")


def _find_verified_links(
    tiles: GroupedData, similarity: SimilaritySettings, num_tasks: int
) -> DataFrame:
    """Return (``id``, ``other``) edges that connect all verified candidate pairs within each tile."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch["docs"].flatten()
            offsets = lengths_to_offsets(pc.list_value_length(batch["docs"]))
            doc_bytes = (
                np.asarray(pc.binary_length(docs.field("text")))
                + DOCUMENT_OVERHEAD_BYTES
            )
            for chunk in slice_by_size(segment_sums(doc_bytes, offsets), BLOCK_BYTES):
                ids, chunk_texts = docs[
                    offsets[chunk.start] : offsets[chunk.stop]
                ].flatten()
                roots = _cluster_shingle_sets(
                    ShingleSets.of(
                        TextBatch(chunk_texts), similarity.words_per_shingle
                    ),
                    similarity,
                )
                yield pa.record_batch({"id": ids, "other": ids.take(roots)})

    tile_docs = tiles.agg(
        F.sort_array(F.collect_list(F.struct("id", "text"))).alias("docs")
    )
    return (
        tile_docs.select("docs")
        .coalesce(num_tasks)
        .mapInArrow(build_edges, "id long, other long")
    )


def _cluster_shingle_sets(
    shingle_sets: ShingleSets, similarity: SimilaritySettings
) -> np.ndarray:
    """Return the lowest index in each set's component, connecting pairs that share a key and meet the threshold."""
    keys = similarity.index.keys(similarity.index.signatures(shingle_sets))
    sizes = np.diff(shingle_sets.bounds)
    order = np.argsort(keys, axis=None, kind="stable")
    starts, lengths = find_equal_runs(keys.ravel()[order])
    set_indices = order // keys.shape[1]
    sorted_positions = np.empty(keys.shape, np.int64)
    n_following = np.empty(keys.shape, np.int64)
    sorted_positions.flat[order] = np.arange(len(order))
    n_following.flat[order] = (
        np.repeat(starts + lengths, lengths) - np.arange(len(order)) - 1
    )

    unique_shingles, codes = np.unique(shingle_sets.shingles, return_inverse=True)
    roots = np.arange(len(keys))
    marked_by = np.full(len(unique_shingles), -1, dtype=np.int32)
    for pivot in np.flatnonzero(n_following.any(axis=1)):
        candidates = set_indices[
            concat_ranges(sorted_positions[pivot] + 1, n_following[pivot])
        ]
        candidates = np.unique(candidates[roots[candidates] != roots[pivot]])
        if len(candidates):
            marked_by[
                codes[shingle_sets.bounds[pivot] : shingle_sets.bounds[pivot + 1]]
            ] = pivot
            in_pivot = (
                marked_by[
                    codes[
                        concat_ranges(
                            shingle_sets.bounds[candidates], sizes[candidates]
                        )
                    ]
                ]
                == pivot
            )
            intersection = segment_sums(in_pivot, lengths_to_offsets(sizes[candidates]))
            union = sizes[pivot] + sizes[candidates] - intersection
            is_similar = (
                intersection * similarity.threshold.denominator
                >= union * similarity.threshold.numerator
            )
            roots_to_merge = roots[[pivot, *candidates[is_similar]]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
