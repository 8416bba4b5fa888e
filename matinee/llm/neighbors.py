"""Approximate Euclidean nearest neighbor search using an inverted file (IVF) index and adaptive dimension sampling.

The inverted lists are concatenated and partitioned into equal-sized tiles, so short lists share a task and very long
lists are split. Each query is replicated once to every tile that contains a list it probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import lengths_to_offsets, concat_ranges, to_lists
from matinee.llm.arrays import (
    find_equal_runs,
    group_indices_by_key,
    lengths_to_segment_ids,
)
from matinee.llm.dimension_scan import ColumnBlocks, TopKNeighbors
from matinee.llm.vectors import is_valid_embedding, to_padded_matrix, squared_distances
from matinee.operators.ranking import top_k_per_group
from matinee.session import task_slots
from matinee.sources.tables import empty_table, materialize

# Maximum number of vector components per task, applied separately to its tile and to its queries.
VALUES_PER_TILE = 1 << 21
ROWS_PER_BATCH = 1024
KMEANS_ITERATIONS = 8

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for index training and search.

    Centroids are trained on at most ``sample_rows`` vectors, sampled by id hash. The number of centroids is the square
    root of the row count, capped at 1/16 of the sample size. Up to ``trial_queries`` queries are then answered by brute
    force, and every query probes the number of lists needed to reach ``recall`` on that ground truth. A higher
    ``significance`` prunes candidates later and misses fewer true neighbors.
    """

    recall: float = 0.97
    significance: float = 2.1
    sample_rows: int = 32_768
    trial_queries: int = 200
    seed: int = 0


@dataclass(frozen=True)
class _Quantizer:
    """Coarse quantizer: a rotation about the data's median, and the inverted list centroids in the rotated space."""

    middle: np.ndarray
    rotation: np.ndarray
    centroids: np.ndarray

    def read(self, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        embeddings = to_padded_matrix(rows["embedding"], len(self.middle))
        return embeddings, (embeddings - self.middle) @ self.rotation

    def list_distances(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return squared_distances(self.read(rows)[1], self.centroids)


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each query, excluding the vector with the query's own id.

    Both inputs must have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, the exact distance in double precision; ties are broken by the smaller id. A query returns fewer than
    ``k`` rows only if there are not enough vectors.

    Rows are dropped if the id is null, or the vector is null, all zeros, or contains a null or non-finite value.
    Shorter vectors are zero-padded. Rows with the same id are deduplicated, keeping the maximum embedding.
    """
    spark, vectors, queries = (
        vectors.sparkSession,
        materialize(_clean_vectors(vectors)),
        materialize(_clean_vectors(queries)),
    )
    (n_vectors, max_vector_dim), (n_queries, max_query_dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (vectors, queries)
    )
    if not n_vectors or not n_queries:
        return empty_table(spark, _RESULT_SCHEMA)
    dimensions = max(max_vector_dim, max_query_dim)
    quantizer = spark.sparkContext.broadcast(
        _fit_quantizer(vectors, n_vectors, dimensions, settings)
    )
    indexed = materialize(_assign_inverted_lists(vectors, quantizer))
    list_sizes = np.zeros(len(quantizer.value.centroids), dtype=np.int64)
    for list_id, size in indexed.groupBy("list").count().collect():
        list_sizes[list_id] = size
    n_probes = _estimate_probe_count(
        indexed,
        _sample_vectors(queries, settings.trial_queries),
        quantizer,
        k,
        settings.recall,
    )

    max_rows = max(1, VALUES_PER_TILE // dimensions)
    tile_rows = min(max_rows, ceil(n_vectors / task_slots(spark)))
    n_query_blocks = ceil(n_queries / max_rows)
    position = F.lit(lengths_to_offsets(list_sizes))[F.col("list")] + F.pmod(
        F.xxhash64("vec_id"), F.lit(list_sizes)[F.col("list")]
    )
    block_ids = F.expr(f"explode(sequence(0L, {n_query_blocks - 1}))")
    tiled = indexed.withColumns(
        {"tile": F.floor(position / tile_rows), "block": block_ids}
    )
    routed = _route_queries(queries, quantizer, list_sizes, tile_rows, n_probes, k)
    routed = routed.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_query_blocks))

    def search(tile_queries: pa.Table, tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile_queries, tile, quantizer.value, k, settings.significance
        )

    candidates = routed.groupBy("tile", "block").cogroup(tiled.groupBy("tile", "block"))
    candidates = candidates.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    return top_k_per_group(candidates, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_valid_embedding())
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _sample_vectors(vectors: DataFrame, rows: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(rows).toArrow()


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, ROWS_PER_BATCH)
            for start in range(0, len(batch), ROWS_PER_BATCH)
        )


def _fit_quantizer(
    vectors: DataFrame, n_vectors: int, dimensions: int, settings: SearchSettings
) -> _Quantizer:
    sample = to_padded_matrix(
        _sample_vectors(vectors, settings.sample_rows)["embedding"], dimensions
    )
    rotation, _ = np.linalg.qr(
        np.random.default_rng(settings.seed).normal(size=(dimensions, dimensions))
    )
    center = np.median(sample, axis=0)
    points = (sample - center) @ rotation
    centroids = points[: max(1, min(isqrt(n_vectors), len(points) // 16))].copy()
    batches = np.array_split(points, ceil(len(points) / ROWS_PER_BATCH))
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        for cluster_id, members in group_indices_by_key(assignments):
            centroids[cluster_id] = points[members].mean(axis=0)
    return _Quantizer(center, rotation, centroids)


def _assign_inverted_lists(vectors: DataFrame, quantizer: Broadcast) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield batch.append_column(
                "list",
                pa.array(
                    quantizer.value.list_distances(batch).argmin(axis=1), pa.int32()
                ),
            )

    return vectors.mapInArrow(assign, f"{vectors.schema.toDDL()}, list int")


def _estimate_probe_count(
    indexed: DataFrame,
    trial_queries: pa.Table,
    quantizer: Broadcast,
    k: int,
    recall: float,
) -> int:
    """Return the number of nearest lists the trial queries must probe to reach the target ``recall``."""
    query_ids = np.asarray(trial_queries["vec_id"])
    query_points = quantizer.value.read(trial_queries)[1]

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_distances = np.full((len(query_ids), k), np.inf)
        list_ids = np.zeros((len(query_ids), k), dtype=np.int32)
        for batch in _split_batches(batches):
            distances = squared_distances(query_points, quantizer.value.read(batch)[1])
            distances[query_ids[:, None] == np.asarray(batch["vec_id"])] = np.inf
            top_distances = np.hstack([top_distances, distances])
            list_ids = np.hstack(
                [list_ids, np.broadcast_to(batch["list"], distances.shape)]
            )
            nearest = np.argpartition(top_distances, k - 1, axis=1)[:, :k]
            top_distances = np.take_along_axis(top_distances, nearest, axis=1)
            list_ids = np.take_along_axis(list_ids, nearest, axis=1)
        is_valid = np.isfinite(top_distances)
        yield pa.record_batch(
            {
                "query": np.nonzero(is_valid)[0],
                "list": list_ids[is_valid],
                "distance": top_distances[is_valid],
            }
        )

    candidates = indexed.mapInArrow(
        brute_force_search, "query long, list int, distance double"
    )
    ground_truth = top_k_per_group(
        candidates, ["query"], ["distance", "list"], k
    ).toArrow()
    list_ranks = (
        quantizer.value.list_distances(trial_queries)
        .argsort(axis=1, kind="stable")
        .argsort(axis=1)
    )
    required_ranks = list_ranks[
        np.asarray(ground_truth["query"]), np.asarray(ground_truth["list"])
    ]
    return (
        1 + int(np.quantile(required_ranks, recall, method="higher"))
        if len(required_ranks)
        else 1
    )


def _route_queries(
    queries: DataFrame,
    quantizer: Broadcast,
    list_sizes: np.ndarray,
    tile_rows: int,
    n_probes: int,
    k: int,
) -> DataFrame:
    """Return one row per query and ``tile`` to search, with the ``lists`` to probe in that tile, nearest first."""
    offsets = lengths_to_offsets(list_sizes)
    first_tile = offsets[:-1] // tile_rows
    tiles_spanned = np.where(
        list_sizes > 0, (offsets[1:] - 1) // tile_rows - first_tile + 1, 0
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            for row_index, list_ids in enumerate(
                quantizer.value.list_distances(batch).argsort(axis=1, kind="stable")
            ):
                list_ids = list_ids[
                    : max(
                        n_probes,
                        1 + np.searchsorted(np.cumsum(list_sizes[list_ids]), k + 1),
                    )
                ]
                tiles = concat_ranges(first_tile[list_ids], tiles_spanned[list_ids])
                order = np.argsort(tiles, kind="stable")
                starts, lengths = find_equal_runs(tiles[order])
                replicas = batch.take(np.full(len(starts), row_index)).append_column(
                    "tile", pa.array(tiles[order[starts]])
                )
                lists_by_tile = np.repeat(list_ids, tiles_spanned[list_ids])[order]
                yield replicas.append_column(
                    "lists", to_lists(pa.array(lists_by_tile), lengths)
                )

    return queries.mapInArrow(
        route, f"{queries.schema.toDDL()}, tile long, lists array<long>"
    )


def _search_tile(
    tile_queries: pa.Table,
    tile: pa.Table,
    quantizer: _Quantizer,
    k: int,
    significance: float,
) -> pa.Table:
    """Search one tile, scanning each query's nearest list first to get a tight pruning bound for the remaining lists."""
    tile = tile.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    queries, vectors = (
        ColumnBlocks(np.asarray(table["vec_id"]), *quantizer.read(table))
        for table in (tile_queries, tile)
    )
    top_k = TopKNeighbors(queries, k, significance)
    n_lists = len(quantizer.centroids)
    lengths = np.asarray(pc.list_value_length(tile_queries["lists"]))
    is_second_pass = concat_ranges(np.zeros_like(lengths), lengths) > 0
    query_indices = lengths_to_segment_ids(lengths)
    offsets = np.searchsorted(np.asarray(tile["list"]), np.arange(n_lists + 1))
    for scan_key, probe_indices in group_indices_by_key(
        np.asarray(pc.list_flatten(tile_queries["lists"])) + n_lists * is_second_pass
    ):
        list_id = scan_key % n_lists
        top_k.scan(
            query_indices[probe_indices],
            vectors,
            np.arange(offsets[list_id], offsets[list_id + 1]),
        )
    is_valid = np.isfinite(top_k.distances)
    query_ids = queries.ids[np.nonzero(is_valid)[0]]
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": top_k.ids[is_valid],
            "score": top_k.distances[is_valid],
        }
    )
