"""Near-duplicate embedding detection using E8 lattice hashing (after Jégou and others 2008)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import lengths_to_offsets
from matinee.llm.arrays import slice_by_size, mix64
from matinee.llm.buckets import assign_blocks, cross_tiles, explode_buckets
from matinee.llm.components import connected_components, local_connected_components
from matinee.llm.lattice import NEIGHBOUR_OFFSETS, decode, boundary_proximity
from matinee.llm.sizing import estimate_task_count
from matinee.llm.vectors import is_valid_embedding, to_padded_matrix, normalize_rows
from matinee.operators.joins import lookup_join
from matinee.sources.tables import materialize

BLOCK_VECTORS = 512
VECTORS_PER_BATCH = 4096


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe locality-sensitive hashing (LSH) on the E8 lattice.

    In each of ``tables`` hash tables, a vector is projected to ``8 * lattices`` dimensions, shifted and decoded. It is
    assigned to its own cell and to the ``probes`` neighbouring cells with the closest boundaries. Projections are
    scaled so that a pair at the similarity threshold is ``spread`` apart per dimension. With the defaults, about 1 in
    100,000 such pairs shares no cell, and closer pairs are missed far less often.
    """

    tables: int = 12
    lattices: int = 3
    probes: int = 7
    spread: float = 0.15
    seed: int = 0

    @property
    def cells_per_vector(self) -> int:
        return self.tables * (1 + self.probes)

    def cells(self, unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return one row of 64-bit cell ids per unit vector."""
        rng = np.random.default_rng(self.seed)
        width = 8 * self.lattices
        scale = self.spread / np.sqrt(max(2 - 2 * min_cosine, 1e-12))
        cell_ids = []
        for _ in range(self.tables):
            projection = rng.normal(0, scale, (unit_vectors.shape[1], width))
            shift = rng.uniform(0, 2, width)
            points = (unit_vectors @ projection + shift).reshape(-1, 8)
            decoded = decode(points)
            # A cell id is linear in its lattice point, so each neighbour's id differs by a known delta.
            coefficients = rng.integers(1 << 63, size=width + 1)
            deltas = (coefficients[:-1].reshape(-1, 8) @ NEIGHBOUR_OFFSETS.T).ravel()
            base_ids = (
                decoded.reshape(-1, width) @ coefficients[:-1, None] + coefficients[-1]
            )
            proximity = boundary_proximity(points, decoded).reshape(
                len(unit_vectors), len(deltas)
            )
            cell_ids += [
                base_ids,
                base_ids
                + deltas[
                    np.argpartition(-proximity, self.probes, axis=1)[:, : self.probes]
                ],
            ]
        return np.hstack(cell_ids).view(np.uint64)


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    hasher: LatticeHash = LatticeHash(),
) -> DataFrame:
    """Link vectors that share a hash cell and have a double-precision cosine similarity of at least ``min_cosine``.

    Returns each ``vec_id`` with ``n_links``, the minimum id in its connected component (``component_id``) and whether
    it has that id (``kept``). If ``within`` is set, only rows with the same non-null value in that column are compared.
    Identical vectors are deduplicated first and links are counted per tile, so a large group of duplicates is never
    expanded into pairs.

    Null vectors, zero vectors and vectors with null or non-finite elements get no links. Shorter vectors are
    zero-padded. Rows with the same id are reduced to the maximum vector. Rows with a null id are dropped.
    """
    scope = F.lit("") if within is None else F.col(within).cast("string")
    content = F.when(
        is_valid_embedding() & scope.isNotNull(),
        F.struct(scope.alias("scope"), "embedding"),
    )
    rows = vectors.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.max(content).alias("content")
    )
    n_tasks = estimate_task_count(vectors)
    digest = F.unhex(F.sha2(F.to_json("content"), 256))
    rows = materialize(
        rows.filter("id IS NOT NULL").withColumn("digest", digest).coalesce(n_tasks)
    )
    dedup_aggs = [
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.any_value("content").alias("content"),
    ]
    deduped = materialize(
        rows.dropna().groupBy("digest").agg(*dedup_aggs).coalesce(n_tasks)
    )

    edges = materialize(
        _find_similar_links(
            deduped.select("id", "copies", "content.*"), min_cosine, hasher, n_tasks
        )
    )
    link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    groups = deduped.join(link_counts, "id", "left").join(
        connected_components(edges), "id", "left"
    )
    links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")
    groups = materialize(
        groups.select(
            "digest", links, F.coalesce("component", "id").alias("least")
        ).coalesce(n_tasks)
    )
    component = F.coalesce("least", "id")
    return lookup_join(rows.drop("content"), groups, "digest", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def _find_similar_links(
    deduped: DataFrame, min_cosine: float, hasher: LatticeHash, n_tasks: int
) -> DataFrame:
    """Return one row per linked vector and tile, with its link count (``links``) and component root (``other``)."""
    dimensions = deduped.agg(F.max(F.size("embedding"))).first()[0]

    def compute_bucket_keys(rows: pa.Table) -> np.ndarray:
        cells = hasher.cells(
            normalize_rows(to_padded_matrix(rows["embedding"], dimensions)), min_cosine
        )
        return mix64(cells ^ np.asarray(rows["scope"]).view(np.uint64)[:, None])

    weight = F.lit(1).cast("long").alias("weight")
    hashed = deduped.select(
        "id", weight, F.xxhash64("scope").alias("scope"), "embedding"
    )
    blocks = assign_blocks(
        hashed, compute_bucket_keys, hasher.cells_per_vector, BLOCK_VECTORS, n_tasks
    )
    candidates = materialize(
        deduped.join(blocks.drop("buckets"), "id").coalesce(n_tasks)
    )
    diagonal_members = candidates.withColumns(
        dict.fromkeys(["low", "high"], F.col("block"))
    )
    cells = (
        explode_buckets(blocks)
        .groupBy("bucket", "block")
        .agg(F.collect_list("id").alias("ids"))
    )
    cross_tile_ids = cross_tiles(
        materialize(cells.coalesce(n_tasks)).withColumn("open_ids", F.col("ids"))
    )
    members = diagonal_members.unionByName(
        lookup_join(cross_tile_ids, candidates, "id")
    )
    side_flags = [
        (F.col("block") == F.col(side)).alias(side) for side in ("low", "high")
    ]
    tiles = members.groupBy("low", "high").agg(
        F.sort_array(
            F.collect_list(F.struct("id", "copies", "scope", *side_flags, "embedding"))
        ).alias("members")
    )
    verify = partial(_verify_candidates, min_cosine=min_cosine, dimensions=dimensions)
    return (
        tiles.select("members")
        .coalesce(n_tasks)
        .mapInArrow(verify, "id long, other long, links long")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], min_cosine: float, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Compare the low and high blocks of each tile. A pair belongs to only one tile, so no link is counted twice."""
    for batch in batches:
        sizes = np.asarray(pc.list_value_length(batch["members"]))
        for chunk in slice_by_size(sizes, VECTORS_PER_BATCH):
            ids, copies, scopes, low, high, embeddings = (
                batch["members"][chunk].flatten().flatten()
            )
            copies, scopes, low, high = map(
                np.asarray, (copies, scopes.dictionary_encode().indices, low, high)
            )
            unit_vectors = normalize_rows(to_padded_matrix(embeddings, dimensions))
            roots = np.arange(len(ids))
            links = np.zeros(len(ids), dtype=np.int64)
            for start, size in zip(lengths_to_offsets(sizes[chunk]), sizes[chunk]):
                left, right = (
                    start + np.flatnonzero(side[start : start + size])
                    for side in (low, high)
                )
                src, dst = np.nonzero(
                    unit_vectors[left] @ unit_vectors[right].T >= min_cosine
                )
                src, dst = left[src], right[dst]
                is_valid_pair = (scopes[src] == scopes[dst]) & (
                    (src < dst) | ~high[src]
                )
                src, dst = src[is_valid_pair], dst[is_valid_pair]
                np.add.at(links, src, copies[dst])
                np.add.at(links, dst, copies[src])
                roots[start : start + size] = start + local_connected_components(
                    size, src - start, dst - start
                )
            yield pa.record_batch(
                {"id": ids, "other": ids.take(roots), "links": links}
            ).filter(links > 0)
