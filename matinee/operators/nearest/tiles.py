"""Top-k search that scores queries against targets in tiles of bounded size.

Spark matches queries to candidate targets and partitions them into tiles. Each task scores one tile with NumPy and
emits only the top ``k`` per query, so pairs are never materialized as rows. Queries and targets have an ``id``, their
vector values in ``vec``, and any other columns their scorer needs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import cogroup_tiles, lookup_join, anti_join
from matinee.operators.nearest.selection import (
    TopKBuffer,
    Scorer,
    top_k_in_tile,
    merge_neighbor_lists,
)
from matinee.operators.packs import PACKS_SCHEMA, Tiles, serialize_pack, stored_packs
from matinee.operators.ranking import top_k_per_group
from matinee.session import run_concurrently, task_slots
from matinee.sources.tables import materialize

# Tile capacity: number of queries, number of targets, and number of vector values on either side.
TILE_QUERIES = 10_000
TILE_TARGETS = 20_000
TILE_VALUES = 2_560_000
# Larger target sets are streamed to the queries in packs. Each task reads at most one section of the targets.
PACK_TARGETS = 1_024
SECTION_TARGETS = 4_000_000
MAX_UNPRUNED_DUPLICATES = 200

_NEIGHBOR_LISTS_SCHEMA = "id BIGINT, neighbors ARRAY<BIGINT>, scores ARRAY<DOUBLE>"

# Scans a stream of target packs and updates the top-k buffer of a tile's queries.
ScanFn = Callable[[TopKBuffer, Iterator[pa.Table]], None]


@dataclass(frozen=True)
class TopKSearch:
    """A search for each query's ``k`` highest-scoring targets, with ties broken by the lower id.

    If ``cosines`` is true, scores are compared at a fixed decimal precision and clipped to [-1, 1]. In methods that
    accept it, ``excluded`` holds the pairs of query ``id`` and ``target_id`` that must not be returned.
    """

    scorer: Scorer
    k: int
    cosines: bool = True

    def everywhere(
        self, queries: DataFrame, targets: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Find neighbours of materialized ``queries`` by brute force over ``targets``, which must fit in one tile."""
        num_tiles = max(
            task_slots(queries.sparkSession),
            queries.agg(_tiles_needed(TILE_QUERIES)).first()[0],
        )
        if excluded is not None:
            queries = _with_excluded_ids(queries, excluded, targets)
        queries = queries.selectExpr(
            "*", "0 AS part", f"pmod(hash(id), {num_tiles}) AS tile"
        )
        all_tiles_expr = f"explode(sequence(0, {num_tiles - 1})) AS tile"
        return self._score(
            queries,
            _repartition_for_replication(targets, num_tiles).selectExpr(
                "*", "0 AS part", all_tiles_expr
            ),
            num_tiles,
        )

    def in_passing(
        self,
        scan_fn: ScanFn,
        queries: DataFrame,
        targets: DataFrame,
        excluded: DataFrame | None = None,
        passes: int = 1,
    ) -> DataFrame:
        """Find neighbours by streaming any number of ``targets`` to each tile of ``queries``, ``passes`` times.

        Both inputs must be materialized. Each pack holds targets from one ``cell`` with similar ``length`` (``radius``
        for cosines), if that column exists. Tiles share the packs and keep their top-k lists until the scan ends, so
        neither replicated targets nor per-cell lists are written.
        """
        spark = queries.sparkSession
        k = self.k
        cosines = self.cosines
        (num_query_tiles,), (num_targets, num_blocks) = run_concurrently(
            spark,
            queries.agg(_tiles_needed(TILE_QUERIES)).first,
            targets.agg(F.count("*"), _tiles_needed(TILE_TARGETS)).first,
        )
        num_tiles = max(task_slots(spark), num_query_tiles)
        num_sections = max(1, ceil(num_targets / SECTION_TARGETS))
        sort_col = "radius" if cosines else "length"
        sort_keys = [
            "cell",
            *(
                [F.asc(sort_col) if cosines else F.desc(sort_col)]
                if sort_col in targets.columns
                else []
            ),
            "id",
        ]

        def search_tile(
            tile_queries: pa.Table, packs: Iterator[pa.Table]
        ) -> Iterator[pa.Table]:
            top_k = TopKBuffer(tile_queries, k, cosines)
            scan_fn(top_k, packs)
            return top_k.lists()

        def search_section(section_id: int) -> DataFrame:
            section = targets.filter(f"pmod(hash(id), {num_sections}) = {section_id}")
            section_queries = (
                queries
                if excluded is None
                else _with_excluded_ids(queries, excluded, section)
            )
            sorted_targets = section.repartitionByRange(
                max(1, num_blocks // num_sections), *sort_keys
            ).sortWithinPartitions(*sort_keys)
            query_tiles, packs = run_concurrently(
                spark,
                partial(
                    Tiles.of,
                    section_queries.withColumn("tile", F.pmod(F.hash("id"), num_tiles)),
                    num_tiles,
                ),
                partial(
                    stored_packs, sorted_targets.mapInArrow(_pack_cells, PACKS_SCHEMA)
                ),
            )
            stream = reduce(DataFrame.union, [packs] * passes)
            return reduce(
                DataFrame.union,
                (
                    Tiles([group]).meet(stream, search_tile, _NEIGHBOR_LISTS_SCHEMA)
                    for group in query_tiles.crews
                ),
            )

        neighbor_lists = reduce(
            DataFrame.union, map(search_section, range(num_sections))
        )
        return (
            neighbor_lists
            if num_sections == 1
            else self._merge(neighbor_lists, num_tiles)
        )

    def in_cells(
        self, probes: DataFrame, members: DataFrame, found: DataFrame | None = None
    ) -> DataFrame:
        """Find each query's neighbours in the cells it probes, merging in any earlier results from ``found``.

        ``probes`` and ``members`` are queries and targets with a ``cell`` column. Both are read twice. A large cell is
        split into parts, one per shard of probes and block of members, and small parts share a tile.
        """
        probe_sizes = probes.groupBy("cell").agg(
            _tiles_needed(TILE_QUERIES).alias("shards"),
            _fractional_tile_count(TILE_QUERIES).alias("asked"),
        )
        member_sizes = members.groupBy("cell").agg(
            _tiles_needed(TILE_TARGETS).alias("blocks"),
            _fractional_tile_count(TILE_TARGETS).alias("held"),
        )
        cell_sizes = materialize(probe_sizes.join(member_sizes, "cell"))
        total_load = cell_sizes.selectExpr(
            "coalesce(sum(asked * blocks + held * shards), 0)"
        ).first()[0]
        num_tiles = max(task_slots(probes.sparkSession), ceil(total_load))

        members_with_block = lookup_join(members, cell_sizes, "cell").withColumn(
            "block", F.expr("pmod(hash(id), blocks)")
        )
        targets = _repartition_for_replication(
            members_with_block, num_tiles
        ).selectExpr(
            *members.columns, "block", "explode(sequence(0, shards - 1)) AS shard"
        )
        queries = lookup_join(probes, cell_sizes, "cell").selectExpr(
            *probes.columns,
            "pmod(hash(id), shards) AS shard",
            "explode(sequence(0, blocks - 1)) AS block",
        )
        part_key = F.concat_ws(" ", "shard", "block", "cell")
        partition_cols = {"part": part_key, "tile": F.pmod(F.hash(part_key), num_tiles)}
        partial_lists = self._score(
            queries.withColumns(partition_cols),
            targets.withColumns(partition_cols),
            num_tiles,
        )
        return self._merge(
            partial_lists if found is None else partial_lists.unionByName(found),
            num_tiles,
        )

    def _merge(self, partial_lists: DataFrame, num_tiles: int) -> DataFrame:
        k, cosines = self.k, self.cosines
        by_query = partial_lists.repartition(num_tiles, "id").sortWithinPartitions("id")
        return by_query.mapInArrow(
            lambda batches: merge_neighbor_lists(batches, k, cosines),
            _NEIGHBOR_LISTS_SCHEMA,
        )

    def _score(
        self, queries: DataFrame, targets: DataFrame, num_tiles: int
    ) -> DataFrame:
        scorer = self.scorer
        k = self.k
        cosines = self.cosines
        return cogroup_tiles(queries, targets, num_tiles).applyInArrow(
            lambda left, right: top_k_in_tile(left, right, scorer, k, cosines),
            _NEIGHBOR_LISTS_SCHEMA,
        )


# Finds the neighbour lists of queries among targets without scoring every pair.
SearchStrategy = Callable[[TopKSearch, DataFrame, DataFrame], DataFrame]
# Takes a DataFrame of seed ids, which may contain duplicates, and a list length; returns the seeds' neighbour lists.
NeighborsFn = Callable[[DataFrame, int], DataFrame]


def fits_one_tile(targets: DataFrame) -> bool:
    """Return whether the targets fit in one tile, as ``TopKSearch.everywhere`` requires."""
    return targets.agg(_tiles_needed(TILE_TARGETS)).first()[0] <= 1


def find_nearest_neighbors(
    vectors: DataFrame,
    seeds: DataFrame | None,
    k: int,
    scorer: Scorer,
    route: SearchStrategy | None,
) -> DataFrame:
    """Find the ``k`` nearest neighbours in materialized ``vectors`` for each ``id`` in ``seeds``, excluding itself.

    If ``seeds`` is None, every vector is a query. If ``route`` is None, the vectors must fit in one tile.
    """
    search = TopKSearch(scorer, k + 1)
    queries = (
        vectors
        if seeds is None
        else materialize(vectors.join(materialize(seeds.distinct()), "id", "left_semi"))
    )
    neighbor_lists = (
        search.everywhere(queries, vectors)
        if route is None
        else route(search, queries, vectors)
    )
    # Each list has one extra entry. Drop the query itself if present, otherwise the last entry.
    drop_position_expr = (
        f"int(coalesce(nullif(array_position(neighbors, id), 0), {k + 1})) AS spare"
    )
    trim_template = (
        "concat(slice({0}, 1, spare - 1), slice({0}, spare + 1, size({0}))) AS {0}"
    )
    return neighbor_lists.selectExpr("*", drop_position_expr).selectExpr(
        "id", trim_template.format("neighbors"), trim_template.format("scores")
    )


def flatten(
    neighbor_lists: DataFrame, query: str, target: str, score: str
) -> DataFrame:
    """Explode neighbour lists into rows with a 1-based ``rank``, using the given column names."""
    return neighbor_lists.selectExpr(
        "id", "posexplode(arrays_zip(neighbors, scores)) AS (place, entry)"
    ).selectExpr(
        f"id AS {query}",
        "place + 1 AS rank",
        f"entry.neighbors AS {target}",
        f"entry.scores AS {score}",
    )


def prune_duplicate_targets(targets: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k`` lowest ids in each large group of duplicate targets, as no others can rank in a top ``k``.

    The input must be materialized, and so is the result.
    """
    vector_cols = [column for column in targets.columns if column != "id"]
    hashed = targets.withColumn("hash", F.xxhash64(*vector_cols))
    frequent_hashes = materialize(
        hashed.groupBy("hash")
        .count()
        .filter(f"count > {max(k, MAX_UNPRUNED_DUPLICATES)}")
    )
    if frequent_hashes.isEmpty():
        return targets
    top_duplicates = top_k_per_group(
        lookup_join(hashed, frequent_hashes, "hash", "left_semi"),
        ["hash", *vector_cols],
        ["id"],
        k,
    )
    pruned_targets = lookup_join(
        hashed, frequent_hashes, "hash", "left_anti"
    ).unionByName(top_duplicates.drop("rank"))
    return materialize(pruned_targets.select(*targets.columns))


def folding_copies(
    route: SearchStrategy, search: TopKSearch, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    """Run ``route``, deduplicating first if there are large groups of identical vectors.

    No strategy can avoid comparing identical vectors with each other. Each distinct query is therefore searched once,
    and each distinct target keeps its ``k`` lowest ids, the only ones that can appear in a neighbour list.
    """
    vector_cols = [column for column in targets.columns if column != "id"]
    hashed = targets.withColumn("hash", F.xxhash64(*vector_cols))
    if (
        hashed.groupBy("hash")
        .count()
        .filter(f"count > {MAX_UNPRUNED_DUPLICATES}")
        .isEmpty()
    ):
        return route(search, queries, targets)
    distinct_queries, pruned_targets = run_concurrently(
        targets.sparkSession,
        lambda: materialize(queries.groupBy(*vector_cols).agg(F.min("id").alias("id"))),
        lambda: materialize(
            top_k_per_group(hashed, ["hash", *vector_cols], ["id"], search.k).select(
                *targets.columns
            )
        ),
    )
    neighbor_lists = materialize(
        route(search, distinct_queries, pruned_targets).withColumnRenamed(
            "id", "original"
        )
    )
    id_mapping = lookup_join(
        queries, distinct_queries.withColumnRenamed("id", "original"), vector_cols
    ).select("id", "original")
    return lookup_join(id_mapping, neighbor_lists, "original").drop("original")


def _fractional_tile_count(rows_per_tile: int) -> Column:
    """Return an aggregate expression for the fractional number of tiles a group of vectors fills."""
    return F.expr(
        f"greatest(count(*) / {rows_per_tile}, sum(size(vec)) / {TILE_VALUES})"
    )


def _tiles_needed(rows_per_tile: int) -> Column:
    return F.ceil(_fractional_tile_count(rows_per_tile)).cast("int")


def _repartition_for_replication(targets: DataFrame, num_tiles: int) -> DataFrame:
    """Repartition targets bound for many tiles, so the few tasks that read them do not do all the replication."""
    return (
        targets.repartition(num_tiles, "id")
        if num_tiles > task_slots(targets.sparkSession)
        else targets
    )


def _with_excluded_ids(
    queries: DataFrame, excluded: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add each query's set of excluded ids, restricted to one tile or section of targets to bound its size."""
    excluded_ids = materialize(excluded.select("target_id").distinct())
    unmatched_ids = materialize(
        excluded_ids.join(
            targets.selectExpr("id AS target_id"), "target_id", "left_anti"
        )
    )
    matched_exclusions = anti_join(
        excluded.select("id", "target_id"), unmatched_ids, "target_id"
    )
    exclusion_sets = matched_exclusions.groupBy("id").agg(
        F.collect_set("target_id").alias("excluded")
    )
    return queries.join(exclusion_sets, "id", "left")


def _pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell_start, cell_end in pairwise(
            [0, *pc.run_end_encode(batch["cell"]).run_ends.to_pylist()]
        ):
            for start in range(cell_start, cell_end, PACK_TARGETS):
                yield from serialize_pack(
                    batch[start : min(cell_end, start + PACK_TARGETS)].sort_by("id"), 0
                ).to_batches()
