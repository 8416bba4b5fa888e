"""Exact and approximate nearest-neighbor search over dense vectors in materialized (``id``, ``vec``) tables."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, isqrt, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import to_matrix, to_vectors
from matinee.operators.joins import lookup_join
from matinee.operators.nearest import tiles
from matinee.operators.nearest.bounds import within_cone, within_sketch
from matinee.operators.nearest.cells import (
    CellStats,
    group_queries_by_cell,
    quantized_upper_bounds,
    select_probe_cells,
    partition,
)
from matinee.operators.nearest.selection import (
    SCORES_PER_STEP,
    SCORE_TOLERANCE,
    TopKBuffer,
    ScoreRows,
)
from matinee.operators.nearest.tiles import (
    TopKSearch,
    fits_one_tile,
    folding_copies,
    find_nearest_neighbors,
    prune_duplicate_targets,
)
from matinee.sources.tables import materialize

CELLS_PER_TILE = 8
# Capped because an exact search keeps one upper bound in memory per cell for each query in a tile.
MAX_EXACT_SEARCH_CELLS = 512
SHORTLIST_FACTOR = 10


def normalize_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """L2-normalize vectors, dropping empty and non-finite ones. Zero vectors are left unchanged."""
    is_finite = f"forall({vector_column}, x -> abs(x) < double('infinity'))"
    valid_df = df.filter(f"size({vector_column}) > 0 AND {is_finite}").selectExpr(
        f"{id_column} AS id", f"CAST({vector_column} AS ARRAY<DOUBLE>) AS vec"
    )
    with_norms = valid_df.selectExpr(
        "*", "sqrt(aggregate(vec, 0D, (total, x) -> total + x * x)) AS length"
    )
    return with_norms.selectExpr(
        "id", "if(length = 0, vec, transform(vec, x -> x / length)) AS vec"
    )


@dataclass(frozen=True)
class CellIndex:
    """An inverted file (IVF) index that groups vectors into k-means cells so that queries can skip whole cells."""

    cells: CellStats
    members: DataFrame

    @classmethod
    def of(
        cls, vectors: DataFrame, cell_count_fn: Callable[[int], int] | None = None
    ) -> "CellIndex":
        """Build an index from a non-empty, materialized table of vectors, by default with a few cells per tile."""
        return cls(*partition(vectors, cell_count_fn or _exact_search_cell_count))

    def search_promising(
        self, search: TopKSearch, queries: DataFrame, looks: int
    ) -> DataFrame:
        """Probe each query's ``looks`` highest-scoring cells, and more if those contain too few vectors."""
        return search.in_passing(
            partial(_scan_probed_cells, self.cells, looks), queries, self.members
        )

    def search_exactly(
        self, search: TopKSearch, queries: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Probe each query's highest-scoring cell first, then only the cells that could still improve its top k."""
        return search.in_passing(
            partial(_scan_cells_exact, self.cells),
            queries,
            self.members,
            excluded,
            passes=2,
        )


@dataclass(frozen=True)
class DenseIndex:
    """A reusable index for exact search. Targets that fit in one tile are not partitioned into cells."""

    targets: DataFrame
    in_cells: CellIndex | None

    @classmethod
    def of(cls, targets: DataFrame) -> "DenseIndex":
        """Build an index from a materialized table of vectors."""
        return cls(targets, None if fits_one_tile(targets) else CellIndex.of(targets))

    def best_matches(
        self, queries: DataFrame, k: int, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return the exact top ``k`` targets by dot product for each query, skipping its ``excluded`` targets."""
        search = TopKSearch(_make_dense_scorer, k, cosines=False)
        if self.in_cells is None:
            return search.everywhere(queries, self.targets, excluded)
        return self.in_cells.search_exactly(search, queries, excluded)


def approximate_top_k_matches(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    shortlist_factor: int = SHORTLIST_FACTOR,
) -> DataFrame:
    """Return the approximate top ``k`` targets, with exact scores, for each query in a large query set.

    Queries with similar directions rank targets similarly, so they are clustered by direction. Each centroid
    retrieves a shortlist of ``k * shortlist_factor`` candidates, and each query reranks only its cluster's shortlist.
    """
    search = TopKSearch(_make_dense_scorer, k, cosines=False)
    if queries.isEmpty():
        return search.everywhere(queries, targets.limit(0))
    cells, assignments = partition(
        materialize(normalize_vectors(queries, "id", "vec")), isqrt
    )
    centers = pa.table(
        {"id": np.arange(len(cells.centers)), "vec": to_vectors(cells.centers)}
    )
    index = DenseIndex.of(targets)
    shortlists = index.best_matches(
        queries.sparkSession.createDataFrame(centers), shortlist_factor * k
    )
    candidates = lookup_join(
        shortlists.selectExpr("id AS cell", "explode(neighbors) AS id"), targets, "id"
    )
    return search.in_cells(
        materialize(queries.join(assignments.select("id", "cell"), "id")),
        materialize(candidates),
    )


def cosine_neighbors(vectors: DataFrame, seeds: DataFrame | None, k: int) -> DataFrame:
    """Return the exact ``k`` nearest neighbors of each seed, or of every vector if ``seeds`` is None.

    ``vectors`` must be unit vectors of the same dimension. A vector is never its own neighbor.
    """
    return find_nearest_neighbors(
        vectors,
        seeds,
        k,
        _make_dense_scorer,
        None if fits_one_tile(vectors) else _search_cells_exact,
    )


def approximate_cosine_neighbors(
    vectors: DataFrame,
    seeds: DataFrame | None,
    k: int,
    cells: int | None = None,
    looks: int | None = None,
) -> DataFrame:
    """Approximate ``cosine_neighbors`` by probing only ``looks`` out of ``cells`` cells per query.

    For n vectors, the default is to probe log2(n) out of sqrt(n) cells. Scores are exact cosine similarities.
    """
    strategy = partial(folding_copies, partial(_search_probed_cells, cells, looks))
    return find_nearest_neighbors(vectors, seeds, k, _make_dense_scorer, strategy)


def find_neighbors_by_dimension(
    vectors: DataFrame,
    k: int,
    find_neighbors: Callable[[DataFrame, None, int], DataFrame] = cosine_neighbors,
) -> DataFrame:
    """Find neighbors among unit vectors of mixed dimensions, comparing only vectors of the same dimension.

    The most common dimension, and any other with too many vectors for one tile, is searched separately. The rest
    share a single search with one cell per dimension.
    """
    dim_counts = vectors.groupBy(F.size("vec").alias("dims")).count()
    oversized_dims_sql = (
        f"collect_list(dims) FILTER (WHERE count > {tiles.TILE_TARGETS})"
    )
    distinct_dim_count, most_common_dim, oversized_dims = dim_counts.selectExpr(
        "count(*)", "max_by(dims, count)", oversized_dims_sql
    ).first()
    main_dims = sorted({most_common_dim, *oversized_dims} - {None})

    results = [
        find_neighbors(vectors.filter(f"size(vec) = {dims}"), None, k)
        for dims in main_dims
    ]
    if distinct_dim_count > len(main_dims) or not main_dims:
        strategy = partial(folding_copies, _search_per_dimension)
        results.append(
            find_nearest_neighbors(
                vectors.filter(~F.size("vec").isin(main_dims)),
                None,
                k,
                _make_dense_scorer,
                strategy,
            )
        )
    return reduce(DataFrame.unionByName, results)


def _search_per_dimension(
    search: TopKSearch, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    return search.in_cells(
        queries.withColumn("cell", F.size("vec")),
        targets.withColumn("cell", F.size("vec")),
    )


def _search_probed_cells(
    cells: int | None,
    looks: int | None,
    search: TopKSearch,
    queries: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    index = CellIndex.of(targets, lambda vector_count: cells or isqrt(vector_count))
    return index.search_promising(
        search, queries, looks or ceil(log2(index.cells.sizes.sum()))
    )


def _search_cells_exact(
    search: TopKSearch, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    return CellIndex.of(prune_duplicate_targets(targets, search.k)).search_exactly(
        search, queries
    )


def _exact_search_cell_count(vectors: int) -> int:
    return min(
        MAX_EXACT_SEARCH_CELLS, ceil(CELLS_PER_TILE * vectors / tiles.TILE_TARGETS)
    )


def _scan_probed_cells(
    cells: CellStats, looks: int, leaders: TopKBuffer, packs: Iterator[pa.Table]
) -> None:
    queries = to_matrix(leaders.queries["vec"])
    query_rows_by_cell = group_queries_by_cell(
        lambda chunk: select_probe_cells(chunk, cells, looks, leaders.k), queries, cells
    )
    for targets in packs:
        _update_top_k(
            leaders, queries, query_rows_by_cell[targets["cell"][0].as_py()], targets
        )


def _scan_cells_exact(
    cells: CellStats, leaders: TopKBuffer, packs: Iterator[pa.Table]
) -> None:
    """Scan the target blocks in ``packs``, each of which arrives twice.

    The first pass scores the queries that probe the block's cell first. The second scores any other query whose top k
    the block could still improve.
    """
    queries = to_matrix(leaders.queries["vec"])
    seen_blocks = set()
    first_pass_rows = group_queries_by_cell(
        lambda chunk: select_probe_cells(chunk, cells, 1, leaders.k), queries, cells
    )
    get_cell_bounds = quantized_upper_bounds(queries, cells)
    query_norms = np.linalg.norm(queries, axis=1)
    for targets in packs:
        cell = targets["cell"][0].as_py()
        first_id = targets["id"][0].as_py()
        query_rows = first_pass_rows[cell]
        if (cell, first_id) in seen_blocks:
            upper_bounds = np.minimum(
                get_cell_bounds(cell),
                query_norms
                * np.asarray(targets["length"]).max()
                * (1 + SCORE_TOLERANCE),
            )
            upper_bounds[query_rows] = -np.inf
            query_rows = np.flatnonzero(
                upper_bounds >= leaders.floors - SCORE_TOLERANCE
            )
        seen_blocks.add((cell, first_id))
        _update_top_k(leaders, queries, query_rows, targets)


def _update_top_k(
    leaders: TopKBuffer, queries: np.ndarray, query_rows: np.ndarray, targets: pa.Table
) -> None:
    if not len(query_rows):
        return
    target_ids = np.asarray(targets["id"])
    vectors = to_matrix(targets["vec"])
    for bound_filter in (within_cone, within_sketch):
        query_rows = query_rows[
            bound_filter(
                queries[query_rows],
                leaders.floors[query_rows] - SCORE_TOLERANCE,
                vectors,
            )
        ]
    chunk_size = max(1, SCORES_PER_STEP // max(len(target_ids), 2 * leaders.k))
    for chunk_rows in (
        query_rows[start : start + chunk_size]
        for start in range(0, len(query_rows), chunk_size)
    ):
        leaders.offer_all(chunk_rows, target_ids, queries[chunk_rows] @ vectors.T)


def _make_dense_scorer(queries: pa.Table, targets: pa.Table) -> ScoreRows:
    query_matrix = to_matrix(queries["vec"])
    target_matrix = to_matrix(targets["vec"])
    return (
        lambda query_rows, target_slice: query_matrix[query_rows]
        @ target_matrix[target_slice].T
    )
