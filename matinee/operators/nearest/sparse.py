"""Exact and approximate nearest-neighbour search over L2-normalized TF-IDF vectors.

A self-join on terms would pair every drama with every other. Two observations avoid that (the second is from
Anastasiu and Karypis, "L2AP", 2014). Near neighbours are mostly found among the few movies in which a shared term
has the highest weight. And the similarity of two movies is at most the product of their *prefix norms* (``reach``) at
their rarest shared term, where the prefix norm is the L2 norm of a vector over that term and all more frequent ones.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    lengths_to_offsets,
    index_in,
    concat_ranges,
    split_by_budget,
)
from matinee.operators.joins import spread
from matinee.operators.nearest.selection import (
    SCORES_PER_STEP,
    SCORE_TOLERANCE,
    TopKBuffer,
    ScoreRows,
)
from matinee.operators.nearest.tiles import (
    SearchStrategy,
    TopKSearch,
    fits_one_tile,
    folding_copies,
    find_nearest_neighbors,
    prune_duplicate_targets,
)
from matinee.operators.packs import coalesce_tables
from matinee.operators.ranking import top_k_per_group
from matinee.sources.tables import materialize

CHAMPIONS_PER_TERM = 500
MAX_INDEXED_ROW_TERMS = 512
# The exact search indexes this many bytes of targets at a time.
BLOCK_BYTES = 12 << 20
# Cost of one query term relative to one target term, used to size scoring batches.
QUERY_TERM_COST = 400
BOUNDS_PER_STEP = 100_000

_UPPER_BOUND_TOLERANCE = 1e-6


class _Entries(NamedTuple):
    """Sparse vectors in CSR layout: each row's offset and length, and each entry's term, weight and prefix norm."""

    starts: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    reaches: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table, vocabulary: pa.Array) -> "_Entries":
        lengths = np.asarray(pc.list_value_length(vectors["terms"]), dtype=np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        weights = np.asarray(pc.list_flatten(vectors["vec"]))
        cum_squares = np.append(0, np.cumsum(weights**2))
        prefix_norms = np.sqrt(
            cum_squares[1:]
            - cum_squares[starts].repeat(lengths)
            + _UPPER_BOUND_TOLERANCE
        )
        return cls(
            starts,
            lengths,
            index_in(pc.list_flatten(vectors["terms"]), vocabulary),
            weights,
            prefix_norms,
        )


class _Outlines(NamedTuple):
    """Per-entry inputs to the score bound: the weight, and the L2 norm and 64-bit mask of the row's more frequent terms."""

    weights: np.ndarray
    rests: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, entries: _Entries) -> "_Outlines":
        bitmasks = np.zeros_like(entries.terms)
        rows = np.arange(len(entries.lengths))
        for position in range(1, entries.lengths.max()):
            rows = rows[entries.lengths[rows] > position]
            prev_idx = entries.starts[rows] + position - 1
            bitmasks[prev_idx + 1] = (
                bitmasks[prev_idx] | 1 << entries.terms[prev_idx] % 64
            )
        return cls(
            entries.weights, np.sqrt(entries.reaches**2 - entries.weights**2), bitmasks
        )

    def take(self, indices: np.ndarray) -> "_Outlines":
        return _Outlines(*(column[indices] for column in self))

    def ceilings(self, other: "_Outlines") -> np.ndarray:
        """Return an upper bound on each row pair's score, assuming these entries are for its rarest shared term."""
        return (
            self.weights * other.weights
            + (self.marks & other.marks != 0) * self.rests * other.rests
        )


def sparse_vectors(movies: DataFrame, postings: DataFrame) -> DataFrame:
    """Collect each movie's ``ngram_tfidf`` postings into ``id``, ``terms`` and ``vec``, most frequent term first."""
    rows = postings.groupBy("movie_id").agg(
        F.expr("sort_array(collect_list(struct(df, term, weight)), false) AS row")
    )
    return movies.join(rows, "movie_id", "left").selectExpr(
        "movie_id AS id",
        "coalesce(row.term, array()) AS terms",
        "coalesce(row.weight, array()) AS vec",
    )


def lexical_neighbors(vectors: DataFrame, seeds: DataFrame | None, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours in materialized ``sparse_vectors``, padding with unrelated movies."""
    strategy = None if fits_one_tile(vectors) else _search_with_pruning
    return find_nearest_neighbors(vectors, seeds, k, sparse_scorer, strategy)


def approximate_lexical_neighbors(
    vectors: DataFrame,
    seeds: DataFrame | None,
    k: int,
    champions_per_term: int = CHAMPIONS_PER_TERM,
) -> DataFrame:
    """Approximate ``lexical_neighbors`` in linear time using per-term champion lists. Returned scores are exact."""
    strategy = partial(
        _search_with_long_row_fallback,
        partial(_search_champion_lists, champions_per_term),
    )
    return find_nearest_neighbors(
        vectors, seeds, k, sparse_scorer, partial(folding_copies, strategy)
    )


def _search_with_long_row_fallback(
    route: SearchStrategy, search: TopKSearch, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    """Use brute force for the few rows with very many terms, because ``route`` replicates a row once per term."""
    is_long = F.size("vec") > MAX_INDEXED_ROW_TERMS
    if targets.filter(is_long).isEmpty():
        return route(search, queries, targets)
    short_row_neighbors = route(
        search, queries.filter(~is_long), targets.filter(~is_long)
    )
    probes = queries.withColumn("cell", F.when(is_long, "all").otherwise("long"))
    members = targets.withColumn(
        "cell",
        F.explode(F.when(is_long, F.lit(["all", "long"])).otherwise(F.lit(["all"]))),
    )
    return search.in_cells(probes, members, found=short_row_neighbors)


def _search_champion_lists(
    per_term: int, search: TopKSearch, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    """Search one cell per term, holding the movies with the highest prefix norm. The empty term holds the padding."""
    champions = top_k_per_group(
        _explode_terms(targets), ["term"], [F.desc("reach"), "id"], per_term
    )
    padding = targets.orderBy("id").limit(search.k).selectExpr("*", "'' AS cell")
    members = materialize(
        champions.selectExpr(*targets.columns, "term AS cell").unionByName(padding)
    )
    return search.in_cells(
        queries.selectExpr("*", "explode(array_append(terms, '')) AS cell"), members
    )


def _search_with_pruning(
    search: TopKSearch, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    targets = prune_duplicate_targets(targets, search.k).withColumn("cell", F.lit(0))
    return search.in_passing(_scan_with_pruning, queries, targets)


def _scan_with_pruning(leaders: TopKBuffer, packs: Iterator[pa.Table]) -> None:
    """Scan each query's terms, rarest first, scoring only targets whose upper bound meets its top-k threshold."""
    vocabulary = pc.unique(pc.list_flatten(leaders.queries["terms"]))
    queries = _Entries.of(leaders.queries, vocabulary)
    query_stats = _Outlines.of(queries)
    for block in coalesce_tables(packs, BLOCK_BYTES):
        ids = np.asarray(block["id"])
        targets = _Entries.of(block, vocabulary)
        score_pairs = partial(
            _score_candidate_pairs, leaders, queries, targets, ids, len(vocabulary)
        )
        # Prefix norms are below 2, so this key sorts entries by term and then by descending prefix norm.
        keys = 4 * targets.terms - targets.reaches
        order = np.argsort(keys)
        keys = keys[order]
        target_rows = np.arange(len(ids)).repeat(targets.lengths)[order]
        target_stats = _Outlines.of(targets).take(order)
        for terms_done in range(queries.lengths.max()):
            rows = np.flatnonzero(queries.lengths > terms_done)
            entry_idx = (queries.starts + queries.lengths - 1 - terms_done)[rows]
            # Score the best candidates first, in growing chunks, so they raise the thresholds used to prune the rest.
            starts = keys.searchsorted(4 * queries.terms[entry_idx] - 2.0)
            chunk_size = leaders.k
            while len(rows):
                min_norms = (
                    (leaders.floors[rows] - SCORE_TOLERANCE).clip(0)
                    / queries.reaches[entry_idx]
                ).clip(max=2) - _UPPER_BOUND_TOLERANCE
                remaining = (
                    keys.searchsorted(4 * queries.terms[entry_idx] - min_norms) - starts
                )
                counts = remaining.clip(0, chunk_size)
                has_more = remaining > chunk_size
                for batch in split_by_budget(counts, BOUNDS_PER_STEP):
                    query_rows = rows[batch].repeat(counts[batch])
                    posting_idx = concat_ranges(starts[batch], counts[batch])
                    upper_bounds = query_stats.take(
                        entry_idx[batch].repeat(counts[batch])
                    ).ceilings(target_stats.take(posting_idx))
                    is_candidate = (
                        upper_bounds >= leaders.floors[query_rows] - SCORE_TOLERANCE
                    )
                    score_pairs(
                        query_rows[is_candidate],
                        target_rows[posting_idx[is_candidate]],
                        terms_done,
                    )
                rows = rows[has_more]
                entry_idx = entry_idx[has_more]
                starts = starts[has_more] + chunk_size
                chunk_size = 2 * chunk_size
        unfilled_rows = np.flatnonzero(leaders.floors <= SCORE_TOLERANCE)
        padding_rows = np.argsort(ids)[: leaders.k]
        for batch in split_by_budget(
            np.full(len(unfilled_rows), len(padding_rows)), BOUNDS_PER_STEP
        ):
            score_pairs(
                unfilled_rows[batch].repeat(len(padding_rows)),
                np.tile(padding_rows, len(unfilled_rows[batch])),
                queries.lengths.max(),
            )


def _score_candidate_pairs(
    leaders: TopKBuffer,
    queries: _Entries,
    targets: _Entries,
    ids: np.ndarray,
    term_count: int,
    askers: np.ndarray,
    holders: np.ndarray,
    done: int,
) -> None:
    """Score pairs of query rows (``askers``, ascending) and target rows (``holders``) and update the top-k buffer.

    Pairs that share one of the query's ``done`` rarest terms have already been considered and are skipped.
    """
    offsets = np.append(np.flatnonzero(np.diff(askers, prepend=-1)), len(askers))
    rows = askers[offsets[:-1]]
    pair_counts = np.diff(offsets)
    entry_counts = np.diff(lengths_to_offsets(targets.lengths[holders])[offsets])
    for batch in split_by_budget(
        entry_counts + QUERY_TERM_COST * (queries.lengths[rows] + 1), SCORES_PER_STEP
    ):
        query_rows = rows[batch]
        counts = pair_counts[batch]
        lengths = queries.lengths[rows[batch]]
        query_entry_idx = concat_ranges(queries.starts[query_rows], lengths)
        width = lengths.sum() + 1
        columns = np.zeros(term_count + 1, np.int64)
        row_starts = width * np.arange(len(query_rows))
        columns[queries.terms[query_entry_idx]] = np.arange(1, width)
        is_pending = query_entry_idx < (
            queries.starts[query_rows] + lengths - done
        ).repeat(lengths)
        weights = np.zeros(len(query_rows) * width)
        flat_idx = row_starts.repeat(lengths) + columns[queries.terms[query_entry_idx]]
        weights[flat_idx] = np.where(
            is_pending, queries.weights[query_entry_idx], np.nan
        )

        target_rows = holders[offsets[batch.start] : offsets[batch.stop]]
        target_entry_idx = concat_ranges(
            targets.starts[target_rows], targets.lengths[target_rows]
        )
        pair_idx = np.arange(len(target_rows)).repeat(targets.lengths[target_rows])
        products = (
            weights[
                row_starts.repeat(counts)[pair_idx]
                + columns[targets.terms[target_entry_idx]]
            ]
            * targets.weights[target_entry_idx]
        )
        leaders.offer(
            query_rows.repeat(counts),
            ids[target_rows],
            np.bincount(pair_idx, products, len(target_rows)),
        )


def _explode_terms(vectors: DataFrame) -> DataFrame:
    prefix_norm_expr = "sqrt(aggregate(slice(vec, 1, place + 1), 0D, (total, weight) -> total + weight * weight))"
    exploded = spread(vectors, "id").selectExpr(
        "*", "posexplode(terms) AS (place, term)"
    )
    return exploded.selectExpr(*vectors.columns, "term", f"{prefix_norm_expr} AS reach")


def sparse_scorer(queries: pa.Table, targets: pa.Table) -> ScoreRows:
    """Build a dot-product scorer for sparse vectors with ``terms`` and their weights in ``vec``."""
    vocabulary = pc.unique(pc.list_flatten(queries["terms"]))

    def flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the row offsets, and each entry's row index, term and weight."""
        lengths = np.asarray(pc.list_value_length(vectors["terms"]))
        terms = pc.list_flatten(vectors["terms"])
        weights = np.asarray(pc.list_flatten(vectors["vec"]))
        return (
            lengths_to_offsets(lengths),
            np.repeat(np.arange(len(vectors)), lengths),
            index_in(terms, vocabulary),
            weights,
        )

    query_offsets, _, query_terms, query_weights = flatten_vectors(queries)
    target_offsets, *target_entries = flatten_vectors(targets)

    @lru_cache(maxsize=1)
    def build_postings(start: int, stop: int) -> tuple[np.ndarray, ...]:
        """Return the entries of a range of targets, sorted by term."""
        target_rows, terms, weights = (
            column[target_offsets[start] : target_offsets[stop]]
            for column in target_entries
        )
        order = np.argsort(terms, kind="stable")
        return target_rows[order] - start, terms[order], weights[order]

    def score_rows(query_rows: np.ndarray, target_slice: slice) -> np.ndarray:
        target_rows, terms, weights = build_postings(
            target_slice.start, target_slice.stop
        )
        lengths = query_offsets[query_rows + 1] - query_offsets[query_rows]
        width = target_slice.stop - target_slice.start
        entry_idx = concat_ranges(query_offsets[query_rows], lengths)
        row_starts = (width * np.arange(len(query_rows))).repeat(lengths)
        posting_starts = terms.searchsorted(query_terms[entry_idx])
        match_counts = (
            terms.searchsorted(query_terms[entry_idx], "right") - posting_starts
        )
        posting_idx = concat_ranges(posting_starts, match_counts)
        flat_idx = row_starts.repeat(match_counts) + target_rows[posting_idx]
        products = query_weights[entry_idx].repeat(match_counts) * weights[posting_idx]
        return (
            np.bincount(flat_idx, products, len(query_rows) * width)
            .astype(float, copy=False)
            .reshape(-1, width)
        )

    return score_rows
