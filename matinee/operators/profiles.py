"""Content-based user profiles and profile-to-movie similarity scores.

``postings`` is a materialized table of ``movie_id``, ``term`` and ``weight``. A term may be a word or a hash bucket.

A term-level join would shuffle a row for every term of every like and candidate. Instead, users are partitioned into
tiles, each tile reads the postings of the movies it needs from shared packs, and aggregation happens inside the task.
Only heavy users, who would overload a tile, fall back to the join, which distributes their work by term.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from matinee.functions.arrays import (
    lengths_to_offsets,
    index_in,
    concat_ranges,
    split_by_budget,
)
from matinee.operators.joins import lookup_join, semi_join, spread
from matinee.operators.packs import (
    Tiles,
    find_in_sorted,
    pack_lookup_rows,
    stored_packs,
)
from matinee.operators.splits import MIN_LIKED_RATING
from matinee.session import run_concurrently, task_slots
from matinee.sources.folders import temporary_folder
from matinee.sources.tables import SCRATCH_CODEC, materialize, write_table

# Load is measured in postings processed, plus a fixed ROW_COST for each like or candidate.
TILE_LOAD = 16_000_000
MAX_STEP_COST = 250_000
HEAVIEST_USER_IN_TILE = 500_000
ROW_COST = 8
# Posting counts are broadcast for this many movies, those with the most postings.
LONGEST_FILMS = 20_000

# As in Spark, NaN compares greater than any number.
_RANGE_AGGREGATORS = {"min": np.fmin, "max": np.maximum}


class _MoviePostings(NamedTuple):
    """A tile's postings grouped by movie, with offsets in ``bounds``. Terms are indices into ``vocabulary``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    vocabulary: pa.Array


def count_likes(ratings: DataFrame) -> DataFrame:
    """Count ratings of at least ``MIN_LIKED_RATING`` per user and movie, as ``times``."""
    return (
        ratings.filter(f"rating >= {MIN_LIKED_RATING}")
        .groupBy("user_id", "movie_id")
        .agg(F.count("*").alias("times"))
    )


def build_user_profiles(likes: DataFrame, postings: DataFrame) -> DataFrame:
    """Sum the movie vectors of each user's materialized ``likes`` into a ``weight`` per user and ``term``."""
    schema = StructType(
        [likes.schema["user_id"], postings.schema["term"], postings.schema["weight"]]
    )
    return _compute_per_user(
        likes, postings, _profiles_in_tile, schema, _profiles_by_joins
    )


def with_content_score(
    candidates: DataFrame,
    likes: DataFrame,
    postings: DataFrame,
    range_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``content_score``, the cosine similarity of user profile and movie vector, or 0 if either is missing or zero.

    For each score column in ``range_cols``, which must have no nulls, add the user's ``min_<column>`` and ``max_<column>``.
    """
    aggregations = [
        (agg_name, score_col)
        for score_col in range_cols
        for agg_name in _RANGE_AGGREGATORS
    ]

    def score_in_tile(touches: pa.Table, films: _MoviePostings) -> pa.Table:
        return _with_score_ranges(_scores_in_tile(touches, films), aggregations)

    def score_by_joins(touches: DataFrame, postings: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id")
        range_exprs = (
            F.expr(f"{agg_name}({score_col})")
            .over(user_window)
            .alias(f"{agg_name}_{score_col}")
            for agg_name, score_col in aggregations
        )
        return _scores_by_joins(touches, postings).select("*", *range_exprs)

    score_fields = [
        StructField(name, DoubleType())
        for name in ("content_score", *map("_".join, aggregations))
    ]
    with temporary_folder(candidates.sparkSession) as folder:
        user_movies = write_table(
            candidates.unionByName(likes, allowMissingColumns=True),
            folder,
            codec=SCRATCH_CODEC,
        )
        return _compute_per_user(
            user_movies,
            postings,
            score_in_tile,
            StructType([*user_movies.drop("times").schema, *score_fields]),
            score_by_joins,
        )


def _compute_per_user(
    touches: DataFrame,
    postings: DataFrame,
    tile_fn: Callable[[pa.Table, _MoviePostings], pa.Table],
    schema: StructType,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Process the materialized user-movie rows in ``touches``, with ``join_fn`` for heavy users and ``tile_fn`` otherwise.

    The result reads its own copy of the rows, so it remains valid after the files backing ``touches`` are deleted.
    """
    term_counts = materialize(
        postings.groupBy("movie_id").agg(F.count("*").alias("terms"))
    )
    movie_stats = lookup_join(
        touches.groupBy("movie_id").count(), term_counts, "movie_id", "left"
    ).fillna(0, "terms")
    (total_load,), heavy_users = run_concurrently(
        touches.sparkSession,
        movie_stats.selectExpr(f"coalesce(sum(count * ({ROW_COST} + terms)), 0)").first,
        partial(_find_heavy_users, touches, term_counts),
    )
    num_tiles = max(task_slots(touches.sparkSession), ceil(total_load / TILE_LOAD))

    def compute_in_tiles(rows: DataFrame) -> DataFrame:
        tiled_rows = rows.withColumn(
            "tile", F.expr(f"pmod(hash(user_id), {num_tiles})")
        )
        user_tiles, packs = run_concurrently(
            rows.sparkSession,
            lambda: Tiles.of(
                tiled_rows, num_tiles, lambda table: table.sort_by("user_id")
            ),
            lambda: stored_packs(
                pack_lookup_rows(tiled_rows, num_tiles, postings, "movie_id", "left")
            ),
        )
        return user_tiles.meet(
            packs, partial(_compute_in_user_batches, tile_fn, MAX_STEP_COST), schema
        )

    if heavy_users.isEmpty():
        return compute_in_tiles(touches)
    light_user_rows = lookup_join(touches, heavy_users, "user_id", "left_anti")
    heavy_user_rows = materialize(
        lookup_join(touches, heavy_users, "user_id", "left_semi")
    )
    return compute_in_tiles(light_user_rows).unionByName(
        join_fn(spread(heavy_user_rows, "movie_id"), postings)
    )


def _find_heavy_users(touches: DataFrame, lengths: DataFrame) -> DataFrame:
    """Find users who would overload a tile. Exact loads are computed only where an upper bound exceeds the limit."""

    def find_users_over_limit(rows_with_counts: DataFrame) -> DataFrame:
        loads = rows_with_counts.groupBy("user_id").agg(
            F.expr(f"sum({ROW_COST} + terms) AS load")
        )
        return materialize(
            loads.filter(f"load > {HEAVIEST_USER_IN_TILE}").select("user_id")
        )

    top_term_counts = lengths.orderBy(F.desc("terms"), "movie_id").limit(LONGEST_FILMS)
    term_count_bound = top_term_counts.selectExpr(
        f"if(count(*) < {LONGEST_FILMS}, 0, min(terms))"
    ).first()[0]
    candidate_users = find_users_over_limit(
        touches.join(F.broadcast(top_term_counts), "movie_id", "left").fillna(
            term_count_bound, "terms"
        )
    )
    if not term_count_bound:
        return candidate_users
    return find_users_over_limit(
        lookup_join(
            semi_join(touches, candidate_users, "user_id"), lengths, "movie_id", "left"
        ).fillna(0, "terms")
    )


def _profiles_by_joins(likes: DataFrame, postings: DataFrame) -> DataFrame:
    return (
        lookup_join(likes, postings, "movie_id")
        .groupBy("user_id", "term")
        .agg(F.expr("sum(times * weight) AS weight"))
    )


def _scores_by_joins(touches: DataFrame, postings: DataFrame) -> DataFrame:
    candidates = touches.filter("times IS NULL").drop("times")
    profiles = materialize(
        _profiles_by_joins(touches.filter("times IS NOT NULL"), postings)
    )
    profile_norms = profiles.groupBy("user_id").agg(
        F.expr("sqrt(sum(weight * weight)) AS profile_norm")
    )

    candidate_terms = lookup_join(
        candidates.select("user_id", "movie_id").distinct(), postings, "movie_id"
    )
    joined_terms = lookup_join(
        candidate_terms,
        profiles.withColumnRenamed("weight", "taste"),
        ["user_id", "term"],
        "left",
    )
    projections = joined_terms.groupBy("user_id", "movie_id").agg(
        F.expr("try_divide(sum(weight * taste), sqrt(sum(weight * weight))) AS fit")
    )
    joined_candidates = lookup_join(
        candidates.join(projections, ["user_id", "movie_id"], "left"),
        profile_norms,
        "user_id",
        "left",
    )
    cosine_expr = (
        "least(coalesce(try_divide(fit, profile_norm), 0D), 1D) AS content_score"
    )
    return joined_candidates.selectExpr(*candidates.columns, cosine_expr)


def _compute_in_user_batches(
    compute: Callable[[pa.Table, _MoviePostings], pa.Table],
    load: int,
    touches: pa.Table,
    packs: Iterator[pa.Table],
) -> Iterator[pa.Table]:
    """Add each row's postings offset and length, then apply ``compute`` in batches that never split a user."""
    movie_ids, movie_idx = np.unique(
        touches["movie_id"].fill_null(0), return_inverse=True
    )
    movie_postings = _load_movie_postings(packs, movie_ids)
    starts = movie_postings.bounds[movie_idx]
    ends = movie_postings.bounds[1:][movie_idx]
    lengths = (ends - starts) * np.asarray(pc.is_valid(touches["movie_id"]))
    touches = touches.append_column("_first", pa.array(starts)).append_column(
        "_length", pa.array(lengths)
    )
    user_idx = index_in(touches["user_id"], pc.unique(touches["user_id"]))
    user_offsets = lengths_to_offsets(np.bincount(user_idx))
    for batch in split_by_budget(
        np.add.reduceat(ROW_COST + lengths, user_offsets[:-1]), load
    ):
        yield compute(
            touches[user_offsets[batch.start] : user_offsets[batch.stop]],
            movie_postings,
        )


def _load_movie_postings(
    packs: Iterator[pa.Table], movie_ids: np.ndarray
) -> _MoviePostings:
    """Load the postings of ``movie_ids``, dictionary-encoding each pack so raw ids and terms are not kept per posting."""
    movie_idx, terms, weights, dictionaries = [], [], [], []
    for pack in (pack.drop_null() for pack in packs):
        found, positions = find_in_sorted(pack["movie_id"], movie_ids)
        encoded = pack["term"].filter(found).combine_chunks().dictionary_encode()
        movie_idx.append(positions.astype(np.int32))
        terms.append(np.asarray(encoded.indices))
        weights.append(np.asarray(pack["weight"])[found])
        dictionaries.append(encoded.dictionary)
    vocabulary = pa.concat_arrays(dictionaries).dictionary_encode()
    code_mappings = np.split(
        np.asarray(vocabulary.indices),
        np.cumsum([len(dictionary) for dictionary in dictionaries[:-1]], dtype=int),
    )
    movie_idx = np.concatenate(movie_idx)
    offsets = lengths_to_offsets(np.bincount(movie_idx, minlength=len(movie_ids)))
    order = np.argsort(movie_idx, kind="stable")
    del movie_idx, dictionaries
    terms = np.concatenate(
        [mapping[codes] for mapping, codes in zip(code_mappings, terms)]
    )[order]
    weights = np.concatenate(weights)
    return _MoviePostings(offsets, terms, weights[order], vocabulary.dictionary)


def _profiles_in_tile(likes: pa.Table, films: _MoviePostings) -> pa.Table:
    users = pc.unique(likes["user_id"])
    keys, weights = _sum_liked_vectors(likes, films, users)
    user_idx, term_idx = np.divmod(keys, len(films.vocabulary))
    return pa.table(
        {
            "user_id": users.take(user_idx),
            "term": films.vocabulary.take(term_idx),
            "weight": weights,
        }
    )


def _scores_in_tile(touches: pa.Table, films: _MoviePostings) -> pa.Table:
    users = pc.unique(touches["user_id"])
    vocabulary = films.vocabulary
    candidates = touches.filter(pc.is_null(touches["times"]))
    likes = touches.filter(
        pc.and_(
            pc.is_valid(touches["times"]),
            pc.is_in(touches["user_id"], candidates["user_id"]),
        )
    )
    profile_keys, profile_weights = _sum_liked_vectors(likes, films, users)
    profile_sq_norms = np.bincount(
        profile_keys // len(vocabulary), profile_weights**2, len(users)
    )[index_in(candidates["user_id"], users)]

    row_idx, keys, weights = _explode_postings(candidates, films, users)
    positions = np.searchsorted(profile_keys, keys)
    matched_weights = np.where(
        np.append(profile_keys, -1)[positions] == keys,
        np.append(profile_weights, 0)[positions],
        0,
    )
    norms = np.sqrt(
        profile_sq_norms * np.bincount(row_idx, weights**2, len(candidates))
    )
    scores = np.fmin(
        np.bincount(row_idx, matched_weights * weights, len(candidates))
        / np.where(norms > 0, norms, np.inf),
        1.0,
    )
    return candidates.drop_columns(["times", "_first", "_length"]).append_column(
        "content_score", pa.array(scores)
    )


def _with_score_ranges(
    scored: pa.Table, aggregations: list[tuple[str, str]]
) -> pa.Table:
    """Append per-user min and max score columns. The rows must be sorted by user."""
    user_idx = index_in(scored["user_id"], pc.unique(scored["user_id"]))
    starts = np.flatnonzero(np.diff(user_idx, prepend=-1))
    for agg_name, score_col in aggregations:
        agg_values = _RANGE_AGGREGATORS[agg_name].reduceat(
            np.asarray(scored[score_col], dtype=np.float64), starts
        )
        scored = scored.append_column(
            f"{agg_name}_{score_col}", pa.array(agg_values[user_idx])
        )
    return scored


def _sum_liked_vectors(
    likes: pa.Table, films: _MoviePostings, users: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the profiles' (user, term) keys in ascending order, and their summed weights."""
    row_idx, keys, weights = _explode_postings(likes, films, users)
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(
        key_idx, weights * np.asarray(likes["times"])[row_idx]
    ).astype(np.float64)


def _explode_postings(
    rows: pa.Table, films: _MoviePostings, users: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the row index, composite (user, term) key and weight for every posting of each row's movie."""
    lengths = np.asarray(rows["_length"])
    row_idx = np.repeat(np.arange(len(rows)), lengths)
    posting_idx = concat_ranges(np.asarray(rows["_first"]), lengths)
    keys = (
        index_in(rows["user_id"], users)[row_idx] * len(films.vocabulary)
        + films.terms[posting_idx]
    )
    return row_idx, keys, films.weights[posting_idx]
