"""Recommenders that need no training: popularity, similarity to the last liked movie, and rank fusion of the two."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import score_sort_key
from matinee.operators.candidates import LIST_KEY, top_candidates, exclude_seen
from matinee.operators.catalog import rank_by_popularity
from matinee.operators.joins import lookup_join, spread
from matinee.operators.nearest.sparse import lexical_neighbors, sparse_vectors
from matinee.operators.nearest.tiles import NeighborsFn
from matinee.operators.popularity import first_unseen
from matinee.operators.ranking import top_k_per_group
from matinee.operators.splits import Holdout
from matinee.session import run_concurrently
from matinee.sources.tables import materialize

LIST_LENGTH = 20
NEIGHBOR_POOL_SIZE = 299
HISTORY_CHUNK = 10_000
# Number of hash buckets for seeds. Bounds the size of the broadcast table of pool depths.
SEED_GROUPS = 1 << 19
# Rank fusion: the weights of the two positions, and the default for a missing position.
OWN_WEIGHT = 0.45
POPULAR_WEIGHT = 0.55
ABSENT_POSITION = 10_000


@dataclass(frozen=True)
class SeededHoldout(Holdout):
    """A holdout whose ``users`` have a ``seed_id``, plus the ``Holdout.chunks`` the seeds were selected from."""

    history_chunks: DataFrame


def recommend_popular(
    holdout: Holdout, ranking: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` top-ranked movies that are not in each active user's history."""
    return first_unseen(
        holdout.users,
        holdout.ratings,
        ranking,
        k,
        lambda ratings: Holdout(ratings, holdout.users).history,
    )


def with_known_seeds(holdout: Holdout, movies: DataFrame) -> SeededHoldout:
    """Filter the holdout to users whose seed movie is in the catalog, and add their ``seed_id``."""
    chunks = holdout.chunks(HISTORY_CHUNK)
    seeds = lookup_join(
        holdout.seeds(chunks),
        movies.selectExpr("movie_id AS seed_id"),
        "seed_id",
        "left_semi",
    )
    users = materialize(
        holdout.users.join(seeds.select("user_id", "seed_id"), "user_id")
    )
    return SeededHoldout(holdout.ratings, users, chunks)


def recommend_similar(
    seeded: SeededHoldout,
    neighbors_fn: NeighborsFn,
    k: int = LIST_LENGTH,
    pool: int = NEIGHBOR_POOL_SIZE,
) -> DataFrame:
    """Return the top ``k`` unseen movies in the seed's neighbor pool for each user from ``with_known_seeds``.

    Each pool is computed once per distinct seed and kept as an array. Histories are joined to it in chunks of bounded
    size, which avoids exploding to a row per user and neighbor. Multi-chunk histories are first intersected with the pool.
    """
    pools = neighbors_fn(
        seeded.users.selectExpr("seed_id AS id"), pool
    ).withColumnRenamed("id", "seed_id")
    pools = materialize(_truncate_pools(pools, seeded.users, k, pool))
    single_chunk = seeded.history_chunks.filter("chunks = 1")
    multi_chunk = seeded.history_chunks.filter("chunks > 1")
    heavy_users = materialize(
        seeded.users.select("user_id", "seed_id").join(
            multi_chunk, "user_id", "left_semi"
        )
    )
    overlap = lookup_join(multi_chunk, pools.join(heavy_users, "seed_id"), "user_id")
    overlap = overlap.selectExpr(
        "user_id",
        "seed_id",
        "explode_outer(array_intersect(neighbors, films)) AS movie_id",
    )
    seen_in_pool = overlap.groupBy("user_id", "seed_id").agg(
        F.collect_set("movie_id").alias("films")
    )

    seen = spread(
        single_chunk.selectExpr("user_id", "seed.movie_id AS seed_id", "films"),
        "user_id",
    ).unionByName(seen_in_pool)
    user_pools = lookup_join(seen, pools, "seed_id")
    unseen_expr = f"slice(array_except(neighbors, films), 1, {k})"
    with_sim_expr = "id -> struct(id AS movie_id, element_at(scores, int(array_position(neighbors, id))) AS sim)"
    exploded = user_pools.selectExpr(
        "user_id",
        "seed_id",
        f"posexplode(transform({unseen_expr}, {with_sim_expr})) AS (place, film)",
    )
    return exploded.selectExpr("user_id", "place + 1 AS rank", "seed_id", "film.*")


def fuse_with_popular(
    personalized: DataFrame,
    popular: DataFrame,
    ranking: DataFrame,
    group_cols: Sequence[str] = ("user_id",),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Merge two ranked lists per group by a weighted sum of positions, in ascending order.

    ``own_position`` is a movie's 0-based position in ``personalized``, and ``popular_position`` is its 0-based position
    in the full ``ranking``. Inputs that already have a ``global_rank`` column skip the join with ``ranking``.
    """
    popular_null_rank = popular.withColumn(
        "rank", F.lit(None).cast(personalized.schema["rank"].dataType)
    )
    select_exprs = [*group_cols, "movie_id", "rank - 1 AS own_position"]
    ranked_dfs = [
        df.selectExpr(*select_exprs, "global_rank")
        for df in (personalized, popular_null_rank)
        if "global_rank" in df.columns
    ]
    if unranked_dfs := [
        df.selectExpr(*select_exprs)
        for df in (personalized, popular_null_rank)
        if "global_rank" not in df.columns
    ]:
        ranked_dfs.append(
            _with_global_rank(reduce(DataFrame.union, unranked_dfs), ranking)
        )
    combined = reduce(DataFrame.unionByName, ranked_dfs).withColumn(
        "popular_position", F.col("global_rank") - 1
    )
    # Each group holds only two short lists, so one shuffle on the group key serves both the aggregation and the ranking.
    partitioned = combined.drop("global_rank").repartition(*group_cols)
    deduplicated = partitioned.groupBy(*group_cols, "movie_id", "popular_position").agg(
        F.min("own_position").alias("own_position")
    )
    position_cols = ["own_position", "popular_position"]
    positions = deduplicated.select("movie_id", *group_cols, *position_cols).fillna(
        ABSENT_POSITION, position_cols
    )
    fused_score = OWN_WEIGHT * F.col("own_position") + POPULAR_WEIGHT * F.col(
        "popular_position"
    )
    fused = positions.withColumn("fused_score", fused_score)
    return top_k_per_group(
        fused, group_cols, [score_sort_key("fused_score"), "movie_id"], k
    )


def recommend_fused(
    seeded: Holdout,
    similar: DataFrame,
    popular: DataFrame,
    ranking: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Fuse the similar and popular lists for each user from ``with_known_seeds``."""
    fused = fuse_with_popular(similar, popular, ranking, k=k)
    return fused.join(seeded.users, "user_id", "left_semi").select(fused.columns)


def recommend_all(
    holdout: Holdout,
    catalog: DataFrame,
    tfidf_rows: DataFrame,
    semantic_neighbors: NeighborsFn,
    k: int = LIST_LENGTH,
) -> tuple[dict[str, DataFrame], Callable[[int], DataFrame]]:
    """Return the ``popular``, ``lexical`` and ``semantic`` lists, and a function that builds fused lists of length up to ``k``.

    Shorter lists are prefixes of longer ones, except for fused lists, whose inputs are first truncated to the same length.
    """
    spark = catalog.sparkSession
    seeded, ranking, tfidf_vectors = run_concurrently(
        spark,
        lambda: with_known_seeds(holdout, catalog),
        lambda: rank_by_popularity(catalog),
        lambda: materialize(sparse_vectors(catalog, tfidf_rows)),
    )
    popular, lexical, semantic = run_concurrently(
        spark,
        lambda: materialize(recommend_popular(holdout, ranking, k)),
        lambda: recommend_similar(seeded, partial(lexical_neighbors, tfidf_vectors), k),
        lambda: materialize(
            _with_global_rank(recommend_similar(seeded, semantic_neighbors, k), ranking)
        ),
    )

    def build_fused(length: int) -> DataFrame:
        within_length = F.col("rank") <= length
        return recommend_fused(
            seeded,
            semantic.filter(within_length),
            popular.filter(within_length),
            ranking,
            length,
        )

    return {
        "popular": popular,
        "lexical": lexical,
        "semantic": semantic.select(lexical.columns),
    }, build_fused


def fuse_candidates(
    candidates: DataFrame, holdout: Holdout, ranking: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Fuse each active user's top unseen candidates from each recommender with their popular list."""
    candidates = materialize(
        lookup_join(candidates, holdout.users, "user_id", "left_semi")
    )
    list_keys = materialize(candidates.select(*LIST_KEY).distinct())
    filtered_holdout = Holdout(
        holdout.ratings,
        materialize(holdout.users.join(list_keys, "user_id", "left_semi")),
    )
    personalized = top_candidates(exclude_seen(candidates, filtered_holdout.history), k)
    popular = recommend_popular(filtered_holdout, ranking, k)
    return fuse_with_popular(
        personalized, lookup_join(popular, list_keys, "user_id"), ranking, LIST_KEY, k
    )


def _truncate_pools(pools: DataFrame, users: DataFrame, k: int, pool: int) -> DataFrame:
    """Truncate neighbor pools. A user skips at most ``history_size`` movies, so only ``k + history_size`` are ever read."""
    seed_group = F.pmod(F.hash(F.col("seed_id").cast("bigint")), SEED_GROUPS).alias(
        "seed_group"
    )
    depths = users.groupBy(seed_group).agg(
        F.expr(f"int(least({k} + max(history_size), {pool})) AS depth")
    )
    truncated_cols = (
        F.slice(name, 1, "depth").alias(name) for name in ("neighbors", "scores")
    )
    return (
        pools.select("*", seed_group)
        .join(F.broadcast(depths), "seed_group")
        .select("seed_id", *truncated_cols)
    )


def _with_global_rank(recommendations: DataFrame, ranking: DataFrame) -> DataFrame:
    return lookup_join(
        recommendations, ranking.select("movie_id", "global_rank"), "movie_id", "left"
    )
