"""Collaborative filtering with non-negative factors fitted by alternating least squares (ALS).

MLlib's ALS requires 32-bit ids and puts all ratings for one user or movie in a single task. This module uses
``least_squares`` instead, which supports 64-bit ids and splits hot keys across tasks without changing the fit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arrays import to_matrix
from matinee.operators.joins import lookup_join, semi_join
from matinee.operators.least_squares import (
    Dealing,
    RandomFactors,
    Side,
    encode_factors,
    unpack_factors,
)
from matinee.operators.metrics import rmse
from matinee.operators.nearest.dense import (
    SHORTLIST_FACTOR,
    DenseIndex,
    approximate_top_k_matches,
)
from matinee.operators.nearest.tiles import flatten
from matinee.operators.packs import (
    Tiles,
    find_in_sorted,
    tile_group_of,
    pack_lookup_rows,
    stored_packs,
)
from matinee.session import run_concurrently
from matinee.sources.folders import IterationScratch
from matinee.sources.tables import empty_table, read_table, materialize, write_table

PAIRS_PER_TILE = 1_000_000
PAIRS_PER_BATCH = 10_000

_FACTORS_SCHEMA = "side STRING, id BIGINT, train_ratings BIGINT, factors ARRAY<FLOAT>"


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for ALS training."""

    rank: int = 40
    regularisation: float = 0.08
    iterations: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rank, self.regularisation, self.iterations) <= 0:
            raise ValueError(
                "The rank, the regularisation and the number of iterations must be positive."
            )

    @property
    def name(self) -> str:
        """A short label, such as ``rank40_reg0.08``."""
        return f"rank{self.rank}_reg{self.regularisation}"


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model. ``factors`` has one row per ``side`` (``user`` or ``movie``) and ``id``."""

    factors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a saved model."""
        return cls(
            read_table(spark, path, _FACTORS_SCHEMA).select(
                "side", "id", "train_ratings", "factors"
            )
        )

    def save(self, path: str) -> "FactorModel":
        """Write the model as a Parquet table, overwriting any existing one, and return the reloaded model."""
        write_table(self.factors, path, partition_by="side")
        return self.load(self.factors.sparkSession, path)

    def vectors(self, side: str, among: DataFrame | None = None) -> DataFrame:
        """Return one side's factors as ``id`` and ``vec``, optionally filtered to the users or movies in ``among``."""
        vectors = self.factors.filter(F.col("side") == side).selectExpr(
            "id", "factors AS vec"
        )
        if among is None:
            return vectors
        return materialize(
            vectors.join(among.selectExpr(f"{side}_id AS id"), "id", "left_semi")
        )

    def predict(self, pairs: DataFrame, without: Sequence[str] = ()) -> DataFrame:
        """Add an unclipped ``prediction`` to each user-movie pair, dropping pairs with a null or unknown id.

        Integer columns in ``without`` salt duplicate pairs across tiles. All columns in ``without`` are then dropped.
        """
        spark = pairs.sparkSession
        keys = ["user_id", "movie_id"]
        valid_pairs = pairs.dropna(subset=keys)
        num_tiles = max(1, ceil(valid_pairs.count() / PAIRS_PER_TILE))
        integer_columns = [
            name for name, data_type in pairs.dtypes if data_type in ("int", "bigint")
        ]
        tiled = valid_pairs.withColumn(
            "tile", F.pmod(F.hash(*keys, *integer_columns), num_tiles)
        ).drop(*without)
        user_packs = pack_lookup_rows(
            tiled, num_tiles, self.vectors("user").toDF("user_id", "vec"), "user_id"
        )
        movie_packs = pack_lookup_rows(
            tiled, num_tiles, self.vectors("movie").toDF("movie_id", "vec"), "movie_id"
        )
        tiles, packs = run_concurrently(
            spark,
            lambda: Tiles.of(tiled, num_tiles),
            lambda: stored_packs(user_packs.union(movie_packs)),
        )
        schema = (
            pairs.drop(*without)
            .withColumn("prediction", F.lit(None).cast("double"))
            .schema
        )
        return tiles.meet(packs, _predict_pairs, schema)

    def errors(self, ratings: DataFrame, baseline: float | None) -> DataFrame:
        """Return one row with the number of scored ratings and the RMSE of the model and a constant baseline on them."""
        return self.predict(ratings, without=["ts"]).agg(
            F.count("*").alias("scored_rows"),
            rmse("prediction").alias("rmse"),
            rmse(F.lit(baseline)).alias("baseline_rmse"),
        )

    def top_films(
        self,
        k: int,
        users: DataFrame | None = None,
        films: DataFrame | None = None,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's top ``k`` predictions as a neighbour list.

        Optionally restrict the results to ``users`` and ``films``, and exclude the user-movie pairs in ``seen``.
        """
        excluded = (
            None
            if seen is None
            else seen.withColumnsRenamed({"user_id": "id", "movie_id": "target_id"})
        )
        return DenseIndex.of(self.vectors("movie", films)).best_matches(
            self.vectors("user", users), k, excluded
        )

    def candidates(self, k: int, **filters: DataFrame) -> DataFrame:
        """Return ``top_films`` flattened to rows of ``user_id``, ``rank``, ``movie_id`` and ``score``."""
        return flatten(self.top_films(k, **filters), "user_id", "movie_id", "score")

    def approximate_candidates(
        self, k: int, shortlist_factor: int = SHORTLIST_FACTOR
    ) -> DataFrame:
        """Approximate ``candidates`` using a shortlist of ``k * shortlist_factor`` movies shared by similar users."""
        neighbours = approximate_top_k_matches(
            self.vectors("user"), self.vectors("movie"), k, shortlist_factor
        )
        return flatten(neighbours, "user_id", "movie_id", "score")

    def folded_in(
        self, ratings: DataFrame, regularisation: float = AlsSettings.regularisation
    ) -> "FactorModel":
        """Fold in new users who rated known movies. The result has only those users and the same movie factors."""
        known_users = self.vectors("user").selectExpr("id AS user_id")
        movie_vectors = self.vectors("movie")
        new_users = materialize(ratings.select("user_id").distinct()).join(
            known_users, "user_id", "left_anti"
        )
        new_ratings = semi_join(ratings, materialize(new_users), "user_id")
        new_ratings = materialize(
            lookup_join(
                new_ratings,
                movie_vectors.selectExpr("id AS movie_id"),
                "movie_id",
                "left_semi",
            )
        )
        tiling = Dealing.of(new_ratings, "user", new_ratings.count())
        tiled = tiling.with_tile(new_ratings)
        movie_factors = movie_vectors.select("id", encode_factors("vec")).toDF(
            "movie_id", "numbers"
        )
        packs = stored_packs(
            pack_lookup_rows(
                tiled.withColumnRenamed("user_tile", "tile"),
                tiling.tiles,
                movie_factors,
                "movie_id",
            )
        )
        user_factors = Side.of(tiled, tiling, "movie", F.lit(0)).solve(
            packs, regularisation
        )
        return FactorModel(
            materialize(_factors_with_side("user", user_factors)).unionByName(
                self.factors.filter("side = 'movie'")
            )
        )


@dataclass(frozen=True)
class TrainingSet:
    """Ratings partitioned by user and by movie, reusable across multiple fits."""

    users: Side
    movies: Side
    size: int
    mean: float | None

    @classmethod
    def of(cls, ratings: DataFrame) -> "TrainingSet":
        """Build a training set from cleaned ratings, which should be a materialized table or a filter on one."""
        spark, (size, mean) = (
            ratings.sparkSession,
            ratings.selectExpr("count(*)", "avg(rating)").first(),
        )
        tiling_jobs = (
            partial(Dealing.of, ratings, side, size) for side in ("user", "movie")
        )
        user_tiling, movie_tiling = run_concurrently(spark, *tiling_jobs)
        tiled = movie_tiling.with_tile(user_tiling.with_tile(ratings))
        sides = run_concurrently(
            spark,
            lambda: Side.of(
                tiled,
                user_tiling,
                "movie",
                tile_group_of("movie_tile", movie_tiling.tiles),
            ),
            lambda: Side.of(
                tiled,
                movie_tiling,
                "user",
                tile_group_of("user_tile", user_tiling.tiles),
            ),
        )
        return cls(*sides, size, mean)

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Fit a model, scaling the regularisation for each user and movie by its number of ratings."""
        spark = self.users.tiles.crews[0].sparkSession
        if not self.size:
            return FactorModel(empty_table(spark, _FACTORS_SCHEMA))
        scratch = IterationScratch(spark)
        user_factors = RandomFactors(settings.rank, settings.seed)
        with self.users.kept() as user_side, self.movies.kept() as movie_side:
            for _ in range(settings.iterations):
                with scratch.step():
                    movie_factors = movie_side.solve(
                        user_factors, settings.regularisation
                    )
                with scratch.step():
                    user_factors = user_side.solve(
                        movie_factors, settings.regularisation
                    )
        return FactorModel(
            _factors_with_side("user", user_factors).union(
                _factors_with_side("movie", movie_factors)
            )
        )


def _factors_with_side(side: str, packed_factors: DataFrame) -> DataFrame:
    return unpack_factors(packed_factors).select(F.lit(side).alias("side"), "*")


def _predict_pairs(pairs: pa.Table, packs: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Yield the pairs whose user and movie both appear in ``packs``, with the dot product of their factors."""
    ids = {}
    inverse = {}
    has_factors = {}
    factors = {}
    for key in ("user_id", "movie_id"):
        ids[key], inverse[key] = np.unique(pairs[key], return_inverse=True)
        has_factors[key] = np.zeros(len(ids[key]), dtype=bool)
    for pack in packs:
        key, vectors = pack.column_names[0], to_matrix(pack["vec"])
        if key not in factors:
            factors[key] = np.zeros((len(ids[key]), vectors.shape[1]), np.float32)
        found, positions = find_in_sorted(pack[key], ids[key])
        factors[key][positions], has_factors[key][positions] = vectors[found], True
    scorable_indices = np.flatnonzero(
        np.logical_and(*(has_factors[key][inverse[key]] for key in ids))
    )
    for start in range(0, len(scorable_indices), PAIRS_PER_BATCH):
        batch_indices = scorable_indices[start : start + PAIRS_PER_BATCH]
        products = np.multiply(
            *(factors[key][inverse[key][batch_indices]] for key in ids),
            dtype=np.float64,
        )
        yield pairs.take(batch_indices).append_column(
            "prediction", pa.array(products.cumsum(axis=1)[:, -1])
        )
