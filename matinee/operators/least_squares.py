"""One half-step of alternating least squares (ALS): solve user factors from movie factors, or vice versa.

Each side's ratings are partitioned into tiles of bounded size. A hot id (one with very many ratings) is salted across
several tiles. Each tile computes partial normal equations for the id, which are then summed and solved once. The
factors therefore solve the id's full least-squares problem, regardless of how it was partitioned.

Factors are stored as packs (serialized Arrow tables), replicated once per tile group (``crew``) that needs them. Each
tile selects the factors it needs from those packs.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import lengths_to_offsets, to_lists, to_vectors
from matinee.operators.joins import lookup_join
from matinee.operators.packs import (
    PACKS_SCHEMA,
    Tiles,
    find_in_sorted,
    serialize_pack,
    stored_packs,
    unpacked,
)
from matinee.session import task_slots
from matinee.sources.tables import materialize

RATINGS_PER_TILE = 2_000_000
# Summing partial equations costs a shuffle in every step, so an id is split only if it would fill much of a tile.
RATINGS_PER_SPLIT = RATINGS_PER_TILE // 8
# Below this many ratings, a tile is not worth the per-task overhead.
MIN_RATINGS_PER_TILE = 50_000
IDS_PER_SOLVE = 256
IDS_PER_BLOCK = 40 * IDS_PER_SOLVE

# Sentinel ``crew`` value for packs that hold the partial normal equations of hot ids instead of factors. Their
# ``tile`` is a hash of the id.
_PARTIAL_EQUATIONS_MARKER = -1


@dataclass(frozen=True)
class Dealing:
    """Partitioning of ratings into ``tiles`` by one ``side``. ``busy`` holds hot ids and their salt counts (``shares``)."""

    side: str
    tiles: int
    busy: DataFrame | None

    @classmethod
    def of(cls, ratings: DataFrame, side: str, size: int) -> "Dealing":
        """Plan the partitioning of cleaned ratings, where ``size`` is their row count."""
        num_slots = min(
            task_slots(ratings.sparkSession), 1 + size // MIN_RATINGS_PER_TILE
        )
        salt_counts = ratings.groupBy(f"{side}_id").agg(
            F.ceil(F.count("*") / RATINGS_PER_SPLIT).alias("shares")
        )
        hot_ids = materialize(salt_counts.filter("shares > 1"))
        return cls(
            side,
            max(num_slots, ceil(size / RATINGS_PER_TILE)),
            None if hot_ids.isEmpty() else hot_ids,
        )

    def with_tile(self, ratings: DataFrame) -> DataFrame:
        """Add each rating's tile on this side and a flag for whether its id is hot."""
        key = f"{self.side}_id"
        rows = (
            ratings.withColumn("shares", F.lit(1))
            if self.busy is None
            else lookup_join(ratings, self.busy, key, "left")
        )
        salt_expr = "pmod(xxhash64(user_id, movie_id, ts), coalesce(shares, 1))"
        tile_expr = (
            f"int(pmod(hash({key}) + {salt_expr}, {self.tiles})) AS {self.side}_tile"
        )
        return rows.selectExpr(
            *ratings.columns, tile_expr, f"coalesce(shares, 1) > 1 AS {self.side}_busy"
        )


@dataclass(frozen=True)
class RandomFactors:
    """Random initial factors. They depend only on the id and the seed, so each tile generates its own locally."""

    rank: int
    seed: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return a unit-length factor vector for each id."""
        salts = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.rank, dtype=np.uint64
        )
        factors = np.empty((len(ids), self.rank), np.float32)
        for batch in _iter_batches(np.arange(len(ids)), IDS_PER_BLOCK):
            hashes = ids[batch].view(np.uint64)[:, None] + salts
            for _ in range(3):
                hashes = (hashes ^ (hashes >> 32)) * np.uint64(0x9E3779B97F4A7C15)
            values = hashes.view(np.int64).astype(float)
            factors[batch] = values / np.linalg.norm(values, axis=1, keepdims=True)
        return factors


@dataclass(frozen=True)
class Side:
    """Ratings partitioned for solving one side, materialized as one row of arrays per tile."""

    dealing: Dealing
    tiles: Tiles

    @classmethod
    def of(
        cls, ratings: DataFrame, partitioning: Dealing, other: str, reader_group: Column
    ) -> "Side":
        """Build from this side's ``with_tile`` output. ``reader_group`` is a rating's tile group on the ``other`` side."""
        side_columns = (
            F.col(f"{partitioning.side}_{name}").alias(name)
            for name in ("tile", "id", "busy")
        )
        rows = ratings.select(
            *side_columns,
            F.expr(f"{other}_id AS other"),
            reader_group.alias("reader"),
            "rating",
        )
        return cls(partitioning, Tiles.of(rows, partitioning.tiles, _tile))

    @contextmanager
    def kept(self) -> Iterator["Side"]:
        """Yield this side with its tiles persisted for repeated solves."""
        with self.tiles.kept() as tiles:
            yield Side(self.dealing, tiles)

    def solve(
        self, others: DataFrame | RandomFactors, regularisation: float
    ) -> DataFrame:
        """Solve for each ``id``'s optimal non-negative factors, holding the other side's factors fixed.

        Both sides' factors are materialized packs, with the id in the first column and the factors in ``numbers``.
        """
        packs = stored_packs(self._solve_tiles(others, regularisation))
        if self.dealing.busy is None:
            return packs
        partials = packs.filter(f"crew = {_PARTIAL_EQUATIONS_MARKER}").groupBy("tile")
        hot_factors = stored_packs(
            partials.applyInArrow(
                lambda group: _solve_partial_equations(group, regularisation),
                PACKS_SCHEMA,
            )
        )
        return packs.filter(f"crew != {_PARTIAL_EQUATIONS_MARKER}").union(hot_factors)

    def _solve_tiles(
        self, others: DataFrame | RandomFactors, regularisation: float
    ) -> DataFrame:
        def solve_from_packs(
            tile: pa.Table, packs: Iterator[pa.Table]
        ) -> Iterator[pa.Table]:
            return _solve_tile(
                regularisation,
                tile,
                _gather_factors(_decode_array(tile, "needed", np.int64), packs),
            )

        def solve_from_random(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in (unpacked(pack) for batch in batches for pack in batch["pack"]):
                for solved in _solve_tile(
                    regularisation,
                    tile,
                    others.of(_decode_array(tile, "needed", np.int64)),
                ):
                    yield from solved.to_batches()

        if isinstance(others, RandomFactors):
            return reduce(
                DataFrame.union,
                (
                    group.mapInArrow(solve_from_random, PACKS_SCHEMA)
                    for group in self.tiles.crews
                ),
            )
        return self.tiles.meet(others, solve_from_packs, PACKS_SCHEMA)


def unpack_factors(factor_packs: DataFrame) -> DataFrame:
    """Decode the output of ``Side.solve`` into one row of ``id``, ``train_ratings`` and ``factors`` per id."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (unpacked(pack) for batch in batches for pack in batch["pack"]):
            factors = to_vectors(_decode_matrix(rows["numbers"], np.float32))
            decoded = rows.select(["id", "train_ratings"]).append_column(
                "factors", factors
            )
            yield from decoded.filter(rows["original"]).to_batches()

    return factor_packs.mapInArrow(
        decode, "id BIGINT, train_ratings BIGINT, factors ARRAY<FLOAT>"
    )


def encode_factors(factors_col: str) -> Column:
    """Encode a float array column in the binary ``numbers`` format that ``Side.solve`` expects."""

    def encode(rows: pa.Array) -> pa.Array:
        return _encode_matrix(np.asarray(rows.flatten()).reshape(len(rows), -1))

    return F.arrow_udf(encode, "BINARY")(factors_col)


def solve_nnls(grams: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``x'Gx / 2 - t'x`` for each of a batch of positive definite systems.

    Uses block principal pivoting (Kim and Park 2011): all variables that violate the KKT conditions are exchanged
    between the free and zero sets. If a system stops improving, only its last infeasible variable is exchanged,
    which guarantees termination.
    """
    num_systems, rank = targets.shape
    solutions = np.zeros_like(targets)
    free_mask = np.ones(targets.shape, dtype=bool)
    unsolved = np.arange(num_systems)
    min_infeasible = np.full(num_systems, rank + 1)
    retries_left = np.zeros(num_systems, dtype=int)
    while len(unsolved):
        gram = grams[unsolved]
        target = targets[unsolved]
        is_free = free_mask[unsolved]
        reduced_gram = np.where(is_free[:, :, None], gram, np.eye(rank))
        values = (
            np.linalg.solve(reduced_gram, (target * is_free)[..., None])[..., 0]
            * is_free
        )
        gradients = np.einsum("ijk,ik->ij", gram, values) - target
        infeasible = np.where(
            is_free,
            values < 0,
            gradients < -1e-10 * np.abs(target).max(axis=1, keepdims=True),
        )
        solutions[unsolved], num_infeasible = values, infeasible.sum(axis=1)
        retries_left[unsolved] = np.where(
            num_infeasible < min_infeasible[unsolved], 3, retries_left[unsolved] - 1
        )
        min_infeasible[unsolved] = np.minimum(min_infeasible[unsolved], num_infeasible)
        free_mask[unsolved] ^= infeasible & (
            (retries_left[unsolved] >= 0)[:, None]
            | (infeasible.cumsum(axis=1) == num_infeasible[:, None])
        )
        unsolved = unsolved[num_infeasible > 0]
    return solutions


def _tile(ratings: pa.Table) -> pa.Table:
    ratings = ratings.sort_by(
        [(name, "ascending") for name in ("id", "other", "rating")]
    )
    ids, starts, id_indices = np.unique(
        ratings["id"], return_index=True, return_inverse=True
    )
    id_reader_pairs = np.unique(
        id_indices << 32 | np.asarray(ratings["reader"]), return_counts=True
    )[0]
    other_ids, other_indices = np.unique(ratings["other"], return_inverse=True)
    arrays = {
        "ids": ids,
        "bounds": np.append(starts, len(ratings)),
        "busy": np.asarray(ratings["busy"])[starts],
        "needed": other_ids,
        "others": other_indices.astype(np.int32),
        "ratings": np.asarray(ratings["rating"]),
    }
    readers = to_lists(
        to_lists(
            pa.array(id_reader_pairs.astype(np.int32)),
            np.bincount(id_reader_pairs >> 32),
        ),
        [len(ids)],
    )
    row = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({**row, "readers": readers})


def _solve_tile(
    regularisation: float, tile: pa.Table, factors: np.ndarray
) -> Iterator[pa.Table]:
    """Yield factors for the ids fully contained in the tile, and partial normal equations for its hot ids."""
    ids = _decode_array(tile, "ids", np.int64)
    offsets = _decode_array(tile, "bounds", np.int64)
    is_hot = _decode_array(tile, "busy", bool)
    other_indices = _decode_array(tile, "others", np.int32)
    ratings = _decode_array(tile, "ratings", np.float64)
    rank = factors.shape[1]
    counts = np.diff(offsets)
    readers = tile["readers"][0].values

    def build_equations(batch: np.ndarray) -> np.ndarray:
        systems = np.empty((len(batch), rank, rank + 1))
        for system, start, end in zip(
            systems, offsets[batch].tolist(), offsets[batch + 1].tolist()
        ):
            augmented = np.empty((end - start, rank + 1))
            augmented[:, :rank], augmented[:, rank] = (
                factors.take(other_indices[start:end], axis=0),
                ratings[start:end],
            )
            np.matmul(augmented[:, :rank].T, augmented, out=system)
        return systems

    for block in _iter_batches(np.flatnonzero(~is_hot), IDS_PER_BLOCK):
        solved = [
            _solve_normal_equations(
                build_equations(batch), counts[batch], regularisation
            )
            for batch in _iter_batches(block, IDS_PER_SOLVE)
        ]
        yield _replicate_for_readers(
            _rows(
                ids[block], counts[block], np.concatenate(solved), readers.take(block)
            )
        )
    for hot_index in _iter_batches(np.flatnonzero(is_hot), 1):
        partial_sums = _rows(
            ids[hot_index],
            counts[hot_index],
            build_equations(hot_index).reshape(1, -1),
            readers.take(hot_index),
        )
        yield serialize_pack(
            partial_sums, _PARTIAL_EQUATIONS_MARKER, crc32(ids[hot_index]) >> 1
        )


def _gather_factors(needed: np.ndarray, packs: Iterator[pa.Table]) -> np.ndarray:
    """Gather the factors of the ``needed`` ids (sorted ascending) in a single pass over the packs."""
    factors = None
    for rows in packs:
        pack_factors, (found, positions) = _decode_matrix(
            rows["numbers"], np.float32
        ), find_in_sorted(rows.column(0), needed)
        if factors is None:
            factors = np.zeros((len(needed), pack_factors.shape[1]), np.float32)
        factors[positions] = pack_factors[found]
    return factors


def _solve_partial_equations(packs: pa.Table, regularisation: float) -> pa.Table:
    partials = pa.concat_tables(map(unpacked, packs["pack"])).sort_by(
        [("id", "ascending"), ("numbers", "ascending")]
    )
    ids, starts = np.unique(partials["id"], return_index=True)
    sums = np.add.reduceat(_decode_matrix(partials["numbers"], np.float64), starts)
    counts = np.add.reduceat(np.asarray(partials["train_ratings"]), starts)
    rank = int(np.sqrt(sums.shape[1]))
    readers = pa.array(
        [
            np.unique(np.concatenate(id_readers))
            for id_readers in np.split(np.asarray(partials["readers"]), starts[1:])
        ]
    )
    return _replicate_for_readers(
        _rows(
            ids,
            counts,
            _solve_normal_equations(
                sums.reshape(-1, rank, rank + 1), counts, regularisation
            ),
            readers,
        )
    )


def _replicate_for_readers(rows: pa.Table) -> pa.Table:
    """Return packs with one copy of each row per tile group in its ``readers``. One copy is flagged as ``original``."""
    lengths = np.asarray(pc.list_value_length(rows["readers"]))
    group_ids = np.asarray(pc.list_flatten(rows["readers"]))
    row_indices = np.arange(len(rows)).repeat(lengths)
    offsets = lengths_to_offsets(lengths)
    packs = []
    for group_id in np.unique(group_ids):
        for batch in _iter_batches(
            np.flatnonzero(group_ids == group_id), IDS_PER_BLOCK
        ):
            replicas = rows.drop_columns("readers").take(row_indices[batch])
            packs.append(
                serialize_pack(
                    replicas.append_column(
                        "original", pa.array(batch == offsets[row_indices[batch]])
                    ),
                    group_id,
                )
            )
    return pa.concat_tables(packs)


def _iter_batches(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _solve_normal_equations(
    equations: np.ndarray, counts: np.ndarray, regularisation: float
) -> np.ndarray:
    rank = equations.shape[1]
    equations[:, range(rank), range(rank)] += regularisation * counts[:, None]
    return solve_nnls(equations[..., :rank], equations[..., rank]).astype(np.float32)


def _rows(
    ids: np.ndarray, counts: np.ndarray, numbers: np.ndarray, readers: pa.Array
) -> pa.Table:
    return pa.table(
        {
            "id": ids,
            "train_ratings": counts,
            "numbers": _encode_matrix(numbers),
            "readers": readers,
        }
    )


def _encode_matrix(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _decode_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    combined = pa.concat_arrays(rows.chunks)
    return np.frombuffer(
        combined.buffers()[2][: combined.total_values_length], dtype
    ).reshape(len(rows), -1)


def _decode_array(tile: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(tile[name][0].as_py(), dtype)
