"""Share one materialized copy of a table across many tasks, instead of shuffling a copy to each.

A *pack* is a small batch of rows serialized in Arrow IPC format as one binary value. A task holds one *tile* of rows
and streams the packs of another table. Tiles form *tile groups* of bounded size, identified by the ``crew`` column.
Each group has its own copy of only the rows its tiles need, which bounds a task's input regardless of table size.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.operators.joins import group_by_tile, lookup_join
from matinee.session import releasing_shuffles
from matinee.sources.folders import scratch_folder

TILES_PER_CREW = 256
# A reader decodes a whole file of packs at once.
PACKS_PER_FILE = 16
# Rows are shuffled to their tiles in compressed bundles, built from this many bytes at a time. Above this many tiles,
# bundles would hold too few rows to reduce the shuffle size.
BUNDLED_BYTES = 24 << 20
MOST_BUNDLED_TILES = 2_048

PACKS_SCHEMA = "tile INT, pack BINARY, crew INT"

TileFn = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]]


@dataclass(frozen=True)
class Tiles:
    """Serialized tiles: one DataFrame per tile group, with one tile per partition."""

    crews: list[DataFrame]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        num_tiles: int,
        transform: Callable[[pa.Table], pa.Table] = lambda rows: rows,
    ) -> "Tiles":
        """Group rows by their 0-based ``tile``, apply ``transform`` to each tile and materialize the result."""
        num_groups = _tile_group_count(num_tiles)

        def serialize_tile(tile_rows: pa.Table) -> pa.Table:
            index_in_group, group_id = divmod(tile_rows["tile"][0].as_py(), num_groups)
            return serialize_pack(
                transform(tile_rows.drop_columns("tile")).combine_chunks(),
                group_id,
                index_in_group,
                "zstd",
            )

        def merge_bundles(bundles: pa.Table) -> pa.Table:
            return serialize_tile(pa.concat_tables(map(unpacked, bundles["pack"])))

        shuffle_input, build_tile = (
            (rows.mapInArrow(_bundle_batches, PACKS_SCHEMA), merge_bundles)
            if num_tiles <= MOST_BUNDLED_TILES
            else (rows, serialize_tile)
        )
        packs = stored_packs(
            group_by_tile(shuffle_input, num_tiles).applyInArrow(
                build_tile, PACKS_SCHEMA
            )
        )
        return cls(
            [
                packs.filter(f"crew = {group_id}").repartitionById(
                    ceil(num_tiles / num_groups), "tile"
                )
                for group_id in range(num_groups)
            ]
        )

    @contextmanager
    def kept(self) -> Iterator["Tiles"]:
        """Persist the tiles on executor disks for the ``with`` block, so they can be reused without a shuffle."""
        # The unique literal gives each ``with`` block its own cache entry.
        cached_groups = [
            group.withColumn("mark", F.lit(uuid4().hex)).persist(StorageLevel.DISK_ONLY)
            for group in self.crews
        ]
        try:
            yield Tiles(cached_groups)
        finally:
            for group in cached_groups:
                group.unpersist()

    def meet(
        self, packs: DataFrame, tile_fn: TileFn, schema: StructType | str
    ) -> DataFrame:
        """Apply ``tile_fn`` to each tile and its group's materialized packs, in any order. Skip groups with no packs."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = _deserialize_packs(batches)
            for tile_rows in tables:
                for result in tile_fn(tile_rows, tables):
                    yield from result.to_batches()

        def join_with_packs(crew: int, group_tiles: DataFrame) -> DataFrame:
            # Attach the tile to the first pack only.
            stream = packs.filter(f"crew = {crew}").select("pack").coalesce(1)
            stream = stream.withColumn("opens", F.monotonically_increasing_id() == 0)
            keyed_tiles = group_tiles.selectExpr(
                "stack(2, true, pack, false, NULL) AS (opens, held)"
            )
            return stream.join(
                keyed_tiles.hint("shuffle_replicate_nl"), "opens"
            ).select("held", "pack")

        return reduce(
            DataFrame.union,
            (
                join_with_packs(*group).mapInArrow(process_partition, schema)
                for group in enumerate(self.crews)
            ),
        )


def tile_group_of(tile: str, num_tiles: int) -> Column:
    """Return the tile group id for the ``tile`` column, given the total number of tiles."""
    return (F.col(tile) % _tile_group_count(num_tiles)).cast("int")


def pack_lookup_rows(
    rows: DataFrame,
    num_tiles: int,
    lookup_table: DataFrame,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """For each tile group, pack the rows of ``lookup_table`` whose ``key`` occurs in that group's ``rows``.

    If ``how`` is ``left``, an unmatched key produces a row of nulls, so every group gets at least one pack.
    """

    def pack_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id in pc.unique(batch["crew"]).to_pylist():
                yield from serialize_pack(
                    batch.filter(pc.equal(batch["crew"], group_id)).drop_columns(
                        "crew"
                    ),
                    group_id,
                ).to_batches()

    group_keys = rows.select(
        tile_group_of("tile", num_tiles).alias("crew"), key
    ).distinct()
    return lookup_join(group_keys, lookup_table, key, how).mapInArrow(
        pack_by_group, PACKS_SCHEMA
    )


def stored_packs(packs: DataFrame) -> DataFrame:
    """Materialize packs as Parquet, partitioned by tile group."""
    folder = scratch_folder(packs.sparkSession, "packs")
    with releasing_shuffles(packs.sparkSession):
        packs.write.option("maxRecordsPerFile", PACKS_PER_FILE).parquet(
            folder, partitionBy="crew"
        )
    return packs.sparkSession.read.schema(PACKS_SCHEMA).parquet(folder)


def serialize_pack(
    rows: pa.Table | pa.RecordBatch,
    crew: int,
    tile: int = 0,
    compression: str | None = None,
) -> pa.Table:
    """Serialize rows into a single-row table with ``PACKS_SCHEMA``."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return pa.table(
        {
            "tile": np.int32([tile]),
            "pack": [sink.getvalue().to_pybytes()],
            "crew": np.int32([crew]),
        }
    )


def unpacked(pack: pa.BinaryScalar) -> pa.Table:
    """Deserialize a pack into an Arrow table."""
    return pa.ipc.open_stream(
        pack.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def find_in_sorted(
    ids: pa.ChunkedArray, sorted_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``ids`` found in ``sorted_ids`` (ascending, non-empty) and their positions in it."""
    ids = np.asarray(ids)
    positions = np.searchsorted(sorted_ids, ids).clip(max=len(sorted_ids) - 1)
    found = sorted_ids[positions] == ids
    return found, positions[found]


def coalesce_tables(tables: Iterator[pa.Table], block_bytes: int) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into blocks of at least ``block_bytes``. The last block may be smaller."""
    block, size = [], 0
    for table in tables:
        block.append(table)
        size += table.nbytes
        if size >= block_bytes:
            yield pa.concat_tables(block)
            block, size = [], 0
    if block:
        yield pa.concat_tables(block)


def _deserialize_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the tile and then its packs, copying each out of its batch so that consumed batches can be freed."""
    for batch in batches:
        yield from map(unpacked, batch["held"].drop_null())
        yield from map(unpacked, batch["pack"])


def _bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in coalesce_tables(
        (pa.Table.from_batches([batch]) for batch in batches), BUNDLED_BYTES
    ):
        rows = block.combine_chunks()
        order = np.asarray(pc.sort_indices(block["tile"]))
        tile_ids, starts = np.unique(np.asarray(rows["tile"])[order], return_index=True)
        for tile_id, row_idx in zip(tile_ids, np.split(order, starts[1:])):
            yield from serialize_pack(
                rows.take(row_idx), 0, tile_id, "zstd"
            ).to_batches()


def _tile_group_count(num_tiles: int) -> int:
    return ceil(num_tiles / TILES_PER_CREW)
