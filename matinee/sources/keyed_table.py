"""Upserts into a plain partitioned Parquet table, so any Parquet reader sees the complete, up-to-date data."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.operators.joins import semi_join, anti_join
from matinee.session import releasing_shuffles
from matinee.sources.folders import exists, list_folder, require_safe_to_overwrite
from matinee.sources.tables import read_optional_table, materialize, write_table


class Partitioning(NamedTuple):
    """A low-cardinality integer partition column: its name and the SQL that derives it from the table's keys."""

    name: str
    sql: str

    @classmethod
    def buckets(cls, key: str, num_buckets: int) -> "Partitioning":
        """Hash-partition on ``key`` into ``num_buckets`` buckets."""
        return cls(f"bucket_of_{num_buckets}", f"pmod(hash({key}), {num_buckets})")


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per key. Lookups and upserts touch only the relevant partitions.

    On a key conflict, the row with the greater ``precedence`` value is kept. If it is not set, the last write wins.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    partitioning: Partitioning
    precedence: str | None = None

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those matching ``among``, a materialized set of keys that determine the partition."""
        partition_col = self.partitioning.name
        df = read_optional_table(
            self.spark, self.path, f"{self.schema}, {partition_col} INT"
        )
        if among is not None:
            partition_filter = (
                F.col(partition_col).isin(self._partitions(among))
                | F.col(partition_col).isNull()
            )
            df = semi_join(df.filter(partition_filter), among, *among.columns)
        return df.select(StructType.fromDDL(self.schema).names)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and return a DataFrame that reads it back."""
        write_table(self._laid_out(df), self.path, self.partitioning.name)
        return self.read()

    def start_with(self, build_initial_df: Callable[[], DataFrame]) -> "KeyedTable":
        """Compute and write the initial rows, unless a previous run already initialized the table."""
        if not exists(self.spark, f"{self.path}/_SUCCESS"):
            self.replace(build_initial_df())
        return self

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows. ``df`` must have at most one row per key and may be derived from this table.

        New keys are appended, only partitions with updated rows are rewritten, and unchanged rows trigger no write.
        The operation is idempotent, so an upsert interrupted between partitions can be completed by rerunning it.
        """
        partition_col = self.partitioning.name
        keys = list(self.keys)
        df = materialize(df)
        if not all(
            entry.startswith((f"{partition_col}=", "_", "."))
            for entry in list_folder(self.spark, self.path)
        ):
            self.replace(materialize(self.read()))
        existing = self.read(df.select(keys)).select(
            *keys, F.struct(*df.columns).alias("old")
        )
        is_changed = F.struct(*df.columns) != F.col("old")
        is_update = (
            is_changed
            if self.precedence is None
            else F.col(self.precedence) > F.col("old")[self.precedence]
        )
        changes = materialize(
            df.join(existing, keys, "left").filter(F.col("old").isNull() | is_update)
        )

        updated_keys = changes.filter("old IS NOT NULL").select(keys)
        dirty_partitions = self._partitions(updated_keys)
        changes = changes.drop("old")
        in_dirty_partition = F.expr(self.partitioning.sql).isin(dirty_partitions)
        if not (inserts := changes.filter(~in_dirty_partition)).isEmpty():
            self._write(inserts, "append")
        if dirty_partitions:
            target = (
                read_optional_table(self.spark, self.path, self.schema)
                .filter(F.col(partition_col).isin(dirty_partitions))
                .drop(partition_col)
            )
            self._write(
                anti_join(target, updated_keys, *keys).unionByName(
                    changes.filter(in_dirty_partition)
                ),
                "overwrite",
            )

    def _partitions(self, df: DataFrame) -> list[int]:
        return [
            value
            for (value,) in df.selectExpr(self.partitioning.sql).distinct().collect()
        ]

    def _laid_out(self, df: DataFrame) -> DataFrame:
        partition_col, sql = self.partitioning
        with_partition = df.select(StructType.fromDDL(self.schema).names).withColumn(
            partition_col, F.expr(sql).cast("int")
        )
        return with_partition.hint("rebalance", partition_col).sortWithinPartitions(
            partition_col, *self.keys
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = (
            self._laid_out(df)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
        )
        with releasing_shuffles(df.sparkSession):
            writer.parquet(
                require_safe_to_overwrite(self.spark, self.path),
                partitionBy=self.partitioning.name,
            )
