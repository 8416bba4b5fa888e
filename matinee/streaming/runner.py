"""Shared streaming utilities: source configuration, triggers and idempotent sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matinee.sources.folders import scratch_scope
from matinee.sources.keyed_table import KeyedTable, Partitioning
from matinee.sources.tables import read_optional_table, materialize, write_table


@dataclass(frozen=True)
class StreamConfig:
    """A stream's input and checkpoint directories. The stream stops once caught up, unless ``follow`` is set.

    A checkpoint and the tables written with it must stay in sync: reset both or neither. State tables keyed by user
    or movie are partitioned into ``buckets`` buckets; a micro-batch reads and writes only the buckets it affects.
    """

    in_dir: str
    checkpoint_dir: str
    follow: bool = False
    files_per_batch: int | None = None
    buckets: int = 16

    def table(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *keys: str,
        precedence: str | None = None,
    ) -> KeyedTable:
        """Return a state table for the stream, bucketed by its first key column."""
        return KeyedTable(
            spark,
            path,
            schema,
            keys,
            Partitioning.buckets(keys[0], self.buckets),
            precedence,
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with the configured checkpoint location and trigger."""
        writer = writer.option("checkpointLocation", self.checkpoint_dir)
        return (writer if self.follow else writer.trigger(availableNow=True)).start()

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that materializes each micro-batch and, if non-empty, passes it to ``handler`` with its id.

        A batch can be replayed after a failure, so ``handler`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                batch_df = materialize(batch_df)
                if not batch_df.isEmpty():
                    handler(batch_df, batch_id)

        return self.start(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own ``batch_id`` partition, which is overwritten if the batch is replayed."""
    write_table(df, f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows written to a table by ``append_batch``."""
    return read_optional_table(spark, path, schema).drop("batch_id")
