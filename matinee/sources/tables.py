"""Read, write and materialize Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.session import releasing_shuffles
from matinee.sources.folders import (
    exists,
    require_safe_to_overwrite,
    require_path,
    scratch_folder,
)

# Scratch tables are internal to the job, so they need not use the session's compression codec.
SCRATCH_CODEC = "zstd"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a required Parquet table, using the files' schema if none is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(require_path(spark, path))


def read_optional_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it is missing. Other read errors still propagate."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"ARRAY<STRUCT<{schema}>>")))
        .limit(0)
    )


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, codec: str | None = None
) -> DataFrame:
    """Overwrite the entire table at ``path`` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with releasing_shuffles(df.sparkSession):
        writer.parquet(
            require_safe_to_overwrite(df.sparkSession, path),
            partitionBy=partition_by,
            compression=codec,
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back, so it is computed only once.

    The result survives executor loss, has truncated lineage, and gives the optimizer accurate size statistics.
    """
    return write_table(df, scratch_folder(df.sparkSession, "rows"), None, SCRATCH_CODEC)
