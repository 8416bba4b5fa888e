"""Test helpers for building small tables and comparing results."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from math import isclose
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.plans import discover_queries
from matinee.plans.specification import build_sql


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first so rounding errors don't affect the order."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return _sort_rows(list(zip(*(column.to_pylist() for column in columns))))


def collect_ranked_lists(result: DataFrame | pa.Table) -> dict[int, list[tuple]]:
    """Group (key, rank, *values) rows into rank-ordered value lists. Ranks must be consecutive from 1 for each key."""
    ranked_lists = defaultdict(list)
    for key, rank, *values in sorted_rows(result):
        ranked_lists[key].append(tuple(values))
        assert rank == len(ranked_lists[key])
    return ranked_lists


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_rows = sorted_rows(actual)
    expected_rows = (
        _sort_rows(expected) if isinstance(expected, list) else sorted_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_reference_sql(name: str, export_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against an export's Parquet files."""
    with duckdb.connect() as connection:
        for file in Path(export_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(build_sql(name)).to_arrow_table()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle records written by its stages."""
    return sum(stage.shuffleWriteRecords() for stage in _collect_stages(spark, action))


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle bytes written by its stages."""
    return sum(stage.shuffleWriteBytes() for stage in _collect_stages(spark, action))


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_tag = spark.sparkContext, uuid4().hex
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def run_queries(
    spark: SparkSession, export_dir: str, names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    """Run named queries concurrently, since each mostly waits on small tables. Each future captures its query's exception."""
    queries = discover_queries()
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, export_dir).toArrow(), queries[name]
            )
            for name in names
        }


def assert_matches_reference_sql(actual: pa.Table, name: str, export_dir: str) -> None:
    expected = run_reference_sql(name, export_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, repr(value) if isinstance(value, list) else value)
            for value in row
        ]
        return [
            (False, 0.0) if isinstance(value, float) else part
            for value, part in zip(row, exact_key)
        ], exact_key

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
