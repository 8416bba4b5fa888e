"""Hadoop FileSystem helpers, and scratch directories under the cluster's checkpoint directory."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[._]|\w+=")

_scratch_roots: dict[str, str] = {}
_scratch_lock = Lock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class MissingInputError(FileNotFoundError):
    """Raised when a job's required input does not exist."""


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path if it exists; otherwise raise ``MissingInputError``."""
    if not exists(spark, path):
        raise MissingInputError(f"Required input is missing: {path}")
    return path


def list_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a directory's immediate children, or nothing if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        yield from (status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_safe_to_overwrite(spark: SparkSession, path: str) -> str:
    """Return the path if it is unused or looks like Spark output; otherwise raise ``FileExistsError``.

    This prevents a mistyped output path from overwriting unrelated data.
    """
    for name in list_folder(spark, path):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"Not replacing {path}: it holds {name}, so it is not an earlier output."
            )
    return path


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the application or ``scratch_scope`` exits."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_roots:
            _scratch_roots[app_id] = _make_scratch_root(spark)
    return f"{_scratch_scope.get() or _scratch_roots[app_id]}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory and delete it on exit."""
    folder = scratch_folder(spark, "scope")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Run a block with its own scratch directory, deleted on exit so long-running jobs do not accumulate files."""
    with temporary_folder(spark) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


class IterationScratch:
    """Rotating scratch directories for iterative algorithms where each step reads only the previous step's output."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Run a step with its own scratch directory. The directory for step N is deleted when step N + 2 starts."""
        if len(self._folders) > 1:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, self._folders.pop(0))
            fs.delete(hadoop_path, True)
        self._folders.append(scratch_folder(self._spark, "step"))
        token = _scratch_scope.set(self._folders[-1])
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def _make_scratch_root(spark: SparkSession) -> str:
    root = f"{_get_checkpoint_dir(spark).rstrip('/')}/matinee-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, root)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return root


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()
