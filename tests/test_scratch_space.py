"""Tests that jobs keep intermediate data on disk only while it is still needed."""

from functools import partial
from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from matinee.jobs.training import train_als, tune_als
from matinee.operators.als import AlsSettings, TrainingSet
from matinee.operators.least_squares import Side
from matinee.operators.profiles import with_content_score
from matinee.plans.inputs import Inputs
from matinee.sources.folders import scratch_folder, scratch_scope
from matinee.sources.layout import ProcessedTables
from matinee.sources.tables import materialize, write_table
from tests.support import assert_rows_equal

FAST_ALS_SETTINGS = AlsSettings(rank=2, iterations=1)


@pytest.fixture(scope="module")
def processed(spark, tmp_path_factory) -> ProcessedTables:
    tables = ProcessedTables(spark, str(tmp_path_factory.mktemp("processed")))
    columns = [
        "id % 20 AS user_id",
        "pmod(xxhash64(id), 15) AS movie_id",
        "1D + id % 7 / 2 AS rating",
        "id AS ts",
    ]
    write_table(spark.range(200).selectExpr(*columns), tables.path("ratings"))
    return tables


@pytest.fixture
def scratch(spark):
    with scratch_scope(spark):
        yield Path(scratch_folder(spark, "unused").removeprefix("file:")).parent


@pytest.fixture
def scratch_tables(scratch):
    """Return a function that lists the name prefixes of the test's scratch tables currently on disk."""
    return lambda: sorted(
        marker.parent.name.partition("-")[0] for marker in scratch.rglob("_SUCCESS")
    )


def test_fit_retains_at_most_two_factor_tables(processed, scratch_tables, monkeypatch):
    training_set = TrainingSet.of(processed.ratings())
    original_solve = Side.solve
    table_counts = []
    initial_count = len(scratch_tables())

    def recording_solve(*args):
        factors = original_solve(*args)
        table_counts.append(len(scratch_tables()) - initial_count)
        return factors

    monkeypatch.setattr(Side, "solve", recording_solve)
    assert (
        training_set.fit(AlsSettings(rank=2, iterations=2)).factors.count() == 20 + 15
    )
    assert table_counts == [1, 2, 2, 2]


def test_query_retains_only_ratings_and_model_after_training(
    spark, odd_export, scratch_tables, monkeypatch
):
    monkeypatch.setattr(
        "matinee.jobs.training.train_als",
        partial(train_als, settings=FAST_ALS_SETTINGS),
    )
    assert not Inputs(spark, odd_export).model().factors.isEmpty()
    assert scratch_tables() == ["model", "ratings"]


def test_tuning_retains_only_the_two_packed_ratings_tables(
    spark, processed, scratch_tables, tmp_path
):
    report = tune_als(
        spark,
        processed.folder,
        str(tmp_path),
        (FAST_ALS_SETTINGS, AlsSettings(rank=3, iterations=1)),
    )
    assert report.filter("best").count() == 1
    assert scratch_tables().count("packs") == 2


def test_tiled_candidates_are_not_also_materialized_as_rows(spark, scratch):
    candidates = spark.range(6).selectExpr(
        "id DIV 2 AS user_id", "id % 2 AS movie_id", "0.5D AS score"
    )
    likes = spark.range(3).selectExpr("id AS user_id", "1L AS movie_id", "1L AS times")
    postings = materialize(
        spark.range(2).selectExpr("id AS movie_id", "id AS term", "2D AS weight")
    )
    scored = with_content_score(candidates, likes, postings)
    assert not any(
        "score" in pq.read_schema(file).names
        for file in scratch.rglob("part-*.parquet")
    )
    assert_rows_equal(
        scored,
        [(user, movie, 0.5, float(movie)) for user in range(3) for movie in range(2)],
    )


def test_materialize_removes_shuffle_files_and_restores_config(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    df = materialize(spark.range(1000).repartition(4))
    deadline = monotonic() + 10
    while list_shuffle_files() - initial_files and monotonic() < deadline:
        sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert spark.conf.getAll == initial_conf
    assert df.count() == 1000


def test_intermediate_fit_files_are_deleted_before_evaluation(
    spark, processed, scratch_tables, tmp_path
):
    report = train_als(spark, processed.folder, str(tmp_path), FAST_ALS_SETTINGS)
    assert scratch_tables() == ["packs", "packs"]
    assert report.first()["scored_rows"] == 40


def test_scratch_ratings_use_less_disk_than_a_plain_copy(spark, scratch, tmp_path):
    id_exprs = (
        f"pmod(xxhash64(id, '{name}'), 200000) AS {name}"
        for name in ("user_id", "movie_id", "ts")
    )
    ratings = write_table(
        spark.range(50_000).selectExpr(*id_exprs, "1D + id % 5 AS rating"),
        f"{tmp_path}/ratings.parquet",
    )
    assert_rows_equal(
        Inputs(spark, str(tmp_path)).ratings().select(ratings.columns), ratings
    )
    scratch_bytes, plain_bytes = (
        sum(file.stat().st_size for file in folder.rglob("part-*"))
        for folder in (scratch, tmp_path)
    )
    assert scratch_bytes < 0.8 * plain_bytes
