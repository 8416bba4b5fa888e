"""Tests for the file-based jobs: missing inputs, reruns, failure recovery and the CLI."""

import logging
from pathlib import Path
from types import SimpleNamespace

import pytest

from matinee import cli
from matinee.jobs import dashboard, features, ingest
from matinee.sources import folders, schemas
from matinee.sources.folders import MissingInputError
from matinee.sources.keyed_table import KeyedTable, Partitioning
from matinee.sources.layout import ProcessedTables
from matinee.sources.tables import materialize
from tests.support import assert_rows_equal, table


def write_files(directory: Path, suffix: str, **contents: bytes) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / f"{name}.{suffix}").write_bytes(content)
    return str(directory)


@pytest.fixture
def csv_dir(tmp_path) -> str:
    return write_files(
        tmp_path / "csv",
        "csv",
        ratings=b"userId,movieId,rating,timestamp\r\n1,1,3,10\r\n1,1,5,10\r\nx,1,4,12\r\n",
        movies=b'movieId,title,genres\n1,"The ""Cold"", Ring (1966)",Drama\n2,Of,\n',
    )


@pytest.fixture
def processed_dir(spark, csv_dir, tmp_path) -> str:
    ingest.prepare_data(spark, csv_dir, f"{tmp_path}/processed")
    return f"{tmp_path}/processed"


def test_conversion_writes_utf8_csv_and_reports_rejected_lines(spark, tmp_path):
    ratings = b"1::2::3::4\n1::2::3::4::5\n"
    movies = b'1::Caf\xe9: "A", B::Drama'
    raw_dir = write_files(tmp_path / "dat", "dat", ratings=ratings, movies=movies)
    with pytest.raises(MissingInputError, match="users.dat"):
        ingest.convert_dat_to_csv(spark, raw_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()

    write_files(tmp_path / "dat", "dat", users=b"")
    for _ in range(2):
        report_df = ingest.convert_dat_to_csv(spark, raw_dir, f"{tmp_path}/out")
    assert_rows_equal(report_df, [("ratings", 1, 1), ("movies", 1, 0), ("users", 0, 0)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/rejected"), [("ratings", "1::2::3::4::5")]
    )
    [output_file] = (tmp_path / "out" / "movies.csv").glob("*.csv")
    assert (
        output_file.read_text(encoding="utf-8")
        == 'movieId,title,genres\n1,"Café: ""A"", B",Drama\n'
    )


def test_prepare_data_rerun_overwrites_all_tables_and_allows_missing_tags(
    spark, csv_dir, processed_dir
):
    table(spark, schemas.TAGS, [(1, 1, "stale", 1)]).write.mode("overwrite").parquet(
        f"{processed_dir}/tags"
    )
    report_df = ingest.prepare_data(spark, csv_dir, processed_dir)
    assert_rows_equal(
        report_df,
        [("ratings", 3, 1, 1, 1), ("movies", 2, 0, 0, 2), ("tags", 0, 0, 0, 0)],
    )
    assert_rows_equal(
        ProcessedTables(spark, processed_dir).ratings(), [(1, 1, 5.0, 10)]
    )
    assert_rows_equal(ProcessedTables(spark, processed_dir).tags(), [])


def test_missing_input_error_names_required_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="movies.csv"):
        ingest.prepare_data(
            spark, write_files(tmp_path / "csv", "csv", ratings=b""), f"{tmp_path}/out"
        )
    with pytest.raises(MissingInputError, match="movies"):
        dashboard.build_catalog(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_refuses_to_overwrite_unrelated_directory(spark, processed_dir):
    with pytest.raises(FileExistsError, match="not an earlier output"):
        dashboard.build_catalog(spark, processed_dir, out_dir=processed_dir)
    assert ProcessedTables(spark, processed_dir).movies().count() == 2


def test_unreadable_tags_file_raises(spark, csv_dir, tmp_path):
    # Simulate a corrupt input with a .gz file that is not gzip-compressed.
    write_files(Path(csv_dir) / "tags.csv", "gz", part=b"not gzip")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest.prepare_data(spark, csv_dir, f"{tmp_path}/out")


def test_features_load_as_vectors_and_saved_model_reproduces_them(
    spark, processed_dir, tmp_path
):
    features_df = features.build_content_features(
        spark, processed_dir, f"{tmp_path}/features"
    )
    vectors = dict(features_df.select("movie_id", "features").collect())
    assert [
        (vectors[movie_id].size, len(vectors[movie_id].indices)) for movie_id in (1, 2)
    ] == [(2**18, 4), (2**18, 0)]
    recomputed_df = features.featurize_movies(
        spark, processed_dir, f"{tmp_path}/features", f"{tmp_path}/again"
    )
    assert dict(recomputed_df.select("movie_id", "features").collect()) == vectors


def test_merge_resumes_between_batches_and_is_idempotent(
    spark, processed_dir, tmp_path
):
    events = [
        (1, 1, 4.0, 10, 1),
        (2, 1, 2.0, 11, 1),
        (2, 1, 3.0, 11, 2),
        (3, 1, 1.0, 12, 3),
    ]
    table(spark, schemas.RATING_EVENTS, events).write.parquet(f"{tmp_path}/events")
    ingest.merge_rating_events(spark, processed_dir, f"{tmp_path}/events", drop_no=1)
    assert_rows_equal(
        ProcessedTables(spark, processed_dir).ratings(),
        [(1, 1, 5.0, 10), (2, 1, 2.0, 11)],
    )
    for _ in range(2):
        merged_df = ingest.merge_rating_events(
            spark, processed_dir, f"{tmp_path}/events"
        )
        assert_rows_equal(
            merged_df, [(1, 1, 5.0, 10), (2, 1, 3.0, 11), (3, 1, 1.0, 12)]
        )


def test_merge_reads_and_writes_only_affected_partitions(spark, tmp_path, monkeypatch):
    first_ts, second_ts, third_ts = (period << 23 for period in range(3))
    processed = ProcessedTables(spark, str(tmp_path))
    ratings_dir = tmp_path / "ratings"
    processed.write(
        "ratings",
        table(
            spark,
            schemas.RATINGS,
            [(1, 1, 3.0, ts) for ts in (first_ts, second_ts, third_ts)],
        ),
    )
    events = [(2, 1, 1.0, second_ts, 1), (1, 1, 4.0, third_ts, 1)]
    table(spark, schemas.RATING_EVENTS, events).write.parquet(f"{tmp_path}/events")
    untouched_file, append_partition_file, rewritten_file = sorted(
        ratings_dir.rglob("*.parquet")
    )
    # Corrupt the unaffected partition so that any attempt to read it fails.
    original_bytes = untouched_file.read_bytes()
    untouched_file.write_bytes(b"not parquet")

    def write_then_fail(*args, write=KeyedTable._write):
        write(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(KeyedTable, "_write", write_then_fail)
        ingest.merge_rating_events(spark, processed.folder, f"{tmp_path}/events")
    ingest.merge_rating_events(spark, processed.folder, f"{tmp_path}/events")
    files_after_merge = set(ratings_dir.rglob("*.parquet"))
    assert {
        untouched_file,
        append_partition_file,
    } < files_after_merge and rewritten_file not in files_after_merge
    ingest.merge_rating_events(spark, processed.folder, f"{tmp_path}/events")
    assert set(ratings_dir.rglob("*.parquet")) == files_after_merge

    untouched_file.write_bytes(original_bytes)
    expected = [
        (1, 1, 3.0, first_ts),
        (1, 1, 3.0, second_ts),
        (2, 1, 1.0, second_ts),
        (1, 1, 4.0, third_ts),
    ]
    assert_rows_equal(spark.read.parquet(str(ratings_dir)).drop("period"), expected)


def test_upsert_keeps_latest_write_and_repartitions_when_layout_changes(
    spark, tmp_path
):
    schema = "id BIGINT, value STRING"
    table(spark, schema, [(1, "z"), (2, "y"), (4, "x")]).write.parquet(
        f"{tmp_path}/table"
    )
    for num_buckets, rows in ((3, [(1, None)]), (2, [(2, "a"), (3, "b")])):
        keyed_table = KeyedTable(
            spark,
            f"{tmp_path}/table",
            schema,
            ("id",),
            Partitioning.buckets("id", num_buckets),
        )
        assert_rows_equal(keyed_table.read(among=spark.range(4, 9)), [(4, "x")])
        keyed_table.upsert(table(spark, schema, rows))
    assert_rows_equal(keyed_table.read(), [(1, None), (2, "a"), (3, "b"), (4, "x")])
    assert_rows_equal(keyed_table.read(among=spark.range(3)), [(1, None), (2, "a")])


def test_update_poster_cache_creates_cache_and_preserves_existing_entries(
    spark, processed_dir, tmp_path
):
    for poster_path in ("/first.jpg", "/second.jpg"):
        results_df = table(
            spark, schemas.POSTER_RESULTS, [('The "Cold", Ring', 1966, 1, poster_path)]
        )
        results_df.write.mode("overwrite").parquet(f"{tmp_path}/results")
        cache_df = dashboard.update_poster_cache(
            spark, processed_dir, f"{tmp_path}/results", f"{tmp_path}/cache"
        )
        assert_rows_equal(
            cache_df,
            [
                (1, "https://img.example/w342/first.jpg"),
                (2, "https://blank.example/?text=Of"),
            ],
        )


def test_rebuild_poster_cache_replaces_placeholders(spark, processed_dir, tmp_path):
    for results, expected_changes in (
        ([], ["added", "added"]),
        ([("Of", None, 1, "/of.jpg")], ["unchanged", "replaced"]),
    ):
        table(spark, schemas.POSTER_RESULTS, results).write.mode("overwrite").parquet(
            f"{tmp_path}/results"
        )
        cache_df = dashboard.rebuild_poster_cache(
            spark, processed_dir, f"{tmp_path}/results", f"{tmp_path}/cache"
        )
        assert_rows_equal(
            cache_df.select("movie_id", "change"), list(enumerate(expected_changes, 1))
        )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/cache").filter("movie_id = 2"),
        [(2, "https://img.example/w342/of.jpg")],
    )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    [outer_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with folders.scratch_scope(spark):
        [inner_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in outer_file
    assert folders.exists(spark, outer_file) and not folders.exists(spark, inner_file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    fake_sc = SimpleNamespace(
        master=master, applicationId=master, getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.scratch_folder(SimpleNamespace(sparkContext=fake_sc, conf={}), "rows")


def test_cli_runs_streams_and_queries_and_reports_errors(
    spark, odd_export, tmp_path, capsys
):
    in_dir = write_files(tmp_path / "in", "json", events=b'{"user_id": 1}')
    cli.main(
        [
            "ingest-events",
            "--in-dir",
            in_dir,
            "--checkpoint-dir",
            f"{tmp_path}/c",
            "--out-dir",
            f"{tmp_path}/out",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [(1, None, None, None)])
    cli.main(["query", "--name", "year_bounds", "--data-dir", odd_export])
    assert "undated_films" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="There is no query 'nope'"):
        cli.main(["query", "--name", "nope", "--data-dir", odd_export])
    with pytest.raises(SystemExit, match="Required input is missing"):
        cli.main(
            [
                "train-als",
                "--processed-dir",
                str(tmp_path),
                "--model-dir",
                f"{tmp_path}/model",
                "--rank",
                "3",
            ]
        )
