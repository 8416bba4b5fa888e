import os
from pathlib import Path

import pytest

from matinee.session import session_builder
from tests.exports import make_edge_case_tables, write_export


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny stages, too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.default.parallelism": "3",
        # Any join that the optimizer would turn into a cartesian product fails its test.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("matinee-tests")
        .master("local[*]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder with the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})
