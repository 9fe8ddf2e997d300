"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from staymetrics.session import build_session
from tests import made_up

# Test runs are too short to benefit from the optimizing JIT compiler, and Derby needs no log file.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Dderby.stream.error.method=java.io.Writer.nullWriter"
)

TABLE_SETS = ("awkward", "empty", "sf0.001", "sf0.01", "sf0.1")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="awkward",
        help=f"the table sets to compare every query on, by commas, of: {', '.join(TABLE_SETS)}",
    )
    parser.addoption(
        "--accuracy-tables",
        default="sf0.01",
        help="the table set for estimates and models",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "table_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_set", metafunc.config.getoption("--tables").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a function that resolves a table set, built here or pregenerated, to its directory."""
    data_dirs = {
        "awkward": made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_rows()
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def get_data_dir(name: str) -> str:
        if name not in data_dirs and "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False
            )
        return data_dirs.get(name) or os.path.join(os.environ["TEST_DATA_DIR"], name)

    return get_data_dir


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session config for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
