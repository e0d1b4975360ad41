"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forecourt.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import read_rows, write_data_dir


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("forecourt tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the sample tables with edge-case rows appended."""
    tables = {
        name: read_rows(data_dir, name) + extra_rows
        for name, extra_rows in EDGE_CASE_ROWS.items()
    }
    return write_data_dir(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))
