"""Shared pytest fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcelcast.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str | int], None]]:
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def override_conf(key: str, value: str | int) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)
