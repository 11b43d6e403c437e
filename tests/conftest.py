"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starhaul.session import overridden
from starhaul.sources.warehouse import Warehouse
from tests.builders import make_extract_rows, write_data_folder
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a time zone with daylight saving time to expose unintended time zone dependencies.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_real_database(monkeypatch) -> None:
    """Unset the database environment variables so tests do not connect to the developer's database."""
    for name in [name for name in os.environ if name.startswith("STARHAUL_DB_")]:
        monkeypatch.delenv(name)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_data_folder(name: str) -> str:
    """Return the path of the named data folder under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("empty"),
        extract_lines=make_extract_rows({"nothing.csv": []}),
    )
