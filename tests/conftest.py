"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from coppice.session import build_session
from tests.odd_tables import MODELS, SCHEMAS, TREES, make_edge_case_rows, write_tables
from tests.worked_example import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # The test traffic spans a daylight saving transition in this time zone, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the test tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def worked_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    """Create a data directory in which all tables except the saved model tables are empty."""
    tables = dict.fromkeys(SCHEMAS, ()) | {"saved_models": MODELS, "saved_trees": TREES}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)
