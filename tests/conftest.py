"""Fixtures for the Spark session, test datasets, and limits that force large-data query plans."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerline.runtime import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    VECTOR_BLOCK_ROWS,
    build_session,
    override_session_options,
)
from ledgerline.sources.warehouse import Warehouse
from tests import odd_tables
from tests.support import write_tables

TIGHT_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_BYTES.option: 0,
    GROUP_ROWS.option: 8,
    VECTOR_BLOCK_ROWS.option: 24,
}
DATASET_FIXTURES = {
    "awkward": "odd_dir",
    "tight": "odd_dir_with_tight_limits",
    "empty": "empty_dir",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    choices = f"{', '.join(DATASET_FIXTURES)} or folders of TEST_DATA_DIR"
    parser.addoption(
        "--data", help=f"comma-separated data for checking whole queries: {choices}"
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "any_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--data", None) or "awkward"
        metafunc.parametrize("any_dir", datasets.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def odd_dir_with_tight_limits(odd_dir: str, tight_limits: None) -> str:
    return odd_dir


@pytest.fixture
def any_dir(request: pytest.FixtureRequest, data_root: Path) -> str:
    """Provide each data directory selected with ``--data``."""
    if request.param in DATASET_FIXTURES:
        return request.getfixturevalue(DATASET_FIXTURES[request.param])
    return str(data_root / request.param)


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts and lower the row limits so that small groups count as skewed."""
    with override_session_options(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-data and the large-data query plans."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
