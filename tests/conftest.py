"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from busbar.operators.pieces import SMALL_GROUP_SETTING
from busbar.session import build_session
from busbar.storage.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Input directory in which every table except saved_models is empty."""
    return write_inputs(
        tmp_path_factory.mktemp("empty"),
        saved_models=make_edge_case_tables()["saved_models"],
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), grain="month", buckets=2)


@pytest.fixture
def tiny_pieces(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(SMALL_GROUP_SETTING, "20")
    yield
    spark.conf.unset(SMALL_GROUP_SETTING)
