"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from grainkeeper.session import build_session
from grainkeeper.sources.warehouse import WAREHOUSE_SETTING, Warehouse
from tests.support import settings
from tests.untidy_desk import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def large_sample(data_root) -> Path:
    return data_root / "sf0.1"


@pytest.fixture(scope="session")
def untidy(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("untidy"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    """Yield a temporary warehouse, set in the session config so that jobs resume from it."""
    with settings(spark, {WAREHOUSE_SETTING: str(tmp_path / "warehouse")}):
        yield Warehouse.of(spark)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so that joins shuffle and hot keys are salted."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
