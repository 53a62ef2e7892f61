"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tablecast.session import build_session
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import LARGE_DATA_CONF, configured, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Retry failed tasks, as on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("tablecast tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the smallest generated dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the handcrafted edge-case tables and return their directory."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture
def as_if_large(spark):
    """Force the query plans used for large tables for the duration of a test."""
    with configured(spark, LARGE_DATA_CONF):
        yield
