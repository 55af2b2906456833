"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.rows import DataFrameFactory
from voltweave.session import local_session
from voltweave.sources.tables import GridData


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    settings = {
        # Use eight cores and retry failed tasks once to mimic a cluster.
        "spark.master": "local[8,2]",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(warehouse_dir),
    }
    session = local_session(cores=8, settings=settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def make(spark) -> DataFrameFactory:
    return DataFrameFactory(spark)


@pytest.fixture(scope="session")
def sample(spark) -> GridData:
    """Shared sample dataset of the grid tables."""
    return GridData(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> GridData:
    """Small edge-case tables with ties, nulls, duplicates and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return GridData(spark, str(data_dir))
