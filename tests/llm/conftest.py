"""Fixtures for the corpus tests."""

import pytest

from voltweave.session import scoped_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since these operators run many short jobs on tiny test tables."""
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
