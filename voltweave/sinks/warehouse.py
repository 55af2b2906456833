"""Manage a directory of named output tables for a job."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltweave.plans.concurrency import run_concurrently
from voltweave.sinks.tables import replace_table


class Warehouse:
    """A job run's tables under one base path; ``warehouse[name]`` returns a stored table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or overwrite a table, then read it back."""
        self.tables[name] = replace_table(df, self.path(name), partition_by)
        return self.tables[name]

    def store_together(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write independent tables concurrently."""

        def build_and_store(name: str) -> DataFrame:
            return self.store(name, builders[name]())

        run_concurrently(
            self.spark, {name: partial(build_and_store, name) for name in builders}
        )

    def preview(self, name: str, num_rows: int = 5) -> str:
        """Format a table's column names and first ``num_rows`` rows as text."""
        lines = [self[name].columns, *self[name].take(num_rows)]
        return "\n".join(" | ".join(map(str, line)) for line in lines)
