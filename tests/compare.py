"""Helpers for comparing Spark results with reference SQL or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from voltweave.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that rows match as multisets, or as lists if ``ordered``, with a tolerance for floats."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL query's output."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected), ordered)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when ``df`` was collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_scanned_partitions(df: DataFrame) -> int:
    """Collect ``df`` and return the number of table partitions scanned."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


def corrupt_data_files(directory: Path) -> None:
    """Overwrite the data files under ``directory`` with invalid bytes so that reads fail."""
    for relative_path in list_data_files(directory):
        (directory / relative_path).write_bytes(b"no longer Parquet")


def list_data_files(directory: Path) -> set[str]:
    """Return the relative paths of all data files under ``directory``."""
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}
