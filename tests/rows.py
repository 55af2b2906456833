"""Test data builders. Unspecified columns default to null."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from voltweave import schemas

START = datetime(2024, 3, 1)


def timestamp_at(**offset: float) -> datetime:
    """Return ``START`` plus an offset, such as ``timestamp_at(minutes=5)``."""
    return START + timedelta(**offset)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }

    def coerce_value(name: str, value: object) -> object:
        return (
            Decimal(str(value))
            if name in decimal_columns and value is not None
            else value
        )

    converted = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(converted, to_arrow_schema(schema))


def write_table(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_csv(path: Path, *lines: str, end: str = "\n") -> str:
    """Write the lines after a placeholder header and return the file's parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in ("header", *lines)).encode())
    return str(path.parent)


def make_reading_series(
    node_id: str | None, step: timedelta = timedelta(hours=1), **columns: Sequence
) -> list:
    """Return evenly spaced readings for a node, with arrival time equal to measurement time."""
    return [
        {
            "event_time": START + index * step,
            "reading_id": f"{node_id}-{index:04d}",
            "node_id": node_id,
            "reading_timestamp": START + index * step,
            **dict(zip(columns, row_values)),
        }
        for index, row_values in enumerate(zip(*columns.values()))
    ]


def message(
    message_id: int, event_time: datetime, node_id: str = "A", **fields: object
) -> dict:
    """Return a message with a JSON reading whose ``timestamp`` defaults to ``event_time``."""
    body = {
        "reading_id": f"R{message_id}",
        "node_id": node_id,
        "timestamp": event_time,
        **fields,
    }
    serialised_fields = {
        name: f"{value.isoformat()}Z" if isinstance(value, datetime) else str(value)
        for name, value in body.items()
    }
    return {
        "message_id": message_id,
        "event_time": event_time,
        "partition_key": node_id,
        "body": json.dumps(serialised_fields),
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns in row order, as scalars for one column or tuples for several."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


class DataFrameFactory:
    """Builds DataFrames for the grid tables from dicts."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def table(
        self, schema: StructType | str, rows: Iterable[dict | tuple]
    ) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return self._spark.createDataFrame(make_arrow_table(schema, records), schema)

    def readings(self, rows: Iterable[dict]) -> DataFrame:
        return self.table(schemas.READINGS, rows)

    def landing(self, rows: Iterable[dict]) -> DataFrame:
        return self.table(schemas.LANDING, rows)

    def alerts(self, rows: Iterable[dict]) -> DataFrame:
        return self.table(schemas.ALERTS, rows)

    def messages(self, rows: Iterable[dict]) -> DataFrame:
        return self.table(schemas.MESSAGES, rows)

    def nodes(self, **attributes: dict) -> DataFrame:
        return self.table(
            schemas.NODES, [{"node_id": n, **a} for n, a in attributes.items()]
        )

    def lines(self, *texts: str) -> DataFrame:
        """Return the numbered lines of one file: a header followed by the given data lines."""
        numbered_lines = enumerate(("header", *texts), start=1)
        return self.table(
            schemas.LINES, [("a.csv", number, text) for number, text in numbered_lines]
        )
