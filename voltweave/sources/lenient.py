"""Lenient parsers for planning files: empty numbers default to 0; unused fields are not validated.

Like the parsers in ``csv_lines``, they return typed columns and a validation result per line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.functions.text import leading_date, reads_true, to_double
from voltweave.sources.csv_lines import (
    validate_lines,
    get_field,
    has_min_field_count,
    split_fields,
)

# Field order in a meter file.
METER_FIELDS = (
    "reading_id",
    "node_id",
    "timestamp",
    "consumption_mwh",
    "generation_mwh",
    "net_flow_mwh",
    "power_factor",
    "voltage_kv",
    "frequency_hz",
    "outage_flag",
    "outage_duration_min",
)

PLANNING_MEASURES = (
    "consumption_mwh",
    "generation_mwh",
    "net_flow_mwh",
    "power_factor",
)


def number_or_zero(text: Column) -> Column:
    """Parse a string as a double, returning 0 if it is null or empty and null if it is invalid."""
    return F.when(text != "", to_double(text)).otherwise(0.0)


def _field_or_empty(position: int) -> Column:
    return F.coalesce(get_field(position), F.lit(""))


def parse_meter_lines(
    lines: DataFrame, field_order: Sequence[str] = METER_FIELDS, separator: str = ","
) -> DataFrame:
    """Parse meter readings: IDs, the date, the four planning measures and the outage flag.

    A valid line includes all of these fields, has a timestamp starting with a valid date, and has
    numeric or empty measures. Parsed values of accepted lines are never null.
    """
    positions = {name: position for position, name in enumerate(field_order, start=1)}
    typed_columns = {
        "reading_id": _field_or_empty(positions["reading_id"]),
        "node_id": _field_or_empty(positions["node_id"]),
        "date": leading_date(get_field(positions["timestamp"])),
        **{
            name: number_or_zero(get_field(positions[name]))
            for name in PLANNING_MEASURES
        },
        "outage_flag": reads_true(get_field(positions["outage_flag"])),
    }
    positions["date"] = positions["timestamp"]
    return validate_lines(
        split_fields(lines, len(field_order), separator),
        typed_columns,
        complete=has_min_field_count(max(positions[name] for name in typed_columns)),
        missing_ids={},
        bad_values={
            positions[name]: F.col(name).isNull()
            for name in ("date", *PLANNING_MEASURES)
        },
    )


def parse_node_lines(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Parse nodes: ID, type, region, capacity and the renewable flag.

    A valid line has all fields through the flag, a non-empty ID, and a numeric or empty capacity.
    """
    positions = {
        name: position for position, name in enumerate(schemas.NODES.names, start=1)
    }
    typed_columns = {
        **{
            name: _field_or_empty(positions[name])
            for name in ("node_id", "node_type", "region")
        },
        "capacity_mw": number_or_zero(get_field(positions["capacity_mw"])),
        "is_renewable": reads_true(get_field(positions["is_renewable"])),
    }
    return validate_lines(
        split_fields(lines, len(positions), separator),
        typed_columns,
        complete=has_min_field_count(positions["is_renewable"]),
        missing_ids={positions["node_id"]: F.col("node_id") == ""},
        bad_values={positions["capacity_mw"]: F.col("capacity_mw").isNull()},
    )


def build_node_lookup(nodes: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by node, keeping the first by file and line; add line_count."""
    attributes = F.struct("node_type", "region", "capacity_mw", "is_renewable")
    return (
        nodes.groupBy("node_id")
        .agg(
            F.min_by(attributes, F.struct("file_name", "line_no")).alias("first"),
            F.count("*").alias("line_count"),
        )
        .select("node_id", "first.*", "line_count")
    )
