"""Parse numbered CSV lines by field position into typed rows and validate each line.

Parsers return one row per line: the typed columns, followed by ``VALIDATION_COLUMNS``. ``reason``
is null for an accepted line and otherwise states why the line is quarantined.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from voltweave.functions.logic import all_of, first_match
from voltweave.functions.text import convert_field, has_value, null_if_token
from voltweave.plans.barrier import with_pushdown_barrier

ORIGIN_COLUMNS = ["file_name", "line_no"]
VALIDATION_COLUMNS = [*ORIGIN_COLUMNS, "line_text", "reason", "field_position"]

HEADER = "header"
FIELD_COUNT = "field_count"
MISSING_ID = "missing_id"
BAD_VALUE = "bad_value"

# The CSV parser returns null for both empty and missing fields. This sentinel is appended to
# every line as an extra field, so that its position gives the line's field count.
_END_SENTINEL = "\x1e"
_MAX_FIELDS = 1_000_000


def split_fields(lines: DataFrame, num_fields: int, separator: str) -> DataFrame:
    """Add a struct of each line's first ``num_fields`` unquoted fields, for ``get_field``."""
    schema_ddl = ", ".join(
        f"at_{position} string" for position in range(1, num_fields + 2)
    )
    options = {
        "sep": separator,
        "quote": '"',
        "escape": '"',
        "maxColumns": str(_MAX_FIELDS),
    }
    parsed = F.from_csv(
        F.concat("line_text", F.lit(separator + _END_SENTINEL)), schema_ddl, options
    )
    return lines.withColumn("_fields", with_pushdown_barrier(parsed))


def get_field(position: int) -> Column:
    """Return the raw field at a 1-based position in a split line, or null if it is empty."""
    return F.col(f"_fields.at_{position}")


def has_field_count(count: int) -> Column:
    """Return whether a split line has exactly ``count`` fields."""
    return get_field(count + 1).eqNullSafe(_END_SENTINEL)


def has_min_field_count(count: int) -> Column:
    """Return whether a split line has at least ``count`` complete fields."""
    fields = [
        F.coalesce(get_field(position), F.lit("")) for position in range(1, count + 1)
    ]
    return all_of(~field.endswith(_END_SENTINEL) for field in fields)


def validate_lines(
    split_df: DataFrame,
    typed_columns: Mapping[str, Column],
    complete: Column,
    missing_ids: Mapping[int, Column],
    bad_values: Mapping[int, Column],
) -> DataFrame:
    """Return each split line's ``typed_columns`` and its first validation failure, if any.

    ``missing_ids`` and ``bad_values`` map field positions to their failure conditions.
    The conditions may reference the typed columns by name.
    """

    def get_first_error_position(conditions: Mapping[int, Column]) -> Column:
        return first_match(
            (conditions[position], position) for position in sorted(conditions)
        )

    first_missing = get_first_error_position(missing_ids)
    first_invalid = F.col("_first_bad")
    reason = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(~complete, FIELD_COUNT)
        .when(first_missing.isNotNull(), MISSING_ID)
        .when(first_invalid.isNotNull(), BAD_VALUE)
    )
    is_field_error = F.col("reason").isin(MISSING_ID, BAD_VALUE)
    return (
        split_df.withColumns(dict(typed_columns))
        .withColumn(
            "_first_bad", with_pushdown_barrier(get_first_error_position(bad_values))
        )
        .withColumn("reason", reason)
        .withColumn(
            "field_position",
            F.when(is_field_error, F.coalesce(first_missing, first_invalid)),
        )
        .select(*typed_columns, *VALIDATION_COLUMNS)
    )


def parse_typed(
    lines: DataFrame, schema: StructType, separator: str = ",", id_required: bool = True
) -> DataFrame:
    """Parse lines against ``schema``, validating the exact field count and each field's type.

    Empty fields, ``NULL`` and ``null`` parse as null. Nulls are allowed, except in the first
    field when ``id_required`` is set.
    """
    typed_columns, bad_values = {}, {}
    for position, field in enumerate(schema, start=1):
        typed_columns[field.name] = convert_field(get_field(position), field.dataType)
        if field.dataType != StringType():
            bad_values[position] = F.col(field.name).isNull() & has_value(
                get_field(position)
            )
    missing_ids = {1: F.col(schema.names[0]).isNull()} if id_required else {}
    split_df = split_fields(lines, len(schema), separator)
    return validate_lines(
        split_df, typed_columns, has_field_count(len(schema)), missing_ids, bad_values
    )


def parse_keys(lines: DataFrame, num_fields: int, separator: str = ",") -> DataFrame:
    """Return file_name and key_value (the first field) of data lines with ``num_fields`` fields."""
    return (
        split_fields(lines.filter(F.col("line_no") != 1), num_fields, separator)
        .filter(has_field_count(num_fields))
        .select("file_name", null_if_token(get_field(1)).alias("key_value"))
    )
