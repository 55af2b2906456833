"""Read the message feed and decode message bodies.

A message is a row of ``schemas.MESSAGES``. Its body is a JSON object of the reading columns, with
every value encoded as a string. These functions accept both batch and streaming DataFrames.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from voltweave import schemas
from voltweave.functions.logic import first_match
from voltweave.functions.text import convert, to_exact_flag
from voltweave.functions.times import from_instant
from voltweave.plans.barrier import with_pushdown_barrier
from voltweave.sources.files import create_file_stream_reader

# Maps each reading column to its JSON field name, in schema order.
BODY_FIELDS = {
    name: "timestamp" if name == "reading_timestamp" else name
    for name in schemas.READINGS.names
}
KEY_COLUMNS = ("reading_id", "node_id", "reading_timestamp")

NOT_OBJECT = "not_object"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"

_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_END_SENTINEL = uuid.uuid4().hex[:16]


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.MESSAGES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, oldest first."""
    return (
        create_file_stream_reader(spark, max_files_per_trigger)
        .schema(schema)
        .parquet(path)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages whose IDs increase within each partition."""
    return records.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("message_id"),
        from_instant("timestamp").alias("event_time"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("value").cast("string").alias("body"),
    )


def parse_bodies(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given reading columns from each body, for ``body_text`` and ``is_json_object``.

    The JSON parser stops after the first value and ignores trailing content. To detect this, the
    body is wrapped in a two-element array with a random sentinel that producers cannot predict.
    The body is a single complete object only if the sentinel parses as the second element.
    """
    field_names = [*(BODY_FIELDS[name] for name in columns), "_end"]
    schema = ArrayType(
        schemas.build_schema(**dict.fromkeys(field_names, schemas.STRING))
    )
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(f',{{"_end":"{_END_SENTINEL}"}}]')
    )
    parsed = F.from_json(wrapped_body, schema, _JSON_OPTIONS)
    is_complete = F.get("_elements", 1)["_end"] == _END_SENTINEL
    return (
        messages.withColumn("_elements", with_pushdown_barrier(parsed))
        .withColumn("_fields", F.when(is_complete, F.get("_elements", 0)))
        .drop("_elements")
    )


def is_json_object() -> Column:
    """Return whether a parsed body is a complete JSON object."""
    return F.col("_fields").isNotNull()


def _body_field(column: str) -> Column:
    return F.col("_fields")[BODY_FIELDS[column]]


def body_text(column: str) -> Column:
    """Return a reading column's raw string from a parsed body, or null if missing or empty."""
    return F.when(_body_field(column) != "", _body_field(column))


def _cast_body_field(column: str) -> Column:
    data_type = schemas.READINGS[column].dataType
    if data_type == schemas.STRING:
        return body_text(column)
    if data_type == schemas.BOOLEAN:
        return to_exact_flag(_body_field(column))
    return convert(_body_field(column), data_type)


def _with_typed_columns(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    return parse_bodies(messages, columns).withColumns(
        {name: _cast_body_field(name) for name in columns}
    )


def decode_messages(
    messages: DataFrame,
    columns: Sequence[str] = tuple(BODY_FIELDS),
    keep_body: bool = False,
) -> DataFrame:
    """Decode bodies into typed reading ``columns``, dropping any that are not JSON objects.

    Fields that are missing, empty or cannot be cast become null.
    """
    decoded_df = (
        _with_typed_columns(messages, columns).filter(is_json_object()).drop("_fields")
    )
    return decoded_df if keep_body else decoded_df.drop("body")


def decode_all_messages(messages: DataFrame) -> DataFrame:
    """Return every message's arrival time, ``is_reading`` flag and typed reading columns."""
    typed_df = _with_typed_columns(messages, BODY_FIELDS)
    return typed_df.select(
        "event_time", is_json_object().alias("is_reading"), *BODY_FIELDS
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the typed reading columns, plus the reason and field_name of the first validation error.

    ``reason`` is null for a valid message. Only the three key fields are required.
    """
    typed_df = _with_typed_columns(messages, BODY_FIELDS)
    first_missing = first_match(
        (body_text(name).isNull(), BODY_FIELDS[name]) for name in KEY_COLUMNS
    )
    first_invalid = first_match(
        (F.col(name).isNull() & (_body_field(name) != ""), json_name)
        for name, json_name in BODY_FIELDS.items()
    )
    reason = (
        F.when(~is_json_object(), NOT_OBJECT)
        .when(first_missing.isNotNull(), MISSING_KEY)
        .when(F.col("field_name").isNotNull(), BAD_VALUE)
    )
    error_field = with_pushdown_barrier(
        F.when(is_json_object(), F.coalesce(first_missing, first_invalid))
    )
    return (
        typed_df.withColumn("field_name", error_field)
        .withColumn("reason", reason)
        .drop("_fields")
    )
