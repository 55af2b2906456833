"""Encode messages and write heartbeats to the message feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltweave import schemas
from voltweave.functions.times import time_literal
from voltweave.sources.messages import BODY_FIELDS
from voltweave.sources.tables import create_null_row_df


def encode_message_body(values: Sequence[Column]) -> Column:
    """Serialise a reading's twelve string fields to JSON, encoding nulls as empty strings."""
    fields = zip(BODY_FIELDS.values(), values, strict=True)
    return F.to_json(
        F.struct(*[F.coalesce(value, F.lit("")).alias(name) for name, value in fields])
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Return key and value columns for the Kafka sink; the key preserves per-node ordering."""
    return messages.select(
        F.col("partition_key").cast("binary").alias("key"),
        F.col("body").cast("binary").alias("value"),
    )


def build_heartbeat(
    spark: SparkSession, event_time: Column, schema: StructType = schemas.MESSAGES
) -> DataFrame:
    """Return a control record with only ``event_time`` (the arrival time) set.

    Windows close when the watermark passes them, and only new messages advance the watermark. A
    heartbeat advances it on an idle feed; one far past the last arrival finalises all open windows.
    """
    return create_null_row_df(spark, schema).withColumn("event_time", event_time)


def publish_heartbeat(spark: SparkSession, path: str, event_time: datetime) -> None:
    """Append a heartbeat signalling that no further messages will predate ``event_time``."""
    build_heartbeat(spark, time_literal(event_time)).write.mode("append").parquet(path)
