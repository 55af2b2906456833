"""Streaming upsert jobs that keep tables up to date regardless of message arrival order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.analytics.regional import to_fixed_point, regional_summary
from voltweave.analytics.replays import deduplicate_keep_latest
from voltweave.functions.logic import all_present
from voltweave.functions.text import leading_date, reads_true
from voltweave.operators.lookup import join_lookup
from voltweave.sinks.keyed import KeyedTable
from voltweave.sinks.tables import replace_partitions
from voltweave.sources.lenient import PLANNING_MEASURES, number_or_zero
from voltweave.sources.messages import (
    KEY_COLUMNS,
    body_text,
    decode_messages,
    is_json_object,
    parse_bodies,
)
from voltweave.streaming.job import StreamJob, batch_time
from voltweave.streaming.rules import enrich_readings, classify_fault

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def _deduplicate_readings(rows: DataFrame) -> DataFrame:
    """Keep the latest record per reading. Initial rows have a null message_id, so lose ties."""
    record = F.struct(*schemas.LANDING.names, "message_id")
    merged = rows.groupBy("reading_id").agg(
        F.max_by(record, F.struct("event_time", "message_id")).alias("latest"),
        F.bool_and(F.col("change_type") == INSERTED).alias("is_new"),
    )
    change_type = (
        F.when(F.col("is_new"), INSERTED)
        .when(F.col("latest.message_id").isNotNull(), UPDATED)
        .otherwise(KEPT)
    )
    return merged.select("latest.*", change_type.alias("change_type"))


def clean_upsert_job(
    messages: DataFrame, nodes: DataFrame, landing: DataFrame, location: str
) -> StreamJob:
    """Upsert messages into ``clean``, initialised from the latest records in ``landing``.

    change_type marks each row as inserted, updated or kept relative to that initial snapshot.
    """
    incoming = (
        enrich_readings(decode_messages(messages), nodes, "message_id")
        .filter(all_present("reading_id"))
        .withColumn("change_type", F.lit(INSERTED))
    )
    job = StreamJob(messages.sparkSession, location)
    clean_table = KeyedTable(
        job.spark,
        job.path("clean"),
        incoming.schema,
        ["reading_id"],
        _deduplicate_readings,
    )
    if not clean_table.exists():
        initial_metadata = {
            "message_id": F.lit(None).cast("long"),
            "change_type": F.lit(KEPT),
        }
        clean_table.replace(
            deduplicate_keep_latest(landing).withColumns(initial_metadata)
        )
    return job.upsert("clean", incoming, clean_table)


def _merge_statuses(rows: DataFrame) -> DataFrame:
    status_columns = [
        name for name in rows.columns if name not in ("node_id", "message_count")
    ]
    ordering_key = F.struct("reading_timestamp", "event_time", "message_id")
    merged = rows.groupBy("node_id").agg(
        F.max_by(F.struct(*status_columns), ordering_key).alias("current"),
        F.sum("message_count").alias("message_count"),
    )
    return merged.select("node_id", "current.*", "message_count")


def node_status_job(messages: DataFrame, location: str) -> StreamJob:
    """Upsert each node's latest reading by reading_timestamp and message count into ``status``."""
    fields = [*KEY_COLUMNS, "consumption_mwh", "frequency_hz", "outage_flag"]
    updates = (
        decode_messages(messages, fields)
        .filter(all_present("node_id", "reading_timestamp"))
        .select(
            "node_id",
            "reading_id",
            "reading_timestamp",
            F.col("consumption_mwh").cast("double"),
            F.col("frequency_hz").cast("double"),
            F.coalesce(classify_fault(), F.lit("Normal")).alias("status"),
            "event_time",
            "message_id",
            F.lit(1).alias("message_count"),
        )
    )
    job = StreamJob(messages.sparkSession, location)
    schema = _merge_statuses(updates).schema
    status_table = KeyedTable(
        job.spark, job.path("status"), schema, ["node_id"], _merge_statuses
    )
    return job.upsert("status", updates, status_table)


def _decode_planning_readings(messages: DataFrame) -> DataFrame:
    """Decode messages into single-reading partial aggregates using the lenient planning rules."""
    fields = ["node_id", "reading_timestamp", *PLANNING_MEASURES, "outage_flag"]
    readings = (
        parse_bodies(messages, fields)
        .filter(is_json_object())
        .select(
            body_text("node_id").alias("node_id"),
            leading_date(body_text("reading_timestamp")).alias("date"),
            *[
                number_or_zero(body_text(name)).alias(name)
                for name in PLANNING_MEASURES
            ],
            reads_true(body_text("outage_flag")).cast("int").alias("outages"),
            F.lit(1).alias("readings"),
        )
    )
    return to_fixed_point(readings.filter(all_present("date", *PLANNING_MEASURES)))


def live_regional_summary_job(
    messages: DataFrame, nodes: DataFrame, location: str
) -> StreamJob:
    """Maintain the date-partitioned planning ``summary``, accepting arbitrarily late messages.

    State has only one row per region, node type and date, so it is never evicted. Each batch
    overwrites the date partitions affected by its messages from that state. Retries are idempotent.
    """
    node_attributes = nodes.select("node_id", "region", "node_type", "is_renewable")
    readings = join_lookup(
        _decode_planning_readings(messages), node_attributes, "node_id"
    )
    timestamped = readings.withColumn("batch_time", batch_time())
    summary = regional_summary(
        timestamped, (F.max("batch_time") == batch_time()).alias("touched")
    )
    job = StreamJob(messages.sparkSession, location)
    path = job.declare_table("summary", summary.drop("touched").schema)

    def overwrite_affected_partitions(batch_df: DataFrame, _: int) -> None:
        is_date_affected = F.bool_or("touched").over(Window.partitionBy("date"))
        affected_df = (
            batch_df.withColumn("touched", is_date_affected)
            .filter("touched")
            .drop("touched")
        )
        sorted_df = affected_df.sortWithinPartitions("date", "region", "node_type")
        replace_partitions(sorted_df, path, ["date"])

    return job.each_batch(
        "summary", summary, overwrite_affected_partitions, mode="complete"
    )
