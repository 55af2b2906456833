"""Streaming jobs that filter out invalid, late and duplicate input."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.analytics.replays import first_copies
from voltweave.functions.logic import all_present
from voltweave.functions.times import MINUTE, format_duration
from voltweave.operators.lookup import join_lookup
from voltweave.plans.workspace import materialise, scratch_scope
from voltweave.sinks.keyed import KeyedTable
from voltweave.sources.messages import KEY_COLUMNS, decode_messages, validate_messages
from voltweave.streaming.job import StreamJob, batch_time
from voltweave.streaming.rules import LATE_TOLERANCE

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def dead_letter_job(messages: DataFrame, location: str) -> StreamJob:
    """Write raw invalid messages to ``quarantine`` and parsed valid messages to ``sound``."""
    is_heartbeat = F.col("message_id").isNull()
    validated = validate_messages(messages.filter(~is_heartbeat))
    is_invalid = F.col("reason").isNotNull()
    invalid_messages = validated.filter(is_invalid).select(
        *messages.columns, "reason", "field_name"
    )
    valid_readings = validated.filter(~is_invalid).select(
        "message_id", "event_time", *schemas.READINGS.names
    )
    job = StreamJob(messages.sparkSession, location)
    return job.append("quarantine", invalid_messages).append("sound", valid_readings)


def _sum_window_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_end", "region").agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("total_consumption_mwh")
        .cast("decimal(28,4)")
        .alias("total_consumption_mwh"),
    )


def late_arrival_job(
    messages: DataFrame,
    nodes: DataFrame,
    location: str,
    window_size: timedelta = 15 * MINUTE,
    allowed_lateness: timedelta = LATE_TOLERANCE,
) -> StreamJob:
    """Aggregate on-time consumption into ``totals`` and route late messages to ``late``.

    Totals are grouped by region and reading_timestamp window. Lateness depends only on a message's
    own event_time and reading_timestamp. A watermark on reading_timestamp would let one sensor
    with a fast clock make all the others late, so the totals are upserted into a table instead.
    """
    readings = decode_messages(
        messages, [*KEY_COLUMNS, "consumption_mwh"], keep_body=True
    )
    enriched = join_lookup(
        readings.filter(all_present("reading_timestamp")),
        nodes.select("node_id", "region"),
        "node_id",
    )
    is_late = F.col("event_time") > F.col("reading_timestamp") + allowed_lateness
    on_time = enriched.filter(~is_late).select(
        F.window("reading_timestamp", format_duration(window_size))["end"].alias(
            "window_end"
        ),
        "region",
        F.lit(1).alias("reading_count"),
        F.col("consumption_mwh").alias("total_consumption_mwh"),
    )
    late = enriched.filter(is_late).observe("set_aside", F.count("*").alias("late"))
    job = StreamJob(messages.sparkSession, location)
    totals_table = KeyedTable(
        job.spark,
        job.path("totals"),
        _sum_window_totals(on_time).schema,
        key=["window_end", "region"],
        merge=_sum_window_totals,
    )
    return job.upsert("totals", on_time, totals_table).append("late", late)


def count_late_messages(job: StreamJob) -> int:
    """Return the number of messages a late-arrival job has written to ``late`` so far."""
    return job["late"].count()


def deduplication_job(landing: DataFrame, location: str) -> StreamJob:
    """Deduplicate a landing stream, appending each reading's first arrival to ``first_copies``.

    Duplicates can arrive at any time, so state is never evicted and is stored on disk. It holds
    only reading IDs and when they were seen, which identifies the new IDs in each batch. An
    aggregation is used instead of ``dropDuplicates`` so that bursts of duplicates are combined
    before the shuffle. Each batch selects its earliest record per new ID and writes its input
    row count to ``arrivals``.
    """
    grouped_by_id = landing.select("reading_id", batch_time().alias("seen")).groupBy(
        "reading_id"
    )
    new_ids = grouped_by_id.agg(
        (F.min("seen") == F.max("seen")).alias("is_new_id")
    ).filter("is_new_id")
    job = StreamJob(landing.sparkSession, location)
    job.settings.update(_ROCKSDB_STATE_CONF)
    write_readings = job.batch_table("first_copies", landing.schema)
    write_count = job.batch_table("arrivals", schemas.build_schema(copies=schemas.LONG))

    def write_deduplicated_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_df = materialise(batch_df, "batch")
            readings = batch_df.filter(F.col("is_new_id").isNull()).select(
                landing.columns
            )
            batch_new_ids = batch_df.filter("is_new_id").select(
                F.col("reading_id").alias("new_id")
            )
            join_condition = F.col("reading_id").eqNullSafe(F.col("new_id"))
            write_readings(
                first_copies(readings).join(batch_new_ids, join_condition, "left_semi"),
                batch_id,
            )
            write_count(readings.agg(F.count("*").alias("copies")), batch_id)

    combined = landing.unionByName(new_ids, allowMissingColumns=True)
    return job.each_batch(
        "first_copies", combined, write_deduplicated_batch, mode="update"
    )


def count_dropped_duplicates(job: StreamJob) -> int:
    """Return the total number of duplicates dropped across all runs at the job's location."""
    input_count = job["arrivals"].agg(F.zeroifnull(F.sum("copies"))).first()[0]
    return input_count - job["first_copies"].count()
