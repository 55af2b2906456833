"""Streaming queries that filter messages, track per-node state or upsert into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltweave.plans.workspace import create_scratch_folder
from voltweave.queries.inputs import read_archived_readings
from voltweave.sources.tables import GridData
from voltweave.streaming import detectors, screening, sessions, upserts
from voltweave.streaming.lookups import prepare_node_lookup, prepare_skewed_lookup
from voltweave.streaming.replay import Replay

log = logging.getLogger(__name__)


def message_dead_letters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that violate the reading schema, each with its first validation error."""
    replay = Replay(GridData(spark, data_dir)["grid_messages"])
    job = screening.dead_letter_job(
        replay.stream, create_scratch_folder(spark, "dead-letters")
    )
    return replay.play(job)["quarantine"].drop("partition_key", "body")


def late_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum regional consumption in 15-minute windows of reading time, excluding late messages."""
    data = GridData(spark, data_dir)
    replay = Replay(data["grid_messages"])
    output_dir = create_scratch_folder(spark, "late-arrivals")
    job = replay.play(
        screening.late_arrival_job(replay.stream, prepare_node_lookup(data), output_dir)
    )
    log.info("%d late messages set aside", screening.count_late_messages(job))
    total_col = "total_consumption_mwh"
    return job["totals"].withColumn(total_col, F.col(total_col).cast("double"))


def replay_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed readings, keeping the earliest arrival of each."""
    replay = Replay(GridData(spark, data_dir)["landed_readings"])
    job = screening.deduplication_job(
        replay.stream, create_scratch_folder(spark, "replay-filter")
    )
    replay.play(job)
    log.info("%d copies held back", screening.count_dropped_duplicates(job))
    return job["first_copies"]


def demand_spike_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose consumption changed by over 50% from the node's previous reading."""
    replay = Replay(GridData(spark, data_dir)["grid_messages"])
    job = detectors.demand_spike_job(
        replay.stream, create_scratch_folder(spark, "spikes")
    )
    return replay.play(job)["spikes"]


def live_zscore_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag consumption more than three standard deviations from the node's historical baseline."""
    data = GridData(spark, data_dir)
    output_dir = create_scratch_folder(spark, "live-zscores")
    baselines_df = detectors.store_baselines(
        read_archived_readings(data), f"{output_dir}/baselines"
    )
    replay = Replay(data["grid_messages"])
    job = detectors.live_zscore_job(
        replay.stream, prepare_skewed_lookup(baselines_df, data), output_dir
    )
    return replay.play(job)["anomalies"]


def fault_episode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each node's faults with a five-minute gap and emit one alert per episode."""
    replay = Replay(GridData(spark, data_dir)["grid_messages"], drain=True)
    job = sessions.fault_episode_job(
        replay.stream, create_scratch_folder(spark, "episodes")
    )
    return replay.play(job)["episodes"]


def silent_node_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a previously active node sends no messages for 30 minutes."""
    arrivals_df = GridData(spark, data_dir)["grid_messages"].select(
        "event_time", "partition_key"
    )
    replay = Replay(arrivals_df, drain=True)
    output_dir = create_scratch_folder(spark, "silences")
    job = sessions.silent_node_job(
        replay.stream, output_dir, feed_end=replay.last_arrival()
    )
    return replay.play(job)["silences"]


def node_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the control room's table of the latest status per node."""
    replay = Replay(GridData(spark, data_dir)["grid_messages"])
    job = upserts.node_status_job(
        replay.stream, create_scratch_folder(spark, "node-status")
    )
    return replay.play(job)["status"].drop("event_time", "message_id")


def clean_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert live messages into the clean table and return it with change indicators."""
    data = GridData(spark, data_dir)
    replay = Replay(data["grid_messages"])
    job = upserts.clean_upsert_job(
        replay.stream,
        prepare_node_lookup(data),
        data["landed_readings"],
        create_scratch_folder(spark, "clean"),
    )
    return replay.play(job)["clean"].drop("message_id")


def regional_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily regional planning summary from the message stream instead of files."""
    data = GridData(spark, data_dir)
    replay = Replay(data["grid_messages"])
    output_dir = create_scratch_folder(spark, "regional")
    job = upserts.live_regional_summary_job(
        replay.stream, prepare_node_lookup(data), output_dir
    )
    return replay.play(job)["summary"]
