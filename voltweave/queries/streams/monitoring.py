"""Queries that replay archived messages through the grid monitor and real-time pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltweave.functions.times import MINUTE
from voltweave.jobs.message_summary import landing_job, summarise_landing
from voltweave.plans.workspace import create_scratch_folder
from voltweave.queries.inputs import load_delivery
from voltweave.sinks.dated import DATE_COLUMN
from voltweave.sources.tables import GridData
from voltweave.streaming import landing, monitor
from voltweave.streaming.job import StreamJob
from voltweave.streaming.latency import (
    measure_alert_latency,
    measure_overvoltage_latency,
)
from voltweave.streaming.lookups import MonitorLookups, prepare_node_lookup
from voltweave.streaming.monitor import MonitorSettings
from voltweave.streaming.node_updates import NodeAwareLanding
from voltweave.streaming.replay import Replay

# Message arrival time at which the delivered node files take effect.
NODE_FILES_VALID_FROM = datetime(2024, 3, 27)


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    *outputs: str,
    settings: MonitorSettings = MonitorSettings(),
) -> StreamJob:
    data = GridData(spark, data_dir)
    replay = Replay(data["grid_messages"], drain=True)
    lookups = MonitorLookups.load(data)
    output_dir = create_scratch_folder(spark, "monitor")
    return replay.play(
        monitor.monitor_job(replay.stream, lookups, output_dir, outputs, settings)
    )


def stream_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six monitor outputs together across a restart and return their control totals."""
    return monitor.get_monitor_totals(
        _run_monitor(spark, data_dir, *monitor.OUTPUT_MEASURES)
    )


def stream_monitor_minute_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overvoltage, peak and renewable outputs over end-inclusive one-minute windows."""
    window_durations = {f"{name}_window": MINUTE for name in monitor.WINDOW_OUTPUTS}
    settings = MonitorSettings(**window_durations, end_included=True)
    job = _run_monitor(spark, data_dir, *monitor.WINDOW_OUTPUTS, settings=settings)
    return monitor.get_window_results(job)


def fault_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each message that reports an outage or an out-of-range frequency."""
    return _run_monitor(spark, data_dir, "faults")["faults"]


def sustained_overvoltage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute windows in which a node exceeds its nominal voltage by more than 15%."""
    return _run_monitor(spark, data_dir, "overvoltage")["overvoltage"]


def peak_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute windows in which a region's demand exceeds 80% of its capacity."""
    return _run_monitor(spark, data_dir, "peak")["peak"]


def hopping_consumption_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average consumption per node over 15-minute windows sliding every five minutes."""
    return _run_monitor(spark, data_dir, "rolling")["rolling"]


def renewable_mix_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly renewable share of generation for each region."""
    return _run_monitor(spark, data_dir, "renewable")["renewable"].drop("date")


def enrich_to_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land parsed messages enriched with region and node type, restarting mid-stream."""
    return _run_monitor(spark, data_dir, "landing")["landing"].drop(DATE_COLUMN)


def partitioned_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land history and live messages in a date-partitioned table and return its hourly manifest."""
    data = GridData(spark, data_dir)
    output_dir = create_scratch_folder(spark, "landing")
    replay = Replay(data["grid_messages"])
    history_df = data["landed_readings"]
    job = landing.partitioned_landing_job(
        replay.stream, prepare_node_lookup(data), history_df, output_dir
    )
    return landing.build_landing_manifest(replay.play(job)["landing"])


def node_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new nodes mid-stream and return each message's status: landed, recovered or held."""
    data = GridData(spark, data_dir)
    files = load_delivery(spark, data_dir, "node_lines")
    replay = Replay(
        data["grid_messages"], min_slices=1, restart_at=NODE_FILES_VALID_FROM
    )
    pipeline = NodeAwareLanding(
        replay.stream, data["grid_nodes"], create_scratch_folder(spark, "landing")
    )
    replay.play(
        pipeline.job, lambda: pipeline.take_up_files(files, NODE_FILES_VALID_FROM)
    )
    return pipeline.statuses()


def messages_to_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, export, import and deduplicate messages, then return the hourly summary."""
    data = GridData(spark, data_dir)
    replay = Replay(data["grid_messages"])
    job = landing_job(
        replay.stream,
        prepare_node_lookup(data),
        create_scratch_folder(spark, "message-summary"),
    )
    return summarise_landing(replay.play(job))


def alert_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fault alert latency, lag and throughput against the 30-second target."""
    messages_df = GridData(spark, data_dir)["grid_messages"]
    return measure_alert_latency(messages_df, create_scratch_folder(spark, "latency"))


def overvoltage_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overvoltage alert latency with all monitor outputs running."""
    data = GridData(spark, data_dir)
    output_dir = create_scratch_folder(spark, "latency")
    return measure_overvoltage_latency(
        data["grid_messages"], MonitorLookups.load(data), output_dir
    )
