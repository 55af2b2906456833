"""Registry of streaming jobs by name, each built from feed, data and target directories."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from voltweave import schemas
from voltweave.analytics.replays import deduplicate_readings
from voltweave.jobs.activity_refresh import activity_refresh_job
from voltweave.sources.messages import read_feed
from voltweave.sources.tables import GridData
from voltweave.streaming import detectors, file_loads, screening, sessions, upserts
from voltweave.streaming.job import StreamJob
from voltweave.streaming.landing import partitioned_landing_job
from voltweave.streaming.lookups import (
    MonitorLookups,
    prepare_node_lookup,
    prepare_skewed_lookup,
)
from voltweave.streaming.monitor import MonitorSettings, monitor_job
from voltweave.streaming.node_updates import NodeAwareLanding


@dataclass(frozen=True)
class StreamSetup:
    """Stream source and sink settings. ``max_files`` caps micro-batch size, e.g. for a backlog."""

    feed: str
    data: GridData
    target: str
    max_files: int | None = None
    monitor: MonitorSettings = MonitorSettings()

    def stream(self, schema: StructType = schemas.MESSAGES) -> DataFrame:
        return read_feed(self.data.spark, self.feed, schema, self.max_files)

    def nodes(self) -> DataFrame:
        return prepare_node_lookup(self.data)


def _build_live_zscore_job(setup: StreamSetup) -> StreamJob:
    history = deduplicate_readings(setup.data["power_readings"])
    baselines = detectors.store_baselines(history, f"{setup.target}/baselines")
    return detectors.live_zscore_job(
        setup.stream(), prepare_skewed_lookup(baselines, setup.data), setup.target
    )


def _build_warehouse_load_job(setup: StreamSetup) -> StreamJob:
    input_dirs = [f"{setup.feed}/{name}" for name in ("exports", "nodes", "alerts")]
    return file_loads.incremental_warehouse_job(
        setup.data.spark,
        *input_dirs,
        setup.target,
        max_files_per_trigger=setup.max_files,
    )


STREAMS: dict[str, Callable[[StreamSetup], StreamJob]] = {
    "monitor": lambda s: monitor_job(
        s.stream(), MonitorLookups.load(s.data), s.target, settings=s.monitor
    ),
    "dead-letters": lambda s: screening.dead_letter_job(s.stream(), s.target),
    "late-arrivals": lambda s: screening.late_arrival_job(
        s.stream(), s.nodes(), s.target
    ),
    "replay-filter": lambda s: screening.deduplication_job(
        s.stream(schemas.LANDING), s.target
    ),
    "demand-spikes": lambda s: detectors.demand_spike_job(s.stream(), s.target),
    "live-zscores": _build_live_zscore_job,
    "fault-episodes": lambda s: sessions.fault_episode_job(s.stream(), s.target),
    "silent-nodes": lambda s: sessions.silent_node_job(s.stream(), s.target),
    "node-status": lambda s: upserts.node_status_job(s.stream(), s.target),
    "clean-upsert": lambda s: upserts.clean_upsert_job(
        s.stream(), s.nodes(), s.data["landed_readings"], s.target
    ),
    "regional-summary": lambda s: upserts.live_regional_summary_job(
        s.stream(), s.nodes(), s.target
    ),
    "partitioned-landing": lambda s: partitioned_landing_job(
        s.stream(), s.nodes(), s.data["landed_readings"], s.target
    ),
    "node-aware-landing": lambda s: (
        NodeAwareLanding(s.stream(), s.data["grid_nodes"], s.target).job
    ),
    "file-load": lambda s: file_loads.incremental_load_job(
        s.data.spark, s.feed, s.target, max_files_per_trigger=s.max_files
    ),
    "warehouse-load": _build_warehouse_load_job,
    "hourly-activity": lambda s: activity_refresh_job(
        s.data["power_readings"], s.feed, s.target, max_files_per_trigger=s.max_files
    ),
}
