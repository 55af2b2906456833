"""Group consecutive outage readings into outage events. A time gap does not end an event."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present, is_true
from voltweave.functions.times import DAY, MINUTE, elapsed
from voltweave.operators.asof import Timeline, asof_join
from voltweave.operators.sequence import along, lag_value, running_sum
from voltweave.plans.workspace import materialise
from voltweave.schemas import READING_ORDER


def _select_outage_flags(
    readings: DataFrame, sort_keys: tuple[str, ...] = READING_ORDER
) -> DataFrame:
    timestamped = readings.filter(F.col("reading_timestamp").isNotNull())
    return timestamped.select(
        "node_id", *sort_keys, is_true("outage_flag").alias("is_out")
    )


def _with_previous_flag(
    flags: DataFrame, sort_keys: tuple[str, ...] = READING_ORDER
) -> DataFrame:
    return along(flags, ["node_id"], sort_keys, was_out=lag_value(F.col("is_out")))


def _is_outage_start() -> Column:
    return F.col("is_out") & ~is_true("was_out")


def outage_events(readings: DataFrame) -> DataFrame:
    """Return each outage's start, end and recovery times. Expects deduplicated readings."""
    outages_and_recoveries = _with_previous_flag(_select_outage_flags(readings)).filter(
        F.col("is_out") | F.col("was_out")
    )
    numbered = along(
        outages_and_recoveries,
        ["node_id"],
        READING_ORDER,
        event_no=running_sum(_is_outage_start().cast("long")),
    )
    is_outage = F.col("is_out")
    timestamp = F.col("reading_timestamp")
    return numbered.groupBy("node_id", "event_no").agg(
        F.min(F.when(is_outage, timestamp)).alias("started_at"),
        F.max(F.when(is_outage, timestamp)).alias("ended_at"),
        F.count_if(is_outage).alias("outage_readings"),
        F.min(F.when(~is_outage, timestamp)).alias("recovered_at"),
    )


def top_outage_nodes(
    landing: DataFrame,
    nodes: DataFrame,
    count: int = 5,
    hours_per_reading: float = 1.0,
    split_runs: bool = True,
) -> DataFrame:
    """Return the top known nodes by total outage hours, with their outage event counts.

    Hours come from a row count, so the top nodes are selected first and only their rows are sorted.
    If ``split_runs`` is false, that sort is skipped and a node's outage rows count as one event.
    """
    longest_first = [F.desc("total_outage_hours"), "node_id"]
    sort_keys = (*READING_ORDER, "event_time")
    flags = _select_outage_flags(landing, sort_keys)
    top_nodes = materialise(
        flags.filter("is_out")
        .groupBy("node_id")
        .agg((F.count("*") * float(hours_per_reading)).alias("total_outage_hours"))
        .join(nodes, "node_id")
        .select("node_id", "node_name", "node_type", "region", "total_outage_hours")
        .orderBy(*longest_first)
        .limit(count),
        "top-nodes",
    )
    if not split_runs:
        return top_nodes.withColumn(
            "total_outage_events", F.lit(1).cast("long")
        ).orderBy(*longest_first)
    # Safe to broadcast: the limit above bounds the row count.
    top_node_flags = flags.join(
        F.broadcast(top_nodes), "node_id", "left_semi"
    ).distinct()
    event_counts = (
        _with_previous_flag(top_node_flags, sort_keys)
        .groupBy("node_id")
        .agg(F.count_if(_is_outage_start()).alias("total_outage_events"))
    )
    return top_nodes.join(event_counts, "node_id").orderBy(*longest_first).limit(count)


def outage_detection_delay(
    readings: DataFrame, alerts: DataFrame, tolerance: timedelta = DAY
) -> DataFrame:
    """As-of join each outage start to its node's next outage alert within ``tolerance``."""
    flags = _select_outage_flags(readings.filter(all_present("node_id")))
    outage_starts = (
        _with_previous_flag(flags)
        .filter(_is_outage_start())
        .select("reading_id", "node_id", F.col("reading_timestamp").alias("started_at"))
    )
    outage_alerts = alerts.filter(F.col("alert_type") == "Outage").select(
        "node_id", "alert_id", "alert_timestamp"
    )
    matched = asof_join(
        Timeline(outage_starts, "started_at", "reading_id"),
        Timeline(outage_alerts, "alert_timestamp", "alert_id"),
        "node_id",
        tolerance,
        forward=True,
    )
    return matched.select(
        *outage_starts.columns,
        "match.alert_id",
        elapsed("started_at", "match.alert_timestamp", MINUTE).alias("delay_minutes"),
    )
