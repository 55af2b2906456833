"""Streaming jobs that use session windows to detect fault episodes and silent nodes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present
from voltweave.functions.times import MINUTE, format_duration
from voltweave.sources.messages import decode_messages
from voltweave.streaming.job import StreamJob
from voltweave.streaming.rules import classify_fault, with_window_time

# Merge sessions locally so that a high-volume node's messages are aggregated before the shuffle.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _session_window(gap: timedelta) -> Column:
    """Return a session window on ``clock``. Rows exactly ``gap`` apart share a session."""
    return F.session_window("clock", format_duration(gap))


def sessionize_faults(readings: DataFrame, gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Aggregate each node's faults into one row per session, splitting on gaps longer than ``gap``.

    Requires the ``clock`` column added by ``with_window_time``.
    """
    return (
        readings.filter(all_present("node_id") & classify_fault().isNotNull())
        .groupBy("node_id", _session_window(gap))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("fault_count"),
            F.count_if("outage_flag").alias("outage_count"),
            F.min("frequency_hz").cast("double").alias("min_frequency_hz"),
        )
        .drop("session_window")
    )


def detect_silent_nodes(
    messages: DataFrame, timeout: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return the last message time of each node session and the time its ``timeout`` expires.

    Requires the ``clock`` column added by ``with_window_time``.
    """
    return (
        messages.filter(all_present("partition_key"))
        .groupBy("partition_key", _session_window(timeout))
        .agg(F.max("event_time").alias("last_heard_at"))
        .select(
            F.col("partition_key").alias("node_id"),
            "last_heard_at",
            (F.col("last_heard_at") + timeout).alias("alert_at"),
        )
    )


def _session_job(table_name: str, df: DataFrame, location: str) -> StreamJob:
    job = StreamJob(df.sparkSession, location)
    job.settings.update(_LOCAL_SESSION_MERGE_CONF)
    return job.append(table_name, df)


def fault_episode_job(
    messages: DataFrame, location: str, gap: timedelta = 5 * MINUTE
) -> StreamJob:
    """Append each fault episode to ``episodes`` once it has ended."""
    readings = decode_messages(
        with_window_time(messages), ["node_id", "frequency_hz", "outage_flag"]
    )
    return _session_job("episodes", sessionize_faults(readings, gap), location)


def silent_node_job(
    messages: DataFrame,
    location: str,
    timeout: timedelta = 30 * MINUTE,
    feed_end: Column | None = None,
) -> StreamJob:
    """Append an alert to ``silences`` once other messages move the watermark past a node's timeout.

    Every node times out when the feed ends. Pass the feed's last arrival time as ``feed_end`` to
    keep only the alerts due before then.
    """
    alerts = detect_silent_nodes(with_window_time(messages), timeout)
    if feed_end is not None:
        alerts = alerts.filter(F.col("alert_at") < feed_end)
    return _session_job("silences", alerts, location)
