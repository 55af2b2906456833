"""Measure end-to-end latency from input messages to the alerts they trigger."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.functions.times import SECOND
from voltweave.sources.messages import decode_messages
from voltweave.streaming.job import (
    RELAY_INTERVAL,
    TRIGGER_INTERVAL,
    StreamJob,
    batch_time,
)
from voltweave.streaming.lookups import MonitorLookups
from voltweave.streaming.monitor import MonitorSettings, monitor_job
from voltweave.streaming.replay import Replay
from voltweave.streaming.rules import detect_faults

LATENCY_TARGET = 30 * SECOND
# Limit each replay slice to the volume of a busy trigger interval rather than a backfill.
DELIVERY_ROWS_PER_TASK = 100_000


def _replay_into_running_job(replay: Replay, job: StreamJob) -> list[float]:
    """Replay slices into a running job one at a time, and return their release times."""
    release_times = []
    job.start(interval=timedelta(0))
    try:
        job.settle()
        ready_at = time.time()
        for _ in replay.release():
            release_times.append(ready_at)
            job.settle()
            ready_at = time.time()
    finally:
        job.stop()
        replay.discard()
    return release_times


def measure_alert_latency(
    archive: DataFrame,
    location: str,
    min_slices: int = 3,
    interval: timedelta = TRIGGER_INTERVAL,
    latency_target: timedelta = LATENCY_TARGET,
) -> DataFrame:
    """Replay messages into a running alert stream, and return wall-clock metrics per slice.

    Latency is the time from a slice's release until the alert's output file is closed. Lag is the
    portion before a micro-batch picks up the slice. Micro-batches run back to back here, whereas a
    live message may first wait up to one ``interval``, which worst_case_seconds includes.
    """
    replay = Replay(
        archive, min_slices=min_slices, max_rows_per_task=DELIVERY_ROWS_PER_TASK
    )
    alerts = detect_faults(decode_messages(replay.stream))
    job = StreamJob(archive.sparkSession, location)
    job.append("faults", alerts.withColumn("picked_up_at", batch_time()))
    released_at = F.lit(_replay_into_running_job(replay, job))[replay.slice_number()]

    slice_id = replay.slice_number().alias("delivery")
    latency = F.col("_metadata.file_modification_time").cast("double") - released_at
    lag = F.greatest(F.col("picked_up_at").cast("double") - released_at, F.lit(0.0))
    timings = job["faults"].select(slice_id, latency.alias("latency"), lag.alias("lag"))
    slice_metrics = timings.groupBy("delivery").agg(
        F.count("*").alias("alert_count"),
        F.max("lag").alias("lag_seconds"),
        F.avg("latency").alias("mean_latency_seconds"),
        F.percentile_approx("latency", 0.95).alias("p95_latency_seconds"),
        F.max("latency").alias("max_latency_seconds"),
    )
    max_latency = F.col("max_latency_seconds")
    worst_case = max_latency + interval.total_seconds()
    return (
        archive.groupBy(slice_id)
        .agg(F.count("*").alias("message_count"))
        .join(slice_metrics, "delivery", "left")
        .withColumns(
            {
                "alert_count": F.zeroifnull("alert_count"),
                "messages_per_second": F.try_divide("message_count", max_latency),
                "worst_case_seconds": worst_case,
                "target_seconds": F.lit(latency_target.total_seconds()),
                "within_target": worst_case <= latency_target.total_seconds(),
            }
        )
        .orderBy("delivery")
    )


def measure_overvoltage_latency(
    archive: DataFrame,
    lookups: MonitorLookups,
    location: str,
    settings: MonitorSettings = MonitorSettings(),
    min_slices: int = 3,
) -> DataFrame:
    """Replay messages into the full monitor job, and measure overvoltage alert latency.

    An alert is triggered by the first message that advances the watermark to its window end.
    Latency is the time from the release of that message's slice until the alert's file is closed.
    worst_case_seconds adds the maximum waits for the relay and output triggers, and
    after_window_end_seconds also adds the watermark delay (``late_tolerance``).
    """
    replay = Replay(
        archive, min_slices=min_slices, max_rows_per_task=DELIVERY_ROWS_PER_TASK
    )
    job = replay.sized(monitor_job(replay.stream, lookups, location, settings=settings))
    release_times = F.lit(_replay_into_running_job(replay, job))
    written_at = F.col("_metadata.file_modification_time").cast("double")
    watermark_delay = settings.late_tolerance
    closing_slice_id = replay.slice_number(F.col("window_end") + watermark_delay)
    latency = written_at - release_times[closing_slice_id]
    worst_case = F.max(latency) + (TRIGGER_INTERVAL + RELAY_INTERVAL).total_seconds()
    return (
        job["overvoltage"]
        .groupBy(closing_slice_id.alias("delivery"))
        .agg(
            F.count("*").alias("alert_count"),
            F.max(latency).alias("max_latency_seconds"),
            worst_case.alias("worst_case_seconds"),
            (worst_case + watermark_delay.total_seconds()).alias(
                "after_window_end_seconds"
            ),
        )
        .orderBy("delivery")
    )
