"""Backfill the monitoring rules over historical readings, windowed by measurement time."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present
from voltweave.functions.times import MINUTE
from voltweave.streaming.rules import (
    compute_renewable_mix,
    detect_sustained_overvoltage,
    with_window_time,
)


def backfill_overvoltage(
    readings: DataFrame,
    nodes: DataFrame,
    nominal_voltages: DataFrame,
    window_minutes: Sequence[int] = (1, 5),
) -> DataFrame:
    """Return overvoltage alerts per window length, for comparison before changing the live job.

    Windows are end-inclusive: a reading exactly on a boundary belongs to the window ending there.
    """
    valid_df = readings.filter(all_present("reading_timestamp", "voltage_kv"))
    timestamped_df = with_window_time(valid_df, "reading_timestamp", end_included=True)
    alert_dfs = [
        detect_sustained_overvoltage(
            timestamped_df, nodes, nominal_voltages, minutes * MINUTE
        ).select(
            F.lit(minutes).alias("window_minutes"),
            "window_end",
            "node_id",
            "avg_voltage_kv",
            "overvoltage_threshold_kv",
            "reading_count",
        )
        for minutes in window_minutes
    ]
    return reduce(DataFrame.union, alert_dfs)


def backfill_renewable_mix(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the hourly renewable mix for the period before the live job started."""
    return compute_renewable_mix(with_window_time(readings, "reading_timestamp"), nodes)
