"""Monitoring rules that produce the same results on streaming and batch readings.

Windowed rules use the ``clock`` column added by ``with_window_time``. When streaming, they are
intended for append mode, where only a finalised window can raise an alert.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.analytics.regional import renewable_sum
from voltweave.functions.numbers import exact, mean, safe_divide, rounded_ratio
from voltweave.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    format_duration,
    from_instant,
    to_instant,
)
from voltweave.operators.lookup import join_lookup
from voltweave.plans.barrier import with_pushdown_barrier
from voltweave.sources.messages import KEY_COLUMNS

# Inclusive range of normal frequencies in Hz. Values outside it raise an alert.
FREQUENCY_BAND = (49.8, 50.2)
LATE_TOLERANCE = 20 * SECOND

# Message body fields required to build a fault alert.
FAULT_FIELDS = (
    *KEY_COLUMNS,
    "outage_flag",
    "frequency_hz",
    "voltage_kv",
    "consumption_mwh",
)

OUTAGE = "Outage"
FREQUENCY_DEVIATION = "Frequency Deviation"


def with_window_time(
    df: DataFrame,
    time_column: str = "event_time",
    end_included: bool = False,
    allowed_lateness: timedelta = LATE_TOLERANCE,
) -> DataFrame:
    """Add the ``clock`` windowing column, with an ``allowed_lateness`` watermark on streams.

    Windows are [start, end) by default, or (start, end] with ``end_included``.
    Every streaming row counts towards the watermark, even if it is filtered out downstream. Spark
    would push such filters below the watermark, so the columns are wrapped in a pushdown barrier.
    Select the required columns before calling this function.
    """
    offset = timedelta(microseconds=1 if end_included else 0)
    timestamped = df.withColumn("clock", to_instant(F.col(time_column) - offset))
    if not df.isStreaming:
        return timestamped
    barrier_struct = with_pushdown_barrier(F.struct(*df.columns)).alias("row")
    watermarked = timestamped.withWatermark("clock", format_duration(allowed_lateness))
    return watermarked.select(barrier_struct, "clock").select("row.*", "clock")


def _window(window_size: timedelta, slide: timedelta | None = None) -> Column:
    return F.window(
        "clock", format_duration(window_size), format_duration(slide or window_size)
    )


def _window_end() -> Column:
    return from_instant("window.end").alias("window_end")


def classify_fault(band: tuple[float, float] = FREQUENCY_BAND) -> Column:
    """Return a reading's fault type, or null. Outages take precedence over frequency deviations."""
    is_out_of_band = ~F.col("frequency_hz").between(*map(exact, band))
    return F.when(F.col("outage_flag"), OUTAGE).when(
        is_out_of_band, FREQUENCY_DEVIATION
    )


def detect_faults(
    readings: DataFrame,
    band: tuple[float, float] = FREQUENCY_BAND,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return an alert per reading with a fault, including message_id and event_time if present."""
    envelope_columns = [
        name for name in ("message_id", "event_time") if name in readings.columns
    ]
    measure_columns = ("frequency_hz", "voltage_kv", "consumption_mwh")
    alerts = readings.select(
        *carried,
        *envelope_columns,
        "node_id",
        "reading_id",
        "reading_timestamp",
        "outage_flag",
        *[F.col(name).cast("double") for name in measure_columns],
        classify_fault(band).alias("alert_type"),
    )
    return alerts.filter(F.col("alert_type").isNotNull())


def detect_sustained_overvoltage(
    readings: DataFrame,
    nodes: DataFrame,
    nominal_voltages: DataFrame,
    window_size: timedelta = 5 * MINUTE,
    factor: float = 1.15,
) -> DataFrame:
    """Return windows where a node's mean voltage exceeds ``factor`` times its nominal voltage."""
    windows = readings.groupBy(_window(window_size), "node_id").agg(
        F.sum("voltage_kv").alias("voltage_sum"),
        F.count("voltage_kv").alias("reading_count"),
    )
    threshold = F.col("nominal_voltage_kv") * exact(factor)
    return (
        windows.join(nodes, "node_id")
        .join(nominal_voltages, "node_type")
        .filter(F.col("voltage_sum") > threshold * F.col("reading_count"))
        .select(
            _window_end(),
            "node_id",
            "node_type",
            safe_divide(F.col("voltage_sum"), F.col("reading_count")).alias(
                "avg_voltage_kv"
            ),
            F.col("nominal_voltage_kv").cast("double"),
            threshold.cast("double").alias("overvoltage_threshold_kv"),
            "reading_count",
        )
    )


def detect_peak_demand(
    readings: DataFrame,
    nodes: DataFrame,
    region_capacity: DataFrame,
    window_size: timedelta = 15 * MINUTE,
    fraction: float = 0.8,
) -> DataFrame:
    """Return windows where a region's consumption exceeds ``fraction`` of its capacity.

    Consumption (MWh) is compared directly with capacity (MW), without adjusting for window size.
    Only peak windows are returned, so is_peak_window is always 1.
    """
    threshold = F.col("total_capacity_mw") * exact(fraction)
    return (
        join_lookup(readings, nodes.select("node_id", "region"), "node_id")
        .groupBy(_window(window_size), "region")
        .agg(F.sum("consumption_mwh").alias("consumption"))
        .join(region_capacity, "region")
        .filter(F.col("consumption") > threshold)
        .select(
            _window_end(),
            "region",
            F.col("consumption").cast("double").alias("total_consumption_mwh"),
            F.col("total_capacity_mw").cast("double"),
            threshold.cast("double").alias("peak_threshold_mwh"),
            F.lit(1).alias("is_peak_window"),
        )
    )


def compute_sliding_avg_consumption(
    readings: DataFrame,
    window_size: timedelta = 15 * MINUTE,
    slide: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Return each node's mean consumption over sliding windows."""
    windows = readings.groupBy(_window(window_size, slide), "node_id").agg(
        mean("consumption_mwh").alias("rolling_avg_consumption_mwh"),
        F.count("*").alias("reading_count"),
    )
    return windows.select(_window_end(), *windows.columns[1:])


def compute_renewable_mix(
    readings: DataFrame, nodes: DataFrame, window_size: timedelta = HOUR
) -> DataFrame:
    """Return the renewable percentage per region and window, with the window's start date.

    The percentage is 0 unless the region's total generation is positive.
    """
    generation = F.col("generation")
    renewable = F.col("renewable")
    renewable_pct = F.when(
        generation > 0, rounded_ratio(renewable * 100, generation, 2)
    ).otherwise(0.0)
    return (
        join_lookup(
            readings, nodes.select("node_id", "region", "is_renewable"), "node_id"
        )
        .groupBy(_window(window_size), "region")
        .agg(
            F.sum("generation_mwh").alias("generation"),
            renewable_sum().alias("renewable"),
        )
        .select(
            _window_end(),
            "region",
            generation.cast("double").alias("total_generation_mwh"),
            renewable.cast("double").alias("renewable_generation_mwh"),
            renewable_pct.alias("renewable_pct"),
            F.to_date(from_instant("window.start")).alias("date"),
        )
    )


def enrich_readings(readings: DataFrame, nodes: DataFrame, *carried: str) -> DataFrame:
    """Join readings to known nodes and return the landing columns, followed by ``carried``."""
    enriched = join_lookup(
        readings, nodes.select("node_id", "region", "node_type"), "node_id"
    )
    return enriched.select(*schemas.LANDING.names, *carried)
