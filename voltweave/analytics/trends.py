"""Daily totals and their rolling means.

Window frames are row-based, so dates without readings are skipped. Readings are pre-aggregated to
one row per key and date, so window partition size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltweave.functions.logic import asc_nulls_last
from voltweave.functions.numbers import exact, rounded, rounded_ratio
from voltweave.plans.ordering import sorted_if


def _daily_totals(readings: DataFrame, group_key: str, measure: str) -> DataFrame:
    return (
        readings.filter(F.col("reading_timestamp").isNotNull())
        .groupBy(group_key, F.to_date("reading_timestamp").alias("reading_date"))
        .agg(F.sum(measure).alias("daily"))
    )


def _with_rolling_window(daily: DataFrame, partition_key: str, days: int) -> DataFrame:
    """Add the exact sum, non-null count and row count over the trailing window."""
    window = (
        Window.partitionBy(partition_key)
        .orderBy("reading_date")
        .rowsBetween(1 - days, 0)
    )
    return daily.withColumns(
        {
            "frame_sum": F.sum("daily").over(window),
            "frame_values": F.count("daily").over(window).cast("int"),
            "days_in_window": F.count("*").over(window),
        }
    )


def _rolling_mean() -> Column:
    return rounded_ratio(F.col("frame_sum"), F.col("frame_values"), 2)


def rolling_consumption(readings: DataFrame, days: int = 7) -> DataFrame:
    """Return each node's full daily consumption series with its rolling mean."""
    daily = _daily_totals(readings, "node_id", "consumption_mwh")
    return _with_rolling_window(daily, "node_id", days).select(
        "node_id",
        "reading_date",
        rounded("daily", 2).alias("daily_consumption_mwh"),
        _rolling_mean().alias(f"rolling_{days}day_avg_mwh"),
        "days_in_window",
    )


def consumption_surge_nodes(
    readings: DataFrame,
    nodes: DataFrame,
    days: int = 7,
    factor: float = 1.2,
    ordered: bool = True,
) -> DataFrame:
    """Return each node whose latest daily consumption exceeds ``factor`` times its rolling mean."""
    daily = _daily_totals(readings, "node_id", "consumption_mwh")
    next_date = F.lead("reading_date").over(
        Window.partitionBy("node_id").orderBy("reading_date")
    )
    # Multiply the daily total instead of dividing the window sum to keep the comparison exact.
    scaled_daily = F.col("daily") * F.col("frame_values")
    frame_sum = F.col("frame_sum")
    surges = (
        _with_rolling_window(daily, "node_id", days)
        .withColumn("next_date", next_date)
        .filter(
            F.col("next_date").isNull() & (scaled_daily > frame_sum * exact(factor))
        )
    )
    return (
        surges.join(nodes, "node_id")
        .select(
            "node_id",
            "node_name",
            "node_type",
            "region",
            "reading_date",
            rounded("daily", 2).alias("daily_consumption_mwh"),
            _rolling_mean().alias(f"rolling_{days}day_avg_mwh"),
            "days_in_window",
            rounded_ratio((scaled_daily - frame_sum) * 100, frame_sum, 2).alias(
                "pct_above_avg"
            ),
        )
        .transform(sorted_if, ordered, F.desc_nulls_last("pct_above_avg"), "node_id")
    )


def generation_trend(
    clean: DataFrame, days: int = 30, ordered: bool = True
) -> DataFrame:
    """Return daily generation and its rolling mean by the region recorded on each reading."""
    daily = _daily_totals(
        clean.filter(F.col("region").isNotNull()), "region", "generation_mwh"
    )
    return (
        _with_rolling_window(daily, "region", days)
        .select(
            "region",
            "reading_date",
            rounded("daily", 2).alias("daily_generation_mwh"),
            _rolling_mean().alias(f"moving_avg_{days}day_mwh"),
            "days_in_window",
        )
        .transform(sorted_if, ordered, "region", "reading_date")
    )


def generation_trend_joined(
    readings: DataFrame, nodes: DataFrame, days: int = 30, ordered: bool = True
) -> DataFrame:
    """Return the generation trend by each node's current region, averaging rounded daily totals."""
    daily = (
        _daily_totals(readings, "node_id", "generation_mwh")
        .join(nodes.select("node_id", "region"), "node_id")
        .groupBy("region", "reading_date")
        .agg(F.round(F.sum("daily"), 2).alias("daily"))
    )
    return (
        _with_rolling_window(daily, "region", days)
        .select(
            "region",
            F.col("reading_date").cast("timestamp_ntz").alias("day"),
            F.col("daily").cast("double").alias("daily_generation_mwh"),
            _rolling_mean().alias(f"moving_avg_{days}d"),
        )
        .transform(sorted_if, ordered, *asc_nulls_last("region", "day"))
    )
