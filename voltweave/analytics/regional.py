"""Regional energy balances for planning.

Readings are pre-aggregated per node before joining the node dimension. This leaves only a few
rows per join key, so the join needs neither a broadcast nor skew handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present, asc_nulls_last
from voltweave.functions.numbers import (
    mean,
    rounded,
    rounded_ratio,
    sum_or_zero,
    sum_as_double,
)
from voltweave.functions.times import week_start
from voltweave.plans.ordering import sorted_if
from voltweave.sources.lenient import PLANNING_MEASURES

SUMMARY_KEY = ("region", "node_type", "date")

_FIXED_POINT_SCALE = 10**8
_MAX_EXACT_VALUE = 10**7


def renewable_sum(generation_column: str = "generation_mwh") -> Column:
    """Sum generation from renewable nodes, defaulting to 0."""
    return sum_or_zero(F.when(F.col("is_renewable"), F.col(generation_column)))


def to_fixed_point(readings: DataFrame) -> DataFrame:
    """Split each planning measure into integer units of 1e-8 and a double residual ``<name>_rest``.

    Fixed-point sums are exact, so decimal ties round correctly. The residual is 0 unless a value
    has over eight decimal places or is out of range for a real meter; it then preserves precision.
    """
    columns = {}
    for name in PLANNING_MEASURES:
        scaled = F.when(
            F.abs(name) < _MAX_EXACT_VALUE, F.rint(F.col(name) * _FIXED_POINT_SCALE)
        ).otherwise(0.0)
        columns[name] = scaled.cast("long").cast("decimal(18,0)")
        columns[f"{name}_rest"] = F.col(name) - scaled / _FIXED_POINT_SCALE
    return readings.withColumns(columns)


def node_day_totals(meter_readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum leniently parsed meter readings per node and date after applying ``to_fixed_point``."""
    measure_columns = [
        column for name in PLANNING_MEASURES for column in (name, f"{name}_rest")
    ]
    return (
        to_fixed_point(meter_readings)
        .groupBy("node_id", "date", *extra_keys)
        .agg(
            *[F.sum(column).alias(column) for column in measure_columns],
            F.count_if("outage_flag").alias("outages"),
            F.count("*").alias("readings"),
        )
    )


def regional_summary(totals: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the daily summary per region and node type, from batch or streaming input.

    ``totals`` has the columns of ``node_day_totals`` plus region, node_type and is_renewable.
    """
    reading_count = F.sum("readings")

    def sum_energy(name: str, condition: Column = F.lit(True)) -> Column:
        scaled, residual = (
            sum_or_zero(F.when(condition, F.col(column)))
            for column in (name, f"{name}_rest")
        )
        approx_total = rounded(scaled.cast("double") / _FIXED_POINT_SCALE + residual, 4)
        return F.when(
            residual == 0, rounded(scaled, -4) / _FIXED_POINT_SCALE
        ).otherwise(approx_total)

    def compute_mean(name: str) -> Column:
        scaled = F.sum(name)
        residual = F.sum(f"{name}_rest")
        exact_mean = rounded_ratio(
            scaled, reading_count.cast("decimal(20,0)") * _FIXED_POINT_SCALE, 6
        )
        approx_mean = rounded(
            (scaled.cast("double") / _FIXED_POINT_SCALE + residual) / reading_count, 6
        )
        return F.when(residual == 0, exact_mean).otherwise(approx_mean)

    return totals.groupBy(*SUMMARY_KEY).agg(
        sum_energy("consumption_mwh").alias("total_consumption_mwh"),
        sum_energy("generation_mwh").alias("total_generation_mwh"),
        sum_energy("net_flow_mwh").alias("net_flow_mwh"),
        compute_mean("power_factor").alias("avg_power_factor"),
        F.sum("outages").alias("outage_count"),
        sum_energy("generation_mwh", F.col("is_renewable")).alias(
            "renewable_generation_mwh"
        ),
        reading_count.alias("reading_count"),
        *extra_aggregates,
    )


def top_renewable_generators(summary: DataFrame, count: int = 5) -> DataFrame:
    """Return the summary's top (region, node type) pairs by total renewable generation."""
    daily_generation = F.col("renewable_generation_mwh")
    decimal_generation = daily_generation.try_cast("decimal(28,4)")
    overflow_total = sum_or_zero(F.when(decimal_generation.isNull(), daily_generation))
    return (
        summary.groupBy("region", "node_type")
        .agg(
            (F.zeroifnull(sum_as_double(decimal_generation)) + overflow_total).alias(
                "total_renewable"
            )
        )
        .orderBy(F.desc("total_renewable"), *asc_nulls_last("region", "node_type"))
        .limit(count)
    )


def daily_renewable_share(
    readings: DataFrame, nodes: DataFrame, ordered: bool = True
) -> DataFrame:
    """Return generation and its renewable percentage by date and each node's current region."""
    total_generation = F.sum("generation_mwh")
    return (
        readings.groupBy(
            "node_id", F.to_date("reading_timestamp").alias("reading_date")
        )
        .agg(total_generation.alias("generation_mwh"))
        .join(nodes, "node_id")
        .groupBy("reading_date", "region")
        .agg(
            rounded(total_generation, 2).alias("total_generation_mwh"),
            rounded(renewable_sum(), 2).alias("renewable_generation_mwh"),
            rounded_ratio(renewable_sum() * 100, total_generation, 2).alias(
                "renewable_pct"
            ),
        )
        .transform(sorted_if, ordered, *asc_nulls_last("reading_date", "region"))
    )


def regional_planning_totals(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the weekly balance per region and node type, with subtotals and a grand total."""
    week = week_start(F.to_date("reading_timestamp")).alias("week_start")
    energy_columns = ("consumption_mwh", "generation_mwh", "net_flow_mwh")
    weekly_node_totals = (
        readings.filter(F.col("reading_timestamp").isNotNull())
        .groupBy("node_id", week)
        .agg(
            *[F.sum(name).alias(name) for name in energy_columns],
            F.count("*").alias("readings"),
        )
        .join(nodes, "node_id")
    )
    rollup_level = (
        F.when(F.grouping("region") == 1, "all")
        .when(F.grouping("node_type") == 1, "region")
        .when(F.grouping("week_start") == 1, "node_type")
        .otherwise("week")
    )
    totals = weekly_node_totals.rollup("region", "node_type", "week_start").agg(
        sum_or_zero("consumption_mwh").cast("double").alias("total_consumption_mwh"),
        sum_or_zero("generation_mwh").cast("double").alias("total_generation_mwh"),
        sum_or_zero("net_flow_mwh").cast("double").alias("net_flow_mwh"),
        renewable_sum().cast("double").alias("renewable_generation_mwh"),
        F.count_distinct("node_id").alias("node_count"),
        F.sum("readings").alias("reading_count"),
        rollup_level.alias("total_level"),
    )
    return totals.select("total_level", *totals.columns[:-1])


def regional_daily_peak(clean: DataFrame) -> DataFrame:
    """Return each region's daily load factor, peak hour and top-consuming node in that hour."""

    def get_value_at_peak(column: str, tie_breaker: str) -> Column:
        return F.min_by(column, F.struct(-F.col("load"), tie_breaker))

    hourly_node_load = (
        clean.filter(all_present("region", "reading_timestamp", "consumption_mwh"))
        .groupBy(
            "region",
            F.to_date("reading_timestamp").alias("reading_date"),
            F.hour("reading_timestamp").alias("hour"),
            "node_id",
        )
        .agg(F.sum("consumption_mwh").alias("load"))
    )
    hourly_region_load = hourly_node_load.groupBy("region", "reading_date", "hour").agg(
        get_value_at_peak("node_id", "node_id").alias("top_node_id"),
        F.sum("load").alias("load"),
    )
    peak_load = F.max("load").cast("double")
    return hourly_region_load.groupBy("region", "reading_date").agg(
        get_value_at_peak("hour", "hour").alias("peak_hour"),
        peak_load.alias("peak_consumption_mwh"),
        F.count("*").alias("hours_reported"),
        F.when(peak_load > 0, mean("load") / peak_load).alias("load_factor"),
        get_value_at_peak("top_node_id", "hour").alias("top_node_id"),
    )
