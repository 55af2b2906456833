"""Hourly aggregations of each node's readings.

Window functions run over one row per node and hour, so partition size is bounded by the time
range regardless of how many readings a node sends.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present, asc_nulls_last
from voltweave.functions.numbers import mean, sum_as_double
from voltweave.functions.times import HOUR, elapsed, hour_start
from voltweave.plans.ordering import sorted_if


def _hour_bucket(name: str = "hour_bucket") -> Column:
    return hour_start("reading_timestamp").alias(name)


def hourly_consumption_stats(readings: DataFrame, ordered: bool = True) -> DataFrame:
    """Return the mean, min and max consumption per node and calendar hour, sorted by key."""
    stats = readings.groupBy("node_id", _hour_bucket()).agg(
        mean("consumption_mwh").alias("avg_consumption_mwh"),
        F.min("consumption_mwh").cast("double").alias("min_consumption_mwh"),
        F.max("consumption_mwh").cast("double").alias("max_consumption_mwh"),
        F.count("*").alias("reading_count"),
    )
    return sorted_if(stats, ordered, *asc_nulls_last("node_id", "hour_bucket")).select(
        "node_id",
        F.year("hour_bucket").alias("year"),
        F.month("hour_bucket").alias("month"),
        F.dayofmonth("hour_bucket").alias("day"),
        F.hour("hour_bucket").alias("hour"),
        *stats.columns[2:],
    )


def hourly_node_summary(clean: DataFrame) -> DataFrame:
    """Return hourly totals and means per node, with type and region, for dashboards."""
    return clean.groupBy("node_id", "node_type", "region", _hour_bucket()).agg(
        sum_as_double("consumption_mwh").alias("total_consumption_mwh"),
        sum_as_double("generation_mwh").alias("total_generation_mwh"),
        sum_as_double("net_flow_mwh").alias("total_net_flow_mwh"),
        mean("power_factor").alias("avg_power_factor"),
        mean("voltage_kv").alias("avg_voltage_kv"),
        mean("frequency_hz").alias("avg_frequency_hz"),
        F.count("*").alias("reading_count"),
        F.count_if("outage_flag").alias("outage_readings"),
    )


def hourly_node_activity(readings: DataFrame) -> DataFrame:
    """Return hourly totals, means, and outage and peak-demand counts of unenriched readings."""
    return readings.groupBy("node_id", _hour_bucket("hour")).agg(
        sum_as_double("consumption_mwh").alias("total_consumption_mwh"),
        sum_as_double("generation_mwh").alias("total_generation_mwh"),
        mean("voltage_kv").alias("avg_voltage_kv"),
        mean("power_factor").alias("avg_power_factor"),
        F.count_if("outage_flag").alias("outage_count"),
        F.count_if("is_peak_demand").alias("peak_demand_count"),
        F.count("*").alias("reading_count"),
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Return gaps longer than an hour between a node's consecutive readings.

    These gaps always cross an hour boundary, so only each hour's min and max timestamps are needed.
    """
    hourly = (
        readings.filter(all_present("node_id", "reading_timestamp"))
        .groupBy("node_id", _hour_bucket())
        .agg(
            F.min("reading_timestamp").alias("gap_end"),
            F.max("reading_timestamp").alias("last"),
        )
    )
    node_window = Window.partitionBy("node_id").orderBy("hour_bucket")
    gaps = hourly.withColumn("gap_start", F.lag("last").over(node_window)).select(
        "node_id",
        "gap_start",
        "gap_end",
        elapsed("gap_start", "gap_end", HOUR).alias("gap_hours"),
        (elapsed(hour_start("gap_start"), "hour_bucket", HOUR).cast("long") - 1).alias(
            "missing_hours"
        ),
    )
    return gaps.filter(F.col("gap_hours") > 1)


def hourly_gap_fill(readings: DataFrame, max_missing_hours: int = 6) -> DataFrame:
    """Return each node's hourly mean consumption, filling short gaps by linear interpolation."""
    hourly = (
        readings.filter(all_present("node_id", "reading_timestamp", "consumption_mwh"))
        .groupBy("node_id", _hour_bucket())
        .agg(mean("consumption_mwh").alias("level"))
    )
    node_window = Window.partitionBy("node_id").orderBy("hour_bucket")
    hours_to_next = elapsed(
        "hour_bucket", F.lead("hour_bucket").over(node_window), HOUR
    ).cast("int")
    intervals = hourly.withColumns(
        {
            "span": hours_to_next,
            "rise": F.lead("level").over(node_window) - F.col("level"),
        }
    )
    missing_hours = F.col("span") - 1
    offsets = F.sequence(
        F.lit(0), F.when(missing_hours <= max_missing_hours, missing_hours).otherwise(0)
    )
    offset = F.col("step")
    interpolated_delta = F.when(
        offset > 0, F.col("rise") * offset / F.col("span")
    ).otherwise(0.0)
    return intervals.withColumn("step", F.explode(offsets)).select(
        "node_id",
        (F.col("hour_bucket") + F.lit(HOUR) * offset).alias("hour_bucket"),
        (F.col("level") + interpolated_delta).alias("consumption_mwh"),
        (offset > 0).alias("is_filled"),
    )
