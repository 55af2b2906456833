"""Detect consumption spikes between a node's consecutive readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.numbers import exact, rounded, rounded_ratio
from voltweave.operators.sequence import along, lag_value
from voltweave.plans.workspace import materialise_result
from voltweave.schemas import READING_ORDER


def with_previous_consumption(readings: DataFrame) -> DataFrame:
    """Drop null timestamps and add lagged consumption as ``previous``, regardless of time gaps."""
    timestamped = readings.filter(F.col("reading_timestamp").isNotNull())
    return along(
        timestamped,
        ["node_id"],
        READING_ORDER,
        previous=lag_value(F.col("consumption_mwh")),
    )


def is_spike(current: Column, previous: Column, fraction: float = 0.5) -> Column:
    """Return whether the absolute change exceeds ``fraction`` of the previous value's magnitude."""
    return F.abs(current - previous) > F.abs(previous) * exact(fraction)


def _find_spikes(clean: DataFrame, fraction: float) -> DataFrame:
    id_columns = ("reading_id", "node_id", "node_type", "region", "reading_timestamp")
    current = F.col("consumption_mwh")
    previous = F.col("previous")
    lagged = with_previous_consumption(clean.select(*id_columns, current))
    return lagged.filter(is_spike(current, previous, fraction)).select(
        *id_columns,
        rounded(current, 3).alias("consumption_mwh"),
        rounded(previous, 3).alias("prev_hour_consumption"),
        rounded(current - previous, 3).alias("hour_delta_mwh"),
        rounded_ratio((current - previous) * 100, previous, 2).alias("pct_change"),
    )


def demand_spikes(
    clean: DataFrame, fraction: float = 0.5, ordered: bool = True
) -> DataFrame:
    """Return all spikes in the clean readings with their signed change, most extreme first."""
    if not ordered:
        return _find_spikes(clean, fraction)
    # A global sort samples its input first, which would run the window over all readings twice.
    spikes = materialise_result(
        clean.sparkSession, lambda: _find_spikes(clean, fraction), "spikes"
    )
    return spikes.orderBy(F.abs("pct_change").desc_nulls_last(), "reading_id")


def top_demand_spikes(
    readings: DataFrame, fraction: float = 0.5, count: int = 20
) -> DataFrame:
    """Return the top spikes by relative change, labelled up or down. Input may contain duplicates.

    The change is measured against the signed previous value, so every reading after a negative
    one is a spike, including a duplicate of that negative reading.
    """
    current = F.col("consumption_mwh")
    previous = F.col("previous")
    sort_keys = (*READING_ORDER, "consumption_mwh")
    deduplicated = (
        readings.filter(F.col("reading_timestamp").isNotNull())
        .groupBy("node_id", *sort_keys)
        .agg(F.count("*").alias("copies"))
    )
    # A duplicate's lag is its own value. These rows are identical, so at most ``count`` are needed.
    duplicate_lags = F.array_repeat(
        current, F.least(F.col("copies") - 1, F.lit(count)).cast("int")
    )
    lagged = along(
        deduplicated, ["node_id"], sort_keys, previous=lag_value(current)
    ).withColumn("previous", F.explode(F.concat(F.array(previous), duplicate_lags)))
    abs_change = F.abs(current - previous)
    is_spike_up = current > previous * (1 + exact(fraction))
    return (
        lagged.filter(abs_change > previous * exact(fraction))
        .withColumn("pct_change", rounded_ratio(abs_change * 100, previous, 1))
        .orderBy(F.desc_nulls_last("pct_change"), "reading_id", previous)
        .limit(count)
        .select(
            "node_id",
            "reading_timestamp",
            current.alias("current_consumption"),
            previous.alias("prev_consumption"),
            "pct_change",
            F.when(is_spike_up, "SPIKE UP").otherwise("SPIKE DOWN").alias("spike_type"),
        )
    )
