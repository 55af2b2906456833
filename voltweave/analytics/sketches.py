"""Approximate statistics from mergeable sketches of bounded size."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present
from voltweave.functions.numbers import sum_or_zero
from voltweave.functions.times import SECOND, elapsed
from voltweave.operators.lookup import join_lookup

# Quantile rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2000
# Distinct counts are exact up to 2 ** HLL_PRECISION_BITS, with a 0.8% standard error above that.
HLL_PRECISION_BITS = 14


def _approx_percentiles(
    column: str, percentiles: tuple[int, ...], unit: str
) -> list[Column]:
    """Return one aggregate expression per percentile, all sharing the same sketch."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col(column).cast("double"), quantiles, QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}_{unit}")
        for index, percentile in enumerate(percentiles)
    ]


def consumption_percentiles(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 consumption per region and node type."""
    non_null_readings = readings.filter(all_present("consumption_mwh")).select(
        "node_id", "consumption_mwh"
    )
    return (
        join_lookup(
            non_null_readings, nodes.select("node_id", "region", "node_type"), "node_id"
        )
        .groupBy("region", "node_type")
        .agg(
            F.count("*").alias("value_count"),
            *_approx_percentiles("consumption_mwh", (50, 95, 99), "mwh"),
        )
    )


def distinct_readings(landing: DataFrame) -> DataFrame:
    """Estimate distinct readings and nodes per arrival date, plus an overall row with a null date.

    The overall row merges the daily sketches, so the table is scanned once. A theta sketch keeps
    the smallest hashes, so duplicates and row order do not affect its estimate.
    """
    sketch_columns = {"approx_readings": "reading_id", "approx_nodes": "node_id"}
    daily = landing.groupBy(F.to_date("event_time").alias("arrival_date")).agg(
        F.count("*").alias("landed_rows"),
        *[
            F.theta_sketch_agg(F.xxhash64(column), HLL_PRECISION_BITS).alias(name)
            for name, column in sketch_columns.items()
        ],
    )
    overall = daily.agg(
        sum_or_zero("landed_rows").alias("landed_rows"),
        *[
            F.theta_union_agg(name, HLL_PRECISION_BITS).alias(name)
            for name in sketch_columns
        ],
    )
    sketches = daily.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns(
        {name: F.theta_sketch_estimate(name) for name in sketch_columns}
    )


def arrival_delay_percentiles(
    first_arrivals: DataFrame, allowed_lateness: timedelta = 20 * SECOND
) -> DataFrame:
    """Estimate ingestion latency percentiles and count late readings per region and day."""
    return (
        first_arrivals.filter(all_present("reading_timestamp"))
        .withColumn("delay", elapsed("reading_timestamp", "event_time", SECOND))
        .groupBy("region", F.to_date("event_time").alias("arrival_date"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(F.col("delay") > allowed_lateness.total_seconds()).alias(
                "late_count"
            ),
            *_approx_percentiles("delay", (50, 99), "seconds"),
        )
    )
