"""Write and query the deduplicated and time-partitioned readings tables."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.analytics.replays import clean_readings
from voltweave.functions.numbers import sum_as_double
from voltweave.functions.times import time_literal
from voltweave.jobs.checks import require_equal_counts
from voltweave.plans.concurrency import run_concurrently
from voltweave.session import get_shuffle_partitions
from voltweave.sinks.dated import DATE_COLUMN, with_date
from voltweave.sinks.tables import cluster_by_range, replace_table


def store_clean_readings(landing: DataFrame, target: str) -> DataFrame:
    """Overwrite the clean table and check that it has one row per reading id."""
    results = run_concurrently(
        landing.sparkSession,
        {
            "clean": lambda: replace_table(clean_readings(landing), target),
            "ids": landing.select("reading_id").distinct().count,
        },
    )
    require_equal_counts(
        clean_rows=results["clean"].count(), distinct_ids=results["ids"]
    )
    return results["clean"]


def store_partitioned_by_time(
    readings: DataFrame, target: str, hourly_partitions: bool = False
) -> DataFrame:
    """Write readings partitioned by date, or by date and hour, and clustered by node."""
    partition_cols = (
        ["reading_date", "reading_hour"] if hourly_partitions else ["reading_date"]
    )
    timestamp = F.col("reading_timestamp")
    dated = readings.withColumns(
        {"reading_date": F.to_date(timestamp), "reading_hour": F.hour(timestamp)}
    )
    clustered = cluster_by_range(dated, *partition_cols, "node_id", "reading_timestamp")
    return replace_table(clustered, target, partition_cols)


def backfill_landing_table(landing: DataFrame, target: str) -> DataFrame:
    """Backfill a landing table partitioned by reading date, with separate files per arrival day.

    This reproduces the layout of daily appends. Each arrival day gets the same number of tasks.
    """
    arrival_day = F.unix_date(F.to_date("event_time"))
    days = sorted(
        day for (day,) in landing.select(arrival_day).distinct().collect()
    ) or [0]
    tasks_per_day = math.ceil(get_shuffle_partitions(landing.sparkSession) / len(days))
    day_index = F.array_position(F.lit(days), arrival_day).cast("int") - 1
    partition_id = day_index * tasks_per_day + F.spark_partition_id() % tasks_per_day
    repartitioned = landing.withColumn("task", partition_id).repartitionById(
        len(days) * tasks_per_day, "task"
    )
    return replace_table(with_date(repartitioned.drop("task")), target, [DATE_COLUMN])


def read_time_range(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the readings in ``[start, end)``, filtering on date for partition pruning."""
    timestamp = F.col("reading_timestamp")
    date = F.col("reading_date")
    in_range = (timestamp >= time_literal(start)) & (timestamp < time_literal(end))
    last_date = (end - datetime.resolution).date()
    return readings.filter(date.between(start.date(), last_date) & in_range)


def store_manifest(readings: DataFrame) -> DataFrame:
    """Return the row count, distinct node count and total consumption per date and hour."""
    return readings.groupBy("reading_date", "reading_hour").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("node_id").alias("node_count"),
        sum_as_double("consumption_mwh").alias("total_consumption_mwh"),
    )
