"""Deduplication and auditing of replayed readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.functions.numbers import sum_as_double
from voltweave.operators.dedupe import deduplicate_by_key


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by reading_id, assuming rows with the same ID are identical."""
    return deduplicate_by_key(readings, ["reading_id"], ["reading_id"])


def deduplicate_keep_latest(landing: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the latest row per reading, ordered by event_time then ``tie_breakers``, descending."""
    newest_first = [F.desc_nulls_last(name) for name in ("event_time", *tie_breakers)]
    return deduplicate_by_key(landing, ["reading_id"], newest_first)


def clean_readings(landing: DataFrame, *tie_breakers: str) -> DataFrame:
    """Build the clean table: keep each reading's latest row and drop the ordering columns."""
    return deduplicate_keep_latest(landing, *tie_breakers).drop(
        "event_time", *tie_breakers
    )


def first_copies(landing: DataFrame) -> DataFrame:
    """Keep the earliest row per reading, ordered by event_time."""
    return deduplicate_by_key(landing, ["reading_id"], [F.asc_nulls_last("event_time")])


def latest_arrivals(landing: DataFrame, count: int = 20) -> DataFrame:
    """Return the most recently ingested rows as a stream liveness check."""
    return landing.orderBy(F.desc("event_time"), "reading_id").limit(count)


def replay_audit(landing: DataFrame) -> DataFrame:
    """Report replay and correction counts per node, and the excess consumption in raw totals."""
    payload = F.struct(*schemas.READINGS.names[2:])
    consumption = F.zeroifnull("consumption_mwh")
    per_reading = landing.groupBy("node_id", "reading_id").agg(
        F.count("*").alias("copies"),
        (F.min(payload) != F.max(payload)).alias("corrected"),
        (F.sum(consumption) - F.max_by(consumption, "event_time")).alias("excess"),
    )
    return per_reading.groupBy("node_id").agg(
        F.sum("copies").alias("landed_rows"),
        F.count("*").alias("distinct_readings"),
        F.count_if(F.col("copies") > 1).alias("replayed_readings"),
        F.max("copies").alias("max_copies"),
        F.count_if("corrected").alias("corrected_readings"),
        sum_as_double("excess").alias("excess_consumption_mwh"),
    )
