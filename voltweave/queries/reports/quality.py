"""Data quality reports on the completeness, timeliness and validity of stored readings."""

from pyspark.sql import DataFrame, SparkSession

from voltweave.analytics import hourly, quality, replays, sketches
from voltweave.queries.inputs import read_archived_readings
from voltweave.sources.tables import GridData


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the node, reading and alert tables for reconciliation with the source."""
    data = GridData(spark, data_dir)
    table_names = ("grid_nodes", "power_readings", "landed_readings", "alert_history")
    return quality.row_counts({name: data[name] for name in table_names})


def latest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently ingested rows as a stream liveness check."""
    return replays.latest_arrivals(GridData(spark, data_dir)["landed_readings"])


def replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and impact of replays and corrections in each node's landed data."""
    return replays.replay_audit(GridData(spark, data_dir)["landed_readings"])


def orphan_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings and alerts that joins drop because their node is not in the master data."""
    data = GridData(spark, data_dir)
    time_columns = {
        "power_readings": "reading_timestamp",
        "landed_readings": "reading_timestamp",
        "alert_history": "alert_timestamp",
    }
    sources = {name: (data[name], time_col) for name, time_col in time_columns.items()}
    return quality.orphan_report(sources, data["grid_nodes"])


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, out-of-range and unbalanced readings per node, and flag stuck meters."""
    return quality.sensor_quality_report(
        read_archived_readings(GridData(spark, data_dir))
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than an hour in each node's readings."""
    return hourly.reading_gaps(GridData(spark, data_dir)["power_readings"])


def distinct_readings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reading and node counts per arrival day to show the replay rate."""
    return sketches.distinct_readings(GridData(spark, data_dir)["landed_readings"])


def arrival_delay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate first-arrival delay percentiles by region and day, against the allowed lateness."""
    landing_df = GridData(spark, data_dir)["landed_readings"]
    return sketches.arrival_delay_percentiles(replays.first_copies(landing_df))
