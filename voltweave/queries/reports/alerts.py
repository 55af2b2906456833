"""Reports on operator-logged alerts and how they relate to readings."""

from pyspark.sql import DataFrame, SparkSession

from voltweave.analytics import alerts, outages
from voltweave.queries.inputs import read_archived_readings
from voltweave.sources.tables import GridData


def alert_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily open alerts and affected power by region."""
    data = GridData(spark, data_dir)
    return alerts.alert_backlog_daily(data["alert_history"], data["grid_nodes"])


def alert_resolution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts and resolution times by region, type and severity."""
    data = GridData(spark, data_dir)
    return alerts.alert_resolution_stats(data["alert_history"], data["grid_nodes"])


def recurring_node_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that are at least the third for their node and type within a week."""
    return alerts.recurring_node_alerts(GridData(spark, data_dir)["alert_history"])


def outage_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long operators took to log each measured outage, and which they missed."""
    data = GridData(spark, data_dir)
    return outages.outage_detection_delay(
        read_archived_readings(data), data["alert_history"]
    )


def alert_reading_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its node's latest sensor values from the preceding 24 hours."""
    data = GridData(spark, data_dir)
    return alerts.alert_reading_context(data["alert_history"], data["power_readings"])


def alert_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each alert to an incident, so that a storm across neighbouring nodes counts once."""
    data = GridData(spark, data_dir)
    return alerts.alert_incident_groups(data["alert_history"], data["grid_nodes"])
