"""Reports on outages, anomalies, spikes and overvoltage in the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from voltweave.analytics import anomalies, outages, scorecard, spikes
from voltweave.analytics.replays import deduplicate_readings
from voltweave.queries.inputs import read_archived_readings, read_clean_readings
from voltweave.sources.tables import GridData
from voltweave.streaming.backfill import backfill_overvoltage
from voltweave.streaming.rules import detect_faults


def top_outage_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nodes that were out longest, and how often each went out."""
    data = GridData(spark, data_dir)
    return outages.top_outage_nodes(data["landed_readings"], data["grid_nodes"])


def outage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outage's start, end and recovery from deduplicated readings."""
    return outages.outage_events(read_clean_readings(GridData(spark, data_dir)))


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean readings over three sigma from their node's mean, with signed z-scores."""
    return anomalies.zscore_anomalies(read_clean_readings(GridData(spark, data_dir)))


def zscore_anomalies_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive rows over three sigma from their node's mean, with absolute z-scores."""
    return anomalies.zscore_anomalies_abs(GridData(spark, data_dir)["power_readings"])


def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the three-sigma anomalies in the archive as a single health metric."""
    return anomalies.anomaly_count(GridData(spark, data_dir)["power_readings"])


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify anomalies in the clean readings as moderate, high or critical."""
    return anomalies.anomaly_severity(read_clean_readings(GridData(spark, data_dir)))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean readings whose consumption changed over 50% from the node's previous reading."""
    return spikes.demand_spikes(read_clean_readings(GridData(spark, data_dir)))


def top_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest consumption spikes in the archive."""
    return spikes.top_demand_spikes(GridData(spark, data_dir)["power_readings"])


def node_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outages, anomalies, spikes, utilisation and open alerts in one row per node."""
    data = GridData(spark, data_dir)
    return scorecard.node_health_scorecard(
        read_clean_readings(data), data["grid_nodes"], data["alert_history"]
    )


def fault_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitor's fault alerts from the archive, deduplicated by reading."""
    return deduplicate_readings(
        detect_faults(GridData(spark, data_dir)["power_readings"])
    )


def overvoltage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill overvoltage alerts from the archive using 1- and 5-minute windows."""
    data = GridData(spark, data_dir)
    return backfill_overvoltage(
        read_archived_readings(data), data["grid_nodes"], data["nominal_voltages"]
    )
