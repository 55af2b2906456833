"""Models fitted to the archived readings."""

from pyspark.sql import DataFrame, SparkSession

from voltweave.models import clipping, sensors
from voltweave.models.forecast import backtest_demand_forecast
from voltweave.models.load_profiles import cluster_load_profiles
from voltweave.models.outage_risk import backtest_outage_risk
from voltweave.plans.workspace import create_scratch_folder
from voltweave.queries.inputs import read_archived_readings
from voltweave.sources.tables import GridData


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's baseline consumption, excluding outliers by sigma clipping."""
    return clipping.sigma_clipped_baseline(
        read_archived_readings(GridData(spark, data_dir))
    )


def temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each node's consumption changes with temperature."""
    return sensors.temperature_sensitivity(
        read_archived_readings(GridData(spark, data_dir))
    )


def multi_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's multivariate outliers across the four electrical measurements."""
    return sensors.multi_sensor_anomalies(
        read_archived_readings(GridData(spark, data_dir))
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual consumption for the last week, training on earlier weeks."""
    readings_df = read_archived_readings(GridData(spark, data_dir))
    return backtest_demand_forecast(
        readings_df, create_scratch_folder(spark, "forecast")
    )["predictions"]


def outage_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's readings for outage risk with a model trained on earlier weeks."""
    data = GridData(spark, data_dir)
    output_dir = create_scratch_folder(spark, "outage-risk")
    lookups = data["grid_nodes"], data["nominal_voltages"]
    return backtest_outage_risk(read_archived_readings(data), *lookups, output_dir)[
        "scores"
    ]


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nodes into four clusters by daily load profile."""
    readings_df = read_archived_readings(GridData(spark, data_dir))
    return cluster_load_profiles(
        readings_df, create_scratch_folder(spark, "load-profiles")
    )
