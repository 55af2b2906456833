"""Reports on consumption, generation and utilisation."""

from pyspark.sql import DataFrame, SparkSession

from voltweave.analytics import capacity, hourly, regional, sketches, trends
from voltweave.queries.inputs import read_archived_readings, read_clean_readings
from voltweave.sources.tables import GridData
from voltweave.streaming.backfill import backfill_renewable_mix


def hourly_consumption_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, min and max consumption per node and hour from the live landing table."""
    return hourly.hourly_consumption_stats(GridData(spark, data_dir)["landed_readings"])


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each node's consumption to hourly intervals, filling gaps of up to six hours."""
    return hourly.hourly_gap_fill(read_archived_readings(GridData(spark, data_dir)))


def daily_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation and its renewable share by day and region."""
    data = GridData(spark, data_dir)
    return regional.daily_renewable_share(data["landed_readings"], data["grid_nodes"])


def renewable_mix_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitor's hourly renewable mix series from the archive."""
    data = GridData(spark, data_dir)
    return backfill_renewable_mix(read_archived_readings(data), data["grid_nodes"])


def regional_planning_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly energy balance by region and node type, rolled up to a grand total."""
    data = GridData(spark, data_dir)
    return regional.regional_planning_totals(
        read_archived_readings(data), data["grid_nodes"]
    )


def regional_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily peak time, load factor and top consumer at the peak."""
    return regional.regional_daily_peak(read_clean_readings(GridData(spark, data_dir)))


def consumption_surge_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes whose latest daily consumption is over 20% above their 7-day mean."""
    data = GridData(spark, data_dir)
    return trends.consumption_surge_nodes(data["landed_readings"], data["grid_nodes"])


def rolling_weekly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's daily consumption and 7-day rolling mean from deduplicated readings."""
    return trends.rolling_consumption(read_clean_readings(GridData(spark, data_dir)))


def generation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily generation and 30-day rolling mean from deduplicated readings."""
    return trends.generation_trend(read_clean_readings(GridData(spark, data_dir)))


def generation_trend_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived daily generation and its 30-day rolling mean by current node region."""
    data = GridData(spark, data_dir)
    return trends.generation_trend_joined(data["power_readings"], data["grid_nodes"])


def underutilised_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes below the 20% and 50% utilisation thresholds, using deduplicated readings."""
    data = GridData(spark, data_dir)
    return capacity.underutilised_nodes(read_clean_readings(data), data["grid_nodes"])


def decommission_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decommissioning candidates: nodes below 20% utilisation in the archive."""
    data = GridData(spark, data_dir)
    return capacity.decommission_candidates(data["power_readings"], data["grid_nodes"])


def utilisation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reporting node by capacity utilisation."""
    data = GridData(spark, data_dir)
    return capacity.utilisation_bands(data["power_readings"], data["grid_nodes"])


def consumption_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate consumption percentiles by region and node type, for sizing and alert thresholds."""
    data = GridData(spark, data_dir)
    return sketches.consumption_percentiles(data["power_readings"], data["grid_nodes"])
