"""Z-score anomaly detection on per-node consumption.

Node statistics are aggregated and joined back so that no task buffers a node's full history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import first_match
from voltweave.functions.numbers import mean, rounded, rounded_ratio, sample_std
from voltweave.operators.lookup import join_lookup
from voltweave.plans.ordering import sorted_if
from voltweave.plans.workspace import materialise_if_needed

# (exclusive lower bound on the absolute z-score, severity label), in descending order.
SEVERITIES = (
    (3.0, "CRITICAL — 3 sigma"),
    (2.0, "HIGH — 2 sigma"),
    (1.5, "MODERATE — 1.5 sigma"),
)

_ID_COLUMNS = ("reading_id", "node_id", "node_type", "region", "reading_timestamp")


def node_baselines(readings: DataFrame) -> DataFrame:
    """Return the consumption mean and sample standard deviation of nodes with nonzero variance."""
    return (
        readings.groupBy("node_id")
        .agg(
            F.count("consumption_mwh").alias("node_values"),
            F.sum("consumption_mwh").alias("node_sum"),
            mean("consumption_mwh").alias("node_mean"),
            sample_std("consumption_mwh").alias("node_std"),
        )
        .filter(F.col("node_std") > 0)
    )


def filter_by_z_score(
    readings: DataFrame, baselines: DataFrame, sigma: float
) -> DataFrame:
    """Add the signed z-score ``z`` and keep batch or streaming rows where ``abs(z) > sigma``."""
    z = (F.col("consumption_mwh") - F.col("node_mean")) / F.col("node_std")
    scored = join_lookup(readings, baselines, "node_id", match_nulls=True).withColumn(
        "z", z
    )
    return scored.filter(F.abs("z") > sigma)


def find_outliers(readings: DataFrame, sigma: float) -> DataFrame:
    """Find outliers using baselines from the same readings. Null node IDs form one group."""
    non_null_readings = materialise_if_needed(
        readings.filter(F.col("consumption_mwh").isNotNull()), "measured"
    )
    return filter_by_z_score(
        non_null_readings, node_baselines(non_null_readings), sigma
    )


def _rounded_mean(places: int) -> Column:
    return rounded_ratio(F.col("node_sum"), F.col("node_values"), places)


def _build_z_score_report(
    clean: DataFrame, sigma: float, ordered: bool, *extra_columns: Column
) -> DataFrame:
    outliers = find_outliers(clean.select(*_ID_COLUMNS, "consumption_mwh"), sigma)
    return sorted_if(outliers, ordered, F.abs("z").desc(), "reading_id").select(
        *_ID_COLUMNS,
        rounded("consumption_mwh", 3).alias("consumption_mwh"),
        _rounded_mean(3).alias("mean_consumption"),
        rounded("node_std", 3).alias("std_consumption"),
        rounded("z", 2).alias("z_score"),
        *extra_columns,
    )


def zscore_anomalies(
    clean: DataFrame, sigma: float = 3.0, ordered: bool = True
) -> DataFrame:
    """Return enriched outliers beyond ``sigma`` with signed z-scores, most extreme first."""
    return _build_z_score_report(clean, sigma, ordered)


def anomaly_severity(clean: DataFrame, ordered: bool = True) -> DataFrame:
    """Return enriched outliers labelled by the ``SEVERITIES`` thresholds, most extreme first."""
    severity = first_match(
        (F.abs("z") > threshold, label) for threshold, label in SEVERITIES
    )
    min_threshold = min(threshold for threshold, _ in SEVERITIES)
    return _build_z_score_report(
        clean, min_threshold, ordered, severity.alias("anomaly_severity")
    )


def zscore_anomalies_abs(
    readings: DataFrame, sigma: float = 3.0, ordered: bool = True
) -> DataFrame:
    """Return unenriched outliers beyond ``sigma`` with absolute z-scores, most extreme first."""
    columns = ("reading_id", "node_id", "reading_timestamp", "consumption_mwh")
    outliers = find_outliers(readings.select(*columns), sigma)
    return sorted_if(outliers, ordered, F.abs("z").desc(), "reading_id").select(
        *columns,
        _rounded_mean(4).alias("node_mean"),
        rounded("node_std", 4).alias("node_std"),
        rounded(F.abs("z"), 2).alias("z_score"),
    )


def anomaly_count(readings: DataFrame, sigma: float = 3.0) -> DataFrame:
    """Return one row with the number of readings whose absolute z-score exceeds ``sigma``."""
    outliers = find_outliers(readings.select("node_id", "consumption_mwh"), sigma)
    return outliers.agg(F.count("*").alias("anomaly_count"))
