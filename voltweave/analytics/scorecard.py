"""Per-node health scorecard for the operations dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.analytics.anomalies import find_outliers
from voltweave.analytics.spikes import is_spike, with_previous_consumption
from voltweave.functions.logic import is_true
from voltweave.functions.numbers import mean, safe_divide
from voltweave.plans.workspace import materialise_if_needed
from voltweave.schemas import READING_ORDER


def _count_per_node(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("node_id").agg(F.count("*").alias(count_column))


def node_health_scorecard(
    clean: DataFrame, nodes: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return outages, anomalies, spikes, utilisation and open alerts for every known node."""
    projected = clean.select(
        "node_id", *READING_ORDER, "consumption_mwh", "outage_flag"
    )
    readings = materialise_if_needed(projected, "scorecard-readings")
    activity = readings.groupBy("node_id").agg(
        F.count("*").alias("reading_count"),
        F.count_if("outage_flag").alias("outage_readings"),
        mean("consumption_mwh").alias("mean_consumption"),
    )
    spikes = with_previous_consumption(readings).filter(
        is_spike(F.col("consumption_mwh"), F.col("previous"))
    )
    scorecard = (
        nodes.join(activity, "node_id", "left")
        .join(
            _count_per_node(find_outliers(readings, sigma=3.0), "anomaly_count"),
            "node_id",
            "left",
        )
        .join(_count_per_node(spikes, "spike_count"), "node_id", "left")
        .join(
            _count_per_node(alerts.filter(~is_true("is_resolved")), "open_alerts"),
            "node_id",
            "left",
        )
    )
    count_columns = ("reading_count", "outage_readings", "anomaly_count", "spike_count")
    return scorecard.select(
        "node_id",
        "region",
        *[F.zeroifnull(name).alias(name) for name in count_columns],
        safe_divide(F.col("mean_consumption") * 100, F.col("capacity_mw")).alias(
            "utilisation_pct"
        ),
        F.zeroifnull("open_alerts").alias("open_alerts"),
    )
