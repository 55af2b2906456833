"""Utilisation: a node's mean consumption as a percentage of its rated capacity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import asc_nulls_last, first_match
from voltweave.functions.numbers import exact, rounded_ratio
from voltweave.plans.ordering import sorted_if

DECOMMISSION = "DECOMMISSION CANDIDATE"

# (exclusive upper bound in percent, utilisation label), in ascending order.
UTILISATION_BANDS = ((20, DECOMMISSION), (50, "LOW UTILISATION"), (80, "NORMAL"))
TOP_BAND = "HIGH UTILISATION"

_NODE_COLUMNS = ("node_id", "node_name", "node_type", "region", "capacity_mw")


def _aggregate_usage(
    readings: DataFrame, nodes: DataFrame, *group_keys: str
) -> DataFrame:
    """Return exact totals of consumption (``used``) and capacity (``available``) per group."""
    totals = readings.groupBy(*group_keys).agg(
        F.sum("consumption_mwh").alias("used"),
        F.count("consumption_mwh").alias("values"),
    )
    available = F.col("capacity_mw") * F.col("values")
    return totals.join(nodes, "node_id").withColumn("available", available)


def _is_utilisation_below(threshold_pct: Column) -> Column:
    """Compare unrounded utilisation to the threshold without division; null if undefined."""
    scaled_usage = F.col("used") * 100
    available = F.col("available")
    threshold = available * threshold_pct
    return F.when(available > 0, scaled_usage < threshold).when(
        available < 0, scaled_usage > threshold
    )


def _report_columns(mean_places: int) -> list[Column | str]:
    return [
        *_NODE_COLUMNS,
        rounded_ratio(F.col("used"), F.col("values"), mean_places).alias(
            "avg_consumption_mwh"
        ),
        rounded_ratio(F.col("used") * 100, F.col("available"), 2).alias(
            "utilisation_pct"
        ),
    ]


def underutilised_nodes(
    clean: DataFrame,
    nodes: DataFrame,
    below_pcts: Sequence[int] = (20, 50),
    ordered: bool = True,
) -> DataFrame:
    """Return one row per threshold a node is below, grouped by its readings' type and region."""
    capacities = nodes.select("node_id", "node_name", "capacity_mw")
    sort_keys = asc_nulls_last(
        "utilisation_pct", "node_id", "node_type", "region", "below_pct"
    )
    return (
        _aggregate_usage(clean, capacities, "node_id", "node_type", "region")
        .withColumn("below_pct", F.explode(F.lit(list(below_pcts))))
        .filter(_is_utilisation_below(F.col("below_pct")))
        .select("below_pct", *_report_columns(mean_places=3))
        .transform(sorted_if, ordered, *sort_keys)
    )


def utilisation_bands(
    readings: DataFrame, nodes: DataFrame, ordered: bool = True
) -> DataFrame:
    """Assign a band to each known node with readings. Null utilisation maps to ``TOP_BAND``."""
    band = first_match(
        (_is_utilisation_below(exact(threshold)), label)
        for threshold, label in UTILISATION_BANDS
    ).otherwise(TOP_BAND)
    return (
        _aggregate_usage(readings, nodes, "node_id")
        .select(*_report_columns(mean_places=4), band.alias("utilisation_status"))
        .transform(sorted_if, ordered, *asc_nulls_last("utilisation_pct", "node_id"))
    )


def decommission_candidates(
    readings: DataFrame, nodes: DataFrame, below_pct: float = 20, ordered: bool = True
) -> DataFrame:
    """Return the nodes whose rounded ``utilisation_pct`` is below ``below_pct``."""
    return (
        _aggregate_usage(readings, nodes, "node_id")
        .select(
            *_report_columns(mean_places=4),
            F.lit(DECOMMISSION).alias("utilisation_status")
        )
        .filter(F.col("utilisation_pct") < below_pct)
        .transform(sorted_if, ordered, "utilisation_pct", "node_id")
    )
