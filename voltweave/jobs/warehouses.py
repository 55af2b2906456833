"""Build the landing, export and direct warehouses. Each build overwrites its existing tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.analytics import (
    anomalies,
    capacity,
    hourly,
    outages,
    regional,
    spikes,
    trends,
)
from voltweave.analytics.quality import control_totals, row_counts
from voltweave.analytics.replays import clean_readings
from voltweave.functions.logic import first_match
from voltweave.jobs.loads import (
    Delivery,
    load_alerts,
    load_exports,
    load_nodes,
    load_readings,
)
from voltweave.plans.concurrency import run_concurrently
from voltweave.sinks.dated import write_partitioned_by_date
from voltweave.sinks.tables import read_bucketed, save_bucketed
from voltweave.sinks.warehouse import Warehouse
from voltweave.sources.csv_lines import ORIGIN_COLUMNS

log = logging.getLogger(__name__)

# Maps each landing warehouse table to the column summed for its control total.
LANDING_MEASURES = {
    "landing": "consumption_mwh",
    "nodes": "capacity_mw",
    "hourly_stats": "avg_consumption_mwh",
    "top_outages": "total_outage_hours",
    "renewable_share": "renewable_generation_mwh",
    "surges": "daily_consumption_mwh",
}

# Maps each audited stage of the export warehouse to a description of its source.
EXPORT_STAGES = {
    "landing": "export folders without a bad line",
    "nodes": "node files",
    "clean": "landing without replays",
    "hourly_summary": "clean by node and hour",
    "anomalies": "clean beyond three deviations",
    "generation_trend": "clean by region and date",
}

DIRECT_LOADS = ("nodes", "readings", "alerts")
DIRECT_STAGES = (*DIRECT_LOADS, "hourly_summary", "anomalies", "generation_trend")


def _bind_unsorted_report(
    report: Callable[..., DataFrame], *inputs: DataFrame
) -> Callable[[], DataFrame]:
    return partial(report, *inputs, ordered=False)


def build_landing_warehouse(
    readings: DataFrame, nodes: DataFrame, location: str, buckets: int | None = None
) -> Warehouse:
    """Write the landing table, the node dimension and four reports.

    The reports read the landing table without deduplication. By default it is partitioned by
    reading date, with each file sorted by node. If the data is not skewed towards one node, set
    ``buckets`` to bucket it by node instead.
    """
    warehouse = Warehouse(readings.sparkSession, location)
    nodes = warehouse.store("nodes", nodes.to(schemas.NODES))
    path = warehouse.path("landing")
    if buckets is None:
        landing = write_partitioned_by_date(readings, path, "reading_timestamp")
    else:
        save_bucketed(readings, path, "node_id", buckets, ["reading_timestamp"])
        landing = read_bucketed(
            warehouse.spark, path, readings.schema, "node_id", buckets
        )
    warehouse.tables["landing"] = landing
    warehouse.store_together(
        {
            "hourly_stats": _bind_unsorted_report(
                hourly.hourly_consumption_stats, landing
            ),
            "top_outages": partial(outages.top_outage_nodes, landing, nodes),
            "renewable_share": _bind_unsorted_report(
                regional.daily_renewable_share, landing, nodes
            ),
            "surges": _bind_unsorted_report(
                trends.consumption_surge_nodes, landing, nodes
            ),
        }
    )
    return warehouse


def landing_audit(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total for each table in a landing warehouse."""
    return control_totals(warehouse.tables, LANDING_MEASURES)


def build_export_warehouse(
    exports: Delivery, node_files: Delivery, location: str
) -> Warehouse:
    """Import export folders with strict validation, deduplicate, and write summary and reports."""
    warehouse = Warehouse(exports.spark, location)

    def import_readings() -> None:
        imported = load_exports(exports, location, replace=True)
        warehouse.tables.update(landing=imported.rows, folders=imported.verdicts)
        warehouse.store(
            "clean", clean_readings(imported.rows.drop("folder"), *ORIGIN_COLUMNS)
        )

    def import_nodes() -> None:
        load = load_nodes(node_files, warehouse.path("nodes"), id_required=False)
        warehouse.tables.update(nodes=load.rows(), rejected_nodes=load.rejects())

    run_concurrently(
        warehouse.spark, {"readings": import_readings, "nodes": import_nodes}
    )
    clean = warehouse["clean"]
    nodes = warehouse["nodes"]
    with_node_id = clean.filter(F.col("node_id").isNotNull())
    warehouse.store_together(
        {
            "hourly_summary": partial(hourly.hourly_node_summary, clean),
            "anomalies": _bind_unsorted_report(
                anomalies.zscore_anomalies, with_node_id
            ),
            "anomaly_severity": _bind_unsorted_report(
                anomalies.anomaly_severity, with_node_id
            ),
            "demand_spikes": _bind_unsorted_report(spikes.demand_spikes, clean),
            "generation_trend": _bind_unsorted_report(trends.generation_trend, clean),
            "underutilised": _bind_unsorted_report(
                capacity.underutilised_nodes, clean, nodes
            ),
        }
    )
    return warehouse


def export_audit(warehouse: Warehouse) -> DataFrame:
    """Return the row count and source label for each stage of an export warehouse."""
    source_label = first_match(
        (F.col("table_name") == name, label) for name, label in EXPORT_STAGES.items()
    )
    return row_counts({name: warehouse[name] for name in EXPORT_STAGES}).select(
        "table_name",
        F.col("row_count").alias("total_rows"),
        source_label.alias("source_label"),
    )


def build_direct_warehouse(
    node_files: Delivery, reading_files: Delivery, alert_files: Delivery, location: str
) -> Warehouse:
    """Load raw files, skipping invalid lines, and write summary and reports without deduplication.

    Skipped lines are available in ``rejected_nodes``, ``rejected_readings`` and so on.
    A preview of each loaded table is logged for manual inspection.
    """
    warehouse = Warehouse(node_files.spark, location)
    loads = run_concurrently(
        warehouse.spark,
        {
            "nodes": partial(load_nodes, node_files, warehouse.path("nodes")),
            "readings": partial(
                load_readings, reading_files, warehouse.path("readings")
            ),
            "alerts": partial(load_alerts, alert_files, warehouse.path("alerts")),
        },
    )
    for name, load in loads.items():
        warehouse.tables.update({name: load.rows(), f"rejected_{name}": load.rejects()})
        log.info("first rows of %s:\n%s", name, warehouse.preview(name))
    readings = warehouse["readings"]
    nodes = warehouse["nodes"]
    warehouse.store_together(
        {
            "hourly_summary": partial(hourly.hourly_node_activity, readings),
            "anomalies": _bind_unsorted_report(
                anomalies.zscore_anomalies_abs, readings
            ),
            "top_spikes": partial(spikes.top_demand_spikes, readings),
            "generation_trend": _bind_unsorted_report(
                trends.generation_trend_joined, readings, nodes
            ),
            "utilisation": _bind_unsorted_report(
                capacity.utilisation_bands, readings, nodes
            ),
            "decommission": _bind_unsorted_report(
                capacity.decommission_candidates, readings, nodes
            ),
        }
    )
    return warehouse


def direct_audit(warehouse: Warehouse) -> DataFrame:
    """Return the row count for each stage of a directly loaded warehouse."""
    return row_counts({name: warehouse[name] for name in DIRECT_STAGES})
