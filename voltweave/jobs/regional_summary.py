"""Batch job that builds the planners' daily regional summary from node and meter files."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.analytics.regional import SUMMARY_KEY, node_day_totals, regional_summary
from voltweave.jobs.loads import Delivery, ingest_nodes
from voltweave.plans.concurrency import run_concurrently
from voltweave.plans.workspace import materialise
from voltweave.sinks.loads import is_accepted, is_rejected
from voltweave.sinks.tables import rebalance_and_sort, with_not_null_checks
from voltweave.sinks.warehouse import Warehouse
from voltweave.sources.csv_lines import VALIDATION_COLUMNS
from voltweave.sources.lenient import build_node_lookup, parse_meter_lines

log = logging.getLogger(__name__)


def _aggregate_meter_lines(meters: Delivery) -> DataFrame:
    """Aggregate meter files by node and date in a single pass, preserving unusable lines.

    Validation columns are set to null on accepted lines, so they group by node and date alone.
    Every other line keeps those values and forms its own group.
    """
    parsed = parse_meter_lines(meters.lines(), separator=meters.field_separator)
    validation_cols = {
        name: F.when(~is_accepted(), F.col(name)) for name in VALIDATION_COLUMNS
    }
    return materialise(
        node_day_totals(parsed.withColumns(validation_cols), *validation_cols),
        "meter-totals",
    )


def build_regional_summary(
    nodes: Delivery, meters: Delivery, location: str
) -> Warehouse:
    """Overwrite the ``summary`` table, partitioned by date and sorted by region and node type.

    In addition, ``dropped_node_lines`` and ``dropped_meter_lines`` list unparseable lines, and
    ``unknown_nodes`` counts the readings dropped because they have no matching node.
    """
    warehouse = Warehouse(nodes.spark, location)
    inputs = run_concurrently(
        warehouse.spark,
        {
            "nodes": partial(ingest_nodes, nodes, warehouse.path("node_lines")),
            "meters": partial(_aggregate_meter_lines, meters),
        },
    )
    warehouse.tables["dropped_node_lines"] = inputs["nodes"].rejects()
    lookup = build_node_lookup(inputs["nodes"].rows(with_origin=True))
    totals = inputs["meters"].filter(is_accepted())

    summary = with_not_null_checks(
        regional_summary(totals.join(lookup, "node_id")), *SUMMARY_KEY
    )
    sorted_summary = rebalance_and_sort(summary, ["date"], ["region", "node_type"])
    readings_per_node = totals.groupBy("node_id").agg(
        F.sum("readings").alias("dropped_readings")
    )
    dropped = {
        "dropped_meter_lines": inputs["meters"]
        .filter(is_rejected())
        .select(*VALIDATION_COLUMNS),
        "unknown_nodes": readings_per_node.join(lookup, "node_id", "left_anti"),
    }

    def store_dropped(name: str) -> None:
        if count := warehouse.store(name, dropped[name]).count():
            log.warning("%s: %d rows", warehouse.path(name), count)

    report_tasks = {name: partial(store_dropped, name) for name in dropped}
    store_summary = partial(warehouse.store, "summary", sorted_summary, ["date"])
    run_concurrently(warehouse.spark, {"summary": store_summary, **report_tasks})
    return warehouse
