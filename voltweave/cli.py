"""Command-line interface. Each command is a function whose parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from voltweave import schemas
from voltweave.jobs import stores, transfer, warehouses
from voltweave.jobs.compaction import (
    TARGET_FILE_BYTES,
    PartitionCompactor,
    get_partition_file_stats,
)
from voltweave.jobs.file_alerts import alert_on_files
from voltweave.jobs.hourly_refresh import HourlySummaryStore
from voltweave.jobs.loads import Delivery
from voltweave.jobs.merges import alert_master, merge_alerts, merge_nodes, node_master
from voltweave.jobs.message_summary import summarise_messages
from voltweave.jobs.regional_summary import build_regional_summary
from voltweave.plans.workspace import create_scratch_folder
from voltweave.queries.catalog import all_queries
from voltweave.session import build_session
from voltweave.sinks.files import restore_files
from voltweave.sinks.tables import replace_table
from voltweave.sources.files import list_files
from voltweave.sources.messages import read_feed
from voltweave.sources.tables import GridData, read_table
from voltweave.streaming.catalog import STREAMS, StreamSetup
from voltweave.streaming.monitor import MonitorSettings
from voltweave.streaming.node_updates import NodeAwareLanding

Choice = TypeVar("Choice")


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _get_option(options: dict[str, Choice], name: str) -> Choice:
    if name not in options:
        raise SystemExit(
            f"unknown name {name}; choose from: {', '.join(sorted(options))}"
        )
    return options[name]


def query(
    spark: SparkSession, name: str, *, data: str, target: str | None = None
) -> None:
    """Run a predefined query on a data folder, and store its result if a target is given."""
    result = _get_option(all_queries(), name)(spark, data)
    _show(replace_table(result, target) if target else result)


def sql(spark: SparkSession, statement: str, *, data: str) -> None:
    """Run Spark SQL with the tables of a data folder registered as views."""
    GridData(spark, data).register_views()
    _show(spark.sql(statement))


def stream(
    spark: SparkSession,
    name: str,
    *,
    feed: str,
    data: str,
    target: str,
    once: bool = False,
    max_files: int = 1000,
    settings: str = "{}",
) -> None:
    """Run a streaming job on a feed folder until it is stopped, or once over the available files.

    A micro-batch reads up to max-files files. The monitor's settings are JSON with durations in
    seconds, such as {"overvoltage_window": 60, "end_included": true}.
    """
    monitor_settings = MonitorSettings.from_json(settings)
    config = StreamSetup(
        feed, GridData(spark, data), target, max_files, monitor_settings
    )
    job = _get_option(STREAMS, name)(config)
    if once:
        job.catch_up()
    else:
        job.start().wait()


def regional_summary(
    spark: SparkSession, *, nodes: str, meters: str, target: str
) -> None:
    """Build the planners' daily regional summary from node and meter CSV files."""
    warehouse = build_regional_summary(
        Delivery(spark, nodes), Delivery(spark, meters), target
    )
    _show(warehouse["unknown_nodes"])
    _show(warehouse["summary"])


def landing_warehouse(
    spark: SparkSession, *, landing: str, nodes: str, target: str
) -> None:
    """Store a landing table by node alongside the node table, and write its four reports."""
    tables = read_table(spark, landing, schemas.LANDING), read_table(
        spark, nodes, schemas.NODES
    )
    _show(warehouses.landing_audit(warehouses.build_landing_warehouse(*tables, target)))


def export_warehouse(
    spark: SparkSession, *, exports: str, nodes: str, target: str
) -> None:
    """Import export folders and node CSV files, deduplicate readings, and write the reports."""
    deliveries = Delivery(spark, exports), Delivery(spark, nodes)
    _show(
        warehouses.export_audit(warehouses.build_export_warehouse(*deliveries, target))
    )


def direct_warehouse(spark: SparkSession, *, files: str, target: str) -> None:
    """Load the CSV files in the subfolders nodes, readings and alerts, and write the reports."""
    deliveries = [
        Delivery(spark, f"{files}/{name}") for name in warehouses.DIRECT_LOADS
    ]
    _show(
        warehouses.direct_audit(warehouses.build_direct_warehouse(*deliveries, target))
    )


def export(spark: SparkSession, *, landing: str, target: str) -> None:
    """Export a landing table as CSV files, and verify that they can be reloaded."""
    landing_df = read_table(spark, landing, schemas.LANDING)
    _show(
        transfer.export_and_verify(
            landing_df, target, create_scratch_folder(spark, "reloaded")
        )
    )


def publish(
    spark: SparkSession, *, readings: str, target: str, feed: str | None = None
) -> None:
    """Publish reading CSV files as messages in a new folder, with ids above a feed's maximum."""
    after_id = transfer.get_max_message_id(spark, feed) if feed else 0
    _show(
        transfer.publish_readings(Delivery(spark, readings), target, after_id).messages
    )


def files_to_alerts(
    spark: SparkSession, *, readings: str, feed: str, target: str
) -> None:
    """Idempotently publish reading CSV files to a feed, and store the feed's fault alerts."""
    _show(alert_on_files(Delivery(spark, readings), feed, target).alerts)


def compact(
    spark: SparkSession, *, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files in a partitioned readings table. Do not run concurrently with appends."""
    PartitionCompactor(spark, table).run(file_bytes)
    _show(get_partition_file_stats(spark, table))


def update_nodes(
    spark: SparkSession,
    *,
    files: str,
    valid_from: str,
    feed: str,
    data: str,
    target: str,
) -> None:
    """Apply node CSV files to the stopped node-aware-landing stream, effective from a UTC time."""
    landing = NodeAwareLanding(
        read_feed(spark, feed), GridData(spark, data)["grid_nodes"], target
    )
    landing.take_up_files(Delivery(spark, files), datetime.fromisoformat(valid_from))
    _show(landing.statuses().groupBy("status").count())


def restore(spark: SparkSession, *, archive: str, target: str) -> None:
    """Restore the files in a line archive to a folder, and list them."""
    restore_files(read_table(spark, archive, schemas.LINES), target)
    _show(list_files(spark, target))


def message_summary(spark: SparkSession, *, feed: str, nodes: str, target: str) -> None:
    """Ingest a feed's pending messages and aggregate them into the hourly summary."""
    nodes_df = read_table(spark, nodes, schemas.NODES)
    _show(summarise_messages(read_feed(spark, feed), nodes_df, target))


def refresh_hourly(spark: SparkSession, *, arrivals: str, target: str) -> None:
    """Build the stored hourly summary from landing rows, or refresh it if it exists."""
    store = HourlySummaryStore(spark, target)
    df = read_table(spark, arrivals, schemas.LANDING)
    if store.exists():
        _show(store.refresh(df))
    else:
        store.build(df)


def store_by_time(
    spark: SparkSession, *, readings: str, target: str, hourly: bool = False
) -> None:
    """Store a table of readings partitioned by date, or by date and hour."""
    store = stores.store_partitioned_by_time(
        read_table(spark, readings, schemas.READINGS), target, hourly
    )
    _show(stores.store_manifest(store))


def merge(spark: SparkSession, name: str, *, files: str, target: str) -> None:
    """Merge node or alert CSV files into their stored table."""
    handlers = {
        "nodes": (node_master, merge_nodes),
        "alerts": (alert_master, merge_alerts),
    }
    open_table, merge_into = _get_option(handlers, name)
    table = open_table(spark, f"{target}/{name}")
    merged = merge_into(table, Delivery(spark, files), f"{target}/last_delivery")
    _show(merged.groupBy("change_type").count())


COMMANDS = (
    query,
    sql,
    stream,
    regional_summary,
    landing_warehouse,
    export_warehouse,
    direct_warehouse,
    export,
    publish,
    files_to_alerts,
    compact,
    update_nodes,
    restore,
    message_summary,
    refresh_hourly,
    store_by_time,
    merge,
)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for param in list(inspect.signature(command).parameters.values())[1:]:
        flag = f"--{param.name.replace('_', '-')}"
        if param.kind is not param.KEYWORD_ONLY:
            parser.add_argument(param.name)
        elif param.default is False:
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = int if param.annotation is int else str
            required = param.default is param.empty
            parser.add_argument(
                flag, type=arg_type, required=required, default=param.default
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltweave")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in sorted(all_queries().items()):
            print(f"{name:34}{query_fn.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voltweave").setLevel(logging.INFO)
    command(build_session(), **options)
