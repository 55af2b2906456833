"""Ingestion and audit queries for the archived CSV deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.analytics.quality import key_violations, union_with_label
from voltweave.jobs import loads
from voltweave.plans.concurrency import run_concurrently
from voltweave.plans.workspace import create_scratch_folder
from voltweave.queries.inputs import deliver_in_batches, load_delivery
from voltweave.sinks.files import restore_files
from voltweave.sources.csv_lines import parse_keys
from voltweave.sources.files import list_files
from voltweave.sources.lenient import build_node_lookup
from voltweave.sources.tables import GridData
from voltweave.streaming import file_loads

_KEYED_DELIVERIES = {
    "node_lines": schemas.NODES,
    "reading_lines": schemas.READINGS,
    "alert_lines": schemas.ALERTS,
}
_DELIVERIES = (*_KEYED_DELIVERIES, "meter_lines", "export_lines")


def strict_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each export directory on an all-or-nothing basis and report its load status."""
    exports = load_delivery(spark, data_dir, "export_lines")
    return loads.load_exports(exports, create_scratch_folder(spark, "exports")).report()


def tolerant_reading_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reading files as typed rows, skipping invalid lines."""
    files = load_delivery(spark, data_dir, "reading_lines")
    return loads.load_readings(files, create_scratch_folder(spark, "readings")).rows()


def tolerant_node_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the node files as typed rows, skipping invalid lines."""
    files = load_delivery(spark, data_dir, "node_lines")
    return loads.load_nodes(files, create_scratch_folder(spark, "nodes")).rows()


def tolerant_alert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alert files as typed rows partitioned by date, skipping invalid lines."""
    files = load_delivery(spark, data_dir, "alert_lines")
    return (
        loads.load_alerts(files, create_scratch_folder(spark, "alerts"))
        .rows()
        .drop("alert_date")
    )


def lenient_reading_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid lines from the planning meter files, defaulting empty numeric fields to 0."""
    files = load_delivery(spark, data_dir, "meter_lines")
    return loads.ingest_meter_readings(
        files, create_scratch_folder(spark, "meters")
    ).rows()


def lenient_node_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the planning node lookup, keeping the first valid line for each node."""
    files = load_delivery(spark, data_dir, "node_lines")
    lines_df = loads.ingest_nodes(files, create_scratch_folder(spark, "nodes")).rows(
        with_origin=True
    )
    return build_node_lookup(lines_df)


def load_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines rejected by the tolerant loads, with reasons, for correction upstream."""
    deliveries = {
        name: (load_delivery(spark, data_dir, name), schema)
        for name, schema in _KEYED_DELIVERIES.items()
    }
    return loads.quarantine_rejects(
        deliveries, create_scratch_folder(spark, "quarantine")
    )


def key_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate keys in the node, reading and alert files."""
    data = GridData(spark, data_dir)
    return key_violations(
        {
            name: parse_keys(data[name], len(schema))
            for name, schema in _KEYED_DELIVERIES.items()
        }
    )


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each reading file exactly once across two batches and return the load ledger."""
    lines_df = GridData(spark, data_dir)["reading_lines"]
    input_dir = create_scratch_folder(spark, "inbox")
    job = file_loads.incremental_load_job(
        spark, input_dir, create_scratch_folder(spark, "readings"), "\n"
    )
    for _ in deliver_in_batches(lines_df, input_dir, turns=2):
        job.catch_up()
    return job.catch_up()["ledger"].select(
        "file_name",
        "rows_parsed",
        "rows_loaded",
        F.col("bad_lines").alias("rows_rejected"),
        F.col("measure_total").alias("total_consumption_mwh"),
    )


def incremental_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports, node files and alert files in three batches and return the load ledgers."""
    file_types = {
        "export_lines": file_loads.EXPORT_FILES,
        "node_lines": file_loads.NODE_FILES,
        "alert_lines": file_loads.ALERT_FILES,
    }
    data = GridData(spark, data_dir)
    staging_dir = create_scratch_folder(spark, "stage")
    input_dirs = {name: f"{staging_dir}/{name}" for name in file_types}
    output_dir = create_scratch_folder(spark, "warehouse")
    job = file_loads.incremental_warehouse_job(
        spark, *input_dirs.values(), output_dir, "\n"
    )
    batch_key = F.substring_index("file_name", "/", 1)
    producers = {
        name: deliver_in_batches(data[name], input_dirs[name], 3, batch_key)
        for name in file_types
    }
    for _ in range(3):
        run_concurrently(
            spark,
            {name: partial(next, producer) for name, producer in producers.items()},
        )
        job.catch_up()
    job.catch_up()
    return union_with_label(
        {name: job[file_type.ledger] for name, file_type in file_types.items()},
        "source_table",
    )


def stage_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archives to their staging directories and list the files with their sizes."""
    data = GridData(spark, data_dir)
    staging_dir = create_scratch_folder(spark, "stage")

    def restore_and_list(name: str) -> DataFrame:
        restore_files(data[name], f"{staging_dir}/{name}")
        return list_files(spark, f"{staging_dir}/{name}")

    listings = run_concurrently(
        spark, {name: partial(restore_and_list, name) for name in _DELIVERIES}
    )
    return union_with_label(listings, "location")
