"""End-to-end batch jobs that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltweave.analytics import regional
from voltweave.jobs import transfer, warehouses
from voltweave.jobs.file_alerts import alert_on_files
from voltweave.jobs.regional_summary import build_regional_summary
from voltweave.plans.workspace import create_scratch_folder
from voltweave.queries.inputs import load_delivery
from voltweave.sources.tables import GridData


def regional_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily planning summary by region and node type from node and meter files."""
    nodes, meters = (
        load_delivery(spark, data_dir, name) for name in ("node_lines", "meter_lines")
    )
    return build_regional_summary(
        nodes, meters, create_scratch_folder(spark, "regional")
    )["summary"]


def top_renewable_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary's top five (region, node type) pairs by renewable generation."""
    return regional.top_renewable_generators(regional_summary_job(spark, data_dir))


def landing_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the landing warehouse and its four reports, and return their control totals."""
    data = GridData(spark, data_dir)
    warehouse = warehouses.build_landing_warehouse(
        data["landed_readings"],
        data["grid_nodes"],
        create_scratch_folder(spark, "landing-warehouse"),
    )
    return warehouses.landing_audit(warehouse)


def export_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from exported files and return row counts per stage."""
    exports, nodes = (
        load_delivery(spark, data_dir, name) for name in ("export_lines", "node_lines")
    )
    output_dir = create_scratch_folder(spark, "export-warehouse")
    return warehouses.export_audit(
        warehouses.build_export_warehouse(exports, nodes, output_dir)
    )


def direct_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from raw files and return row counts per stage."""
    files = [
        load_delivery(spark, data_dir, name)
        for name in ("node_lines", "reading_lines", "alert_lines")
    ]
    output_dir = create_scratch_folder(spark, "direct-warehouse")
    return warehouses.direct_audit(
        warehouses.build_direct_warehouse(*files, output_dir)
    )


def landing_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landing table to CSV, verify the round trip and return the reloaded rows."""
    landing_df = GridData(spark, data_dir)["landed_readings"]
    output_dir = create_scratch_folder(spark, "export")
    return transfer.export_and_verify(
        landing_df, f"{output_dir}/files", f"{output_dir}/reloaded"
    )


def publish_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reading files as JSON messages keyed by node, with per-node sequence numbers."""
    files = load_delivery(spark, data_dir, "reading_lines")
    messages_df = transfer.publish_readings(
        files, create_scratch_folder(spark, "feed")
    ).messages
    return messages_df.select(
        "partition_key", "position", "reading_id", "timestamp_text", "body"
    )


def files_to_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reading files to a feed and return the fault alerts raised from that feed."""
    files = load_delivery(spark, data_dir, "reading_lines")
    output_dir = create_scratch_folder(spark, "alerting")
    result = alert_on_files(files, f"{output_dir}/feed", f"{output_dir}/alerts")
    return result.alerts.drop("event_time", "node_id")
