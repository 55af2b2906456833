"""Queries that build and maintain the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltweave.analytics import hourly
from voltweave.functions.numbers import sum_as_double
from voltweave.functions.times import DAY
from voltweave.jobs import activity_refresh, compaction, merges, stores
from voltweave.jobs.hourly_refresh import HourlySummaryStore
from voltweave.plans.workspace import materialise, create_scratch_folder
from voltweave.queries.inputs import (
    read_clean_readings,
    deliver_in_batches,
    load_delivery,
)
from voltweave.sinks.dated import DATE_COLUMN, write_partitioned_by_date
from voltweave.sources.tables import GridData, read_table


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landing table into the clean table, keeping the latest row per reading."""
    landing_df = GridData(spark, data_dir)["landed_readings"]
    return stores.store_clean_readings(
        landing_df, create_scratch_folder(spark, "clean")
    )


def hourly_node_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate the clean readings into an hourly summary table for dashboards."""
    summary_df = hourly.hourly_node_summary(
        read_clean_readings(GridData(spark, data_dir))
    )
    return write_partitioned_by_date(
        summary_df, create_scratch_folder(spark, "hourly-summary"), "hour_bucket"
    ).drop(DATE_COLUMN)


def hourly_node_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly summary of archived readings, with outage and peak-demand counts."""
    activity_df = hourly.hourly_node_activity(
        GridData(spark, data_dir)["power_readings"]
    )
    return write_partitioned_by_date(
        activity_df, create_scratch_folder(spark, "hourly-activity"), "hour"
    ).drop(DATE_COLUMN)


def hourly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the hourly summary with the last seven days of arrivals and return the changes."""
    landing_df = GridData(spark, data_dir)["landed_readings"]
    is_recent = (
        F.col("event_time") >= landing_df.agg(F.max("event_time")).scalar() - 7 * DAY
    )
    store = HourlySummaryStore(spark, create_scratch_folder(spark, "hourly-store"))
    store.build(landing_df.filter(~is_recent))
    return store.refresh(landing_df.filter(is_recent))


def hourly_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the archive's hourly summary with two batches of reading files."""
    data = GridData(spark, data_dir)
    input_dir = create_scratch_folder(spark, "inbox")
    output_dir = create_scratch_folder(spark, "hourly-activity")
    job = activity_refresh.activity_refresh_job(
        data["power_readings"], input_dir, output_dir, "\n"
    )
    for _ in deliver_in_batches(data["reading_lines"], input_dir, turns=2):
        job.catch_up()
    return activity_refresh.activity_changes(job)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a landing table built by daily appends and return before/after stats per date."""
    table_path = create_scratch_folder(spark, "landing")
    schema = stores.backfill_landing_table(
        GridData(spark, data_dir)["landed_readings"], table_path
    ).schema
    before_df = materialise(
        compaction.get_partition_file_stats(spark, table_path), "files"
    )
    compaction.PartitionCompactor(spark, table_path).run()
    after_df = compaction.get_partition_file_stats(spark, table_path).select(
        "folder", "files"
    )
    file_stats_df = before_df.toDF("folder", "files_before", "bytes_before").join(
        after_df, "folder"
    )
    row_stats_df = (
        read_table(spark, table_path, schema)
        .groupBy(DATE_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("reading_id").alias("distinct_readings"),
            F.count_distinct(F.to_date("event_time")).alias("arrival_dates"),
            sum_as_double("consumption_mwh").alias("total_consumption_mwh"),
        )
    )
    partition_date = F.substring_index("folder", "=", -1).try_cast("date")
    return row_stats_df.join(
        file_stats_df, F.col(DATE_COLUMN).eqNullSafe(partition_date)
    ).select(
        *row_stats_df.columns,
        "files_before",
        F.col("files").alias("files_after"),
        "bytes_before",
    )


def node_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the node files into the node dimension and return it with change indicators."""
    output_dir = create_scratch_folder(spark, "node-master")
    table = merges.node_master(spark, f"{output_dir}/nodes")
    table.replace(GridData(spark, data_dir)["grid_nodes"])
    return merges.merge_nodes(
        table, load_delivery(spark, data_dir, "node_lines"), f"{output_dir}/lines"
    )


def alert_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new alerts and resolutions, and return the alert history with change indicators."""
    output_dir = create_scratch_folder(spark, "alert-master")
    table = merges.alert_master(spark, f"{output_dir}/alerts")
    table.replace(GridData(spark, data_dir)["alert_history"])
    return merges.merge_alerts(
        table, load_delivery(spark, data_dir, "alert_lines"), f"{output_dir}/lines"
    )


def time_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archived readings by date and node, and return the hourly manifest."""
    readings_df = GridData(spark, data_dir)["power_readings"]
    return stores.store_manifest(
        stores.store_partitioned_by_time(
            readings_df, create_scratch_folder(spark, "by-time")
        )
    )
