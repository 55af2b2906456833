"""A landing table for historical data and live messages, partitioned by reading time."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.filesystem import Location
from voltweave.functions.numbers import sum_as_double
from voltweave.jobs.compaction import PartitionCompactor
from voltweave.sinks.dated import DATE_COLUMN, with_date
from voltweave.sinks.journal import WriteAheadLog
from voltweave.sinks.tables import rebalance_and_sort
from voltweave.sources.messages import decode_messages
from voltweave.streaming.job import StreamJob
from voltweave.streaming.rules import enrich_readings


def _with_landing_columns(df: DataFrame, streamed: bool) -> DataFrame:
    new_columns = {
        "reading_hour": F.hour("reading_timestamp"),
        "is_streamed": F.lit(streamed),
    }
    return with_date(df).withColumns(new_columns)


def partitioned_landing_job(
    messages: DataFrame,
    nodes: DataFrame,
    history: DataFrame,
    location: str,
    hourly_partitions: bool = False,
) -> StreamJob:
    """Seed ``landing`` with ``history``, then append messages from known nodes.

    Spark's file sink would hide the history from readers, as it is not in the sink's metadata log.
    Instead, each batch is staged in a write-ahead log and moved into its partitions exactly once.
    The table stays plain Parquet, which ``jobs.compaction`` can compact while this job is stopped.
    """
    job = StreamJob(messages.sparkSession, location)
    stream_df = _with_landing_columns(
        enrich_readings(decode_messages(messages), nodes), streamed=True
    )
    table_path = job.declare_table("landing", stream_df.schema)
    wal = WriteAheadLog(job.spark, job.path("journal"))
    partition_cols = (
        [DATE_COLUMN, "reading_hour"] if hourly_partitions else [DATE_COLUMN]
    )

    def commit_staged_files(_: None) -> None:
        staging_dir = f"{wal.path}/rows"
        for file in Location(job.spark, staging_dir).matching(
            "*/" * len(partition_cols) + "part-*"
        ):
            Location(job.spark, f"{table_path}/{posixpath.dirname(file)}").make_folder()
            Location(job.spark, f"{staging_dir}/{file}").move_to(f"{table_path}/{file}")

    def append_batch(df: DataFrame, batch_id: int) -> None:
        def stage_batch() -> None:
            sorted_df = rebalance_and_sort(
                df, partition_cols, ["node_id", "reading_timestamp"]
            )
            wal.store("rows", sorted_df, partition_cols)

        PartitionCompactor(job.spark, table_path).finish()
        wal.change(stage_batch, commit_staged_files, batch_id)

    append_batch(_with_landing_columns(history, streamed=False), 0)
    return job.each_batch(
        "landing", stream_df, lambda df, batch_id: append_batch(df, batch_id + 1)
    )


def build_landing_manifest(landing_df: DataFrame) -> DataFrame:
    """Summarise the landing table by date and hour, including the number of streamed rows."""
    return landing_df.groupBy(DATE_COLUMN, "reading_hour").agg(
        F.count("*").alias("row_count"),
        F.count_if("is_streamed").alias("streamed_rows"),
        F.count_distinct("node_id").alias("node_count"),
        F.max("event_time").alias("last_arrival"),
        sum_as_double("consumption_mwh").alias("total_consumption_mwh"),
    )
