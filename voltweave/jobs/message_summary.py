"""End-to-end streaming pipeline: land, export, import, deduplicate and summarise."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from voltweave.analytics.hourly import hourly_node_summary
from voltweave.analytics.replays import clean_readings
from voltweave.filesystem import Location
from voltweave.functions.logic import all_present
from voltweave.sinks.dated import DATE_COLUMN, with_date
from voltweave.sinks.exports import write_export
from voltweave.sinks.tables import replace_table
from voltweave.sources.exports import read_export
from voltweave.sources.messages import decode_messages
from voltweave.sources.tables import read_table
from voltweave.streaming.job import StreamJob
from voltweave.streaming.rules import enrich_readings


def landing_job(messages: DataFrame, nodes: DataFrame, location: str) -> StreamJob:
    """Append messages to ``landing``, keeping the message id as a deduplication tie-breaker."""
    enriched = enrich_readings(decode_messages(messages), nodes, "message_id")
    return StreamJob(messages.sparkSession, location).append(
        "landing", with_date(enriched), [DATE_COLUMN]
    )


def summarise_landing(job: StreamJob) -> DataFrame:
    """Export, re-import and deduplicate a job's landing table, then build the hourly summary.

    The landing table is append-only, so its row count serves as its version. Each stage writes a
    completion marker for that version, and a rerun resumes from the first incomplete stage.
    """
    spark = job.spark
    landing = job["landing"].drop(DATE_COLUMN)
    version = landing.count()

    def run_stage_once(stage: str, action: Callable[[], object]) -> None:
        marker = Location(spark, job.path(f"_finished/{version}/{stage}"))
        if not marker.exists():
            action()
            marker.touch()

    def materialise_stage(stage: str, df: DataFrame) -> DataFrame:
        run_stage_once(stage, lambda: replace_table(df, job.path(stage)))
        return read_table(spark, job.path(stage), df.schema)

    run_stage_once("export", lambda: write_export(landing, job.path("export")))
    imported = materialise_stage(
        "imported", read_export(spark, job.path("export"), landing.schema)
    )
    clean = materialise_stage(
        "clean",
        clean_readings(imported.filter(all_present("reading_id")), "message_id"),
    )
    return materialise_stage("hourly_summary", hourly_node_summary(clean))


def summarise_messages(
    messages: DataFrame, nodes: DataFrame, location: str
) -> DataFrame:
    """Ingest pending messages from the feed and refresh the stored hourly summary."""
    return summarise_landing(landing_job(messages, nodes, location).catch_up())
