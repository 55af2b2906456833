"""Transfer readings between systems as CSV exports or feed messages."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.filesystem import Location
from voltweave.functions.times import from_instant
from voltweave.jobs.checks import require_equal_counts
from voltweave.jobs.loads import Delivery
from voltweave.operators.lookup import join_lookup
from voltweave.operators.sequence import along, running_sum
from voltweave.plans.workspace import materialise
from voltweave.sinks.exports import write_export
from voltweave.sinks.messages import encode_message_body
from voltweave.sinks.tables import cluster_by_range, replace_table
from voltweave.sources.csv_lines import (
    ORIGIN_COLUMNS,
    get_field,
    has_field_count,
    split_fields,
)
from voltweave.sources.exports import read_export

log = logging.getLogger(__name__)


def export_and_verify(df: DataFrame, folder: str, reloaded_target: str) -> DataFrame:
    """Export a table and return the reloaded copy. Fail on malformed lines or a count mismatch."""
    written_count = write_export(df, folder)
    reloaded = replace_table(
        read_export(df.sparkSession, folder, df.schema), reloaded_target
    )
    require_equal_counts(
        in_source=df.count(), written=written_count, loaded_back=reloaded.count()
    )
    return reloaded


@dataclass(frozen=True)
class PublishResult:
    """The stored messages and the counts of sent and skipped data lines."""

    messages: DataFrame
    sent: int
    skipped: int


def get_max_message_id(spark: SparkSession, feed_path: str) -> int:
    """Return the maximum message id in a feed folder, or 0 if it is empty."""
    Location(spark, feed_path).make_folder()
    messages = spark.read.schema(schemas.MESSAGES).parquet(
        feed_path, recursiveFileLookup=True
    )
    return messages.agg(F.zeroifnull(F.max("message_id"))).first()[0]


def _compute_file_id_offsets(readings: DataFrame, after_id: int) -> DataFrame:
    """Return each file's message id offset. The unpartitioned window has only one row per file."""
    max_line_no = F.max("line_no")
    preceding_lines = F.sum(max_line_no).over(Window.orderBy("file_name")) - max_line_no
    return readings.groupBy("file_name").agg(
        (preceding_lines + after_id).alias("ids_before")
    )


def publish_readings(
    delivery: Delivery, folder: str, after_id: int = 0
) -> PublishResult:
    """Publish each reading line with the expected field count, without validating its values.

    ``folder`` is overwritten, so use a separate subfolder of the feed for each delivery. Messages
    are clustered by node in delivery order; ``position`` is the 1-based index within a node.
    Message ids are unique, increase in delivery order and are greater than ``after_id``, which
    should be the result of ``get_max_message_id`` for the feed.
    """
    names = schemas.READINGS.names
    data_lines = delivery.lines().filter(F.col("line_no") != 1)
    is_well_formed = has_field_count(len(names))
    metrics = Observation()
    raw_fields = [
        F.coalesce(get_field(i), F.lit("")).alias(name)
        for i, name in enumerate(names, 1)
    ]
    readings = materialise(
        split_fields(data_lines, len(names), delivery.field_separator)
        .observe(
            metrics,
            F.count_if(is_well_formed).alias("sent"),
            F.count_if(~is_well_formed).alias("skipped"),
        )
        .filter(is_well_formed)
        .select(*ORIGIN_COLUMNS, *raw_fields),
        "outgoing",
    )
    numbered = along(
        readings, ["node_id"], ORIGIN_COLUMNS, position=running_sum(F.lit(1))
    )
    with_offsets = join_lookup(
        numbered, _compute_file_id_offsets(readings, after_id), "file_name"
    )
    messages = cluster_by_range(with_offsets, "node_id", "position").select(
        (F.col("ids_before") + F.col("line_no")).alias("message_id"),
        from_instant(F.current_timestamp()).alias("event_time"),
        F.col("node_id").alias("partition_key"),
        encode_message_body([F.col(name) for name in names]).alias("body"),
        "position",
        "reading_id",
        F.col("reading_timestamp").alias("timestamp_text"),
    )
    result = PublishResult(replace_table(messages, folder), **metrics.get)
    log.info("%s: %d sent, %d skipped", folder, result.sent, result.skipped)
    return result
