"""Ingest messages against a changing node dimension, holding those from unknown nodes for retry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.filesystem import Location
from voltweave.functions.logic import all_present
from voltweave.functions.times import time_literal
from voltweave.jobs.loads import Delivery, load_nodes
from voltweave.jobs.merges import keep_last_line_per_key
from voltweave.operators.lookup import join_lookup
from voltweave.plans.workspace import materialise, scratch_scope
from voltweave.sinks.journal import WriteAheadLog
from voltweave.sinks.tables import SUCCESS_MARKER, replace_table
from voltweave.sources.messages import decode_messages
from voltweave.streaming.job import StreamJob

LANDED = "landed"
RECOVERED = "recovered"
HELD = "held"

_HELD_COLUMNS = ("message_id", "event_time", *schemas.READINGS.names)


def _as_versions(
    nodes: DataFrame, valid_from: datetime, output_col: str = "versions"
) -> DataFrame:
    version = F.struct(
        time_literal(valid_from).alias("valid_from"), "region", "node_type"
    )
    return nodes.select("node_id", F.array(version).alias(output_col))


def _join_node_versions(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each reading to its node version as of event_time, falling back to the earliest."""
    as_of_version = F.array_max(
        F.filter("versions", lambda v: v["valid_from"] <= F.col("event_time"))
    )
    status = F.when(as_of_version.isNotNull(), LANDED).when(
        all_present("versions"), RECOVERED
    )
    joined_df = join_lookup(readings, nodes, "node_id", "left").withColumns(
        {
            "status": status.otherwise(HELD),
            "node": F.coalesce(as_of_version, F.array_min("versions")),
        }
    )
    return joined_df.select(*_HELD_COLUMNS, "status", "node.region", "node.node_type")


def _filter_ready_to_land(enriched_df: DataFrame) -> DataFrame:
    return enriched_df.filter(F.col("status") != HELD)


def _filter_held(enriched_df: DataFrame) -> DataFrame:
    return enriched_df.filter(F.col("status") == HELD).select(*_HELD_COLUMNS)


class NodeAwareLanding:
    """Wraps a ``job`` that routes messages from known nodes to ``landing`` and others to ``held``.

    The ``nodes`` table is seeded from the given dimension and stores every version of a node with
    its ``valid_from`` time. A message's status therefore depends on its own arrival time,
    never on micro-batch boundaries.
    """

    def __init__(self, messages: DataFrame, nodes: DataFrame, location: str):
        self.job = job = StreamJob(messages.sparkSession, location)
        readings = (
            decode_messages(messages)
            .filter(all_present("node_id"))
            .select(*_HELD_COLUMNS)
        )
        initial_versions = _as_versions(nodes, datetime.min)
        nodes_path = job.declare_table("nodes", initial_versions.schema)
        if not Location(job.spark, f"{nodes_path}/{SUCCESS_MARKER}").exists():
            replace_table(initial_versions, nodes_path)
        self._write_held = job.batch_table("held", readings.schema)
        extra_fields = dict.fromkeys(("status", "region", "node_type"), schemas.STRING)
        landing_schema = schemas.build_schema(
            **schemas.get_column_types(readings.schema), **extra_fields
        )
        self._write_landed = job.batch_table("landing", landing_schema)
        self._journal = WriteAheadLog(job.spark, job.path("journal"))
        self._progress = Location(job.spark, job.path("_batches_done"))
        job.each_batch("landing", readings, self._route)

    def _batches_done(self) -> int:
        return int(self._progress.read_text() or 0)

    def _route(self, readings: DataFrame, batch_id: int) -> None:
        """Route a batch. Skip completed ones, as an update may have moved their held messages."""
        if batch_id < self._batches_done():
            return
        self._journal.finish(self._apply_update)
        with scratch_scope():
            enriched_df = materialise(
                _join_node_versions(readings, self.job["nodes"]), "placed"
            )
            self._write_landed(_filter_ready_to_land(enriched_df), batch_id)
            self._write_held(_filter_held(enriched_df), batch_id)
        self._progress.write_text(str(batch_id + 1))

    def take_up(self, nodes: DataFrame, valid_from: datetime) -> None:
        """Upsert nodes (one row each) effective from ``valid_from``, and reprocess held messages.

        Call this while the job is stopped. The job resumes from its checkpoint, and landed rows
        are unchanged. Updates are idempotent, so an interrupted or completed one is safe to rerun.
        """

        def stage_update() -> None:
            updates_df = _as_versions(nodes, valid_from, "update")
            versions = F.array_distinct(
                F.flatten(F.array_compact(F.array("versions", "update")))
            )
            merged_df = self.job["nodes"].join(updates_df, "node_id", "full")
            merged_df = merged_df.select("node_id", versions.alias("versions"))
            held_df = self.job.read_batches("held").filter(
                F.col("batch") < self._batches_done()
            )
            self._journal.store(
                "placed",
                _join_node_versions(held_df, self._journal.store("nodes", merged_df)),
            )

        self._journal.finish(self._apply_update)
        with scratch_scope():
            self._journal.change(stage_update, self._apply_update)

    def take_up_files(self, delivery: Delivery, valid_from: datetime) -> None:
        """Upsert the last valid CSV line for each node; the other lines remain in ``node_lines``."""
        accepted_df = load_nodes(delivery, self.job.path("node_lines")).rows(
            with_origin=True
        )
        self.take_up(keep_last_line_per_key(accepted_df, ["node_id"]), valid_from)

    def _apply_update(self, _: None) -> None:
        """Commit the staged update. Updates use negative batch IDs, counting down from -1."""
        enriched_df = self._journal["placed"]
        batch_id = -1 - self._journal.number()
        self._write_landed(_filter_ready_to_land(enriched_df), batch_id)
        held_df = _filter_held(enriched_df).withColumn("batch", F.lit(batch_id))
        replace_table(held_df, self.job.path("held"), ["batch"])
        replace_table(self._journal["nodes"], self.job.path("nodes"))

    def statuses(self) -> DataFrame:
        """Return every message in ``landing`` and ``held`` with its status, region and node type."""
        held_df = self.job["held"].withColumn("status", F.lit(HELD))
        combined_df = self.job["landing"].unionByName(held_df, allowMissingColumns=True)
        return combined_df.select(
            "message_id", "event_time", "node_id", "status", "region", "node_type"
        )
