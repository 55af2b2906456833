"""Incremental, exactly-once ingestion of CSV files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltweave import schemas
from voltweave.functions.numbers import sum_or_zero
from voltweave.operators.lookup import join_lookup
from voltweave.plans.workspace import materialise, scratch_scope
from voltweave.sinks.loads import is_accepted, is_rejected, store_load
from voltweave.sources.csv_lines import parse_typed
from voltweave.sources.files import number_lines, stream_blocks
from voltweave.sources.tables import create_empty_df
from voltweave.streaming.job import StreamJob

# Rejection reason for a valid line whose folder contains an invalid line.
FOLDER_ABORTED = "folder_aborted"


@dataclass(frozen=True)
class FileLoadSpec:
    """Load configuration for one file type, including its target table and ledger table.

    The ledger records the sum of ``measure``. If ``strict``, an invalid line aborts the load of
    its entire top-level folder; otherwise only that line is rejected.
    """

    table: str
    ledger: str
    schema: StructType
    measure: str
    strict: bool = False


READING_FILES = FileLoadSpec("lines", "ledger", schemas.READINGS, "consumption_mwh")
EXPORT_FILES = FileLoadSpec(
    "landing", "export_ledger", schemas.LANDING, "consumption_mwh", strict=True
)
NODE_FILES = FileLoadSpec("nodes", "node_ledger", schemas.NODES, "capacity_mw")
ALERT_FILES = FileLoadSpec("alerts", "alert_ledger", schemas.ALERTS, "affected_mw")


def _abort_invalid_folders(parsed_df: DataFrame) -> DataFrame:
    folder = F.substring_index("file_name", "/", 1)
    lines = materialise(parsed_df, "parsed").withColumn("folder", folder)
    invalid_folders = (
        lines.filter(is_rejected())
        .select("folder", F.lit(True).alias("aborted"))
        .distinct()
    )
    reason = F.coalesce("reason", F.when(F.col("aborted"), FOLDER_ABORTED))
    return (
        join_lookup(lines, invalid_folders, "folder", "left")
        .withColumn("reason", reason)
        .drop("folder")
    )


def _build_ledger(lines: DataFrame, measure_col: str) -> DataFrame:
    return lines.groupBy("file_name").agg(
        F.when(F.bool_or("aborted"), "aborted").otherwise("loaded").alias("status"),
        F.count_if(F.col("line_no") != 1).alias("rows_parsed"),
        F.count_if(is_rejected() & (F.col("reason") != FOLDER_ABORTED)).alias(
            "bad_lines"
        ),
        F.count_if(is_accepted()).alias("rows_loaded"),
        sum_or_zero(F.when(is_accepted(), F.col(measure_col)))
        .cast("double")
        .alias("measure_total"),
    )


def add_file_load(
    job: StreamJob,
    spec: FileLoadSpec,
    input_dir: str,
    line_separator: str | None = None,
    max_files_per_trigger: int | None = None,
    after_load: Callable[[DataFrame, int], None] | None = None,
) -> StreamJob:
    """Add an output that loads new files from ``input_dir`` into the spec's table and ledger.

    The checkpoint tracks which files belong to each batch, and a retried batch overwrites only
    its own output. Use ``accepted_rows`` and ``rejected_lines`` to split the table by outcome.
    ``after_load`` is called with each batch's accepted rows and batch ID.
    """
    empty_lines = parse_typed(create_empty_df(job.spark, schemas.LINES), spec.schema)
    table_path = job.declare_table(
        spec.table, empty_lines.withColumn("outcome", F.lit("")).schema
    )
    empty_ledger = _build_ledger(
        empty_lines.withColumn("aborted", F.lit(False)), spec.measure
    )
    write_ledger = job.batch_table(spec.ledger, empty_ledger.schema)

    def load_batch(blocks: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            numbered_lines = number_lines(blocks, input_dir)
            lines = parse_typed(
                numbered_lines, spec.schema, id_required=not spec.strict
            )
            if spec.strict:
                lines = _abort_invalid_folders(lines)
            load_result = store_load(
                lines.drop("aborted"), f"{table_path}/batch={batch_id}"
            )
            ledger_input = (
                lines
                if spec.strict
                else load_result.lines.withColumn("aborted", F.lit(False))
            )
            write_ledger(_build_ledger(ledger_input, spec.measure), batch_id)
        if after_load:
            after_load(load_result.rows(), batch_id)

    blocks = stream_blocks(job.spark, input_dir, line_separator, max_files_per_trigger)
    return job.each_batch(spec.table, blocks, load_batch)


def incremental_load_job(
    spark: SparkSession,
    input_dir: str,
    location: str,
    line_separator: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamJob:
    """Build a job that loads new reading files into ``lines`` and records each in ``ledger``."""
    job = StreamJob(spark, location)
    return add_file_load(
        job, READING_FILES, input_dir, line_separator, max_files_per_trigger
    )


def incremental_warehouse_job(
    spark: SparkSession,
    exports_dir: str,
    nodes_dir: str,
    alerts_dir: str,
    location: str,
    line_separator: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamJob:
    """Load new export folders, node files and alert files into ``landing``, ``nodes`` and ``alerts``.

    An export folder must appear atomically, for example through a rename. It is validated as a
    unit, so ``max_files_per_trigger`` applies only to node and alert files.
    """
    job = add_file_load(
        StreamJob(spark, location), EXPORT_FILES, exports_dir, line_separator
    )
    for spec, input_dir in ((NODE_FILES, nodes_dir), (ALERT_FILES, alerts_dir)):
        add_file_load(job, spec, input_dir, line_separator, max_files_per_trigger)
    return job
