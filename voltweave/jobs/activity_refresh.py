"""Incrementally refresh the hourly summary of directly loaded readings as new files arrive.

Every loaded row is counted, so there are no retractions. The summary therefore stores exact sums
and counts alongside its totals and means, and a refresh adds to them without rescanning readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.functions.numbers import safe_divide
from voltweave.functions.times import hour_start
from voltweave.sinks.dated import DatePartitionedTable, collect_dates, with_date
from voltweave.sinks.journal import WriteAheadLog
from voltweave.streaming.file_loads import READING_FILES, add_file_load
from voltweave.streaming.job import StreamJob

_GROUP_KEYS = ("node_id", "hour")
_SUM_COLUMNS = ("consumption_mwh", "generation_mwh", "voltage_kv", "power_factor")
_REPORT_COUNT_COLUMNS = ("outage_count", "peak_demand_count", "reading_count")
_COUNT_COLUMNS = (
    *_REPORT_COUNT_COLUMNS,
    "voltage_count",
    "power_factor_count",
    "delivered_count",
)


def _compute_deltas(readings: DataFrame, delivered: bool) -> DataFrame:
    """Return each reading's contribution to the sums and counts of its node and hour."""
    conditions = {
        "outage_count": F.col("outage_flag").eqNullSafe(True),
        "peak_demand_count": F.col("is_peak_demand").eqNullSafe(True),
        "reading_count": F.lit(True),
        "voltage_count": F.col("voltage_kv").isNotNull(),
        "power_factor_count": F.col("power_factor").isNotNull(),
        "delivered_count": F.lit(delivered),
    }
    hour = hour_start("reading_timestamp").alias("hour")
    count_deltas = [
        conditions[name].cast("long").alias(name) for name in _COUNT_COLUMNS
    ]
    return readings.select("node_id", hour, *_SUM_COLUMNS, *count_deltas)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(name).cast("decimal(28,4)").alias(name) for name in _SUM_COLUMNS],
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
    )
    report_columns = {
        "total_consumption_mwh": F.col("consumption_mwh").cast("double"),
        "total_generation_mwh": F.col("generation_mwh").cast("double"),
        "avg_voltage_kv": safe_divide(F.col("voltage_kv"), F.col("voltage_count")),
        "avg_power_factor": safe_divide(
            F.col("power_factor"), F.col("power_factor_count")
        ),
    }
    return with_date(sums.withColumns(report_columns), "hour")


def activity_refresh_job(
    archive: DataFrame,
    input_dir: str,
    location: str,
    line_separator: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamJob:
    """Initialise ``activity`` from ``archive`` once, then add new files from ``input_dir``.

    Each micro-batch of files is loaded into ``lines``, with rejects quarantined. Only the date
    partitions that it has readings for are read and rewritten.
    """
    job = StreamJob(archive.sparkSession, location)
    initial_summary = _aggregate_deltas(_compute_deltas(archive, delivered=False))
    path = job.declare_table("activity", initial_summary.schema)
    summary = DatePartitionedTable(job.spark, path, initial_summary.schema, _GROUP_KEYS)
    wal = WriteAheadLog(job.spark, job.path("journal"))
    if not summary.exists():
        summary.replace(initial_summary)

    def refresh_summary(readings: DataFrame, batch_id: int) -> None:
        def stage_partitions() -> None:
            deltas = _compute_deltas(readings, delivered=True)
            stored = summary.read_dates(collect_dates(with_date(readings))).select(
                deltas.columns
            )
            wal.store("dates", _aggregate_deltas(stored.union(deltas)))

        wal.change(
            stage_partitions, lambda _: summary.replace_dates(wal["dates"]), batch_id
        )

    return add_file_load(
        job,
        READING_FILES,
        input_dir,
        line_separator,
        max_files_per_trigger,
        refresh_summary,
    )


def activity_changes(job: StreamJob) -> DataFrame:
    """Return the stored summary, with each group's ``change_type`` since the initial build."""
    change_type = (
        F.when(F.col("delivered_count") == 0, "kept")
        .when(F.col("delivered_count") == F.col("reading_count"), "inserted")
        .otherwise("updated")
    )
    return job["activity"].select(
        *_GROUP_KEYS,
        "total_consumption_mwh",
        "total_generation_mwh",
        "avg_voltage_kv",
        "avg_power_factor",
        *_REPORT_COUNT_COLUMNS,
        change_type.alias("change_type"),
    )
