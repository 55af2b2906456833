"""Incrementally refresh the stored hourly summary from new landing rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.analytics.hourly import hourly_node_summary
from voltweave.analytics.replays import deduplicate_keep_latest
from voltweave.operators.changes import join_versions, versions_differ
from voltweave.plans.concurrency import run_concurrently
from voltweave.sinks.dated import (
    DATE_COLUMN,
    DatePartitionedTable,
    collect_dates,
    with_date,
)
from voltweave.sinks.journal import WriteAheadLog
from voltweave.sinks.keyed import KeyedTable
from voltweave.sinks.tables import replace_table
from voltweave.sources.tables import create_empty_df

GROUP_KEYS = ("node_id", "node_type", "region", "hour_bucket")


def _summarise(clean_df: DataFrame) -> DataFrame:
    return with_date(hourly_node_summary(clean_df), "hour_bucket")


def _content_hash() -> Column:
    """Hash all landing columns but ``event_time``, plus null flags, as xxhash64 skips nulls."""
    content_columns = [name for name in schemas.LANDING.names if name != "event_time"]
    return F.xxhash64(*content_columns, *map(F.isnull, content_columns))


def _build_index_entries(clean_df: DataFrame) -> DataFrame:
    return clean_df.select(
        "reading_id", "event_time", DATE_COLUMN, _content_hash().alias("digest")
    )


def _build_change_report(joined: DataFrame) -> DataFrame:
    count_columns = ("reading_count", "outage_readings")
    sum_columns = ("total_consumption_mwh", "total_generation_mwh")

    def get_tracked_metrics(version: str) -> Column:
        return F.struct(
            *[F.col(f"{version}.{name}") for name in (*count_columns, *sum_columns)]
        )

    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    return joined.filter(
        get_tracked_metrics("old") != get_tracked_metrics("new")
    ).select(
        *GROUP_KEYS,
        change_type.alias("change_type"),
        *[F.zeroifnull(f"new.{name}").alias(name) for name in count_columns],
        *[f"new.{name}" for name in sum_columns],
    )


class HourlySummaryStore:
    """The hourly ``summary`` and its deduplicated ``clean`` readings, both partitioned by date.

    Adding incoming rows to the sums would double-count replays and miss corrections, so a refresh
    recomputes the affected date partitions. A narrow ``index``, bucketed by reading id, identifies
    those partitions; no others are read. Only lists of dates are collected to the driver.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        empty_df = with_date(create_empty_df(spark, schemas.LANDING))
        self._clean = DatePartitionedTable(
            spark, f"{location}/clean", empty_df.schema, ["node_id"]
        )
        self._summary = DatePartitionedTable(
            spark,
            f"{location}/summary",
            _summarise(empty_df).schema,
            ["node_id", "hour_bucket"],
        )
        index_schema = _build_index_entries(empty_df).schema
        self._index = KeyedTable(
            spark, f"{location}/index", index_schema, ["reading_id"]
        )
        self._journal = WriteAheadLog(spark, f"{location}/journal")

    def exists(self) -> bool:
        """Return whether the initial summary has been built."""
        return self._summary.exists()

    def read(self) -> DataFrame:
        """Return the stored summary."""
        return self._summary.read()

    def build(self, landing_df: DataFrame) -> None:
        """Fully rebuild the summary from ``landing_df``."""
        self._journal.finish(self._apply)
        clean_df = self._clean.replace(with_date(deduplicate_keep_latest(landing_df)))
        self._index.replace(_build_index_entries(clean_df))
        self._summary.replace(_summarise(clean_df))

    def refresh(self, incoming: DataFrame) -> DataFrame:
        """Apply new landing rows, and return the groups whose counts or energy sums changed.

        An interrupted refresh is completed first, and its changes are reported too. Rerunning a
        completed refresh finds no changes. Each report is also stored in the ``changes`` table.
        """
        start = self._journal.number()
        self._journal.finish(self._apply)
        self._journal.change(partial(self._prepare, incoming), self._apply)
        return self._spark.read.parquet(
            *map(self._report, range(start, self._journal.number()))
        )

    def _report(self, refresh_id: int) -> str:
        return f"{self._location}/changes/refresh={refresh_id}"

    def _newer_copies(self, incoming: DataFrame) -> DataFrame:
        """Return rows that are new or supersede the stored version, with the dates they affect."""
        stored = self._index.read(keys=incoming).select(
            "reading_id", F.struct("*").alias("stored")
        )
        affected_dates = (
            F.when(F.col("stored").isNull(), F.array(DATE_COLUMN))
            .when(
                F.col("stored.digest") != _content_hash(),
                F.array(DATE_COLUMN, f"stored.{DATE_COLUMN}"),
            )
            .alias("touched_dates")
        )
        return (
            with_date(deduplicate_keep_latest(incoming))
            .join(stored, "reading_id", "left")
            .filter(
                F.col("stored").isNull()
                | (F.col("event_time") > F.col("stored.event_time"))
            )
            .select(*self._clean.schema.names, affected_dates)
        )

    def _prepare(self, incoming: DataFrame) -> dict:
        """Stage the recomputed partitions, and return the dates that change or become empty."""
        wal = self._journal
        newer = wal.store("newer", self._newer_copies(incoming))
        affected_dates = collect_dates(
            newer.select(F.explode("touched_dates").alias(DATE_COLUMN))
        )
        upserts = newer.filter(F.col("touched_dates").isNotNull()).drop("touched_dates")
        unchanged = self._clean.read_dates(affected_dates).join(
            upserts, "reading_id", "left_anti"
        )
        clean_df = wal.store("clean", unchanged.unionByName(upserts))
        versions = self._summary.read_dates(affected_dates), _summarise(clean_df)
        joined = wal.store(
            "paired", join_versions(*versions, [*GROUP_KEYS, DATE_COLUMN])
        )
        changed_partitions = (
            joined.groupBy(F.col(DATE_COLUMN).cast("string"))
            .agg(F.count("new"), F.bool_or(versions_differ()).alias("differs"))
            .filter("differs")
            .collect()
        )
        return {
            "changed": [day for day, _, _ in changed_partitions],
            "emptied": [
                day for day, group_count, _ in changed_partitions if not group_count
            ],
        }

    def _apply(self, plan: dict) -> None:
        wal = self._journal
        emptied_dates = plan["emptied"]
        joined = wal["paired"]
        date_changed = F.coalesce(F.col(DATE_COLUMN).cast("string"), F.lit("")).isin(
            [day or "" for day in plan["changed"]]
        )
        summary = joined.filter(date_changed & F.col("new").isNotNull()).select(
            *GROUP_KEYS, "new.*", DATE_COLUMN
        )
        report_path = self._report(wal.number())
        writes = {
            "summary": partial(self._summary.replace_dates, summary, emptied_dates),
            "clean": partial(self._clean.replace_dates, wal["clean"], emptied_dates),
            "index": partial(self._index.upsert, _build_index_entries(wal["newer"])),
            "report": partial(replace_table, _build_change_report(joined), report_path),
        }
        run_concurrently(self._spark, writes)
