"""Merge delivered node and alert files into the master tables.

The last accepted line for a key replaces the entire row. Only the delivery is written; the change
report is computed lazily by comparing the table versions before and after the upsert.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.functions.logic import is_true
from voltweave.jobs.loads import Delivery
from voltweave.operators.changes import join_versions, versions_differ
from voltweave.operators.dedupe import deduplicate_by_key
from voltweave.sinks.keyed import KeyedTable
from voltweave.sinks.loads import store_load
from voltweave.sources.csv_lines import ORIGIN_COLUMNS


def node_master(spark: SparkSession, path: str) -> KeyedTable:
    """Return the stored node dimension."""
    return KeyedTable(spark, path, schemas.NODES, ["node_id"])


def alert_master(spark: SparkSession, path: str) -> KeyedTable:
    """Return the stored alert history."""
    return KeyedTable(spark, path, schemas.ALERTS, ["alert_id"])


def keep_last_line_per_key(accepted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a delivery by key, keeping the last accepted line."""
    return deduplicate_by_key(accepted, key, [F.desc(name) for name in ORIGIN_COLUMNS])


def _upsert(
    table: KeyedTable, delivery: Delivery, staging: str
) -> tuple[DataFrame, DataFrame]:
    """Upsert a delivery. Return the joined old and new table versions, and the accepted rows."""
    accepted = store_load(delivery.parse(table.schema), staging).rows(with_origin=True)
    before = table.read()
    table.upsert(keep_last_line_per_key(accepted, table.key))
    return join_versions(before, table.read(), table.key), accepted


def merge_nodes(table: KeyedTable, delivery: Delivery, staging: str) -> DataFrame:
    """Upsert node files and return the dimension with each node's change_type.

    The delivery is stored at ``staging``, with its rejected lines quarantined.
    """
    versions, accepted = _upsert(table, delivery, staging)
    delivered_ids = accepted.select(
        "node_id", F.lit(True).alias("delivered")
    ).distinct()
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(versions_differ(), "updated")
        .when(F.col("delivered"), "unchanged")
        .otherwise("absent")
    )
    merged = versions.join(delivered_ids, "node_id", "left")
    return merged.select("node_id", "new.*", change_type.alias("change_type"))


def merge_alerts(table: KeyedTable, delivery: Delivery, staging: str) -> DataFrame:
    """Upsert alert files and return the history with each alert's change_type.

    The delivery is stored at ``staging``, with its rejected lines quarantined.
    """
    versions, _ = _upsert(table, delivery, staging)
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(is_true("new.is_resolved") & ~is_true("old.is_resolved"), "resolved")
        .when(versions_differ(), "updated")
        .otherwise("kept")
    )
    return versions.select("alert_id", "new.*", change_type.alias("change_type"))
