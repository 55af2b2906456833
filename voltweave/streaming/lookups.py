"""Lookup tables for stream-static joins. Streams pick up new master data after a restart."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.operators.lookup import annotate_hot_keys
from voltweave.plans.inspection import fits_broadcast
from voltweave.sources.tables import GridData


def prepare_skewed_lookup(lookup_df: DataFrame, data: GridData) -> DataFrame:
    """Annotate a per-node lookup table with hot keys if it is too large to broadcast."""
    if fits_broadcast(lookup_df):
        return lookup_df
    message_keys = data["grid_messages"].select(F.col("partition_key").alias("node_id"))
    return annotate_hot_keys(lookup_df, "node_id", message_keys)


def prepare_node_lookup(data: GridData) -> DataFrame:
    """Return the node dimension, prepared for joining to the message stream."""
    return prepare_skewed_lookup(data["grid_nodes"], data)


@dataclass(frozen=True)
class MonitorLookups:
    """Lookup tables used by the monitor's rules."""

    nodes: DataFrame
    nominal_voltages: DataFrame
    region_capacity: DataFrame

    @classmethod
    def load(cls, data: GridData) -> "MonitorLookups":
        return cls(
            prepare_node_lookup(data), data["nominal_voltages"], data["region_capacity"]
        )
