"""Detect changes between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_versions(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Full outer join two versions by key, packing other columns into ``old`` and ``new`` structs.

    A struct is null if the key is missing from that version. The join is null-safe.
    """
    value_columns = [name for name in old.columns if name not in key_columns]

    def pack_structs(df: DataFrame, version: str) -> DataFrame:
        return df.select(
            F.struct(*key_columns).alias("key"), F.struct(*value_columns).alias(version)
        )

    return (
        pack_structs(old, "old")
        .join(pack_structs(new, "new"), "key", "full")
        .select("key.*", "old", "new")
    )


def versions_differ() -> Column:
    """Return whether ``old`` and ``new`` differ in any column, using null-safe comparison."""
    return ~F.col("old").eqNullSafe(F.col("new"))
