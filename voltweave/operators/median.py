"""Exact median for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.operators.lookup import join_lookup
from voltweave.operators.sequence import along, running_sum
from voltweave.plans.workspace import materialise


def exact_median(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return ``key`` and ``median`` for each group with a non-null value, including null keys.

    The built-in median holds an entire group in one task's memory. This instead ranks the distinct
    values with a distributed cumulative count and averages the middle one or two.
    """
    value_counts_df = materialise(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(F.struct(*key).alias("group"), F.col(value_col).alias("value"))
        .agg(F.count("*").alias("copies")),
        "value-counts",
    )
    group_sizes_df = value_counts_df.groupBy("group").agg(F.sum("copies").alias("size"))
    ranked_df = along(
        value_counts_df, ["group"], ["value"], through=running_sum(F.col("copies"))
    )
    preceding_count = F.col("through") - F.col("copies")
    is_middle_value = F.col("size").between(2 * preceding_count, 2 * F.col("through"))
    return (
        join_lookup(ranked_df, group_sizes_df, "group")
        .filter(is_middle_value)
        .groupBy("group")
        .agg(F.avg("value").alias("median"))
        .select("group.*", "median")
    )
