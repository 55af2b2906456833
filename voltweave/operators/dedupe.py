"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by``.

    Spark plans "rank = 1" as a window group limit on both sides of the shuffle. Even a heavily
    duplicated key therefore shuffles one row per input task, and no task receives the whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
