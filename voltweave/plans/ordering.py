"""Optional sorting for reports whose row order matters."""

from pyspark.sql import Column, DataFrame


def sorted_if(rows: DataFrame, ordered: bool, *order: Column | str) -> DataFrame:
    """Sort if ``ordered``. Stored tables are unordered, so writes can skip the sampling and shuffle."""
    return rows.orderBy(*order) if ordered else rows
