"""Select training and holdout readings for models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present


def filter_operational_readings(
    readings: DataFrame, *required_columns: str
) -> DataFrame:
    """Keep non-outage readings where ``node_id`` and all ``required_columns`` are non-null."""
    return readings.filter(
        all_present("node_id", *required_columns) & ~F.col("outage_flag")
    )


def holdout_start(readings: DataFrame, num_dates: int = 7) -> Column:
    """Return midnight at the start of the last ``num_dates`` distinct reading dates."""
    days = readings.select(F.to_date("reading_timestamp").alias("day")).distinct()
    (first_day,) = (
        days.orderBy(F.desc("day")).limit(num_dates).agg(F.min("day")).first()
    )
    return F.lit(first_day).cast("timestamp_ntz")
