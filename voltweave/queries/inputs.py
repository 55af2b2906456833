"""Input helpers shared by the queries."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltweave.analytics.replays import clean_readings, deduplicate_readings
from voltweave.jobs.loads import Delivery
from voltweave.sinks.files import restore_files
from voltweave.sources.tables import GridData


def read_clean_readings(data: GridData) -> DataFrame:
    """Return the latest version of each reading in the landing table."""
    return clean_readings(data["landed_readings"])


def read_archived_readings(data: GridData) -> DataFrame:
    """Return the deduplicated archived readings."""
    return deduplicate_readings(data["power_readings"])


def load_delivery(spark: SparkSession, data_dir: str, archive_name: str) -> Delivery:
    """Return the CSV delivery stored in the given line archive."""
    return Delivery(spark, GridData(spark, data_dir).path(archive_name))


def deliver_in_batches(
    lines_df: DataFrame, inbox: str, turns: int, batch_key: Column | str = "file_name"
) -> Iterator[int]:
    """Restore archived files to ``inbox`` in ``turns`` batches, yielding the index after each."""
    for batch_index in range(turns):
        restore_files(
            lines_df.filter(F.pmod(F.xxhash64(batch_key), turns) == batch_index), inbox
        )
        yield batch_index
