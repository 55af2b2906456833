"""Plain Parquet tables partitioned by reading date."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltweave.filesystem import Location
from voltweave.sinks.tables import (
    SUCCESS_MARKER,
    rebalance_and_sort,
    replace_partitions,
    replace_table,
)
from voltweave.sources.tables import create_empty_df, read_table

DATE_COLUMN = "reading_date"

# Partition value in yyyy-MM-dd format, or None for rows with a null timestamp.
PartitionDate = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_date(df: DataFrame, timestamp_col: str = "reading_timestamp") -> DataFrame:
    return df.withColumn(DATE_COLUMN, F.to_date(timestamp_col))


def collect_dates(df: DataFrame) -> list[PartitionDate]:
    """Collect the distinct dates in ``df``; their low cardinality keeps the result small."""
    return [
        date
        for (date,) in df.select(F.col(DATE_COLUMN).cast("string")).distinct().collect()
    ]


def write_partitioned_by_date(
    df: DataFrame, path: str, timestamp_col: str
) -> DataFrame:
    """Overwrite and return a per-node table, partitioned by the date of ``timestamp_col``."""
    return replace_table(
        rebalance_and_sort(
            with_date(df, timestamp_col), [DATE_COLUMN], ["node_id", timestamp_col]
        ),
        path,
        [DATE_COLUMN],
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table whose date partitions can be read and overwritten without listing the others."""

    spark: SparkSession
    path: str
    schema: StructType
    sort_by: Sequence[str]

    def exists(self) -> bool:
        return Location(self.spark, f"{self.path}/{SUCCESS_MARKER}").exists()

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, self.schema)

    def read_dates(self, dates: Iterable[PartitionDate]) -> DataFrame:
        partition_paths = [
            path
            for path in map(self._folder, dates)
            if Location(self.spark, path).exists()
        ]
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def replace(self, df: DataFrame) -> DataFrame:
        return replace_table(self._laid_out(df), self.path, [DATE_COLUMN])

    def replace_dates(
        self, df: DataFrame, truncate_dates: Iterable[PartitionDate] = ()
    ) -> None:
        """Overwrite the date partitions in ``df`` and truncate those in ``truncate_dates``."""
        replace_partitions(self._laid_out(df), self.path, [DATE_COLUMN])
        for date in truncate_dates:
            replace_table(
                create_empty_df(self.spark, self.schema).drop(DATE_COLUMN),
                self._folder(date),
            )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return rebalance_and_sort(
            df.select(*self.schema.names), [DATE_COLUMN], self.sort_by
        )

    def _folder(self, date: PartitionDate) -> str:
        return f"{self.path}/{DATE_COLUMN}={date or _NULL_PARTITION}"
