"""Partition, bucket and write Parquet tables."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltweave.filesystem import Location
from voltweave.sources.tables import read_table

# Marker file that Spark adds to the output directory after a successful write.
SUCCESS_MARKER = "_SUCCESS"

# Name prefixes of Spark's data files, markers, checksums and staging directories.
_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging-")


def cluster_by_range(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows so that each file holds one sorted range of ``columns``.

    Unlike hash partitioning, this lets a skewed node or date span multiple files. The input
    partition ID is the last range column, so rows that tie on ``columns`` can be split too.
    """
    tagged_df = rows.withColumn("_input", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(*columns, "_input").drop("_input")
    return partitioned_df.sortWithinPartitions(*columns)


def rebalance_and_sort(
    rows: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Rebalance rows into a few sorted files per table partition, without a sampling pass.

    Adaptive query execution splits any partition that is too large for one task.
    """
    return rows.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )


def get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path``.

    Raises ``FileExistsError`` if the directory contains anything other than Spark output, so that
    a mistyped path does not delete unrelated files.
    """
    for name in Location(rows.sparkSession, path).entries():
        if not name.startswith(_SPARK_OUTPUT_PREFIXES) and "=" not in name:
            raise FileExistsError(
                f"{path} is not a table and is left alone: it holds {name}"
            )
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite the table, then read it back."""
    get_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], **options: object
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = get_overwrite_writer(rows, path).options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.partitionBy(*partition_by).parquet(path)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Bucketing requires a catalog table. Dropping an external table leaves its files and any
    resolved query plan intact.
    """
    table_name = f"voltweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a ``save_bucketed`` table; joins and aggregations on ``key`` need no shuffle."""
    escaped_path = (
        Location(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


def save_bucketed(
    rows: DataFrame, path: str, key: str, num_buckets: int, sort_by: Sequence[str] = ()
) -> None:
    """Write a table bucketed by ``key``.

    One task reads a whole bucket, so keys must be evenly distributed. For skewed keys, see
    ``cluster_by_range``.
    """
    writer = get_overwrite_writer(rows.repartition(num_buckets, key), path).format(
        "parquet"
    )
    writer = writer.option("path", Location(rows.sparkSession, path).qualified())
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.bucketBy(num_buckets, key).sortBy(key, *sort_by).saveAsTable(table_name)


def with_not_null_checks(rows: DataFrame, *columns: str) -> DataFrame:
    """Fail the write if any of ``columns`` is null; file-based tables have no constraints."""
    return rows.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"{name} is required"))
            for name in columns
        }
    )
