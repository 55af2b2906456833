"""Compact the small files that appends create in a partitioned readings table."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltweave.sinks.journal import WriteAheadLog
from voltweave.sinks.tables import replace_partitions
from voltweave.sources.files import list_files

TARGET_FILE_BYTES = 128 << 20


def get_partition_file_stats(spark: SparkSession, table: str) -> DataFrame:
    """Return the number of data ``files`` and their ``bytes`` in each partition ``folder``."""
    folder = F.regexp_extract("file_name", "^(.*)/", 1).alias("folder")
    files_by_folder = list_files(spark, table).groupBy(folder)
    return files_by_folder.agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )


class PartitionCompactor:
    """Rewrites partitions from a copy in a write-ahead log, so an interrupted run loses no rows."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark, self._table = spark, table
        self._journal = WriteAheadLog(spark, f"{table}/_compaction")

    def finish(self) -> None:
        """Complete an interrupted compaction. Writers must call this before appending."""
        self._journal.finish(self._rewrite)

    def run(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact every partition where ``bytes / (files - 1)`` is below half the target size.

        Small files shrink when compacted, so this repeats until no partition qualifies.
        """
        self.finish()
        is_fragmented = (F.col("files") - 1) * target_bytes > 2 * F.col("bytes")
        while (
            partitions := get_partition_file_stats(self._spark, self._table)
            .filter(is_fragmented)
            .collect()
        ):
            file_counts = {
                row.folder: math.ceil(row.bytes / target_bytes) for row in partitions
            }
            if not all("=" in folder for folder in file_counts):
                raise ValueError(f"{self._table} is not a partitioned table")
            self._journal.change(lambda: self._copy(file_counts), self._rewrite)
            self._journal.store("rows", self._journal["rows"].limit(0))

    def _copy(self, file_counts: dict[str, int]) -> dict:
        """Stage the partitions in the write-ahead log, assigning each row an output file id.

        Rows are hashed by node and source file, so even a skewed node is distributed evenly.
        """
        partition_by = [
            segment.partition("=")[0] for segment in min(file_counts).split("/")
        ]
        reader = self._spark.read.option("basePath", self._table)
        df = reader.parquet(*(f"{self._table}/{folder}" for folder in file_counts))
        source = F.col("_metadata.file_path")
        folder = F.substring_index(
            F.regexp_extract(source, "^(.*)/", 1), "/", -len(partition_by)
        )
        index = F.array_position(F.lit(list(file_counts)), folder).cast("int")
        counts = list(file_counts.values())
        offset, count = (
            F.element_at(F.lit(v), index) for v in ([0, *accumulate(counts)], counts)
        )
        file_id = offset + F.pmod(F.hash("node_id", source), count)
        self._journal.store("rows", df.withColumn("_file", file_id))
        return {"partition_by": partition_by, "files": sum(counts)}

    def _rewrite(self, plan: dict) -> None:
        df = self._journal["rows"].repartitionById(plan["files"], "_file").drop("_file")
        sorted_df = df.sortWithinPartitions(
            *plan["partition_by"], "node_id", "reading_timestamp"
        )
        replace_partitions(
            sorted_df, self._table, plan["partition_by"], maxRecordsPerFile=0
        )
