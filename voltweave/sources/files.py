"""List delivered files and read them as numbered lines.

Every CSV load starts from rows of (file_name, line_no, line_text), so that rejected lines are
traceable and a delivery has a defined line order. Large files are split across tasks as usual.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from voltweave import schemas
from voltweave.filesystem import Location
from voltweave.plans.concurrency import repartition_if_small
from voltweave.plans.workspace import materialise
from voltweave.sources.tables import create_empty_df, read_table

# By default, a file stream ignores files more than a week older than the newest file seen.
_MAX_FILE_AGE = "3650000d"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"


def _relative_path(spark: SparkSession, location: str, uri: Column) -> Column:
    """Return a file's path relative to ``location``, or its name if ``location`` is the file."""
    encoded_path = F.regexp_replace(uri, _SCHEME_AND_HOST, "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    root = Location(spark, location).absolute_path().rstrip("/") + "/"
    relative_path = F.substr(path, F.lit(len(root) + 1))
    return F.when(path.startswith(root), relative_path).otherwise(
        F.substring_index(path, "/", -1)
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return file_name and size_bytes of the files under ``location``, without opening them.

    Empty files and hidden files (names starting with a dot or an underscore) are excluded.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return files.select(
        _relative_path(spark, location, F.col("_metadata.file_path")).alias(
            "file_name"
        ),
        F.col("length").alias("size_bytes"),
    )


def create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of modification time."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _with_block_metadata(text_df: DataFrame) -> DataFrame:
    """Tag each line with the metadata of its source file split (block)."""
    return text_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_block_length").alias("block_length"),
        F.col("value").alias("line_text"),
    )


def stream_blocks(
    spark: SparkSession,
    input_dir: str,
    line_separator: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream lines from files in ``input_dir``, with block metadata for ``number_lines``."""
    Location(spark, input_dir).make_folder()
    reader = create_file_stream_reader(spark, max_files_per_trigger)
    return _with_block_metadata(reader.text(input_dir, lineSep=line_separator))


def number_lines(lines: DataFrame, location: str) -> DataFrame:
    """Assign 1-based line numbers within each file without sorting the lines.

    A task reads a block sequentially, so consecutive row IDs give a line's position in its block.
    A first pass counts the lines per block, and a prefix sum converts the counts to offsets.
    The offsets are broadcast to avoid shuffling the lines. There is one offset per file split,
    which is no more than Spark already holds in memory to plan the scan.
    """
    block_keys = ["uri", "block_start", "block_length", "task"]
    tagged_df = lines.withColumns(
        {"task": F.spark_partition_id(), "row_id": F.monotonically_increasing_id()}
    )
    file_window = Window.partitionBy("uri").orderBy("block_start")
    offsets = (
        tagged_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(
            *block_keys,
            _relative_path(lines.sparkSession, location, F.col("uri")).alias(
                "file_name"
            ),
            (F.sum("lines").over(file_window) - F.col("last_id")).alias("offset"),
        )
    )
    offset = F.coalesce(
        "offset", F.raise_error("files were split differently in the two passes")
    )
    return tagged_df.join(
        F.broadcast(materialise(offsets, "line-offsets")), block_keys, "left"
    ).select("file_name", (F.col("row_id") + offset).alias("line_no"), "line_text")


def read_lines(
    spark: SparkSession, location: str, line_separator: str | None = None
) -> DataFrame:
    """Read a delivery as numbered lines.

    ``location`` is a CSV file, a directory of CSV files, or a line archive: a table of
    pre-numbered CSV lines whose name ends in ``.parquet``.
    """
    if location.rstrip("/").endswith(".parquet"):
        return repartition_if_small(read_table(spark, location, schemas.LINES))
    # Pin the minimum partition count. Otherwise split size depends on the number of live executors,
    # and losing one between the two passes of ``number_lines`` would change the blocks. A scan keeps
    # the config of the session that created it, so setting this on a cloned session is enough.
    cloned_session = spark._jsparkSession.cloneSession()
    min_partitions = spark.conf.get(_MIN_PARTITIONS_CONF, None) or str(
        spark.sparkContext.defaultParallelism
    )
    cloned_session.conf().set(_MIN_PARTITIONS_CONF, min_partitions)
    reader = cloned_session.read().option("recursiveFileLookup", True)
    if line_separator is not None:
        reader = reader.option("lineSep", line_separator)
    lines = _with_block_metadata(DataFrame(reader.text(location), spark))
    return number_lines(create_empty_df(spark, lines.schema).union(lines), location)
