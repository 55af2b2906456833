"""Restore the original files from a line archive.

Spark's writers generate their own file names, so tasks write the files directly. Each file is
written to a hidden temporary path and then renamed, so readers never see partial output from a
failed task. The task functions are self-contained, so executors do not need this package.
"""

import itertools
import os
import posixpath
import uuid
from collections.abc import Callable

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltweave.filesystem import Location

LINES_PER_BLOCK = 4096


def _block_number() -> Column:
    return F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block")


def _build_blocks(lines_df: DataFrame) -> DataFrame:
    """Concatenate consecutive lines into binary blocks so each file is sorted in parallel."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    content = F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).cast("binary")
    has_path_traversal = F.array_contains(F.split("file_name", "/"), "..")
    error_message = F.format_string("file name %s leads out of the folder", "file_name")
    validated_content = F.when(
        has_path_traversal, F.raise_error(error_message)
    ).otherwise(content)
    return lines_df.groupBy("file_name", _block_number()).agg(
        validated_content.alias("content")
    )


def _in_tasks(rows: DataFrame, handle: Callable) -> None:
    """Call ``handle`` on each partition, passing its rows as an iterator of tuples."""

    def process_partition(batches):
        handle(row for batch in batches for row in zip(*batch.to_pydict().values()))
        yield from ()

    rows.mapInArrow(process_partition, "done int").write.format("noop").mode(
        "append"
    ).save()


def _write_at_offsets(lines_df: DataFrame, root: str) -> None:
    """Write each file's blocks from parallel tasks, each block at its own byte offset."""
    attempt_id = uuid.uuid4()

    def get_temp_path(name: str) -> str:
        return f"{root}/.{uuid.uuid5(attempt_id, name).hex}"

    def write_blocks(blocks) -> None:
        for name, offset, content in blocks:
            with open(
                os.open(get_temp_path(name), os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as file:
                file.seek(offset)
                file.write(content)

    def commit_files(names) -> None:
        for (name,) in names:
            os.makedirs(posixpath.dirname(f"{root}/{name}"), exist_ok=True)
            # On a task retry, some files may already have been committed.
            if os.path.exists(get_temp_path(name)) or not os.path.exists(
                f"{root}/{name}"
            ):
                os.replace(get_temp_path(name), f"{root}/{name}")

    block_size = F.sum(F.octet_length("line_text") + 1)
    offset = (
        F.sum(block_size).over(Window.partitionBy("file_name").orderBy("block"))
        - block_size
    )
    block_lines_df = lines_df.select("file_name", "line_text", _block_number())
    offsets_df = block_lines_df.groupBy("file_name", "block").agg(
        offset.alias("offset")
    )
    blocks_df = _build_blocks(lines_df).join(offsets_df, ["file_name", "block"])
    _in_tasks(blocks_df.select("file_name", "offset", "content"), write_blocks)
    _in_tasks(lines_df.select("file_name").distinct(), commit_files)


def _write_as_streams(lines_df: DataFrame, uri: str) -> None:
    """Write each file's blocks sequentially from one task, as HDFS and object stores require."""

    def write_blocks(blocks) -> None:
        fs, root = FileSystem.from_uri(uri)
        for name, file_blocks in itertools.groupby(blocks, key=lambda block: block[0]):
            fs.create_dir(posixpath.dirname(f"{root}/{name}"))
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, content in file_blocks:
                    stream.write(content)
            fs.move(temp_path, f"{root}/{name}")

    sorted_blocks_df = (
        _build_blocks(lines_df)
        .repartition("file_name")
        .sortWithinPartitions("file_name", "block")
    )
    _in_tasks(sorted_blocks_df.select("file_name", "content"), write_blocks)


def restore_files(lines_df: DataFrame, output_dir: str) -> None:
    """Restore files to ``output_dir`` under their original names, as UTF-8 with LF line endings."""
    output_path = Location(lines_df.sparkSession, output_dir)
    output_path.make_folder()
    if output_path.uri().startswith("file:"):
        _write_at_offsets(lines_df, output_path.absolute_path())
    else:
        _write_as_streams(lines_df, output_path.uri())
