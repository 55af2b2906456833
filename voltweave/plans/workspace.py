"""Working storage in the folder that the cluster shares, named by ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. Such a table survives the loss of any executor, and
later steps get column pruning, filter pushdown and a true size for it.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from voltweave.filesystem import TemporaryFolder
from voltweave.plans.inspection import is_plain_scan

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voltweave-"))
    return sc.getCheckpointDir()


def create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a temporary folder under the shared folder."""
    return TemporaryFolder(spark, f"{get_shared_folder(spark)}/voltweave", label)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder and return its path.

    It is kept until the enclosing ``scratch_scope`` exits or, without one, the application ends.
    """
    folder = create_temporary_folder(spark, label)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.discard()


def _write_scratch_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Disabling dictionary encoding makes the write a third faster and keeps the file size closer to
    the in-memory size.
    """
    df.write.option("parquet.enable.dictionary", False).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, write it to a scratch table and return that table."""
    return _write_scratch_table(df, create_scratch_folder(df.sparkSession, label))


def materialise_result(
    spark: SparkSession, build_result: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the output of ``build_result`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _write_scratch_table(build_result(), folder)


def materialise_if_needed(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` for reuse, unless it is a plain scan and already cheap to reread."""
    return df if is_plain_scan(df) else materialise(df, label)
