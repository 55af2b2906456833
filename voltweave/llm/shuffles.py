"""Shuffle file cleanup to limit executor disk usage in multi-step operators."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from voltweave.session import scoped_settings


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes.

    Otherwise the files remain until the next garbage collection, so an operator needs disk space
    for the shuffles of all its steps. A materialised step never rereads its shuffle files.
    """
    return scoped_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
