"""Increase parallelism through repartitioning and concurrent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from voltweave.plans.inspection import estimate_size_bytes

Result = TypeVar("Result")

# Spark does not create smaller file splits, however expensive the rows are to process.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition stored data that is expensive to parse if it is too small to use all cores."""
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run named actions concurrently so that straggler tasks do not leave the cluster idle.

    Threads inherit the caller's job group and tags, so cancellation applies to every action.
    """
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {
            name: pool.submit(inherit_context(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
