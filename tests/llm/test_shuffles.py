"""Tests that shuffle files are deleted once the step that wrote them is materialised."""

import os
import time

from pyspark.sql import functions as F

from voltweave.llm.shuffles import eager_shuffle_cleanup
from voltweave.plans.workspace import materialise


def list_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    listings = (
        names
        for root in disk_manager.localDirs()
        for _, _, names in os.walk(root.getPath())
    )
    return {name for names in listings for name in names if name.startswith("shuffle_")}


def test_materialised_step_leaves_no_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    with eager_shuffle_cleanup(spark):
        counts_df = materialise(
            spark.range(1000).groupBy(F.col("id") % 10).count(), "counts"
        )
    deadline = time.monotonic() + 5
    while (
        remaining_files := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not remaining_files
    assert [row["count"] for row in counts_df.collect()] == [100] * 10
