"""Replay an archive as a stream, to backfill a streaming job or test its settings."""

import math
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.filesystem import Location
from voltweave.functions.times import DAY, epoch_micros, from_epoch_micros, to_micros
from voltweave.operators.skew import search_sorted
from voltweave.plans.workspace import create_temporary_folder
from voltweave.session import get_shuffle_partitions
from voltweave.sinks.messages import build_heartbeat
from voltweave.sources.messages import read_feed
from voltweave.streaming.job import StreamJob

# Bounds on the number of rows per task in a slice. Each slice is one micro-batch.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 1_000_000
# Above this many slices, rebalance by slice before writing to avoid small files.
MAX_FILES_PER_TASK = 8
# Offset of the drain heartbeat from the last arrival. Must be longer than any window.
DRAIN_HORIZON = 36_525 * DAY

_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


class Replay:
    """Splits an archive at arrival-time quantiles and releases it into ``stream`` slice by slice.

    With ``drain``, a heartbeat in the last slice advances the watermark to flush open windows.
    The job is restarted once: before the messages arriving at or after ``restart_at``, or by
    default after the first slice. A replay is single-use; its archive copy is deleted afterwards.
    """

    def __init__(
        self,
        archive: DataFrame,
        min_slices: int = 2,
        drain: bool = False,
        max_rows_per_task: int = MAX_ROWS_PER_TASK,
        restart_at: datetime | None = None,
    ):
        self._spark = archive.sparkSession
        row_count = archive.count()
        max_tasks = get_shuffle_partitions(self._spark)
        num_slices = max(
            min_slices, math.ceil(row_count / max_tasks / max_rows_per_task)
        )
        self._tasks = min(max_tasks, row_count // num_slices // MIN_ROWS_PER_TASK + 1)
        arrival_micros = epoch_micros("event_time")
        probabilities = [(i + 1) / num_slices for i in range(num_slices)]
        self._last, quantiles = archive.agg(
            F.zeroifnull(F.max(arrival_micros)),
            F.percentile_approx(arrival_micros, probabilities, 100 * num_slices),
        ).first()
        restart_bounds = (
            [] if restart_at is None else [to_micros(restart_at - datetime(1970, 1, 1))]
        )
        self._cuts = sorted(
            {*restart_bounds, *(q + 1 for q in (quantiles or [])[:-1])}
        ) or [self._last + 1]
        self._restart_slice = (
            self._cuts.index(*restart_bounds) + 1 if restart_bounds else 1
        )

        self._folder = create_temporary_folder(self._spark, "replay")
        self._waiting, self._feed = (
            f"{self._folder.path}/waiting",
            f"{self._folder.path}/feed",
        )
        if drain:
            heartbeat_time = self.last_arrival() + DRAIN_HORIZON
            archive = archive.union(
                build_heartbeat(self._spark, heartbeat_time, archive.schema)
            )
        sliced_df = archive.withColumn("slice", self.slice_number())
        if num_slices > MAX_FILES_PER_TASK:
            sliced_df = sliced_df.hint("rebalance", "slice")
        rows_per_file = max(
            MIN_ROWS_PER_TASK // 2, row_count // num_slices // max_tasks
        )
        writer = sliced_df.write.partitionBy("slice").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(self._waiting)

        Location(self._spark, self._feed).make_folder()
        self.stream = read_feed(self._spark, self._feed, archive.schema)

    def slice_number(self, arrival_time: Column | str = "event_time") -> Column:
        """Return the slice ID for an arrival time; equal timestamps map to the same slice."""
        return search_sorted(
            F.lit(self._cuts), len(self._cuts), epoch_micros(arrival_time)
        )

    def last_arrival(self) -> Column:
        """Return the archive's latest event_time."""
        return from_epoch_micros(F.lit(self._last))

    def release(self, slice_ids: range | None = None) -> Iterator[int]:
        """Move the given slices (default: all) to the source directory, yielding each ID once moved."""
        for slice_id in range(len(self._cuts) + 1) if slice_ids is None else slice_ids:
            staged_path = Location(self._spark, f"{self._waiting}/slice={slice_id}")
            if staged_path.exists():
                staged_path.move_to(f"{self._feed}/{slice_id}")
            yield slice_id

    def sized(self, job: StreamJob) -> StreamJob:
        """Set a job's shuffle partitions from the slice size; AQE cannot resize streaming state."""
        job.settings["spark.sql.shuffle.partitions"] = str(self._tasks)
        return job

    def play(
        self, job: StreamJob, before_restart: Callable[[], None] | None = None
    ) -> StreamJob:
        """Run a job built on ``stream`` over all slices, stopping and restarting it once.

        Windows that close before the stop are emitted after the restart, not in a no-data batch.
        """
        self.sized(job).settings[_NO_DATA_BATCHES_CONF] = "false"
        self._feed_into(job, range(self._restart_slice))
        if before_restart:
            before_restart()
        job.settings[_NO_DATA_BATCHES_CONF] = "true"
        self._feed_into(job, range(self._restart_slice, len(self._cuts) + 1))
        self.discard()
        return job

    def _feed_into(self, job: StreamJob, slice_ids: range) -> None:
        """Process the given slices in a single run of the job."""
        if len(slice_ids) <= 1:
            list(self.release(slice_ids))
            job.catch_up()
            return
        job.start(interval=timedelta(0))
        try:
            for _ in self.release(slice_ids):
                job.settle()
        finally:
            job.stop()

    def discard(self) -> None:
        """Delete the temporary slice files. Call only when no job is reading ``stream``."""
        self._folder.discard()
