"""A set of streaming outputs that start, stop and resume together."""

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from voltweave.filesystem import Location
from voltweave.functions.times import SECOND, format_duration
from voltweave.session import scoped_settings
from voltweave.sinks.keyed import KeyedTable
from voltweave.sinks.tables import replace_table
from voltweave.sources.tables import read_table

log = logging.getLogger(__name__)

TRIGGER_INTERVAL = 10 * SECOND
# Outputs downstream of a relay trigger more often, as their input already waited for its trigger.
RELAY_INTERVAL = SECOND

_POLL_SECONDS = 1
_SCHEDULER_POOL_PROPERTY = "spark.scheduler.pool"


def batch_time() -> Column:
    """Return the micro-batch timestamp. It is checkpointed, so it is stable across retries."""
    return F.current_timestamp()


class _OutputMetrics:
    """Cumulative input, late-row and observed counts for an output, across batches and restarts.

    Spark retains only recent progress, so the totals are persisted with the last counted batch ID.
    """

    def __init__(self, metrics_file: Location):
        self._file = metrics_file
        snapshot = json.loads(metrics_file.read_text() or "{}")
        self._last_batch = snapshot.get("last_batch", -1)
        self.counts = Counter(snapshot.get("counts"))

    def catch_up_with(self, query: StreamingQuery) -> None:
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= self._last_batch:
            return
        executed_batches = (
            batch for batch in query.recentProgress if "addBatch" in batch.durationMs
        )
        new_batches = [
            batch for batch in executed_batches if batch.batchId > self._last_batch
        ]
        for batch in new_batches:
            dropped_count = sum(
                state.numRowsDroppedByWatermark for state in batch.stateOperators
            )
            self.counts.update(
                rows_read=batch.numInputRows, dropped_by_watermark=dropped_count
            )
            for metrics in batch.observedMetrics.values():
                self.counts.update(metrics.asDict())
            self._last_batch = batch.batchId
        if new_batches:
            snapshot = {"last_batch": self._last_batch, "counts": self.counts}
            self._file.write_text(json.dumps(snapshot))


class StreamJob:
    """Named outputs under one location, each with its own checkpoint; ``job[name]`` reads one.

    A job recreated with the same location resumes from the existing checkpoints.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.settings: dict[str, str] = {}
        self.queries: dict[str, StreamingQuery] = {}
        self._tallies: dict[str, _OutputMetrics] = {}
        self._writers: dict[str, DataStreamWriter] = {}
        self._relayed: list[str] = []
        self._readers: dict[str, Callable[[], DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._readers[name]()

    @property
    def counters(self) -> dict[str, Counter]:
        """Cumulative counts for each started output, across all runs at this location."""
        return {name: metrics.counts for name, metrics in self._tallies.items()}

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def follow(self, name: str) -> DataFrame:
        """Return a streaming DataFrame of the rows appended to an output."""
        return self.spark.readStream.schema(self[name].schema).parquet(self.path(name))

    def declare_table(self, name: str, schema: StructType) -> str:
        """Create a Parquet output table if it does not exist, and return its path."""
        Location(self.spark, self.path(name)).make_folder()
        self._readers[name] = lambda: read_table(self.spark, self.path(name), schema)
        return self.path(name)

    def batch_table(
        self, name: str, schema: StructType
    ) -> Callable[[DataFrame, int], None]:
        """Declare a table partitioned by batch ID and return a function to overwrite a partition."""
        path = self.declare_table(name, schema)
        return lambda df, batch_id: replace_table(df, f"{path}/batch={batch_id}")

    def read_batches(self, name: str) -> DataFrame:
        """Read a ``batch_table``, including its ``batch`` partition column."""
        schema = self[name].withColumn("batch", F.lit(0).cast("long")).schema
        return read_table(self.spark, self.path(name), schema)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        reads_relay: bool = False,
    ) -> "StreamJob":
        """Append a stream to a table. The file sink's metadata log ensures exactly-once writes.

        Set ``reads_relay`` if ``df`` comes from a ``relay`` of this job and must run after it.
        """
        if reads_relay:
            self._relayed.append(name)
        path = self.declare_table(name, df.schema)
        writer = df.writeStream.format("parquet").option("path", path)
        self._writers[name] = writer.partitionBy(*partition_by)
        return self

    def relay(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise an expensive stream as a table and stream it back for other outputs to share."""
        return self.append(name, df).follow(name)

    def upsert(self, name: str, df: DataFrame, table: KeyedTable) -> "StreamJob":
        """Upsert a stream into a keyed table using its ``merge`` function, once per batch ID."""
        self._readers[name] = table.read
        return self.each_batch(
            name,
            df,
            lambda batch_df, batch_id: table.upsert(table.merge(batch_df), batch_id),
        )

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> "StreamJob":
        """Process each micro-batch with ``handler``, which must be idempotent."""
        self._writers[name] = df.writeStream.outputMode(mode).foreachBatch(handler)
        return self

    def start(self, interval: timedelta = TRIGGER_INTERVAL) -> "StreamJob":
        """Start all outputs with a processing-time trigger of ``interval``."""
        self._start(self._direct(), {"processingTime": format_duration(interval)})
        relay_interval = format_duration(min(interval, RELAY_INTERVAL))
        return self._start(self._relayed, {"processingTime": relay_interval})

    def catch_up(self) -> "StreamJob":
        """Process all currently available input, then stop."""
        for names in (self._direct(), self._relayed):
            self._start(names, {"availableNow": True}).wait()
        return self

    def settle(self) -> None:
        """Block until the running queries have processed all currently available input."""
        for query in self.queries.values():
            # The first call may return based on a file listing that predates the newest files.
            query.processAllAvailable()
            query.processAllAvailable()
        self._count()

    def wait(self) -> "StreamJob":
        """Block until all queries terminate, updating their counters while waiting.

        If one fails, stop the others and raise its error.
        """
        running = list(self.queries.values())
        try:
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                self._count()
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries and log their metrics."""
        while self.queries:
            name, query = self.queries.popitem()
            query.stop()
            self._tallies[name].catch_up_with(query)
            log.info("%s stopped: %s", self.path(name), dict(self.counters[name]))

    def _direct(self) -> list[str]:
        return [name for name in self._writers if name not in self._relayed]

    def _count(self) -> None:
        for name, query in self.queries.items():
            self._tallies[name].catch_up_with(query)

    def _start(
        self, names: Iterable[str], trigger: Mapping[str, object]
    ) -> "StreamJob":
        """Start each query in its own scheduler pool so that queries do not block each other."""
        sc = self.spark.sparkContext
        original_pool = sc.getLocalProperty(_SCHEDULER_POOL_PROPERTY)
        try:
            with scoped_settings(self.spark, self.settings):
                for name in names:
                    sc.setLocalProperty(_SCHEDULER_POOL_PROPERTY, original_pool or name)
                    self._tallies[name] = _OutputMetrics(
                        Location(self.spark, self.path(f"_counts/{name}"))
                    )
                    checkpoint_path = self.path(f"_checkpoints/{name}")
                    writer = self._writers[name].option(
                        "checkpointLocation", checkpoint_path
                    )
                    self.queries[name] = writer.trigger(**trigger).start()
        except Exception:
            self.stop()
            raise
        finally:
            sc.setLocalProperty(_SCHEDULER_POOL_PROPERTY, original_pool)
        return self
