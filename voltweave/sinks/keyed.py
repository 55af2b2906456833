"""Upserts into plain Parquet, with cost proportional to change volume rather than table size."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltweave import schemas
from voltweave.filesystem import Location
from voltweave.operators.dedupe import deduplicate_by_key
from voltweave.plans.inspection import estimate_size_bytes
from voltweave.session import get_shuffle_partitions
from voltweave.sinks.tables import (
    SUCCESS_MARKER,
    read_bucketed,
    get_overwrite_writer,
    save_bucketed,
)
from voltweave.sources.tables import create_empty_df

# Write a new snapshot only once the upserts reach this fraction of the current snapshot's size.
# This keeps the cost of rewriting the table proportional to the change volume.
MIN_SHARE_FOR_SNAPSHOT = 0.1


@dataclass(frozen=True)
class _TableVersion:
    """The components of a table version, identified by upsert sequence numbers."""

    snapshot: int
    buckets: int | None
    runs: list[range]
    generation: int
    upserts: list[int]

    @property
    def next_number(self) -> int:
        return max(self.upserts, default=self.generation - 1) + 1


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus numbered upserts.

    The ``generation-n`` directory holds up to ``snapshot_every`` upserts, starting at number n.
    It begins with a snapshot of the table before n or, while the changes are small, a compacted
    run of earlier upserts. Runs double in length, so a read opens one generation and a logarithmic
    number of runs. Snapshots are bucketed by key and are never shuffled to apply changes.

    Each component becomes visible once its commit marker is written and is then immutable, so
    interrupted writes are ignored and duplicate writes are skipped. Generations older than the
    second newest snapshot are no longer read and can be expired by the storage retention policy.
    Concurrent writers are not supported.

    ``merge`` reduces each key's rows to one and must give the same result regardless of batching.
    By default, the latest upsert replaces the earlier row.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 32

    def exists(self) -> bool:
        """Return whether any snapshot or upsert has been committed."""
        version = self._version()
        return bool(version.buckets or version.next_number)

    def read(
        self, before: float = math.inf, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest table version, or the version preceding upsert number ``before``.

        If ``keys`` is given, rows are filtered to those keys before merging.
        """
        version = self._version(before)
        snapshot_df = self._snapshot(version)
        changes_df = self._changes(version, version.runs)
        if keys is not None:
            key_hashes_df = keys.select(
                F.xxhash64(*self.key).alias("_digest")
            ).distinct()
            matched_dfs = [
                df.join(key_hashes_df, "_digest", "left_semi")
                for df in (snapshot_df, changes_df)
            ]
            return self._merge(matched_dfs[0].unionByName(matched_dfs[1]))
        if not version.runs and not version.upserts:
            return snapshot_df.select(*self.schema.names)
        changed_hashes_df = changes_df.select("_digest")
        affected_df = snapshot_df.join(changed_hashes_df, "_digest", "left_semi")
        unchanged_df = snapshot_df.join(
            changed_hashes_df, "_digest", "left_anti"
        ).select(*self.schema.names)
        return unchanged_df.union(self._merge(affected_df.unionByName(changes_df)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        version = self._version()
        generation = (
            max(version.next_number, version.generation + 1) if self.exists() else 0
        )
        snapshot_path = self._folder(generation, "snapshot")
        num_buckets = get_shuffle_partitions(self.spark)
        save_bucketed(self._tagged(df, order=-1), snapshot_path, "_digest", num_buckets)
        Location(self.spark, f"{snapshot_path}/_buckets-{num_buckets}").touch()

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Upsert ``df`` (one row per key). Streaming jobs pass their batch ID as ``number``."""
        version = self._version()
        number = version.next_number if number is None else number
        if number < version.generation or number in version.upserts:
            return
        self._write(
            df, self._folder(version.generation, f"upsert-{number}"), order=number
        )
        if len(version.upserts) + 1 >= self.snapshot_every:
            self._begin_generation(self._version())

    def _begin_generation(self, version: _TableVersion) -> None:
        changed_bytes = estimate_size_bytes(self._changes(version, version.runs))
        if changed_bytes >= MIN_SHARE_FOR_SNAPSHOT * estimate_size_bytes(
            self._snapshot(version)
        ):
            self.replace(self.read())
            return
        run_start = version.generation
        next_generation = version.next_number
        runs_to_compact = []
        for run in version.runs:
            if len(run) > next_generation - run_start:
                break
            run_start = run.start
            runs_to_compact = [*runs_to_compact, run]
        compacted_df = self._merge(self._changes(version, runs_to_compact))
        self._write(
            compacted_df,
            self._folder(next_generation, f"since-{run_start}"),
            order=next_generation - 1,
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        if self.merge:
            return self.merge(df.select(*self.schema.names)).select(*self.schema.names)
        return deduplicate_by_key(df, self.key, [F.desc("_order")]).select(
            *self.schema.names
        )

    def _folder(self, generation: int, component: str) -> str:
        return f"{self.path}/generation-{generation}/{component}"

    def _numbers(self, pattern: str) -> list[list[int]]:
        """Extract the integers from each path under the table that matches ``pattern``."""
        paths = Location(self.spark, self.path).matching(pattern)
        return [[int(number) for number in re.findall(r"\d+", path)] for path in paths]

    def _version(self, before: float = math.inf) -> _TableVersion:
        """Resolve a version by following runs from newest to oldest, back to a snapshot or 0."""
        bucket_counts = dict(self._numbers("generation-*/snapshot/_buckets-*"))
        run_starts = dict(self._numbers(f"generation-*/since-*/{SUCCESS_MARKER}"))
        start = generation = max(
            (n for n in (*bucket_counts, *run_starts) if n <= before), default=0
        )
        runs = []
        while start in run_starts:
            runs.append(range(run_starts[start], start))
            start = run_starts[start]
        committed = self._numbers(f"generation-{generation}/upsert-*/{SUCCESS_MARKER}")
        upserts = [number for _, number in committed if number < before]
        return _TableVersion(start, bucket_counts.get(start), runs, generation, upserts)

    def _stored_schema(self) -> StructType:
        columns = schemas.get_column_types(self.schema)
        return schemas.build_schema(
            **columns, _order=schemas.LONG, _digest=schemas.LONG
        )

    def _snapshot(self, version: _TableVersion) -> DataFrame:
        if not version.buckets:
            return create_empty_df(self.spark, self._stored_schema())
        snapshot_path = self._folder(version.snapshot, "snapshot")
        return read_bucketed(
            self.spark, snapshot_path, self._stored_schema(), "_digest", version.buckets
        )

    def _changes(self, version: _TableVersion, runs: list[range]) -> DataFrame:
        paths = [self._folder(run.stop, f"since-{run.start}") for run in runs]
        paths += [
            self._folder(version.generation, f"upsert-{n}") for n in version.upserts
        ]
        if not paths:
            return create_empty_df(self.spark, self._stored_schema())
        return self.spark.read.schema(self._stored_schema()).parquet(*paths)

    def _tagged(self, df: DataFrame, order: int) -> DataFrame:
        """Add the sequence number and key hash. Joins use the hash because it is never null."""
        metadata_cols = {
            "_order": F.lit(order).cast("long"),
            "_digest": F.xxhash64(*self.key),
        }
        return df.select(*self.schema.names).withColumns(metadata_cols)

    def _write(self, df: DataFrame, path: str, order: int) -> None:
        get_overwrite_writer(self._tagged(df, order), path).parquet(path)
