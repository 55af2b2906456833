"""Approximate cosine nearest neighbours using an inverted file (IVF) index and adaptive scans.

Each vector is rotated, split into column blocks and stored in the list of its nearest centroid. A
query first scans its nearest list to establish a search radius, then the other probed lists, where
hypothesis tests against that radius prune most candidates early (``adaptive_scan``). The number of
lists to probe is calibrated against brute-force search.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltweave.llm.adaptive_scan import (
    MATCH_SCHEMA,
    AdaptiveScan,
    BlockLayout,
    exhaustive_scan,
    normalise_rows,
)
from voltweave.llm.arrays import matrix_from_lists, matrix_to_lists
from voltweave.plans.workspace import materialise, materialise_result

# Approximate limit on both the vectors and the queries that a task processes at a time.
CELL_ROWS = 1024
CALIBRATION_QUERIES = 400

_SAMPLE_ROWS_PER_LIST = 8
_LLOYD_STEPS = 10


def _select_valid_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Return one (vec_id, vector) row per key that has a finite, non-zero vector."""
    vectors = table.select(F.col(key).cast("long"), F.col(vector).cast("array<double>"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    vectors = vectors.toDF("vec_id", "vector").dropna().filter(is_finite & is_nonzero)
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _collect_sample(df: DataFrame, key: str, size: int) -> pa.Table:
    """Collect at most ``size`` rows, sampled by the hash of their key."""
    bucket = F.pmod(F.xxhash64(key), max(df.count(), 1))
    return df.filter(bucket < size).orderBy(bucket, key).limit(size).toArrow()


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), CELL_ROWS):
            yield batch[start : start + CELL_ROWS]


def _assign_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(unit_vectors, math.ceil(len(unit_vectors) / CELL_ROWS))
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _rank_centroids(vectors: pa.Array, centroids: np.ndarray) -> np.ndarray:
    """Return centroid indices for each vector, in descending order of cosine similarity.

    The dot products are rounded to float32 afterwards so the order does not depend on the batch.
    """
    cosines = (
        normalise_rows(matrix_from_lists(vectors)).astype(np.float64) @ centroids.T
    )
    return np.argsort(-cosines.astype(np.float32), axis=1, kind="stable")


def _fit_centroids(unit_vectors: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means, initialised from the first rows of a randomly ordered sample."""
    centroids = unit_vectors[:num_lists].copy()
    for _ in range(_LLOYD_STEPS):
        sums = np.zeros(centroids.shape)
        np.add.at(
            sums, _assign_nearest_centroids(unit_vectors, centroids), unit_vectors
        )
        non_empty = sums.any(axis=1)
        centroids[non_empty] = normalise_rows(sums[non_empty])
    return centroids


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _count_partitions_per_list(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("list").agg(F.ceil(F.count("*") / CELL_ROWS).alias(output_col))


@dataclass(frozen=True)
class VectorIndex:
    """IVF index whose ``rows`` hold each ``vec_id``, ``list``, original ``vector`` and blocks."""

    rows: DataFrame
    centroids: np.ndarray
    layout: BlockLayout

    @classmethod
    def build(
        cls,
        table: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        block_width: int = 16,
        sample_size: int = 50_000,
    ) -> "VectorIndex":
        """Index every valid row into √n lists, fitted on at most ``sample_size`` vectors.

        Rows with a null key are excluded, as are vectors that are null or zero, contain a null or
        non-finite value, or differ from the most common length. For duplicate keys, the greatest
        vector is indexed. Empty input produces an index that returns no matches.
        """
        valid_vectors = materialise(
            _select_valid_vectors(table, key, vector), "vectors"
        )
        dimensions = valid_vectors.agg(F.mode(F.size("vector"), True)).first()[0] or 1
        valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
        layout, centroids = BlockLayout.random(dimensions, block_width), np.ones(
            (1, dimensions)
        )
        if sample := _collect_sample(valid_vectors, "vec_id", sample_size):
            num_lists = min(
                math.isqrt(valid_vectors.count()),
                len(sample) // _SAMPLE_ROWS_PER_LIST + 1,
            )
            centroids = _fit_centroids(
                normalise_rows(matrix_from_lists(sample["vector"])), num_lists
            )

        def index_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _split_batches(batches):
                unit_vectors = normalise_rows(matrix_from_lists(chunk["vector"]))
                blocks = dict(
                    zip(layout.names, map(matrix_to_lists, layout.split(unit_vectors)))
                )
                input_cols = {"vec_id": chunk["vec_id"], "vector": chunk["vector"]}
                yield pa.record_batch(
                    {
                        **input_cols,
                        "list": _assign_nearest_centroids(unit_vectors, centroids),
                        **blocks,
                    }
                )

        block_fields = "".join(f", {name} array<float>" for name in layout.names)
        rows = valid_vectors.mapInArrow(
            index_batches, f"vec_id long, vector array<double>, list long{block_fields}"
        )
        return cls(materialise(rows, "index"), centroids, layout)

    def exact_neighbours(self, queries: pa.Table, k: int) -> DataFrame:
        """Run a brute-force search for a small set of collected (query_id, vector) rows."""

        def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _split_batches(batches):
                yield from exhaustive_scan(queries, chunk, k).to_batches()

        return _top_k_per_query(
            self.rows.select("vec_id", "vector").mapInArrow(scan_batches, MATCH_SCHEMA),
            k,
        )

    def _probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Return the number of lists to probe to reach ``recall`` on a sample of the queries."""
        sample = _collect_sample(queries, "query_id", CALIBRATION_QUERIES).sort_by(
            "query_id"
        )
        if not sample:
            return 1
        ground_truth = self.exact_neighbours(sample, k).select("query_id", "vec_id")
        neighbour_lists = (
            self.rows.join(F.broadcast(ground_truth), "vec_id")
            .select("query_id", "list")
            .toArrow()
        )
        list_ranks = np.argsort(
            _rank_centroids(sample["vector"], self.centroids), axis=1
        )
        query_indices = np.searchsorted(
            sample["query_id"].to_numpy(), neighbour_lists["query_id"].to_numpy()
        )
        probe_ranks = np.sort(
            list_ranks[query_indices, neighbour_lists["list"].to_numpy()]
        )
        return 1 + int(
            probe_ranks[: math.ceil(recall * len(probe_ranks))].max(initial=0)
        )

    def _visits(self, queries: DataFrame, first: int, last: int) -> DataFrame:
        """Route each query to its nearest lists, from rank ``first`` to ``last`` (exclusive).

        A query with too few matches in its first list to set a radius probes all remaining lists.
        """
        centroids = self.centroids

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _split_batches(batches):
                ranked_lists = _rank_centroids(chunk["vector"], centroids)
                unbounded = np.flatnonzero(
                    np.isinf(chunk["radius"].to_numpy()) & (first > 0)
                )
                for rank in range(first, len(centroids) if len(unbounded) else last):
                    probes = chunk.append_column(
                        "list", pa.array(ranked_lists[:, rank])
                    )
                    yield probes if rank < last else probes.take(unbounded)

        schema = "query_id long, vector array<double>, radius double, list long"
        return queries.select("query_id", "vector", "radius").mapInArrow(
            route_queries, schema
        )

    def _scan(self, probes: DataFrame, scanner: AdaptiveScan) -> DataFrame:
        """Partition each list into cells and its queries into batches, then scan every pair.

        The broadcast partition counts have one row per list, so fewer than the training sample.
        """
        partition_counts = _count_partitions_per_list(self.rows, "cells").join(
            _count_partitions_per_list(probes, "batches"), "list"
        )
        partition_counts = F.broadcast(materialise(partition_counts, "parts"))

        def salt_and_group(df: DataFrame, key: str, salt_col: str, replica_col: str):
            partition_ids = {
                salt_col: F.pmod(F.xxhash64(key), salt_col),
                replica_col: F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)),
            }
            return (
                df.join(partition_counts, "list")
                .withColumns(partition_ids)
                .groupBy("list", "cells", "batches")
            )

        cogrouped = salt_and_group(probes, "query_id", "batches", "cells").cogroup(
            salt_and_group(self.rows, "vec_id", "cells", "batches")
        )
        return cogrouped.applyInArrow(
            lambda queries, cell: scanner.scan(queries, cell), MATCH_SCHEMA
        )

    def search(
        self,
        table: DataFrame,
        k: int,
        key: str = "vec_id",
        vector: str = "embedding",
        recall: float = 0.97,
        significance: float = 0.002,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

        ``score`` is the double-precision cosine similarity of the original vectors, with ties
        broken by the smaller id. The row with the query's own key is excluded; if fewer than ``k``
        others exist, all are returned. Queries are validated by the same rules as indexed rows.

        The probe count is calibrated to reach ``recall`` on up to ``CALIBRATION_QUERIES`` queries.
        Each block's test may wrongly prune a ``significance`` fraction of the true neighbours.
        """
        scanner = AdaptiveScan(self.layout, k, significance)

        def run_search() -> DataFrame:
            valid_vectors = _select_valid_vectors(table, key, vector).filter(
                F.size("vector") == self.layout.ends[-1]
            )
            queries = materialise(
                valid_vectors.withColumnRenamed("vec_id", "query_id"), "queries"
            )
            num_probes = self._probes_for(queries, k, recall)
            initial_probes = self._visits(
                queries.withColumn("radius", F.lit(math.inf)), 0, 1
            )
            initial_matches = materialise(
                _top_k_per_query(self._scan(initial_probes, scanner), k), "near"
            )
            radii = initial_matches.filter(F.col("rank") == k).selectExpr(
                "query_id", "2 - 2 * score AS radius"
            )
            queries_with_radius = queries.join(radii, "query_id", "left").fillna(
                math.inf, "radius"
            )
            additional_matches = self._scan(
                self._visits(queries_with_radius, 1, num_probes), scanner
            )
            return _top_k_per_query(
                initial_matches.drop("rank").union(additional_matches), k
            )

        return materialise_result(table.sparkSession, run_search, "neighbours")
