"""Connected components over a graph of linked documents."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.llm.arrays import mix64
from voltweave.llm.joins import join_skewed_aggregate
from voltweave.plans.workspace import materialise

LINKS_PER_TASK = 250_000


def _label_components(
    left: np.ndarray, right: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Label each vertex with the smallest vertex index in its connected component."""
    roots = np.arange(num_vertices)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
    return roots


def _read_edge_endpoints(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Read a partition's edges into a (2, n) array of left and right endpoints."""
    parts = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    return np.hstack([np.zeros((2, 0), np.int64), *parts])


def _contract_edges(
    step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each vertex to the one with the smallest hash in its partition-local component."""
    endpoints = _read_edge_endpoints(batches).ravel()
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(step)).view(np.int64)
    unique_hashes, first, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    ids = endpoints[first]
    roots = _label_components(*np.split(inverse, 2), len(unique_hashes))
    yield pa.record_batch(
        {"left": ids, "right": ids[roots], "ticket": unique_hashes[roots]}
    )


def _finalise_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, inverse = np.unique(_read_edge_endpoints(batches).ravel(), return_inverse=True)
    roots = _label_components(*np.split(inverse, 2), len(ids))
    yield pa.record_batch(
        {"member": ids, "group": ids[roots], "size": np.bincount(roots)[roots]}
    )


def relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Remap the ids in ``column``, leaving unmatched ids unchanged.

    The first two columns of ``mapping_df`` hold the old and the new id.
    """
    lookup_df = mapping_df.select(mapping_df.columns[:2]).toDF("_member", "_group")
    joined = df.join(lookup_df, F.col(column) == F.col("_member"), "left")
    return joined.withColumn(column, F.coalesce("_group", column)).drop(
        "_member", "_group"
    )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Compute the connected components of a (left, right) edge list.

    Returns one row per vertex (``member``) with its component's smallest id (``group``) and
    ``size``.

    Randomised contraction shrinks any graph by a constant fraction per iteration, until the
    remaining edges fit in one task. Each task fully contracts its local components, which saves
    most of the iterations. Edges are hash-partitioned on both endpoints, so high-degree vertices
    do not cause skew.
    """
    edges = materialise(edges.select("left", "right"), "links")
    levels = []
    while (num_tasks := math.ceil(edges.count() / links_per_task)) > 1:
        partitioned = edges.repartitionById(
            num_tasks, F.pmod(F.hash("left", "right"), num_tasks)
        )
        contract = partial(_contract_edges, len(levels))
        star_edges = partitioned.mapInArrow(
            contract, "left long, right long, ticket long"
        )
        star_edges = materialise(star_edges, "stars")
        roots = star_edges.groupBy("left").agg(
            F.min_by("right", "ticket").alias("group")
        )
        levels.append(materialise(roots, "leaders"))
        merged = relabel(
            relabel(star_edges.drop("ticket"), "left", levels[-1]), "right", levels[-1]
        )
        edges = materialise(merged.filter("left != right").distinct(), "links")
    components = edges.repartition(1).mapInArrow(
        _finalise_components, "member long, group long, size long"
    )
    for roots in reversed(levels):
        members = materialise(relabel(roots, "group", components), "members")
        stats = members.groupBy("group").agg(
            F.min("left").alias("low"), F.count("*").alias("size")
        )
        components = join_skewed_aggregate(members, stats, "group").select(
            "left", "low", "size"
        )
    return materialise(components.toDF("member", "group", "size"), "groups")
