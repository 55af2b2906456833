"""Cluster events that are transitively linked by proximity in space and time.

To avoid a pairwise join of events, they are bucketed into cells (a spatial cube and a time slot)
small enough that all events in a cell are linked. Consecutive linked cells of a cube form a burst.
Bursts in nearby cubes are compared by the bounding boxes of their cells, and only inconclusive
pairs are subdivided. The resulting groups are the connected components of the burst graph.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltweave.functions.times import epoch_micros, to_micros
from voltweave.operators.components import connected_components
from voltweave.operators.lookup import join_lookup
from voltweave.plans.workspace import materialise

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
_SUBDIVISION = 4
# Wider blocks replicate each cell fewer times but produce more candidate pairs per block.
_BLOCK_REACHES = 4
# Positions within a cube of this side length differ only by floating-point error.
_SMALLEST_SIDE_KM = 1e-9


def _cartesian_coordinates() -> dict[str, Column]:
    """Convert lat/lon to 3D coordinates, avoiding special cases at the poles and the date line."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


def _cell_key(side_km: float) -> Column:
    """Build an event's cell key from its cube (or its source if it has no position) and slot."""
    cube_indices = [F.floor(F.col(axis) / side_km).alias(axis) for axis in _AXES]
    fallback_source = F.when(F.col("x").isNull(), F.col("source")).alias("source")
    return F.struct(F.struct(*cube_indices, fallback_source).alias("place"), "slot")


def _bounding_box_aggregates() -> list[Column]:
    columns = (*_AXES, "micros")
    return [
        F.struct(*[F.min(name).alias(name) for name in columns]).alias("low"),
        F.struct(*[F.max(name).alias(name) for name in columns]).alias("high"),
    ]


def _cells_with_bursts(
    events_df: DataFrame, side_km: float, gap_micros: int
) -> DataFrame:
    """Return each cell's bounding box and burst ID, with at most one row per place and slot."""
    cells_df = events_df.groupBy(_cell_key(side_km).alias("cell")).agg(
        *_bounding_box_aggregates(), F.min("id").alias("name")
    )
    window = Window.partitionBy("cell.place").orderBy("cell.slot")
    continues_burst = (
        F.col("low.micros") - F.lag("high.micros").over(window) <= gap_micros
    )
    burst_starts_df = cells_df.withColumn(
        "name", F.when(~continues_burst.eqNullSafe(True), F.col("name"))
    )
    return burst_starts_df.select(
        "cell", "low", "high", F.last("name", True).over(window).alias("burst")
    )


def _pair_nearby_cells(cells_df: DataFrame, reach: float) -> DataFrame:
    """Pair cells in the same or adjacent slots whose lower corners may be within ``reach``.

    Cells are joined on fixed-size spatial blocks, which bounds the candidate pairs per cell.
    """
    geolocated_df = cells_df.filter(F.col("low.x").isNotNull())

    def block_index(axis: str, offset: float = 0.0) -> Column:
        return F.floor((F.col("low")[axis] + offset) / (_BLOCK_REACHES * reach))

    indexed_df = geolocated_df.select(
        F.struct(*cells_df.columns).alias("b"),
        "cell.slot",
        *[block_index(axis).alias(axis) for axis in _AXES],
    )
    slot = F.col("cell.slot")
    replicated_df = geolocated_df.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    for axis in _AXES:
        block_indices = F.sequence(block_index(axis, -reach), block_index(axis, reach))
        replicated_df = replicated_df.withColumn(axis, F.explode(block_indices))
    replicated_df = replicated_df.select(
        F.struct(*cells_df.columns).alias("a"), "slot", *_AXES
    )
    is_canonical_pair = (F.col("a.cell.slot") < F.col("b.cell.slot")) | (
        F.col("a.cell") < F.col("b.cell")
    )
    candidates_df = replicated_df.join(indexed_df, ["slot", *_AXES])
    return candidates_df.filter(
        is_canonical_pair & (F.col("a.burst") != F.col("b.burst"))
    ).select(F.col("a.burst").alias("left"), F.col("b.burst").alias("right"), "a", "b")


def _compare_boxes(pairs_df: DataFrame, chord_km: float, gap_micros: int) -> DataFrame:
    """Keep bounding box pairs that may contain linked events, and flag definite matches."""

    def axis_distance(axis: str, to_bound: str, from_bound: str) -> Column:
        a, b = F.col("a"), F.col("b")
        return F.greatest(
            a[to_bound][axis] - b[from_bound][axis],
            b[to_bound][axis] - a[from_bound][axis],
            F.lit(0),
        )

    min_distance_sq = sum(axis_distance(axis, "low", "high") ** 2 for axis in _AXES)
    max_distance_sq = sum(axis_distance(axis, "high", "low") ** 2 for axis in _AXES)
    is_candidate = (min_distance_sq <= chord_km**2) & (
        axis_distance("micros", "low", "high") <= gap_micros
    )
    return pairs_df.filter(is_candidate).select(
        "left",
        "right",
        F.col("a.cell").alias("a_cell"),
        F.col("b.cell").alias("b_cell"),
        (max_distance_sq <= chord_km**2).alias("certain"),
    )


def _subdivide_cells(
    pairs_df: DataFrame, events_df: DataFrame, side_km: float
) -> DataFrame:
    """Replace both cells of each pair with their non-empty subcells (at most 64 per cell)."""
    parents_df = pairs_df.select(
        F.explode(F.array("a_cell", "b_cell")).alias("parent")
    ).distinct()
    keyed_events_df = events_df.select(
        _cell_key(side_km).alias("parent"),
        _cell_key(side_km / _SUBDIVISION).alias("cell"),
        *_AXES,
        "micros",
    )
    subcells_df = (
        join_lookup(keyed_events_df, parents_df, "parent")
        .groupBy("parent", "cell")
        .agg(*_bounding_box_aggregates())
    )
    for prefix in ("a", "b"):
        boxes_df = subcells_df.select(
            F.col("parent").alias(f"{prefix}_cell"),
            F.struct("cell", "low", "high").alias(prefix),
        )
        pairs_df = pairs_df.join(boxes_df, f"{prefix}_cell")
    return pairs_df.select("left", "right", "a", "b")


def _find_burst_edges(
    events_df: DataFrame,
    cells_df: DataFrame,
    side_km: float,
    chord_km: float,
    gap_micros: int,
) -> DataFrame:
    """Return (left, right) edges between bursts with events within the distance and time limits."""
    pairs_df = _pair_nearby_cells(cells_df, reach=chord_km + side_km)
    edges_df = None
    while True:
        compared_df = materialise(
            _compare_boxes(pairs_df, chord_km, gap_micros), "box-pairs"
        )
        is_linked = F.col("certain") | F.lit(side_km < _SMALLEST_SIDE_KM)
        new_edges_df = compared_df.filter(is_linked).select("left", "right")
        edges_df = new_edges_df if edges_df is None else edges_df.union(new_edges_df)
        unresolved_df = compared_df.filter(~is_linked).join(
            new_edges_df, ["left", "right"], "left_anti"
        )
        if unresolved_df.isEmpty():
            return edges_df
        pairs_df = _subdivide_cells(unresolved_df, events_df, side_km)
        side_km /= _SUBDIVISION


def group_by_proximity(
    events_df: DataFrame, radius_km: float, max_gap: timedelta
) -> DataFrame:
    """Cluster events (id, source, time, lat, lon) and return (id, source, time, group).

    Two events are linked if they are at most ``max_gap`` apart and either share a source or are
    within a great-circle distance of ``radius_km``. A source has one position, which may be null.
    Each group is a connected component, labelled with one of its event IDs.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    side_km = chord_km / math.sqrt(3)
    gap_micros = to_micros(max_gap)
    event_micros = epoch_micros("time")
    slot = F.call_function(
        "div", event_micros - F.pmod(event_micros, F.lit(gap_micros)), F.lit(gap_micros)
    )
    events_df = materialise(
        events_df.withColumns(
            {**_cartesian_coordinates(), "micros": event_micros, "slot": slot}
        ),
        "events",
    )
    cells_df = materialise(_cells_with_bursts(events_df, side_km, gap_micros), "cells")
    components_df = connected_components(
        _find_burst_edges(events_df, cells_df, side_km, chord_km, gap_micros)
    )
    groups_df = cells_df.join(
        components_df, F.col("burst") == F.col("vertex"), "left"
    ).select("cell", F.coalesce("component", "burst").alias("group"))
    keyed_events_df = events_df.select(
        "id", "source", "time", _cell_key(side_km).alias("cell")
    )
    return join_lookup(keyed_events_df, groups_df, "cell").drop("cell")
