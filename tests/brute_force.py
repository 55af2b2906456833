"""Brute-force reference implementations of the graph operators."""

import math
from collections.abc import Hashable, Iterable
from datetime import timedelta
from itertools import combinations


def components(vertices: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_by_vertex = {vertex: frozenset([vertex]) for vertex in vertices}
    for left, right in edges:
        merged = component_by_vertex[left] | component_by_vertex[right]
        component_by_vertex.update(dict.fromkeys(merged, merged))
    return set(component_by_vertex.values())


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    members_by_label = {}
    for member, label in pairs:
        members_by_label.setdefault(label, set()).add(member)
    return set(map(frozenset, members_by_label.values()))


def haversine_km(a: dict, b: dict) -> float:
    coordinates = a["lat"], a["lon"], b["lat"], b["lon"]
    if None in coordinates:
        return math.inf
    lat_a, lon_a, lat_b, lon_b = map(math.radians, coordinates)
    lat_term = math.sin((lat_b - lat_a) / 2) ** 2
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(lat_term + lon_term))


def cluster_events(
    events: list[dict], radius_km: float, max_gap: timedelta
) -> set[frozenset]:
    edges = [
        (a["id"], b["id"])
        for a, b in combinations(events, 2)
        if abs(a["time"] - b["time"]) <= max_gap
        and (a["source"] == b["source"] or haversine_km(a, b) <= radius_km)
    ]
    return components([event["id"] for event in events], edges)
