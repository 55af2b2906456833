"""Test the skew-resistant operators against standard windows, joins and brute-force references."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows, get_executed_plan
from tests.rows import timestamp_at, values
from voltweave.functions.times import HOUR, MINUTE
from voltweave.operators import sequence
from voltweave.operators.asof import Timeline, asof_join
from voltweave.operators.components import connected_components
from voltweave.operators.dedupe import deduplicate_by_key
from voltweave.operators.lookup import join_lookup
from voltweave.operators.median import exact_median
from voltweave.operators.proximity import group_by_proximity
from voltweave.operators.skew import segment_hot_keys
from voltweave.session import scoped_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def skewed(make):
    """Build skewed rows: a third share one hot key and timestamp, and a third have a null key."""
    rng = random.Random(2)
    rows = []
    for row_id in range(3000):
        key = ["hot", None, f"k{rng.randrange(200)}"][row_id % 3]
        time = (
            timestamp_at(microseconds=1)
            if key == "hot"
            else timestamp_at(minutes=rng.randrange(50))
        )
        rows.append(
            (key, time, row_id, rng.randrange(100) if rng.random() < 0.02 else None)
        )
    rng.shuffle(rows)
    return make.table("key string, time timestamp_ntz, id long, value long", rows)


def test_sequence_operators_match_window_functions(skewed):
    value = F.col("value")
    result = sequence.along(
        skewed,
        ["key"],
        ["time", "id"],
        previous_id=sequence.lag_value(F.col("id")),
        previous_value=sequence.lag_value(value),
        following_id=sequence.lead_value(F.col("id")),
        so_far=sequence.running_sum(value),
        record=sequence.preceding_max(value),
        carried=sequence.last_non_null(value),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = skewed.select(
        "*",
        F.lag("id").over(window),
        F.lag(value).over(window),
        F.lead("id").over(window),
        F.zeroifnull(F.sum(value).over(window)),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.last(value, True).over(window),
    )
    assert_same_rows(result.collect(), expected.collect())


def test_hot_keys_split_into_small_segments_despite_tied_timestamps(skewed):
    segments = segment_hot_keys(skewed, ["key"], ["time", "id"])
    segment_sizes = skewed.groupBy("key", segments.number).count()
    assert max(values(segment_sizes, "count")) < 3000 / 12
    assert set(values(skewed.filter(segments.is_heavy), "key")) == {"hot", None}


def test_hash_collision_does_not_merge_hot_keys(make):
    # Spark's hash functions skip nulls, so these two keys collide.
    rows = [
        (*key, row_id) for row_id in range(300) for key in (("a", None), (None, "a"))
    ]
    df = make.table("x string, y string, id long", rows)
    result = sequence.along(df, ["x", "y"], ["id"], n=sequence.running_sum(F.lit(1)))
    assert_same_rows(result.collect(), [(*row, row[-1] + 1) for row in rows])


def test_sequence_operators_handle_empty_input(skewed):
    result = sequence.along(
        skewed.limit(0), ["key"], ["id"], n=sequence.running_sum(F.lit(1))
    )
    assert result.columns == [*skewed.columns, "n"] and result.isEmpty()


def test_deduplicate_by_key_drops_duplicates_before_shuffle(skewed):
    deduped_df = deduplicate_by_key(skewed, ["key"], [F.desc("id")])
    assert_same_rows(
        values(deduped_df, "key", "id"), skewed.groupBy("key").max("id").collect()
    )
    assert "row_number(), 1, Partial" in get_executed_plan(deduped_df)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, make, skewed, how, match_nulls
):
    labels = {"hot": 1, None: 2, "k7": 3, "unused": 4}
    lookup = make.table("key string, label int", labels.items())
    if not match_nulls:
        del labels[None]
    pairs = [(row_id, labels.get(key)) for key, row_id in values(skewed, "key", "id")]
    expected = [pair for pair in pairs if how == "left" or pair[1]]

    broadcast_df = join_lookup(skewed, lookup, "key", how, match_nulls)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    assert_same_rows(values(broadcast_df, "id", "label"), expected)
    with scoped_settings(spark, NO_BROADCAST):
        salted_df = join_lookup(skewed, lookup, "key", how, match_nulls)
        assert "Broadcast" not in get_executed_plan(
            salted_df
        ) and "_salt" in get_executed_plan(salted_df)
        assert_same_rows(values(salted_df, "id", "label"), expected)


def test_salting_distributes_hot_key_across_partitions(spark, make, skewed):
    with scoped_settings(
        spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_lookup(skewed, make.table("key string", [("hot",)]), "key")
        assert joined_df.select(F.spark_partition_id()).distinct().count() >= 4


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(make, forward):
    rng = random.Random(3)

    def make_random_rows(count):
        keys = ["hot", "hot", "a", "b", None]
        times = [None, *(timestamp_at(minutes=20 * step) for step in range(150))]
        return [
            (rng.choice(keys), rng.choice(times), row_id) for row_id in range(count)
        ]

    def find_nearest_event_id(key, time):
        sign = 1 if forward else -1
        candidates = [
            (t, event_id) for k, t, event_id in events if k == key and k and t and time
        ]
        gaps = [((t - time) * sign, event_id * sign) for t, event_id in candidates]
        in_tolerance = [
            (gap, signed_id) for gap, signed_id in gaps if timedelta(0) <= gap <= HOUR
        ]
        return min(in_tolerance)[1] * sign if in_tolerance else None

    probes = make_random_rows(400)
    events = make_random_rows(200) * 2
    left = Timeline(
        make.table("key string, t timestamp_ntz, probe int", probes), "t", "probe"
    )
    right = Timeline(
        make.table("key string, t timestamp_ntz, event int", events), "t", "event"
    )
    joined_df = asof_join(left, right, "key", HOUR, forward)
    expected = [
        (probe_id, find_nearest_event_id(key, time)) for key, time, probe_id in probes
    ]
    assert_same_rows(values(joined_df, "probe", "match.event"), expected)


def test_exact_median(make):
    rng = random.Random(4)
    groups = {
        "hot": [rng.random() for _ in range(900)],
        "ties": [1.0, 1.0, 2.0, 2.0],
        "odd": [9.0, 1.0, 1.0, 5.0, 7.0],
        None: [3.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in (*group, None)]
    result = exact_median(
        make.table("key string, x double", [*rows, ("none", None)]), ["key"], "x"
    )
    assert_same_rows(
        result.collect(), [(k, statistics.median(v)) for k, v in groups.items()]
    )


def test_connected_components_on_path_star_and_random_graphs(make):
    randrange = random.Random(5).randrange
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1150)]
        + [(7, 7)]
    )
    edges += [(randrange(2000, 2200), randrange(2000, 2200)) for _ in range(90)]
    result = connected_components(make.table("left int, right int", edges))
    vertices = {vertex for edge in edges for vertex in edge}
    assert brute_force.group_by_label(result.collect()) == brute_force.components(
        vertices, edges
    )


def test_proximity_groups_match_brute_force(make):
    rng = random.Random(6)
    events = []

    def add_random_events(count, lat, lon, lat_spread, lon_spread, minutes):
        for _ in range(count):
            wrapped_lon = (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
            location = {
                "lat": lat + rng.uniform(-lat_spread, lat_spread),
                "lon": wrapped_lon,
            }
            time = timestamp_at(minutes=rng.choice(minutes))
            events.append({"source": len(events), "time": time, **location})

    add_random_events(250, 48, 11, 0.25, 0.4, range(0, 400, 10))
    add_random_events(60, 0, 180, 0.15, 0.15, range(0, 200, 15))
    add_random_events(40, 89.85, 0, 0.15, 180, range(0, 200, 15))
    # Three dense clusters in a line: the first two are just in range, the third just out of range.
    for lat in (30.0, 30.0935, 30.1875):
        add_random_events(150, lat, 5, 0.002, 0.01, [0, 20])
    for minutes in (0, 30, 60.000001):
        events += [
            {
                "source": source,
                "time": timestamp_at(minutes=minutes),
                "lat": None,
                "lon": 5.0,
            }
            for source in (-1, -2)
        ]
    events = [{"id": event_id, **event} for event_id, event in enumerate(events)]

    df = make.table(
        "id int, source int, time timestamp_ntz, lat double, lon double", events
    )
    result = values(group_by_proximity(df, 10, 30 * MINUTE), "id", "group")
    assert brute_force.group_by_label(result) == brute_force.cluster_events(
        events, 10, 30 * MINUTE
    )
