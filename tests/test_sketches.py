"""Tests that compare the approximate reports with exact counts and ranks."""

from collections import defaultdict

import pytest

from tests.rows import values
from voltweave.analytics import sketches
from voltweave.queries.reports import energy, quality


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, group, quantile):
    assert estimate in group
    assert sum(value < estimate for value in group) <= (quantile + 0.005) * len(group)
    assert sum(value <= estimate for value in group) >= (quantile - 0.005) * len(group)


def test_consumption_percentiles(data):
    groups = defaultdict(list)
    for row in data["power_readings"].join(data["grid_nodes"], "node_id").collect():
        if row.consumption_mwh is not None:
            groups[row.region, row.node_type].append(float(row.consumption_mwh))
    result = energy.consumption_percentiles_approx(data.spark, data.folder).collect()
    assert len(result) == len(groups)
    for row in result:
        group = groups[row.region, row.node_type]
        assert row.value_count == len(group)
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(estimate, group, quantile)


def test_arrival_delay_percentiles(data):
    newest_first = (
        data["landed_readings"].orderBy("event_time", ascending=False).collect()
    )
    groups = defaultdict(list)
    for row in {row.reading_id: row for row in newest_first}.values():
        if row.reading_timestamp:
            delay = (row.event_time - row.reading_timestamp).total_seconds()
            groups[row.region, row.event_time.date()].append(delay)
    result = quality.arrival_delay_percentiles_approx(data.spark, data.folder).collect()
    assert len(result) == len(groups)
    for row in result:
        group = groups[row.region, row.arrival_date]
        assert row[2:4] == (len(group), sum(delay > 20 for delay in group))
        assert_is_quantile(row.p50_seconds, group, 0.5)
        assert_is_quantile(row.p99_seconds, group, 0.99)


def test_distinct_readings(data):
    groups = defaultdict(list)
    for row in data["landed_readings"].collect():
        groups[row.event_time.date()].append(row)
        groups[None].append(row)
    result = quality.distinct_readings_approx(data.spark, data.folder).collect()
    assert len(result) == len(groups)
    for day, landed_rows, *estimates in result:
        assert landed_rows == len(groups[day])
        exact_counts = [
            len({row[name] for row in groups[day]})
            for name in ("reading_id", "node_id")
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_duplicates_do_not_change_distinct_counts(spark):
    landing = spark.range(200_000, numPartitions=1).selectExpr(
        "timestamp_ntz '2024-03-01' event_time",
        "string(id) reading_id",
        "string(id % 9000) node_id",
    )
    baseline = sketches.distinct_readings(landing).drop("landed_rows").collect()
    duplicated_df = landing.union(landing.filter("reading_id LIKE '%7'")).repartition(5)
    assert set(
        sketches.distinct_readings(duplicated_df).drop("landed_rows").collect()
    ) == set(baseline)
    daily_counts, total_counts = (row[1:] for row in baseline)
    assert total_counts == daily_counts == pytest.approx((200_000, 9000), rel=0.03)


def test_empty_input_returns_grand_total_row(make):
    totals = sketches.distinct_readings(make.landing([]))
    assert values(totals, *totals.columns) == [(None, 0, 0, 0)]
