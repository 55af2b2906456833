"""Tests for the batch reports, using inputs small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import START, timestamp_at, make_reading_series, values
from voltweave.analytics import (
    alerts,
    anomalies,
    capacity,
    hourly,
    outages,
    quality,
    regional,
    replays,
    spikes,
    trends,
)
from voltweave.functions.times import DAY, MINUTE


def test_deduplication_keeps_latest_record_including_nulls(make):
    original = {
        "reading_id": "r",
        "event_time": START,
        "consumption_mwh": 5,
        "region": "West",
    }
    correction = {
        "reading_id": "r",
        "event_time": timestamp_at(seconds=1),
        "region": "East",
    }
    landing = make.landing([correction, original, correction])
    assert values(replays.clean_readings(landing), "consumption_mwh", "region") == [
        (None, "East")
    ]
    assert values(replays.first_copies(landing), "region") == ["West"]
    assert replays.replay_audit(landing).first()[1:] == (3, 1, 1, 3, 1, 5.0)


def test_outage_ends_on_false_or_null_flag(make):
    flags = [True, True, False, True, None, False, True, True, True]
    landing = make.landing(
        make_reading_series("A", outage_flag=flags)
        + make_reading_series("stranger", outage_flag=[True])
    )
    assert_same_rows(
        outages.outage_events(landing).collect(),
        [
            ("A", 1, START, timestamp_at(hours=1), 2, timestamp_at(hours=2)),
            (
                "A",
                2,
                timestamp_at(hours=3),
                timestamp_at(hours=3),
                1,
                timestamp_at(hours=4),
            ),
            ("A", 3, timestamp_at(hours=6), timestamp_at(hours=8), 3, None),
            ("stranger", 1, START, START, 1, None),
        ],
    )
    top_nodes = outages.top_outage_nodes(
        landing, make.nodes(A={}), hours_per_reading=0.25
    )
    assert values(
        top_nodes, "node_id", "total_outage_hours", "total_outage_events"
    ) == [("A", 1.5, 3)]
    unsplit_df = outages.top_outage_nodes(landing, make.nodes(A={}), split_runs=False)
    assert values(unsplit_df, "total_outage_hours", "total_outage_events") == [(6.0, 1)]


def test_surge_is_evaluated_on_latest_day_per_node(make):
    readings = make.readings(
        make_reading_series(
            "surging", DAY, consumption_mwh=[99, 10, 10, 10, 10, 10, 10, 24]
        )
        + make_reading_series("on the limit", DAY, consumption_mwh=[8, 12])
        + make_reading_series("over it", DAY, consumption_mwh=[10, 50, 10])
    )
    nodes = make.nodes(**dict.fromkeys(["surging", "on the limit", "over it"], {}))
    (surge,) = trends.consumption_surge_nodes(readings, nodes).collect()
    assert surge[4:] == (date(2024, 3, 8), 24.0, 12.0, 7, 100.0)


def test_rolling_window_counts_dates_with_readings_and_rounds_half_up(make):
    readings = make.readings(
        make_reading_series("A", 60 * DAY, consumption_mwh=[2.67, None, 2.68])
    )
    rolling_df = trends.rolling_consumption(readings).orderBy("reading_date")
    expected = [(2.67, 1), (2.67, 2), (2.68, 3)]
    assert values(rolling_df, "rolling_7day_avg_mwh", "days_in_window") == expected


def test_renewable_share_is_null_when_generation_is_zero(make):
    share = regional.daily_renewable_share(
        make.readings(make_reading_series("A", generation_mwh=[0, 0])),
        make.nodes(A={"is_renewable": True}),
    )
    assert share.first()[2:] == (0.0, 0.0, None)


def test_anomaly_detection_flags_outlier_and_ignores_constant_series(make):
    landing = make.landing(
        make_reading_series("A", consumption_mwh=[100] * 11 + [10, None])
        + make_reading_series("flat", consumption_mwh=[0.1] * 30)
        + make_reading_series("single", consumption_mwh=[5])
    )
    severity_df = anomalies.anomaly_severity(landing)
    assert values(severity_df, "z_score", "anomaly_severity") == [
        (-3.18, "CRITICAL — 3 sigma")
    ]
    assert values(anomalies.zscore_anomalies_abs(landing), "node_mean", "z_score") == [
        (92.5, 3.18)
    ]
    assert values(anomalies.anomaly_count(make.landing([])), "anomaly_count") == [0]


def test_spikes_require_change_above_50_percent_and_do_not_skip_nulls(make):
    landing = make.landing(
        make_reading_series("A", consumption_mwh=[100, 150, 226, 100, 0, 5, None, 900])
    )
    assert values(spikes.demand_spikes(landing), "consumption_mwh", "pct_change") == [
        (0.0, -100.0),
        (100.0, -55.75),
        (226.0, 50.67),
        (5.0, None),
    ]
    top_spikes = spikes.top_demand_spikes(landing, count=3)
    assert values(top_spikes, "spike_type") == ["SPIKE DOWN", "SPIKE DOWN", "SPIKE UP"]


def test_duplicate_negative_readings_count_as_top_spikes(make):
    readings = make.readings(make_reading_series(None, consumption_mwh=[-4]) * 50)
    assert values(spikes.top_demand_spikes(readings), "pct_change") == [0.0] * 20


def test_utilisation_boundary_cases(make):
    rows = make_reading_series("edge", consumption_mwh=[19.996]) + make_reading_series(
        "zero", consumption_mwh=[1]
    )
    landing = make.landing(rows)
    nodes = make.nodes(edge={"capacity_mw": 100}, zero={"capacity_mw": 0}, silent={})
    underutilised_df = capacity.underutilised_nodes(landing, nodes)
    assert values(underutilised_df, "below_pct", "utilisation_pct") == [
        (20, 20.0),
        (50, 20.0),
    ]
    assert capacity.decommission_candidates(landing, nodes).isEmpty()
    assert values(
        capacity.utilisation_bands(landing, nodes), "node_id", "utilisation_status"
    ) == [
        ("edge", "DECOMMISSION CANDIDATE"),
        ("zero", "HIGH UTILISATION"),
    ]


def test_detects_gaps_over_one_hour_and_interpolates_short_gaps(make):
    times = [
        START,
        timestamp_at(hours=1),
        timestamp_at(hours=2, seconds=1),
        timestamp_at(hours=5),
        timestamp_at(hours=13),
    ]
    readings = make.readings(
        make_reading_series(
            "A", reading_timestamp=times, consumption_mwh=[1, 1, 1, 4, 0]
        )
    )
    assert sorted(values(hourly.reading_gaps(readings), "missing_hours")) == [0, 2, 7]
    filled_df = hourly.hourly_gap_fill(readings).filter("is_filled")
    expected = [(timestamp_at(hours=3), 2.0), (timestamp_at(hours=4), 3.0)]
    assert_same_rows(values(filled_df, "hour_bucket", "consumption_mwh"), expected)


@pytest.mark.parametrize("count, is_stuck", [(9, False), (10, True)])
def test_meter_is_stuck_after_ten_equal_values(make, count, is_stuck):
    readings = make.readings(
        make_reading_series("A", consumption_mwh=[3] * count + [None])
    )
    assert values(quality.sensor_quality_report(readings), "is_stuck") == [is_stuck]


def test_recurring_alerts_count_strictly_earlier_alerts_within_one_week(make):
    week_later = timestamp_at(days=7)
    times = [START, START, START, week_later, week_later + timedelta(microseconds=1)]
    alert_fields = {"node_id": "A", "alert_type": "Outage", "affected_mw": 2}
    history = make.alerts(
        {"alert_id": str(n), "alert_timestamp": time, **alert_fields}
        for n, time in enumerate(times)
    )
    recurring = alerts.recurring_node_alerts(history).collect()
    assert_same_rows(recurring, [("3", "A", "Outage", week_later, 3, START, 6.0)])


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_incidents_match_brute_force(request, tables):
    data = request.getfixturevalue(tables)
    joined_df = data["alert_history"].join(data["grid_nodes"], "node_id", "left")
    events_df = joined_df.selectExpr(
        "*", "alert_id id", "node_id source", "alert_timestamp time"
    )
    events = {
        row.id: row.asDict()
        for row in events_df.dropna(subset=["source", "time"]).collect()
    }
    expected = []
    for group in brute_force.cluster_events(list(events.values()), 10, 30 * MINUTE):
        nodes = {events[member]["source"] for member in group}
        start = min(events[member]["time"] for member in group)
        expected += [
            (member, min(group), len(group), len(nodes), start) for member in group
        ]
    result_df = alerts.alert_incident_groups(data["alert_history"], data["grid_nodes"])
    assert_same_rows(result_df.collect(), expected)
