"""Test the monitoring rules on batch DataFrames, where boundary cases are easiest to verify."""

import pytest

from tests.compare import assert_same_rows
from tests.rows import timestamp_at, make_reading_series, values
from voltweave import schemas
from voltweave.functions.times import SECOND
from voltweave.streaming import rules


@pytest.fixture(scope="module")
def nodes(make):
    return make.nodes(
        A={"node_type": "Wind", "region": "West", "is_renewable": True},
        B={"node_type": "Wind", "region": "East"},
    )


def make_landing_with_clock(make, rows):
    return rules.with_window_time(make.landing(rows).drop("region", "node_type"))


def test_frequency_band_is_inclusive_and_outage_takes_precedence(make):
    frequencies = [49.799, 49.8, 50.2, 50.201, None, 49.0]
    outage_flags = [None, False, False, False, False, True]
    readings = make.readings(
        make_reading_series("A", frequency_hz=frequencies, outage_flag=outage_flags)
    )
    assert values(rules.detect_faults(readings), "frequency_hz", "alert_type") == [
        (49.799, "Frequency Deviation"),
        (50.201, "Frequency Deviation"),
        (49.0, "Outage"),
    ]


def test_mean_voltage_at_threshold_does_not_trigger_alert(make, nodes):
    rows = make_reading_series("A", SECOND, voltage_kv=[114.9, 115, 115.1, None])
    rows += make_reading_series("B", SECOND, voltage_kv=[115, 115, 115.001])
    nominal_voltages = make.table(schemas.NOMINAL_VOLTAGES, [("Wind", 100)])
    alerts = rules.detect_sustained_overvoltage(
        make_landing_with_clock(make, rows), nodes, nominal_voltages
    )
    assert values(alerts, "node_id", "overvoltage_threshold_kv") == [("B", 115.0)]


def test_total_consumption_at_threshold_is_not_peak_demand(make, nodes):
    rows = make_reading_series(
        "A", SECOND, consumption_mwh=[90, -10]
    ) + make_reading_series("B", consumption_mwh=[80.0001])
    capacity = make.table(schemas.REGION_CAPACITY, [("West", 100), ("East", 100)])
    assert values(
        rules.detect_peak_demand(make_landing_with_clock(make, rows), nodes, capacity),
        "region",
    ) == ["East"]


@pytest.mark.parametrize(
    "end_included, ends", [(False, (20, 25, 30)), (True, (15, 20, 25))]
)
def test_sliding_window_assignment_at_boundary(make, end_included, ends):
    reading = make.readings([{"reading_timestamp": timestamp_at(minutes=15)}])
    boundary_df = rules.with_window_time(reading, "reading_timestamp", end_included)
    windows = rules.compute_sliding_avg_consumption(boundary_df)
    assert_same_rows(
        windows.collect(), [(timestamp_at(minutes=end), None, None, 1) for end in ends]
    )


def test_renewable_share_is_zero_without_generation(make, nodes):
    rows = make_reading_series("A", generation_mwh=[0, 4]) + make_reading_series(
        "B", generation_mwh=[None]
    )
    mix = rules.compute_renewable_mix(make_landing_with_clock(make, rows), nodes).drop(
        "window_end", "date"
    )
    expected = [
        ("West", 0.0, 0.0, 0.0),
        ("West", 4.0, 4.0, 100.0),
        ("East", None, 0.0, 0.0),
    ]
    assert_same_rows(mix.collect(), expected)
