"""Test the models against NumPy and brute-force references, and check holdout accuracy."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import timestamp_at, make_reading_series, values
from voltweave.functions.times import HOUR
from voltweave.models import clipping, forecast, load_profiles, outage_risk, sensors
from voltweave.queries.inputs import read_archived_readings


def sigma_clip(samples):
    initial_count, passes = len(samples), 0
    while len(set(samples)) > 1:
        mean, stddev = statistics.mean(samples), statistics.stdev(samples)
        inliers = [value for value in samples if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(samples):
            break
        samples, passes = inliers, passes + 1
    stddev = float(statistics.stdev(samples)) if len(samples) > 1 else None
    return (
        len(samples),
        initial_count - len(samples),
        passes,
        float(statistics.mean(samples)),
        stddev,
    )


@pytest.mark.parametrize("max_values_in_task", [1000, 30, 0])
def test_clipping_within_and_across_tasks_matches_brute_force(make, max_values_in_task):
    rng = random.Random(8)
    histories = {
        "layered": [round(rng.gauss(50, 1), 4) for _ in range(300)]
        + [-900, 70, 10**4, 10**6],
        "flat after": [0.1] * 40 + [7],
        "short": [10] * 11 + [100],
        "single": [5],
    }
    rows = [
        row
        for node, xs in histories.items()
        for row in make_reading_series(node, consumption_mwh=xs)
    ]
    rows += make_reading_series(None, consumption_mwh=[1]) + make_reading_series(
        "unmeasured", consumption_mwh=[None]
    )
    result = clipping.sigma_clipped_baseline(
        make.readings(rows), 3.0, max_values_in_task
    )
    assert_same_rows(
        result.collect(), [(node, *sigma_clip(xs)) for node, xs in histories.items()]
    )


@pytest.mark.parametrize("zeros, extremes", [(44_449, 2_778), (17, 1)])
def test_clipping_retains_values_at_threshold_for_any_sample_size(
    spark, zeros, extremes
):
    value_sql = f"CASE WHEN id < {extremes} THEN 13 WHEN id < {2 * extremes} THEN -13 ELSE 0 END"
    readings = spark.range(zeros + 2 * extremes).selectExpr(
        "'A' AS node_id", f"CAST({value_sql} AS DECIMAL(12, 4)) AS consumption_mwh"
    )
    result = clipping.sigma_clipped_baseline(readings).collect()
    assert_same_rows(result, [("A", zeros + 2 * extremes, 0, 0, 0.0, 13 / 3)])


def test_temperature_sensitivity_fits_linear_regression_per_node(make):
    def make_node_rows(node_id, temperatures, consumption):
        outage_flags = [False] * len(temperatures)
        return make_reading_series(
            node_id,
            temperature_c=temperatures,
            consumption_mwh=consumption,
            outage_flag=outage_flags,
        )

    readings = make.readings(
        make_node_rows("heating", range(10), [50 - 2 * t for t in range(10)])
        + make_node_rows("flat", range(10), [0.1] * 10)
        + make_node_rows("indoors", [20] * 10, range(10))
        + make_node_rows("short", range(9), range(9))
    )
    expected = [("heating", 10, -2.0, 50.0, 1.0), ("flat", 10, 0.0, 0.1, None)]
    assert_same_rows(sensors.temperature_sensitivity(readings).collect(), expected)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_multi_sensor_scores_match_numpy(request, make, tables):
    ramp = [*range(39), 500]
    collinear_rows = make_reading_series(
        "collinear",
        consumption_mwh=ramp,
        voltage_kv=ramp,
        frequency_hz=[n % 3 for n in ramp],
        power_factor=[n % 2 for n in ramp],
        outage_flag=[False] * 40,
    )
    readings = read_archived_readings(request.getfixturevalue(tables)).union(
        make.readings(collinear_rows)
    )
    valid_df = readings.where("NOT outage_flag").dropna(
        subset=["node_id", *sensors.SENSORS]
    )
    expected = []
    for _, node_pdf in valid_df.toPandas().groupby("node_id"):
        x = node_pdf[list(sensors.SENSORS)].to_numpy(float)
        if (
            len(x) >= 30
            and np.ptp(x, axis=0).all()
            and np.linalg.det(np.corrcoef(x.T)) >= 1e-6
        ):
            x_centred = x - x.mean(axis=0)
            scores = (x_centred @ np.linalg.inv(np.cov(x.T)) * x_centred).sum(axis=1)
            expected += [
                pair
                for pair in zip(node_pdf.reading_id, scores.tolist())
                if pair[1] > 16.25
            ]
    result = sensors.multi_sensor_anomalies(readings)
    assert expected
    assert_same_rows(values(result, "reading_id", "score"), expected)


def test_forecast_beats_node_mean_baseline_on_holdout_week(sample, tmp_path):
    outputs = forecast.backtest_demand_forecast(
        read_archived_readings(sample), str(tmp_path)
    )
    holdout = outputs["predictions"].toPandas()
    errors = [
        (holdout[c] - holdout.actual_mwh).abs().mean() for c in holdout.columns[:-3:-1]
    ]
    assert len(holdout) >= 500 and errors[0] <= 0.85 * errors[1]
    assert outputs["errors"].first()[1:] == pytest.approx(errors)


def test_forecast_is_finite_and_has_no_holdout_leakage(make, tmp_path):
    def make_node_rows(node_id, train_values, holdout_value):
        times = [timestamp_at(hours=n) for n in range(len(train_values))] + [
            timestamp_at(days=9 + n) for n in range(7)
        ]
        consumption = train_values + [holdout_value] * 7
        return make_reading_series(
            node_id,
            reading_timestamp=times,
            consumption_mwh=consumption,
            outage_flag=[False] * 99,
        )

    hourly_load = [10 + n % 24 for n in range(24)]
    rows = (
        make_node_rows("A", hourly_load, 1)
        + make_node_rows("B", hourly_load, 999)
        + make_node_rows("zero", [0] * 24, 1)
    )
    readings = make.readings(rows + make_node_rows("short", hourly_load[1:], 1))
    predictions = forecast.backtest_demand_forecast(readings, str(tmp_path))[
        "predictions"
    ]
    by_node = (
        predictions.toPandas()
        .sort_values("reading_id")
        .groupby("node_id")
        .predicted_mwh
    )
    predicted = by_node.apply(list).to_dict()
    assert predicted == {
        "A": pytest.approx(predicted["B"]),
        "B": predicted["B"],
        "zero": [0] * 7,
    }
    assert all(map(math.isfinite, predicted["A"]))


def expected_risk_examples(readings):
    rows = readings.dropna(subset=["node_id", "reading_timestamp"]).collect()
    rows.sort(key=lambda row: (row.node_id, row.reading_timestamp, row.reading_id))
    holdout_dates = sorted({row.reading_timestamp.date() for row in rows})[-7:]
    return [
        (row.reading_id, next_row.outage_flag)
        for row, next_row in itertools.pairwise(rows)
        if row.node_id == next_row.node_id
        and row.outage_flag is False
        and next_row.outage_flag is not None
        and row.reading_timestamp.date() in holdout_dates
    ]


@pytest.mark.parametrize("tables, least_auc", [("sample", 0.7), ("awkward", 0.0)])
def test_outage_risk_labels_and_auc_on_holdout_week(
    request, tmp_path, tables, least_auc
):
    data = request.getfixturevalue(tables)
    lookups = data["grid_nodes"], data["nominal_voltages"]
    outputs = outage_risk.backtest_outage_risk(
        read_archived_readings(data), *lookups, str(tmp_path)
    )
    labels = values(outputs["scores"], "reading_id", "next_is_outage")
    assert_same_rows(labels, expected_risk_examples(read_archived_readings(data)))

    scores = outputs["scores"].toPandas()
    margins = np.subtract.outer(
        *(scores.risk[scores.next_is_outage == y].values for y in (1, 0))
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert scores.risk.between(0, 1).all() and auc >= least_auc
    assert outputs["accuracy"].first().auc == pytest.approx(auc, abs=1e-3)


def test_outage_risk_is_constant_without_positive_labels(awkward, tmp_path):
    readings = read_archived_readings(awkward).withColumn("outage_flag", F.lit(False))
    lookups = awkward["grid_nodes"], awkward["nominal_voltages"]
    outputs = outage_risk.backtest_outage_risk(readings, *lookups, str(tmp_path))
    assert set(values(outputs["scores"], "risk")) == {0.5}


def make_profile_readings(make, load_shapes):
    outage_flags = [False] * 6
    return make.readings(
        row
        for i, load_shape in enumerate(load_shapes)
        for row in make_reading_series(
            f"n{i:03d}", 4 * HOUR, consumption_mwh=load_shape, outage_flag=outage_flags
        )
    )


def test_clustering_cost_matches_brute_force_optimum(spark, make, tmp_path):
    load_shapes = np.random.default_rng(9).integers(1, 20, (7, 6))
    profiles = load_shapes / load_shapes.mean(axis=1, keepdims=True)

    def compute_distances(labels):
        labels = np.array(labels)
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in labels]
        )
        return np.linalg.norm(profiles - centroids, axis=1)

    incomplete_shapes = [[5, 5, 5, 5, 5], [5, 5, 5, 5, 5, 0]]
    readings = make_profile_readings(make, load_shapes.tolist() + incomplete_shapes)
    result = load_profiles.cluster_load_profiles(readings, str(tmp_path)).orderBy(
        "node_id"
    )
    labels, distances = zip(*values(result, "cluster_id", "distance"))
    min_cost = min(
        (compute_distances((0, *rest)) ** 2).sum()
        for rest in itertools.product(range(4), repeat=6)
    )
    assert set(labels) == {0, 1, 2, 3}
    assert distances == pytest.approx(compute_distances(labels))
    assert np.square(distances).sum() == pytest.approx(min_cost)
    assert spark.read.parquet(str(tmp_path / "mean_profiles")).count() == 4


def test_rare_night_load_profiles_form_separate_cluster(spark, tmp_path):
    node = F.floor(F.col("id") / 6)
    block = F.col("id") % 6
    peak = F.when(node < 8, F.when(block == 0, 10**5)).when(block == 2 + node % 3, 100)
    readings = spark.range(180_000).select(
        node.cast("string").alias("node_id"),
        F.make_timestamp_ntz(
            *map(F.lit, (2024, 3, 1)), 4 * block, F.lit(0), F.lit(0)
        ).alias("reading_timestamp"),
        (100 + F.pmod(F.hash("id"), 4) + F.zeroifnull(peak)).alias("consumption_mwh"),
        F.lit(False).alias("outage_flag"),
    )
    result = load_profiles.cluster_load_profiles(readings, str(tmp_path))
    true_label = F.when(
        F.col("node_id").cast("int") >= 8, F.col("node_id").cast("int") % 3
    )
    pairs = result.select(true_label, "cluster_id").distinct().collect()
    assert len(pairs) == len({cluster for _, cluster in pairs}) == 4


def test_clustering_with_few_landmarks_recovers_true_clusters(
    make, tmp_path, monkeypatch
):
    monkeypatch.setattr(load_profiles, "LANDMARKS_PER_DRAW", 13)
    noise = np.random.default_rng(10).integers(0, 4, (400, 6))
    load_shapes = 20 + noise + 30 * np.eye(6, dtype=int)[np.arange(400) % 4]
    readings = make_profile_readings(make, load_shapes.tolist())
    result = load_profiles.cluster_load_profiles(readings, str(tmp_path))
    labels = values(result.orderBy("node_id"), "cluster_id")
    assert len(set(labels)) == 4 and labels == labels[:4] * 100


@pytest.mark.parametrize(
    "shapes, groups", [([], 0), ([[1] * 6, [2] * 6, [1, 2, 3] * 2], 2)]
)
def test_cluster_count_is_capped_by_distinct_profiles(make, tmp_path, shapes, groups):
    result = load_profiles.cluster_load_profiles(
        make_profile_readings(make, shapes), str(tmp_path)
    )
    assert values(result, "distance") == [0.0] * len(shapes)
    assert len(set(values(result, "cluster_id"))) == groups
