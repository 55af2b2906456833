"""Forecast each node's consumption from time of day, a weekend flag and temperature.

A per-node ridge regression models consumption, relative to the node's mean, using three daily
harmonics, a weekend flag and temperature. Spark aggregates the normal equations, so a node's
history is never collected. Only the small linear systems are solved in Python, in batches of nodes.
"""

import logging
import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.numbers import mean
from voltweave.models.holdout import holdout_start, filter_operational_readings
from voltweave.operators.lookup import join_lookup
from voltweave.plans.workspace import materialise_if_needed
from voltweave.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

HARMONICS = 3
MIN_TRAINING_READINGS = 24
# Shrinks coefficients that a short history barely constrains, so forecasts tend to the node's mean.
RIDGE_PENALTY = 1.0
# Caps a reading's relative deviation from its node's mean to limit the influence of outliers.
MAX_RELATIVE_DEVIATION = 1.0


def _build_features() -> Column:
    """Build the feature array for a reading joined with its node's ``usual_temperature``."""
    minute_of_day = F.hour("reading_timestamp") * 60 + F.minute("reading_timestamp")
    angle = minute_of_day * (2 * math.pi / 1440)
    fourier_terms = [
        func(angle * k) for k in range(1, HARMONICS + 1) for func in (F.sin, F.cos)
    ]
    is_weekend = (F.weekday(F.to_date("reading_timestamp")) >= 5).cast("double")
    scaled_temperature = (
        F.zeroifnull(F.col("temperature_c") - F.col("usual_temperature")) / 10
    )
    return F.array(F.lit(1.0), *fourier_terms, is_weekend, scaled_temperature)


_FEATURE_COUNT = 2 * HARMONICS + 3


def _clip_deviation(deviation: Column) -> Column:
    limit = F.lit(MAX_RELATIVE_DEVIATION)
    return F.greatest(-limit, F.least(limit, F.zeroifnull(deviation)))


def _solve_ridge(upper_triangle: Column, rhs: Column) -> Column:
    num_features = _FEATURE_COUNT
    penalty = RIDGE_PENALTY

    @F.arrow_udf("array<double>")
    def solve(products: pa.Array, targets: pa.Array) -> pa.Array:
        rows, columns = np.triu_indices(num_features)
        sums = products.flatten().to_numpy().reshape(-1, len(rows))
        gram = np.empty((len(sums), num_features, num_features))
        gram[:, rows, columns] = gram[:, columns, rows] = sums
        moments = targets.flatten().to_numpy().reshape(-1, num_features, 1)
        weights = np.linalg.solve(gram + penalty * np.eye(num_features), moments)
        return pa.FixedSizeListArray.from_arrays(weights.ravel(), num_features).cast(
            pa.list_(pa.float64())
        )

    return solve(upper_triangle, rhs)


def fit_demand_model(training: DataFrame) -> DataFrame:
    """Return node_id, baseline_mwh, usual_temperature and weights for nodes with enough history."""
    baselines = (
        training.groupBy("node_id")
        .agg(
            F.count("*").alias("history"),
            mean("consumption_mwh").alias("baseline_mwh"),
            mean("temperature_c").alias("usual_temperature"),
        )
        .filter(F.col("history") >= MIN_TRAINING_READINGS)
    )
    deviation = _clip_deviation(F.try_divide("consumption_mwh", "baseline_mwh") - 1)
    examples = join_lookup(training, baselines, "node_id").withColumns(
        {"x": _build_features(), "y": deviation}
    )
    x = [F.col("x")[index] for index in range(_FEATURE_COUNT)]
    normal_equations = examples.groupBy(
        "node_id", "baseline_mwh", "usual_temperature"
    ).agg(
        F.array(*[F.sum(a * b) for a, b in combinations_with_replacement(x, 2)]).alias(
            "products"
        ),
        F.array(*[F.sum(a * F.col("y")) for a in x]).alias("targets"),
    )
    weights = _solve_ridge(F.col("products"), F.col("targets"))
    return normal_equations.withColumn("weights", weights).drop("products", "targets")


def predict_demand(model: DataFrame, inputs: DataFrame) -> DataFrame:
    """Add baseline_mwh and predicted_mwh to (node, timestamp, temperature) rows.

    Rows for nodes without a fitted model are dropped.
    """
    with_features = join_lookup(inputs, model, "node_id").withColumn(
        "x", _build_features()
    )
    deviation = sum(
        F.col("x")[index] * F.col("weights")[index] for index in range(_FEATURE_COUNT)
    )
    predicted = F.col("baseline_mwh") * (1 + _clip_deviation(deviation))
    return with_features.select(
        *inputs.columns, "baseline_mwh", predicted.alias("predicted_mwh")
    )


def compute_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and the node-mean baseline."""
    actual = F.col("actual_mwh")
    return predictions.agg(
        F.count("*").alias("readings"),
        F.avg(F.abs(F.col("predicted_mwh") - actual)).alias("forecast_mae"),
        F.avg(F.abs(F.col("baseline_mwh") - actual)).alias("baseline_mae"),
    )


def backtest_demand_forecast(readings: DataFrame, location: str) -> Warehouse:
    """Fit on all but the last seven dates; store the ``model``, ``predictions`` and ``errors``."""
    id_columns = ("reading_id", "node_id", "reading_timestamp")
    valid_readings = filter_operational_readings(
        readings, "reading_timestamp", "consumption_mwh"
    )
    history = materialise_if_needed(
        valid_readings.select(*id_columns, "consumption_mwh", "temperature_c"), "demand"
    )
    is_held_out = F.col("reading_timestamp") >= holdout_start(history)

    warehouse = Warehouse(readings.sparkSession, location)
    model = warehouse.store("model", fit_demand_model(history.filter(~is_held_out)))
    predictions = predict_demand(model, history.filter(is_held_out)).select(
        *id_columns,
        F.col("consumption_mwh").cast("double").alias("actual_mwh"),
        "baseline_mwh",
        "predicted_mwh",
    )
    errors = warehouse.store(
        "errors", compute_forecast_errors(warehouse.store("predictions", predictions))
    )
    log.info("demand forecast: %s", errors.first().asDict())
    return warehouse
