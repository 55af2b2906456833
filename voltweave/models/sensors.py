"""Per-node models fitted in closed form from aggregated moments."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import all_of
from voltweave.functions.numbers import varies
from voltweave.models.holdout import filter_operational_readings
from voltweave.operators.lookup import join_lookup
from voltweave.plans.workspace import materialise, materialise_if_needed

SENSORS = ("consumption_mwh", "voltage_kv", "frequency_hz", "power_factor")

# Chi-squared threshold (four degrees of freedom) with the same tail probability as three sigma.
THREE_SIGMA_SCORE = 16.25
MIN_CORRELATION_DETERMINANT = 1e-6


def temperature_sensitivity(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a per-node least-squares regression of consumption on temperature, excluding outages."""
    y = F.col("consumption_mwh").cast("double")
    x = F.col("temperature_c").cast("double")
    slope = F.when(varies(y), F.regr_slope(y, x)).otherwise(0.0)
    r_squared = F.try_divide(slope * F.regr_sxy(y, x), F.regr_syy(y, x))
    return (
        filter_operational_readings(readings, "consumption_mwh", "temperature_c")
        .groupBy("node_id")
        .agg(
            F.count("*").alias("reading_count"),
            slope.alias("slope_mwh_per_c"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept_mwh"),
            F.when(varies(y), r_squared).alias("r_squared"),
            varies(x).alias("has_spread"),
        )
        .filter((F.col("reading_count") >= min_readings) & F.col("has_spread"))
        .drop("has_spread")
    )


def _fit_sensor_models(readings: DataFrame, min_readings: int) -> DataFrame:
    """Return each node's means and its covariance matrix reduced to upper triangular form.

    After Gaussian elimination, ``cov_i_i`` is the residual variance of sensor i given the earlier
    sensors, and ``cov_i_j / cov_i_i`` is the regression coefficient of sensor j on that residual.
    """
    sensor_indices = range(len(SENSORS))
    models = (
        readings.groupBy("node_id")
        .agg(
            all_of([F.count("*") >= min_readings, *map(varies, SENSORS)]).alias(
                "has_model"
            ),
            *[F.avg(SENSORS[i]).alias(f"mean_{i}") for i in sensor_indices],
            *[
                F.covar_samp(SENSORS[i], SENSORS[j]).alias(f"cov_{i}_{j}")
                for i, j in combinations_with_replacement(sensor_indices, 2)
            ],
        )
        .filter("has_model")
    )
    diagonal_product = math.prod(F.col(f"cov_{i}_{i}") for i in sensor_indices)
    models = models.withColumn("variance_product", diagonal_product)
    for k in sensor_indices:
        models = models.withColumns(
            {
                f"cov_{i}_{j}": F.col(f"cov_{i}_{j}")
                - F.try_divide(f"cov_{k}_{i}", f"cov_{k}_{k}") * F.col(f"cov_{k}_{j}")
                for i, j in combinations_with_replacement(sensor_indices[k + 1 :], 2)
            }
        )
    determinant = F.try_divide(diagonal_product, "variance_product")
    return models.filter(determinant >= MIN_CORRELATION_DETERMINANT)


def multi_sensor_anomalies(
    readings: DataFrame, threshold: float = THREE_SIGMA_SCORE, min_readings: int = 30
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from the node mean exceeds ``threshold``."""
    id_columns = ("reading_id", "node_id", "reading_timestamp")
    sensor_columns = [F.col(name).cast("double") for name in SENSORS]
    valid_readings = materialise_if_needed(
        filter_operational_readings(readings, *SENSORS).select(
            *id_columns, *sensor_columns
        ),
        "sensors",
    )
    models = materialise(
        _fit_sensor_models(valid_readings, min_readings), "sensor-models"
    )

    residuals, score = [], F.lit(0.0)
    for j, sensor in enumerate(SENSORS):
        residual = F.col(sensor) - F.col(f"mean_{j}")
        for i, previous_residual in enumerate(residuals):
            residual -= previous_residual * F.try_divide(f"cov_{i}_{j}", f"cov_{i}_{i}")
        residuals.append(residual)
        score += F.try_divide(residual**2, f"cov_{j}_{j}")
    scored = join_lookup(valid_readings, models, "node_id").select(
        *id_columns, score.alias("score")
    )
    return scored.filter(F.col("score") > threshold)
