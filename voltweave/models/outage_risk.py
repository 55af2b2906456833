"""Logistic regression for the probability that an operational node's next reading is an outage."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present
from voltweave.functions.numbers import safe_divide
from voltweave.models.holdout import holdout_start
from voltweave.operators.lookup import join_lookup
from voltweave.operators.sequence import along, lead_value, lag_value
from voltweave.plans.workspace import materialise, materialise_if_needed
from voltweave.schemas import READING_ORDER
from voltweave.sinks.warehouse import Warehouse
from voltweave.sources.tables import create_single_row_df

log = logging.getLogger(__name__)

NOMINAL_FREQUENCY_HZ = 50
FEATURE_STEPS = 10
REGULARISATION = 1e-3

_ID_COLUMNS = ("reading_id", "node_id", "reading_timestamp")


def _scale_feature(value: Column, limit: float) -> Column:
    """Clamp a value to [0, ``limit``], scale it to [0, 1] and quantise it. Nulls become 0."""
    scaled = F.least(F.greatest(value.cast("double"), F.lit(0.0)) / limit, F.lit(1.0))
    return F.rint(scaled * FEATURE_STEPS) / FEATURE_STEPS


def _build_features() -> dict[str, Column]:
    """Build stress features. A missing nominal voltage falls back to the node's previous voltage."""
    voltage_ratio = safe_divide(
        F.col("voltage_kv"), F.coalesce("nominal_voltage_kv", "previous_voltage_kv")
    )
    frequency_deviation = F.col("frequency_hz") - NOMINAL_FREQUENCY_HZ
    return {
        "voltage_sag": _scale_feature(1 - voltage_ratio, 0.1),
        "voltage_swell": _scale_feature(voltage_ratio - 1, 0.25),
        "underfrequency": _scale_feature(-frequency_deviation, 0.4),
        "overfrequency": _scale_feature(frequency_deviation, 0.4),
        "poor_power_factor": _scale_feature(0.95 - F.col("power_factor"), 0.2),
        "age": _scale_feature(
            F.year("reading_timestamp") - F.col("commission_year").cast("long"), 60
        ),
    }


def build_risk_examples(
    readings: DataFrame, nodes: DataFrame, nominal_voltages: DataFrame
) -> DataFrame:
    """Return features and labels for operational readings whose next outage flag is non-null."""
    operational_voltage = F.when(~F.col("outage_flag"), F.col("voltage_kv"))
    transitions = along(
        readings,
        ["node_id"],
        READING_ORDER,
        next=lead_value(F.struct("outage_flag", "reading_timestamp")),
        previous_voltage_kv=lag_value(operational_voltage),
    ).filter(~F.col("outage_flag") & F.col("next.outage_flag").isNotNull())
    node_attributes = nodes.join(nominal_voltages, "node_type", "left").select(
        "node_id", "commission_year", "nominal_voltage_kv"
    )
    return join_lookup(transitions, node_attributes, "node_id", "left").select(
        *_ID_COLUMNS,
        F.col("next.outage_flag").alias("next_is_outage"),
        F.col("next.reading_timestamp").alias("next_timestamp"),
        F.array(*_build_features().values()).alias("features"),
    )


def fit_risk_model(examples: DataFrame) -> DataFrame:
    """Fit the model and return one row with its intercept, weights and feature names.

    Features are quantised, so one aggregation reduces any number of examples to a bounded table
    of counts for the solver to iterate over. If the input is empty or contains only one class,
    the model predicts a probability of 0.5 for every reading.
    """
    feature_names = list(_build_features())
    label = F.col("next_is_outage").cast("double").alias("label")
    feature_columns = [
        F.col("features")[index].alias(name) for index, name in enumerate(feature_names)
    ]
    counts = materialise(
        examples.groupBy(label, *feature_columns).count(), "risk-counts"
    )
    intercept = 0.0
    weights = [0.0] * len(feature_names)
    if counts.select("label").distinct().count() == 2:
        estimator = LogisticRegression(
            weightCol="count", regParam=REGULARISATION, tol=1e-4
        )
        model = estimator.fit(
            counts.withColumn("features", array_to_vector(F.array(*feature_names)))
        )
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
    return create_single_row_df(
        examples.sparkSession,
        intercept=intercept,
        weights=weights,
        feature_names=feature_names,
    )


def score_risk(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``risk``, the probability that the next reading is an outage."""
    params = model.first()
    terms = (
        F.col("features")[index] * weight for index, weight in enumerate(params.weights)
    )
    return examples.withColumn(
        "risk", 1 / (1 + F.exp(-sum(terms, F.lit(params.intercept))))
    )


def compute_roc_auc(scored: DataFrame) -> float:
    """Return the area under the ROC curve, giving tied scores half credit."""
    labelled = scored.withColumn("label", F.col("next_is_outage").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )


def backtest_outage_risk(
    readings: DataFrame, nodes: DataFrame, nominal_voltages: DataFrame, location: str
) -> Warehouse:
    """Fit on all but the last seven dates; store the ``model``, ``scores`` and ``accuracy``."""
    sensor_columns = ("voltage_kv", "frequency_hz", "power_factor", "outage_flag")
    valid_readings = readings.filter(all_present("node_id", "reading_timestamp"))
    history = materialise_if_needed(
        valid_readings.select(*_ID_COLUMNS, *sensor_columns), "risk-history"
    )
    cutoff = holdout_start(history)
    examples = materialise(
        build_risk_examples(history, nodes, nominal_voltages), "risk-examples"
    )

    warehouse = Warehouse(readings.sparkSession, location)
    training = examples.filter(F.col("next_timestamp") < cutoff)
    model = warehouse.store("model", fit_risk_model(training))
    scored = score_risk(model, examples.filter(F.col("reading_timestamp") >= cutoff))
    scores = warehouse.store(
        "scores", scored.select(*_ID_COLUMNS, "next_is_outage", "risk")
    )
    auc = compute_roc_auc(scores)
    warehouse.store("accuracy", create_single_row_df(warehouse.spark, auc=auc))
    log.info("outage risk: area under the curve %.3f", auc)
    return warehouse
