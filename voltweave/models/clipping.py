"""Outlier-robust baselines computed by iterative sigma clipping.

Most nodes have a short history and are clipped to convergence within a single task, which takes
one shuffle for the whole grid. The few nodes above ``MAX_VALUES_IN_TASK`` are reduced to value
counts and clipped across tasks, with one aggregation per iteration. Both paths use the same exact
clipping rule, so the result does not depend on which path a node takes.
"""

import bisect
import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from itertools import count
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.functions.logic import all_present
from voltweave.operators.lookup import join_lookup
from voltweave.plans.workspace import materialise, materialise_if_needed

MAX_VALUES_IN_TASK = 50_000

# Values are scaled to integers in the smallest metered unit so that their sums are exact.
_UNITS_PER_MWH = 10**schemas.ENERGY.scale
_CLIP_STATS_SCHEMA = (
    "kept_count long, mean double, squared_offsets double, low long, high long"
)
_RESULT_COLUMNS = (
    "node_id",
    "initial_count",
    "kept_count",
    "rounds",
    "mean",
    "squared_offsets",
)

ClippingRule = Callable[[int, int, int], dict]


def _make_clipping_rule(sigma: float) -> ClippingRule:
    """Return a function mapping count n, sum S and sum of squares Q to a ``_CLIP_STATS_SCHEMA`` row.

    A value x is clipped if (n*x - S)^2 * (n - 1) > sigma^2 * n * (n*Q - S^2). The inclusive bounds
    ``low`` and ``high`` are computed with Python integers to avoid rounding error and overflow.
    """
    numerator, denominator = (Fraction(str(sigma)) ** 2).as_integer_ratio()

    def compute_stats(n: int, total: int, sum_squares: int) -> dict:
        scaled_variance = n * sum_squares - total * total
        scaled_margin = math.isqrt(
            numerator * n * scaled_variance // (denominator * max(n - 1, 1))
        )
        return {
            "kept_count": n,
            "mean": total / n,
            "squared_offsets": scaled_variance / n,
            "low": -((scaled_margin - total) // n),
            "high": (total + scaled_margin) // n,
        }

    return compute_stats


def _clip_within_tasks(values: DataFrame, clipping_rule: ClippingRule) -> DataFrame:
    def clip_sorted(sorted_values: list[int]) -> dict:
        for iteration in count():
            stats = clipping_rule(
                len(sorted_values),
                sum(sorted_values),
                sum(map(mul, sorted_values, sorted_values)),
            )
            start = bisect.bisect_left(sorted_values, stats["low"])
            sorted_values = sorted_values[
                start : bisect.bisect_right(sorted_values, stats["high"])
            ]
            if len(sorted_values) == stats["kept_count"]:
                return {**stats, "rounds": iteration}

    @F.arrow_udf(f"{_CLIP_STATS_SCHEMA}, rounds long")
    def clip(value_lists: pa.Array) -> pa.Array:
        return pa.array(
            [clip_sorted(history.values.to_numpy().tolist()) for history in value_lists]
        )

    histories = values.groupBy("node_id").agg(
        F.count("*").alias("initial_count"),
        F.sort_array(F.collect_list("value")).alias("values"),
    )
    clipped = histories.withColumn("clipped", clip("values"))
    return clipped.select("node_id", "initial_count", "clipped.*")


def _compute_clip_stats(
    value_counts: DataFrame, clipping_rule: ClippingRule
) -> DataFrame:
    """Aggregate value counts to per-node clipping stats; ``narrows`` flags remaining outliers."""

    @F.arrow_udf(_CLIP_STATS_SCHEMA)
    def compute_stats(*moments: pa.Array) -> pa.Array:
        rows = zip(*(map(int, column.to_pylist()) for column in moments))
        return pa.array([clipping_rule(*row) for row in rows])

    value = F.col("value").cast("decimal(19,0)")
    frequency = F.col("copies")
    node_stats = value_counts.groupBy("node_id", "initial_count").agg(
        compute_stats(
            F.sum(frequency), F.sum(value * frequency), F.sum(value * value * frequency)
        ).alias("v"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    has_outliers_expr = "v.low > lowest OR v.high < highest AS narrows"
    return node_stats.selectExpr("node_id", "initial_count", "v.*", has_outliers_expr)


def _clip_across_tasks(
    values: DataFrame, clipping_rule: ClippingRule
) -> list[DataFrame]:
    """Run distributed sigma clipping; return stats for the nodes that converge in each iteration."""
    value_counts = values.groupBy("node_id", "initial_count", "value").agg(
        F.count("*").alias("copies")
    )
    converged, remaining = [], value_counts
    for iteration in count():
        remaining = materialise(remaining.select(value_counts.columns), "value-counts")
        stats = materialise(_compute_clip_stats(remaining, clipping_rule), "verdicts")
        converged.append(
            stats.filter("NOT narrows").withColumn("rounds", F.lit(iteration))
        )
        bounds = stats.filter("narrows").select("node_id", "low", "high")
        if bounds.isEmpty():
            return converged
        remaining = join_lookup(remaining, bounds, "node_id").filter(
            "value BETWEEN low AND high"
        )


def sigma_clipped_baseline(
    readings: DataFrame,
    sigma: float = 3.0,
    max_values_in_task: int = MAX_VALUES_IN_TASK,
) -> DataFrame:
    """Sigma-clip each node's consumption to convergence and summarise the remaining values."""
    if sigma < 1:
        raise ValueError("a sigma below 1 could remove every value of a node")
    valid_readings = readings.filter(all_present("node_id", "consumption_mwh"))
    units = (F.col("consumption_mwh") * _UNITS_PER_MWH).cast("long").alias("value")
    values = materialise_if_needed(valid_readings.select("node_id", units), "values")
    node_counts = values.groupBy("node_id").agg(F.count("*").alias("initial_count"))
    large_nodes = materialise(
        node_counts.filter(F.col("initial_count") > max_values_in_task), "large-nodes"
    )
    joined = join_lookup(values, large_nodes, "node_id", "left")
    is_large = all_present("initial_count")

    clipping_rule = _make_clipping_rule(sigma)
    results = [_clip_within_tasks(joined.filter(~is_large), clipping_rule)]
    if not large_nodes.isEmpty():
        results += _clip_across_tasks(joined.filter(is_large), clipping_rule)
    return reduce(
        DataFrame.union, [df.select(*_RESULT_COLUMNS) for df in results]
    ).select(
        "node_id",
        "kept_count",
        (F.col("initial_count") - F.col("kept_count")).alias("removed_count"),
        F.col("rounds").cast("int"),
        (F.col("mean") / _UNITS_PER_MWH).alias("baseline_mean"),
        (
            F.sqrt(F.try_divide("squared_offsets", F.col("kept_count") - 1))
            / _UNITS_PER_MWH
        ).alias("baseline_std"),
    )
