"""Skew-resistant ordered window functions that split hot keys across tasks.

``along`` splits hot keys into segments and evaluates a window within each. State needed by other
segments is aggregated to one row per segment and joined back, as in a parallel prefix sum.
The result is equivalent to a single window partitioned by key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltweave.operators.skew import segment_hot_keys
from voltweave.plans.workspace import materialise_if_needed


@dataclass(frozen=True)
class SegmentedWindowFunction:
    """A window function decomposed into four steps so it can span segment boundaries."""

    within: Callable[[WindowSpec], Column]
    """Compute the local value within one segment."""
    summary: Callable[[Column], Column]
    """Aggregate a segment into a summary, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute a segment's carry-in value with a window over its key's summaries."""
    combine: Callable[[Column, Column], Column]
    """Combine the local and carry-in values into the final result."""


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _adjacent_value(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> SegmentedWindowFunction:
    # The struct distinguishes an adjacent row with a null value from one in another segment.
    wrapped_value = F.struct(value.alias("value"))
    return SegmentedWindowFunction(
        within=lambda window: offset_fn(wrapped_value).over(window),
        summary=lambda sort_key: boundary_agg(wrapped_value, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry_in: F.coalesce(local, carry_in)["value"],
    )


def lag_value(value: Column) -> SegmentedWindowFunction:
    """Return the previous row's value, or null for a key's first row."""
    return _adjacent_value(value, F.lag, F.max_by)


def lead_value(value: Column) -> SegmentedWindowFunction:
    """Return the next row's value, or null for a key's last row."""
    return _adjacent_value(value, F.lead, F.min_by)


def running_sum(value: Column) -> SegmentedWindowFunction:
    """Return the cumulative sum through the current row, or 0 if all values so far are null."""
    return SegmentedWindowFunction(
        within=lambda window: F.sum(value).over(_frame_through_current_row(window)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _frame_before_current_row(window)
        ),
        combine=lambda local, carry_in: F.zeroifnull(local) + F.zeroifnull(carry_in),
    )


def preceding_max(value: Column) -> SegmentedWindowFunction:
    """Return the maximum value over all preceding rows."""
    return SegmentedWindowFunction(
        within=lambda window: F.max(value).over(_frame_before_current_row(window)),
        summary=lambda _: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            _frame_before_current_row(window)
        ),
        combine=F.greatest,
    )


def last_non_null(value: Column) -> SegmentedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SegmentedWindowFunction(
        within=lambda window: F.last(value, True).over(
            _frame_through_current_row(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, window: F.last(summary, True).over(
            _frame_before_current_row(window)
        ),
        combine=F.coalesce,
    )


def along(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **added: SegmentedWindowFunction
) -> DataFrame:
    """Add window columns partitioned by ``key`` in ascending ``order``; null keys form a group.

    Rows with the same ``key`` and ``order`` cannot be split across segments, so remove exact
    duplicates first. The broadcast table has one row per hot key segment, and
    ``segment_hot_keys`` bounds the number of segments.
    """
    rows = materialise_if_needed(rows, "ordered-rows")
    segments = segment_hot_keys(rows, key, order)
    segmented_df = rows.withColumn("_segment", segments.number)
    segment_id = F.struct(*key, "_segment")

    summaries_df = (
        segmented_df.filter(segments.is_heavy)
        .groupBy(*key, "_segment")
        .agg(*[fn.summary(F.struct(*order)).alias(name) for name, fn in added.items()])
    )
    summary_window = Window.partitionBy(*key).orderBy("_segment")
    carry_in_cols = [
        fn.across(F.col(name), summary_window).alias(name) for name, fn in added.items()
    ]
    carry_in_df = summaries_df.select(
        segment_id.alias("_id"), F.struct(*carry_in_cols).alias("_received")
    )

    local_window = Window.partitionBy(*key, "_segment").orderBy(*order)
    local_df = segmented_df.withColumns(
        {name: fn.within(local_window) for name, fn in added.items()}
    )
    result_cols = [
        fn.combine(F.col(name), F.col("_received")[name]).alias(name)
        for name, fn in added.items()
    ]
    joined_df = local_df.join(
        F.broadcast(carry_in_df), segment_id == F.col("_id"), "left"
    )
    return joined_df.select(*rows.columns, *result_cols)
