"""Arithmetic that uses exact decimals until a result is cast to double for output."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(value: float | Decimal) -> Column:
    """Return a decimal literal, so that a threshold such as 1.15 has no floating-point error."""
    return F.lit(Decimal(str(value)))


def rounded(value: Column | str, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(value, places).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide at full double precision; null where the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide decimals and round half away from zero; null where the denominator is zero.

    Decimal division already rounds its quotient, which can turn 0.00499999 into 0.005.
    Truncating the quotient to ``places + 1`` decimal places avoids this double rounding.
    """
    scale = 10 ** (places + 1)
    truncated = F.call_function(
        "div", numerator * scale, F.when(denominator != 0, denominator)
    )
    return F.round(truncated, -1) / scale


def sum_as_double(value: Column | str) -> Column:
    """Aggregate: the exact sum cast to double, or null if there are no values."""
    return F.sum(value).cast("double")


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: the exact sum without a cast to double, or 0 if there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def mean(value: Column | str) -> Column:
    """Aggregate: the mean as a double. ``avg`` would round a decimal mean to a few places."""
    return safe_divide(F.sum(value), F.count(value))


def varies(value: Column | str) -> Column:
    """Aggregate: whether there are multiple distinct values, or null if there are no values."""
    return F.min(value) != F.max(value)


def sample_std(value: Column | str) -> Column:
    """Aggregate: the sample standard deviation; exactly 0 for equal values, null for one value.

    Merging partial moments introduces floating-point error that must not be reported as variance.
    """
    return F.when(varies(value), F.stddev_samp(value)).when(F.count(value) > 1, 0.0)
