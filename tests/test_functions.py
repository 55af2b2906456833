"""Tests for column expressions. The malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tests.rows import values
from voltweave import schemas
from voltweave.functions import numbers, text, times
from voltweave.session import scoped_settings


def evaluate(make, data_type, inputs, expression):
    df = make.table(f"x {data_type}", [(value,) for value in inputs])
    return values(df.select(expression(F.col("x")).alias("y")), "y")


CONVERSIONS = {
    "numbers": (
        lambda x: text.convert(x, schemas.ENERGY),
        {
            "-12.5": Decimal("-12.5"),
            "0.00005": Decimal("0.0001"),
            "-0.00005": Decimal("-0.0001"),
            "99999999.9999": Decimal("99999999.9999"),
            **dict.fromkeys(
                ["99999999.99995", "NaN", "Infinity", "12,5", "4.1.7", "--", ""]
            ),
            "1e-99999999": None,
        },
    ),
    "whole numbers": (
        lambda x: text.convert(x, IntegerType()),
        {"1999": 1999, "1999.5": 2000, "99999999999999": None, "n/a": None},
    ),
    "times": (
        text.to_time,
        {
            "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
            "2024-02-29T23:59:59.000001Z": datetime(2024, 2, 29, 23, 59, 59, 1),
            **dict.fromkeys(
                ["2024-02-30T00:00:00Z", "2024-13-01T00:00:00Z", "2024", "pending"]
            ),
            **dict.fromkeys(["0000-01-01T00:00:00Z", "2024-03-01T24:00:00Z"]),
            "2024-03-01T07:15:00+02:00": None,
        },
    ),
    "leading dates": (
        text.leading_date,
        {
            "2024-03-01 07:15": date(2024, 3, 1),
            "2024-03-01T99:99": date(2024, 3, 1),
            **dict.fromkeys(
                ["2024-3-1 07:15", "2024-03-1 7", "2024-02-30", "0000-01-01", "2024"]
            ),
        },
    ),
    "flags": (text.to_flag, {"TRUE": True, "false": False, " true": None, "yes": None}),
    "exact flags": (text.to_exact_flag, {"True": True, "False": False, "true": None}),
    "lenient flags": (
        text.reads_true,
        {" TRUE ": True, "?": False, "": False, None: False},
    ),
    "null tokens": (
        text.null_if_token,
        {"": None, "NULL": None, "null": None, "Null": "Null"},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CONVERSIONS)
def test_string_conversion_returns_value_or_null(spark, make, name, ansi):
    conversion, expected = CONVERSIONS[name]
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(expected, evaluate(make, "string", expected, conversion)))
            == expected
        )


def test_rounded_ratio_is_exact(make):
    randint = random.Random(1).randint
    pairs = [
        (Decimal(randint(-(10**6), 10**6)) / 10**4, Decimal(randint(1, 16)))
        for _ in range(500)
    ]
    just_below_midpoint = (Decimal("4999999999.9999"), Decimal(10**12))
    pairs += [
        (Decimal("2.675"), Decimal(1)),
        (Decimal("1.005"), Decimal(-1)),
        just_below_midpoint,
    ]
    df = make.table("a decimal(32,4), b decimal(32,4)", pairs)
    result_df = df.select(numbers.rounded_ratio(F.col("a"), F.col("b"), 2).alias("y"))
    expected = [
        float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)) for a, b in pairs
    ]
    assert values(result_df, "y") == expected


def test_division_by_zero_is_null(make):
    assert evaluate(
        make, "decimal(5,2)", [0], lambda x: numbers.rounded_ratio(x, x, 2)
    ) == [None]
    assert evaluate(make, "decimal(5,2)", [0], lambda x: numbers.safe_divide(x, x)) == [
        None
    ]


def test_stddev_of_constant_column_is_zero_across_partitions(spark):
    df = spark.range(1001, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert df.agg(numbers.sample_std("x")).first()[0] == 0.0
    assert df.limit(1).agg(numbers.sample_std("x")).first()[0] is None


def test_time_arithmetic_ignores_session_time_zone(spark, make):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59)
    inputs = [dst_gap_time, pre_epoch_time, None]
    with scoped_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hours = evaluate(make, "timestamp_ntz", inputs, times.hour_start)
        round_tripped = evaluate(
            make,
            "timestamp_ntz",
            inputs,
            lambda x: times.from_instant(times.to_instant(x)),
        )
    assert hours == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23), None]
    assert round_tripped == inputs


def test_weeks_start_on_monday(make):
    days = [date(2024, 3, 3), date(2024, 3, 4)]
    assert evaluate(make, "date", days, times.week_start) == [
        date(2024, 2, 26),
        date(2024, 3, 4),
    ]
