"""Parse raw strings into typed values. Unparseable input yields null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

# CSV field values that represent null.
NULL_TOKENS = ("", "NULL", "null")

_MAX_DOUBLE_DIGITS = 309


def has_value(text: Column) -> Column:
    """Return whether a CSV field is not a null token."""
    return ~text.isin(*NULL_TOKENS)


def null_if_token(text: Column) -> Column:
    """Replace null tokens with null."""
    return F.when(has_value(text), text)


def to_number(text: Column, data_type: DecimalType) -> Column:
    """Parse a plain decimal that fits ``data_type``, rounding extra places half away from zero.

    Exponents are rejected, since rescaling a value like 1e-99999999 would stall its task.
    """
    return F.when(~(text.contains("e") | text.contains("E")), text.try_cast(data_type))


def to_double(text: Column) -> Column:
    """Parse a plain decimal of any length to the nearest double, or null on overflow."""
    number = F.when(~text.rlike("[^0-9.+ -]"), text.try_cast("double"))
    cannot_overflow = F.octet_length(text) < _MAX_DOUBLE_DIGITS
    return F.when(cannot_overflow | (F.abs(number) < math.inf), number)


def _starts_with_date(text: Column) -> Column:
    """Check for a full date prefix. A cast alone accepts a bare year, a year-month or year 0."""
    has_dashes = (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    return has_dashes & F.substring(text, 10, 1).between("0", "9") & (text >= "0001")


def to_time(text: Column) -> Column:
    """Parse a UTC timestamp such as ``2024-03-01T07:15:00Z``, with optional fractional seconds."""
    return F.when(
        _starts_with_date(text) & text.endswith("Z"), text.try_cast("timestamp_ntz")
    )


def leading_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of a timestamp string, ignoring the rest."""
    return F.when(_starts_with_date(text), F.substring(text, 1, 10).try_cast("date"))


def to_flag(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    lowered = F.lower(text)
    return F.when(lowered == "false", False).when(lowered == "true", True)


def to_exact_flag(text: Column) -> Column:
    """Parse ``True`` or ``False``, the only spellings allowed in messages."""
    return F.when(text == "False", False).when(text == "True", True)


def reads_true(text: Column) -> Column:
    """Return whether the trimmed text is ``true``, ignoring case; never null."""
    return F.lower(F.btrim(text, F.lit(" \t\r\n"))).eqNullSafe("true")


def convert(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``."""
    match data_type:
        case StringType():
            return text
        case DecimalType():
            return to_number(text, data_type)
        case IntegerType() | LongType():
            return to_number(text, DecimalType(19, 0)).try_cast(data_type)
        case TimestampNTZType():
            return to_time(text)
        case BooleanType():
            return to_flag(text)
    raise TypeError(f"no conversion from text to {data_type.simpleString()}")


def convert_field(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field. Null tokens become null for every type, including strings."""
    return (
        null_if_token(text) if data_type == StringType() else convert(text, data_type)
    )
