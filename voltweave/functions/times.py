"""Time arithmetic on UTC ``timestamp_ntz`` values.

Casts, ``date_trunc`` and ``timestampdiff`` use the session time zone and shift values around its
daylight-saving transitions. These expressions use epoch microseconds instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(duration: timedelta) -> int:
    """Return a duration in whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def time_literal(time: datetime) -> Column:
    """Return a naive UTC datetime as a ``timestamp_ntz`` literal."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def epoch_micros(time: Column | str) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    column = F.col(time) if isinstance(time, str) else time
    return F.call_function("div", column - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the signed, fractional duration from ``start`` to ``end`` in ``unit``."""
    return (epoch_micros(end) - epoch_micros(start)) / to_micros(unit)


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the start of its hour."""
    micros = epoch_micros(time)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(to_micros(HOUR))))


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))


def to_instant(time: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware timestamp that watermarks require."""
    return F.timestamp_micros(epoch_micros(time))


def from_instant(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(F.unix_micros(instant))
