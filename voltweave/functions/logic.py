"""Conditional expressions over nullable columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(col_name: str) -> Column:
    """Return whether a boolean column is true, treating null as false."""
    return F.col(col_name).eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions)


def all_present(*col_names: str) -> Column:
    """Return whether all columns are non-null, in a form that allows Parquet predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching (condition, value) case, or null."""
    return reduce(lambda acc, case: acc.when(*case), cases, F.when(F.lit(False), None))


def asc_nulls_last(*col_names: str) -> list[Column]:
    """Return the sort order that reports use: ascending, with nulls last."""
    return [F.asc_nulls_last(name) for name in col_names]
