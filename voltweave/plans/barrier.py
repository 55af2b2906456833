"""Prevent the optimiser from duplicating an expensive expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Pushing down a filter on a projected column inlines the column's expression, so a string would
    be parsed once per predicate. Filters on generator output are not pushed down. The generator
    also starts a new method in the generated code, which helps because the JVM only JIT-compiles
    methods below a size limit.
    """
    return F.explode(F.array(value))
