"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voltweave.queries.reports import alerts, disturbances, energy, models, quality
from voltweave.queries.storage import jobs, loads, tables
from voltweave.queries.streams import monitoring, stateful

Query = Callable[[SparkSession, str], DataFrame]

_REPORT_MODULES = (energy, disturbances, alerts, quality, models)
_MODULES = (jobs, loads, tables, monitoring, stateful, *_REPORT_MODULES)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
