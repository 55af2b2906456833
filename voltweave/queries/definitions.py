"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition is a ``.sql`` file named after the query and stored next to its module. It favours
clarity over scalability, and the tests compare the Spark implementation against it.
A ``$name`` placeholder expands to the subquery in ``fragments/name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

_FRAGMENT_PATTERN = re.compile(r"\$([a-z_]+)")


def _expand_fragments(sql: str) -> str:
    def load_subquery(match: re.Match) -> str:
        fragment = (files(__package__) / "fragments" / f"{match[1]}.sql").read_text(
            encoding="utf-8"
        )
        return f"(\n{_expand_fragments(fragment)})"

    return _FRAGMENT_PATTERN.sub(load_subquery, sql)


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL as one statement, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        _expand_fragments(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )
