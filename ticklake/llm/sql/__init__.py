"""Reference DuckDB SQL for validating query results on a single machine."""

from collections.abc import Callable
from importlib import resources


def get_equivalent_sql(query: Callable) -> str:
    """Return the SQL for a query in :mod:`ticklake.llm.queries`, using views named after the tables."""
    return (resources.files(__name__) / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )
