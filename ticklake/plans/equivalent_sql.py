"""Equivalent DuckDB SQL for plans, used to validate results on a single machine."""

from collections.abc import Callable
from importlib import resources


def get_equivalent_sql(plan: Callable) -> str | None:
    """Return the SQL packaged with ``plan``, or None. It reads views named after the recordings."""
    sql_file = resources.files(plan.__module__) / f"{plan.__name__}.sql"
    return (
        prepend_input_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_input_ctes(statement: str) -> str:
    """Prepend the CTEs from ``inputs.sql`` so that ``statement`` can reference them."""
    input_ctes = (resources.files(__package__) / "inputs.sql").read_text(
        encoding="utf-8"
    )
    return f"{input_ctes}SELECT * FROM (\n{statement})"
