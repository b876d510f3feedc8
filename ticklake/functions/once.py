"""A predicate pushdown barrier that avoids re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap the named ``columns`` for a ``select`` so that filters on them are not pushed down.

    Spark pushes a filter below a projection by inlining the projected expression into each
    predicate, which would parse the same input repeatedly. It does not inline generator output.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
