"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ticklake.plans.equivalent_sql import get_equivalent_sql

RECORDINGS = [
    "raw_ticks",
    "topic_messages",
    "bronze_lines",
    "ticker_frames",
    "feed_subscriptions",
]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch seconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(_column_values(column) for column in table.columns)))


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in RECORDINGS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in value_pairs
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    table = actual.toArrow()
    assert _column_types(table) == _column_types(
        expected
    ), f"{_column_types(table)} is not {_column_types(expected)}"
    assert_same_rows(collect_rows(table), collect_rows(expected))


def assert_matches_sql(actual: DataFrame, plan: Callable, data_dir: str) -> None:
    """Assert that ``actual`` matches the equivalent SQL for ``plan`` run against ``data_dir``."""
    assert_same_table(actual, run_sql(get_equivalent_sql(plan), data_dir))


def get_file_mtimes(directory: Path, pattern: str = "**/*.parquet") -> dict[Path, int]:
    """Return the modification time of each matching file, in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.glob(pattern)}


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _column_values(column: pa.ChunkedArray) -> list:
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    micros = column.cast(pa.int64()).to_pylist()
    return [
        ts and (ts / 1_000_000 if ts % 1_000_000 else ts // 1_000_000) for ts in micros
    ]


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (1, 0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return non_float_keys, float_keys


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        is_close = math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
        return is_close or (math.isnan(actual) and math.isnan(expected))
    return actual == expected
