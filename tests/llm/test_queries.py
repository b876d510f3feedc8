"""Tests that the predefined queries match their equivalent SQL."""

import duckdb
import pytest

from tests.comparing import assert_same_table
from ticklake.llm import queries
from ticklake.llm.sql import get_equivalent_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_bytes,
        queries.repeated_words,
        queries.near_duplicates,
        queries.archive_round_trip,
        queries.benchmark_overlap,
    ],
)
def test_query_matches_equivalent_sql(spark, recorded, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{recorded}/{name}.parquet").create_view(name)
        expected = connection.sql(get_equivalent_sql(query)).to_arrow_table()
    assert_same_table(query(spark, recorded), expected)
