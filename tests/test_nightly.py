"""Tests for the nightly rebuild and its restatement report. All ticks are synthetic."""

import math
from unittest import mock

import duckdb
import pytest

from tests.building import (
    append_parquet_file,
    make_bronze_lines_df,
    datetime_at,
    write_recordings,
    make_tick_json,
    make_tick_rows,
    make_ticks_df,
)
from tests.comparing import assert_same_rows
from tests.faults import simulate_separate_process
from ticklake.functions.clock import DAY
from ticklake.jobs.medallion import read_silver
from ticklake.jobs.nightly import SUMMARY_SCHEMA, NightlyJob
from ticklake.plans import medallion
from ticklake.schemas import TICK_FIELDS
from ticklake.sources.lake import LakeTable

DATE = "2024-01-01"


@pytest.fixture
def nightly(spark, tmp_path) -> NightlyJob:
    summary = LakeTable(spark, f"{tmp_path}/gold", SUMMARY_SCHEMA)
    return NightlyJob(f"{tmp_path}/silver", summary, f"{tmp_path}/report")


def test_retained_topic_messages_override_bronze_lines(spark, tmp_path):
    undated_tick = make_tick_json("UNDATED", 0, 1.0, ingest_time="soon")
    # One (bronze line, topic value) pair per offset.
    records = [
        (make_tick_json("EXPIRED", 0, 1.0), None),
        (undated_tick, undated_tick),
        (make_tick_json("ENDLESS", 0, math.inf), None),
        (make_tick_json("GONE", 0, 1.0), ""),
        (make_tick_json("MOVED", 0, 1.0), make_tick_json("MOVED", 0, 1.00000001)),
        (make_tick_json("NOISE", 0, 1.0), make_tick_json("NOISE", 0, 1.0000000001)),
        (make_tick_json("RESENT", 0, 1.0), None),
        (None, make_tick_json("RESENT", 0, 1.0)),
        (None, make_tick_json("TWO LINES", 0, 1.0).replace(" LINES", "\nLINES")),
    ]
    lines = [
        ("file", 0, offset, line) for offset, (line, _) in enumerate(records) if line
    ]
    values = [
        (offset, value)
        for offset, (_, value) in enumerate(records)
        if value is not None
    ]
    messages = [(0, offset, datetime_at(0), value.encode()) for offset, value in values]
    data_dir = write_recordings(tmp_path, bronze_lines=lines, topic_messages=messages)
    expected = [
        (DATE, "EXPIRED", 1, 1.0, 1, 1.0, "unchanged"),
        (None, "UNDATED", 1, 1.0, 1, 1.0, "unchanged"),
        (DATE, "ENDLESS", 1, math.inf, 1, math.inf, "unchanged"),
        (DATE, "GONE", 1, 1.0, 0, None, "removed"),
        (DATE, "MOVED", 1, 1.0, 1, 1.00000001, "restated"),
        (DATE, "NOISE", 1, 1.0, 1, 1.0000000001, "unchanged"),
        (DATE, "RESENT", 1, 1.0, 2, 1.0, "restated"),
        (DATE, "TWO LINES", 0, None, 1, 1.0, "added"),
    ]
    assert_same_rows(medallion.nightly_restatement_report(spark, data_dir), expected)


def test_spark_and_duckdb_read_only_latest_silver(spark, nightly, tmp_path):
    for run_index, seconds in enumerate([[0, DAY], [], [DAY, 2 * DAY]]):
        with simulate_separate_process():
            nightly.run(
                make_bronze_lines_df(
                    spark,
                    [
                        make_tick_json("A", second, run_index + 1.0)
                        for second in seconds
                    ],
                )
            )
        silver_df = spark.read.parquet(nightly.silver_path)
        expected = [(run_index + 1.0,)] * len(seconds)
        assert silver_df.columns == [*TICK_FIELDS, "event_time", "date"]
        assert_same_rows(silver_df.select("price_usd"), expected)
        duckdb_relation = duckdb.read_parquet(f"{nightly.silver_path}/**/*.parquet")
        assert duckdb_relation.select("price_usd").fetchall() == expected
    partition_dirs = {file.parent.name for file in tmp_path.glob("silver/**/*.parquet")}
    assert partition_dirs == {"date=2024-01-02", "date=2024-01-03"}


def test_retry_after_failed_summary_write_reports_same_restatement(spark, nightly):
    nightly.run(make_bronze_lines_df(spark, [make_tick_json("A", 0, 1.0)]))
    updated_df = make_bronze_lines_df(spark, [make_tick_json("A", 0, 2.0)])
    expected = [(DATE, "A", 1, 1.0, 1, 2.0, "restated")]
    with mock.patch.object(
        nightly.summary, "replace", side_effect=OSError
    ), pytest.raises(OSError):
        nightly.run(updated_df)
    assert_same_rows(spark.read.parquet(nightly.report_path), expected)
    assert_same_rows(nightly.run(updated_df), expected)
    assert_same_rows(nightly.summary.read(), [(DATE, "A", 2.0, 2.0, 2.0, 1)])


def test_read_silver_recurses_into_non_hidden_subdirectories(spark, tmp_path):
    for price, subdir in enumerate(
        ["", "march", "march/late", "date=2024-01-01", "_hidden"]
    ):
        append_parquet_file(
            tmp_path / subdir, "raw_ticks", make_tick_rows([("A", 0, float(price))])
        )
    prices_df = read_silver(spark, str(tmp_path)).select("price_usd")
    assert_same_rows(prices_df, [(0.0,), (1.0,), (2.0,), (3.0,)])


def test_read_silver_supports_symbol_partitions_and_rejects_mixed_layout(
    spark, tmp_path
):
    path = tmp_path / "silver"
    make_ticks_df(spark, [("A", 0, 1.0), ("B", 0, 2.0)]).write.parquet(
        str(path), partitionBy="symbol"
    )
    assert_same_rows(read_silver(spark, str(path)).select("symbol"), [("A",), ("B",)])
    append_parquet_file(path, "raw_ticks", make_tick_rows([("C", 0, 3.0)]))
    with pytest.raises(ValueError, match="no partition"):
        read_silver(spark, str(path))
