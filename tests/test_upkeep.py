"""Maintenance jobs are idempotent, recover from interruptions and rewrite only affected data."""

from datetime import date
from unittest import mock

import pytest

from tests.building import (
    START_EPOCH,
    format_time_at,
    make_df,
    message,
    make_messages_df,
    make_ticks_df,
)
from tests.comparing import assert_same_rows, get_file_mtimes, collect_rows
from tests.faults import dying_before_swap, dying_during_swap
from ticklake.functions.clock import DAY, utc_date
from ticklake.jobs import bronze_upkeep, gold_upkeep, silver_upkeep
from ticklake.operators.summaries import compute_daily_stats
from ticklake.sources.bronze import bronze_table, to_bronze_rows

# Offset 1 is missing, and offset 2 landed twice: once complete and once truncated.
LANDED_LINES = [(0, "zero"), (2, "two"), (2, "tw")]


@pytest.fixture
def bronze(spark, tmp_path):
    table = bronze_table(spark, str(tmp_path))
    for offset, line in LANDED_LINES:
        table.append(
            to_bronze_rows(make_df(spark, "bronze_lines", [("file", 0, offset, line)]))
        )
    return table


def read_bronze_lines(bronze):
    return bronze.read().select("message_offset", "line")


def test_backfill_appends_each_missing_message_once(spark, bronze, tmp_path):
    messages = make_messages_df(
        spark, enumerate([b"zero", b"o\nne", b"two", b"three", None])
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with dying_before_swap():
        bronze_upkeep.backfill_missing_messages(bronze, messages)
    added = bronze_upkeep.backfill_missing_messages(bronze, messages)
    assert_same_rows(added, [(0, 1, "o ne", "hole"), (0, 3, "three", "tail")])
    assert bronze_upkeep.backfill_missing_messages(bronze, messages).isEmpty()
    assert_same_rows(
        read_bronze_lines(bronze), [*LANDED_LINES, (1, "o ne"), (3, "three")]
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_compaction_writes_one_file_with_longest_line_per_offset(bronze, tmp_path):
    with dying_before_swap():
        bronze_upkeep.compact(bronze)
    assert_same_rows(read_bronze_lines(bronze), LANDED_LINES)
    with dying_during_swap():
        bronze_upkeep.compact(bronze)
    for _ in range(2):
        bronze_upkeep.compact(bronze)
        assert_same_rows(bronze.read(), [(0, 0, "zero", 1), (0, 2, "two", 2)])
    assert len(get_file_mtimes(tmp_path)) == 1


def test_compaction_aborts_when_staged_files_are_missing_a_message(bronze):
    original_stage = bronze.stage
    with mock.patch.object(bronze, "stage", lambda df: original_stage(df.limit(1))):
        with pytest.raises(RuntimeError, match="Compaction would change bronze"):
            bronze_upkeep.compact(bronze)
    assert_same_rows(read_bronze_lines(bronze), LANDED_LINES)


def test_merge_deduplicates_ticks_and_keeps_earliest_valid_ingest_time(spark, tmp_path):
    silver = silver_upkeep.merged_silver_table(spark, str(tmp_path))
    old_ticks = [
        ("A", 1.0, START_EPOCH, "soon"),
        ("A", 2.0, START_EPOCH + DAY, format_time_at(9)),
    ]
    new_ticks = [
        ("A", 2.0, START_EPOCH + DAY, format_time_at(5)),
        ("A", 2.0, START_EPOCH + DAY, ""),
        ("A", 3.0, 0, None),
    ]
    silver_upkeep.merge_ticks(silver, make_df(spark, "raw_ticks", old_ticks), "bronze")
    files_before = silver.files(["2024-01-01"])

    def merge_new_ticks():
        silver_upkeep.merge_ticks(
            silver, make_df(spark, "raw_ticks", new_ticks), "topic"
        )

    with dying_before_swap():
        merge_new_ticks()
    merge_new_ticks()
    merge_new_ticks()
    expected = [
        (1.0, None, "bronze"),
        (2.0, format_time_at(5), "both"),
        (3.0, None, "topic"),
    ]
    assert_same_rows(
        silver.read().select("price_usd", "ingest_time", "origin"), expected
    )
    assert files_before and silver.files(["2024-01-01"]) == files_before


def test_reload_overwrites_or_clears_only_partitions_covered_by_topic(spark, tmp_path):
    silver = silver_upkeep.dated_silver_table(spark, str(tmp_path))
    history = make_ticks_df(spark, [("OLD", day * DAY, 1.0) for day in range(3)])
    silver_upkeep.load_dated_silver(silver, history)
    mtimes_before = get_file_mtimes(tmp_path / "ingest_date=2024-01-01")
    messages = [
        message("NEW", DAY, 2.0, arrival=DAY),
        message("STRAY", 0, 3.0, arrival=2 * DAY),
    ]
    for _ in range(2):
        reloaded_dates = silver_upkeep.reload_dates(
            silver, make_messages_df(spark, messages)
        )
    assert reloaded_dates == [date(2024, 1, 2), date(2024, 1, 3)]
    expected = [(date(2024, 1, 1), "OLD"), (date(2024, 1, 2), "NEW")]
    assert_same_rows(
        spark.read.parquet(silver.path).select("ingest_date", "symbol"), expected
    )
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "ingest_date=2024-01-01") == mtimes_before
    )


def test_retention_downsamples_old_and_late_ticks_exactly_once(spark, tmp_path):
    silver = silver_upkeep.tiered_silver_table(spark, str(tmp_path))
    history = [("A", 1, 1.0), ("A", 59, 3.0), ("A", DAY, 5.0), ("A", 7 * DAY, 5.0)]
    silver_upkeep.append_tiered_ticks(silver, make_ticks_df(spark, history), "history")
    recent_files = silver.files(["2024-01-02", "2024-01-08"])
    with dying_before_swap():
        silver_upkeep.apply_retention(silver)
    assert silver.read().count() == len(history)

    with dying_during_swap():
        silver_upkeep.apply_retention(silver)
    for _ in range(2):
        silver_upkeep.append_tiered_ticks(
            silver, make_ticks_df(spark, [("A", 30, 8.0)]), "late"
        )
        silver_upkeep.apply_retention(silver)
    bar_columns = [
        "tier",
        "timestamp",
        "high_price",
        "low_price",
        "avg_price",
        "tick_count",
    ]
    oldest_day = silver.read(["2024-01-01"]).select(*bar_columns)
    assert collect_rows(oldest_day) == [("bars", START_EPOCH, 8.0, 1.0, 4.0, 3)]
    assert len(recent_files) == 2 and set(recent_files) < set(silver.files())
    assert (
        len(get_file_mtimes(tmp_path)) == spark.read.parquet(silver.path).count() == 3
    )


def test_summary_merge_applies_each_load_once(spark, tmp_path):
    summary = gold_upkeep.event_date_summary_table(spark, str(tmp_path))

    def merge_load(load_name, *ticks):
        daily_stats = compute_daily_stats(make_ticks_df(spark, ticks), utc_date())
        return gold_upkeep.merge_into_summary(summary, daily_stats, load_name)

    assert merge_load("first", ("A", 0, 1.0), ("A", 1, 2.0), ("B", 0, 5.0))
    with dying_before_swap():
        merge_load("second", ("A", 2, 9.0))
    with dying_during_swap():
        merge_load("second", ("A", 2, 9.0))
    assert not merge_load("second", ("A", 2, 9.0))
    expected = [("A", 9.0, 1.0, 4.0, 3, "second"), ("B", 5.0, 5.0, 5.0, 1, "first")]
    assert_same_rows(summary.read().drop("date", "first_load"), expected)
