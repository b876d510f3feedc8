"""The moving-average stream with late ticks and restarts, and the repair of what it drops."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.building import START_EPOCH, message, make_messages_df, make_replay
from tests.comparing import assert_same_rows, collect_rows
from tests.faults import delete_last_commit
from ticklake.jobs import gold_upkeep
from ticklake.operators.ingest import decode_ticks
from ticklake.operators.summaries import compute_moving_average
from ticklake.streaming import averages

# By the last batch, the watermark has expired all windows ending at or before second 360.
BATCHES = [
    [message("A", 10, 100.0, arrival=10), message("A", 70, 200.0, arrival=70)],
    [message("A", 420, 300.0, arrival=420)],
    [message("B", 420, 10.0, arrival=421)],
    [message("A", 20, 999.0, arrival=422), message("A", 130, 400.0, arrival=422)],
]
EXPECTED_CHANGELOG = [
    (0, "A", -240, 100.0),
    *((0, "A", start, 150.0) for start in (-180, -120, -60, 0)),
    (0, "A", 60, 200.0),
    *((1, "A", start, 300.0) for start in range(180, 421, 60)),
    *((2, "B", start, 10.0) for start in range(180, 421, 60)),
    (3, "A", 120, 400.0),
]


def select_updates(changelog):
    start_seconds = F.unix_seconds("window_start") - START_EPOCH
    return changelog.select("batch_id", "symbol", start_seconds, "avg_price")


def job(spark, base_dir):
    sink = averages.window_changelog_sink(spark, f"{base_dir}/changelog")
    return sink, partial(
        averages.start_moving_average, changelog=sink, checkpoint=f"{base_dir}/saved"
    )


@pytest.fixture(scope="module")
def changelog(spark, tmp_path_factory):
    """Return the changelog of a job restarted with its second batch written but not committed."""
    base_dir = tmp_path_factory.mktemp("averages")
    sink, start_query = job(spark, base_dir)
    replay = make_replay(spark, *BATCHES)
    replay.play(start_query, batches=2)
    delete_last_commit(base_dir / "saved")
    replay.play(start_query)
    return sink.read()


@pytest.fixture
def ticks(spark):
    return decode_ticks(
        make_messages_df(spark, [row for batch in BATCHES for row in batch])
    )


def test_each_batch_appends_updated_open_windows(changelog):
    assert_same_rows(select_updates(changelog), EXPECTED_CHANGELOG)


def test_counts_dropped_window_assignments(changelog, ticks):
    assert averages.count_dropped_window_assignments(ticks, changelog) == 5 + 4


def test_late_tick_is_included_in_first_batch_after_event_time_jump(spark, tmp_path):
    sink, start_query = job(spark, tmp_path)
    make_replay(spark, *BATCHES[:2], BATCHES[3][:1]).play(start_query)
    expected = [
        (2, "A", -240, 549.5),
        *((2, "A", start, 433.0) for start in (-180, -120, -60, 0)),
    ]
    assert_same_rows(select_updates(sink.read().filter("batch_id = 2")), expected)


def test_repair_matches_batch_averages_and_is_idempotent(
    spark, tmp_path, changelog, ticks
):
    window_table = gold_upkeep.window_table(spark, str(tmp_path))
    files_per_run = []
    for _ in range(2):
        gold_upkeep.upsert_latest_windows(window_table, changelog)
        gold_upkeep.repair_windows(window_table, ticks)
        files_per_run.append(sorted(window_table.files()))
    expected_df = compute_moving_average(ticks)
    assert_same_rows(
        window_table.read().select(*expected_df.columns), collect_rows(expected_df)
    )
    assert files_per_run[0] == files_per_run[1]
