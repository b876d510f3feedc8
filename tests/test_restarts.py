"""Tests that streaming results are unchanged by micro-batching and restarts between batches."""

import random
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.building import datetime_at, write_recordings, make_tick_json
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.faults import delete_last_commit, fail_first_task_attempt
from ticklake.plans import live
from ticklake.plans.equivalent_sql import prepend_input_ctes
from ticklake.schemas import MESSAGE_KEY
from ticklake.sources.bronze import BronzeFiles
from ticklake.sources.files import Folder
from ticklake.sources.recordings import TOPIC_MESSAGES
from ticklake.sources.replay import Replay, arrival_slot_start
from ticklake.streaming import alerts, averages, gold, routing, runtime, thresholds
from ticklake.streaming.deviations import DeviationDetector
from ticklake.streaming.fan_out import Consumers
from ticklake.streaming.runtime import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    await_all_queries,
)
from ticklake.workspace import make_temp_path

ON_TIME_PREDICATE = "abs(arrival - timestamp * 1000000) <= 3600e6"


@pytest.fixture
def restarting(spark, awkward, monkeypatch):
    """Make plans replay the ``awkward`` dataset in micro-batches, restarting after each one."""

    def drain_with_restarts(spark, data_dir, start_query, *sinks):
        replay = make_multi_batch_replay(spark, data_dir)
        checkpoint = make_temp_path(spark, "checkpoint")
        replay.play(
            lambda messages_df: start_query(
                messages_df, *sinks, checkpoint, DEFAULT_TRIGGER
            )
        )
        return sinks[0].read()

    monkeypatch.setattr(live, "_drain", drain_with_restarts)


def make_multi_batch_replay(spark, data_dir) -> Replay:
    replay = Replay(TOPIC_MESSAGES.read(spark, data_dir), arrival_slot_start(72_030))
    assert len(replay.waiting) >= 4
    return replay


def make_two_batch_replay(spark, data_dir) -> Replay:
    """Return a two-batch replay of the recorded topic, split mid-slot and mid-minute."""
    is_second_batch = F.col("message_offset") > 50_777
    return Replay(TOPIC_MESSAGES.read(spark, data_dir), is_second_batch.cast("int"))


@pytest.mark.parametrize(
    "plan",
    [
        live.price_alert_stream,
        live.daily_summary_stream,
        live.latest_price_stream,
        live.candle_stream,
        live.feed_silence_stream,
        live.threshold_alert_stream,
        live.late_tick_stream,
    ],
)
def test_stream_matches_sql_across_batches_and_restarts(
    spark, awkward, restarting, plan
):
    assert_matches_sql(plan(spark, awkward), plan, awkward)


@pytest.mark.parametrize(
    "plan, start, output",
    [
        (live.daily_summary_stream, gold.start_daily_summary, gold.live_summary_table),
        (live.latest_price_stream, gold.start_latest_prices, gold.latest_price_table),
        (live.candle_stream, gold.start_candles, gold.candle_log),
        (
            live.threshold_alert_stream,
            partial(thresholds.start_threshold_alerts, slice_seconds=5_000),
            thresholds.threshold_alert_log,
        ),
    ],
)
def test_batch_redelivery_is_idempotent(spark, awkward, tmp_path, plan, start, output):
    sink = output(spark, f"{tmp_path}/output")
    checkpoint = tmp_path / "checkpoint"
    replay = make_two_batch_replay(spark, awkward)
    replay.play(
        lambda messages_df: start(messages_df, sink, str(checkpoint)), batches=1
    )
    delete_last_commit(checkpoint)
    replay.play(lambda messages_df: start(messages_df, sink, str(checkpoint)))
    assert_matches_sql(sink.read().drop("batch_id"), plan, awkward)


@pytest.mark.parametrize("local", [True, False])
def test_deviations_can_be_flushed_after_any_batch(
    spark, awkward, tmp_path, monkeypatch, local
):
    monkeypatch.setattr(runtime, "is_local", lambda spark: local)
    detector = DeviationDetector(spark, f"{tmp_path}/flagged", f"{tmp_path}/checkpoint")
    replay = (
        make_multi_batch_replay(spark, awkward)
        if local
        else make_two_batch_replay(spark, awkward)
    )
    while replay.waiting:
        replay.play(detector.start, batches=1)
        detector.flush()
    assert_matches_sql(detector.read(), live.average_deviation_stream, awkward)
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() < 50


def test_threshold_alerts_with_many_ticks_per_second(spark, tmp_path):
    rng, price, messages = random.Random(4), 100.0, []
    for offset in range(6000):
        price *= 1 + rng.gauss(0, 0.002)
        tick = make_tick_json(
            "HOT", offset // 1000 - (rng.random() < 0.1), round(price, 1)
        )
        messages.append(
            (offset % 3, offset, datetime_at(offset // 7 / 100), tick.encode())
        )
    data_dir = write_recordings(tmp_path, topic_messages=messages)
    assert_matches_sql(
        live.threshold_alert_stream(spark, data_dir),
        live.threshold_alert_stream,
        data_dir,
    )


@pytest.mark.parametrize("plan", [live.candle_stream, live.moving_average_changelog])
def test_no_data_loss_with_unordered_files_and_non_atomic_renames(
    spark, awkward, tmp_path, monkeypatch, plan
):
    TOPIC_MESSAGES.read(spark, awkward).repartition(9).write.parquet(
        f"{tmp_path}/topic_messages.parquet"
    )
    original_rename = Folder.rename

    def rename_file_by_file(folder, source, target):
        if not source.startswith("waiting/"):
            return original_rename(folder, source, target)
        for file in folder.data_files(source):
            original_rename(folder, f"{source}/{file}", f"{target}/{file}")
            for query in spark.streams.active:
                query.processAllAvailable()

    monkeypatch.setattr(Folder, "rename", rename_file_by_file)
    assert_matches_sql(plan(spark, str(tmp_path)), plan, awkward)


def test_silver_feed_quarantines_ticks_from_lagging_partition(spark, awkward, tmp_path):
    silver = routing.silver_sink(spark, f"{tmp_path}/silver")
    quarantine = routing.quarantine_sink(spark, f"{tmp_path}/aside")
    Replay(TOPIC_MESSAGES.read(spark, awkward), F.col("partition_id")).play(
        lambda messages_df: routing.start_silver_feed(
            messages_df, silver, quarantine, f"{tmp_path}/progress"
        )
    )
    columns = ["symbol", "timestamp", "price_usd"]
    silver_rows, quarantined_rows = (
        collect_rows(sink.read().select(*columns)) for sink in (silver, quarantine)
    )
    usable_ticks_sql = prepend_input_ctes(
        f"SELECT {', '.join(columns)} FROM topic_ticks WHERE is_usable"
    )
    assert {*silver_rows, *quarantined_rows} == set(
        collect_rows(run_sql(usable_ticks_sql, awkward))
    )
    assert len(silver_rows) == len(set(silver_rows))


def assert_on_time_ticks_stored_once(silver_df, data_dir):
    columns = ["symbol", "timestamp", "price_usd", "ingest_time"]
    on_time_sql = f"SELECT {', '.join(columns)} FROM topic_ticks WHERE is_usable AND {ON_TIME_PREDICATE}"
    source_rows = set(collect_rows(run_sql(prepend_input_ctes(on_time_sql), data_dir)))
    silver_rows = collect_rows(silver_df.select(*columns, "event_time"))
    assert sorted(row[:3] for row in silver_rows) == sorted(
        {source_row[:3] for source_row in source_rows}
    )
    assert all(row[:4] in source_rows and row[4] == row[1] for row in silver_rows)


def test_silver_feed_deduplicates_on_time_ticks(spark, recorded):
    assert_on_time_ticks_stored_once(
        live.silver_dedup_stream(spark, recorded), recorded
    )


def test_silver_feed_evicts_old_state_without_data_loss(spark, awkward, tmp_path):
    silver = routing.silver_sink(spark, f"{tmp_path}/silver")
    quarantine = routing.quarantine_sink(spark, f"{tmp_path}/aside")
    queries = []

    def start_query(messages_df):
        queries.append(
            routing.start_silver_feed(
                messages_df, silver, quarantine, f"{tmp_path}/checkpoint"
            )
        )
        return queries[-1]

    make_multi_batch_replay(spark, awkward).play(start_query)
    assert_on_time_ticks_stored_once(silver.read(), awkward)
    early_or_late_sql = f"SELECT message_offset FROM topic_ticks WHERE is_usable AND NOT {ON_TIME_PREDICATE}"
    expected = collect_rows(run_sql(prepend_input_ctes(early_or_late_sql), awkward))
    assert_same_rows(quarantine.read().select("message_offset"), expected)
    assert queries[-1].lastProgress.stateOperators[0].numRowsRemoved > 0


def test_each_message_is_routed_once_to_main_or_late_sink(spark, awkward, tmp_path):
    main_sink, late_sink = (
        routing.routed_tick_sink(spark, f"{tmp_path}/{name}")
        for name in ("main", "late")
    )
    make_two_batch_replay(spark, awkward).play(
        lambda messages_df: routing.start_late_routing(
            messages_df, main_sink, late_sink, f"{tmp_path}/checkpoint"
        )
    )
    routed_df = main_sink.read().union(late_sink.read()).select(*MESSAGE_KEY)
    assert_same_rows(
        routed_df,
        collect_rows(TOPIC_MESSAGES.read(spark, awkward).select(*MESSAGE_KEY)),
    )


def make_consumers(spark, output_dir: Path) -> Consumers:
    return Consumers(
        bronze=BronzeFiles(spark, f"{output_dir}/bronze"),
        averages=averages.window_changelog_sink(spark, f"{output_dir}/averages"),
        alerts=alerts.alert_sink(spark, f"{output_dir}/alerts"),
    )


def test_task_retries_do_not_duplicate_output(spark, awkward, tmp_path):
    consumers = make_consumers(spark, tmp_path)
    messages_df = fail_first_task_attempt(TOPIC_MESSAGES.stream(spark, awkward))
    await_all_queries(
        consumers.start(messages_df, f"{tmp_path}/checkpoints", AVAILABLE_NOW_TRIGGER)
    )
    assert_matches_sql(consumers.account(), live.topic_fan_out, awkward)


def test_cluster_stream_resumes_from_rocksdb_state_store(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "is_local", lambda spark: False)
    sink = alerts.alert_sink(spark, f"{tmp_path}/alerts")
    queries = []

    def start_query(messages_df):
        checkpoint = f"{tmp_path}/checkpoint"
        queries.append(
            alerts.start_price_alerts(messages_df, sink, checkpoint, DEFAULT_TRIGGER)
        )
        return queries[-1]

    replay = make_two_batch_replay(spark, awkward)
    replay.play(start_query, batches=1)
    replay.play(start_query)
    assert_matches_sql(
        alerts.deduplicate_alerts(sink.read()), live.price_alert_stream, awkward
    )
    assert "rocksdbGetCount" in queries[-1].lastProgress.stateOperators[0].customMetrics


def test_failed_consumer_is_reported_and_recovers_independently(
    spark, awkward, tmp_path, caplog
):
    consumers = make_consumers(spark, tmp_path)
    messages_df = TOPIC_MESSAGES.stream(spark, awkward)
    checkpoint_root = f"{tmp_path}/checkpoints"
    with mock.patch.object(
        consumers.averages, "append_batch", side_effect=ConnectionError
    ):
        with pytest.raises(ExceptionGroup, match="failed: moving-average"):
            await_all_queries(
                consumers.start(messages_df, checkpoint_root, AVAILABLE_NOW_TRIGGER)
            )
    assert "Stream moving-average failed" in caplog.text
    assert (
        not consumers.bronze.read().isEmpty() and not consumers.alerts.read().isEmpty()
    )

    await_all_queries(
        consumers.start(messages_df, checkpoint_root, AVAILABLE_NOW_TRIGGER)
    )
    assert_matches_sql(consumers.account(), live.topic_fan_out, awkward)
