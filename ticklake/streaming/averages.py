"""Streaming moving averages, written to a changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import FIVE_MINUTES, MINUTE
from ticklake.operators.changes import get_latest_records
from ticklake.operators.ingest import decode_ticks
from ticklake.operators.summaries import compute_moving_average
from ticklake.sources.lake import ParquetBatchSink, BatchSink
from ticklake.streaming.runtime import (
    DEFAULT_TRIGGER,
    SKIP_EMPTY_BATCHES_SETTINGS,
    Trigger,
    start_foreach_batch,
)

# How long a window accepts late ticks after it has ended.
WATERMARK_DELAY_SECONDS = MINUTE

WINDOW_KEY = ["window_start", "window_end", "symbol"]
WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, symbol string,"
    " avg_price double, tick_count bigint"
)


def window_changelog_sink(spark: SparkSession, path: str) -> ParquetBatchSink:
    """Return the Parquet sink for the moving average changelog."""
    return ParquetBatchSink(spark, path, WINDOW_SCHEMA)


def start_moving_average(
    messages: DataFrame,
    changelog: BatchSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    size: int = FIVE_MINUTES,
    slide: int = MINUTE,
    delay: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Append the running average of each window updated by a micro-batch to ``changelog``.

    A window expires once its end is ``delay`` seconds behind the maximum event time. Spark applies
    that watermark one batch later and then drops further updates to the window. No-data batches
    are disabled, so what is dropped does not depend on how long the topic was idle.
    """
    ticks = decode_ticks(messages).withWatermark("event_time", f"{delay} seconds")
    windows = compute_moving_average(ticks, size, slide)
    return start_foreach_batch(
        windows,
        changelog.append_batch,
        checkpoint,
        trigger,
        "update",
        SKIP_EMPTY_BATCHES_SETTINGS,
    )


def get_latest_windows(changelog: DataFrame) -> DataFrame:
    """Return the latest record for each window and symbol."""
    return get_latest_records(changelog, WINDOW_KEY)


def count_dropped_window_assignments(
    ticks: DataFrame,
    changelog: DataFrame,
    windows_per_tick: int = FIVE_MINUTES // MINUTE,
) -> int:
    """Count the window assignments of consumed ``ticks`` dropped because the window had expired.

    Spark's own metric counts dropped *updates*, each of which can represent many ticks.
    """
    expected_count = ticks.select(F.count("event_time") * windows_per_tick)
    negated_actual_count = get_latest_windows(changelog).select(-F.sum("tick_count"))
    return (
        expected_count.union(negated_actual_count)
        .toDF("count")
        .agg(F.sum("count"))
        .first()[0]
    )
