"""Streaming queries that route late or future-dated ticks to a side output."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticklake.functions.clock import HOUR, MINUTE
from ticklake.operators.cleanse import arrival_lag, filter_usable_ticks
from ticklake.operators.ingest import decode_ticks
from ticklake.operators.offsets import OFFSET_TIMELINE
from ticklake.schemas import MESSAGE_KEY, SILVER_SCHEMA, TICK_SCHEMA
from ticklake.sources.lake import ParquetBatchSink, BatchSink
from ticklake.streaming.runtime import (
    DEFAULT_TRIGGER,
    SKIP_EMPTY_BATCHES_SETTINGS,
    Trigger,
    start_foreach_batch,
    read_late_event_watermark_ms,
)
from ticklake.streaming.thinning import deduplicate_within_partitions
from ticklake.workspace import cached

# Maximum difference between arrival time and event time for a tick to be deduplicated.
LATENESS_THRESHOLD_SECONDS = HOUR

_MIN_OFFSET_SENTINEL = -(1 << 62)
_TICK_WITH_OFFSET_SCHEMA = (
    f"partition_id bigint, message_offset bigint, appended_at timestamp, {TICK_SCHEMA}"
)


def silver_sink(spark: SparkSession, path: str) -> ParquetBatchSink:
    """Return the silver sink for :func:`start_silver_feed`."""
    return ParquetBatchSink(spark, path, SILVER_SCHEMA)


def quarantine_sink(spark: SparkSession, path: str) -> ParquetBatchSink:
    """Return the quarantine sink for :func:`start_silver_feed`. Rows keep partition and offset."""
    return ParquetBatchSink(spark, path, _TICK_WITH_OFFSET_SCHEMA)


def start_silver_feed(
    messages: DataFrame,
    silver: BatchSink,
    set_aside: BatchSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    horizon: int = LATENESS_THRESHOLD_SECONDS,
) -> StreamingQuery:
    """Deduplicate usable ticks and append them to ``silver``.

    Ticks that arrive more than ``horizon`` seconds from their event time are quarantined in
    ``set_aside``. Duplicates of any other tick arrive within ``2 * horizon`` seconds of each other,
    after which its state is evicted. A partition that lags the others by more than ``2 * horizon``
    seconds can no longer be deduplicated, so its ticks are quarantined too.
    """
    is_on_time = F.coalesce(F.abs(arrival_lag()) <= horizon, F.lit(False))
    # Key quarantined ticks by partition and offset so they are not dropped as duplicates.
    quarantine_key = F.when(~is_on_time, F.concat_ws("/", *MESSAGE_KEY))
    ticks = filter_usable_ticks(decode_ticks(messages)).withColumn(
        "set_aside", quarantine_key
    )
    dedup_keys = ["symbol", "timestamp", "price_usd", "set_aside"]
    deduplicated_ticks = (
        deduplicate_within_partitions(ticks, dedup_keys, order=["appended_at"])
        .withWatermark("appended_at", f"{2 * horizon + 1} seconds")
        .dropDuplicatesWithinWatermark(dedup_keys)
    )

    # Deduplication drops late rows, so also pass the raw messages through to recover them.
    raw_messages = messages.select(F.struct("*").alias("message"))
    combined_df = deduplicated_ticks.unionByName(raw_messages, allowMissingColumns=True)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark = F.timestamp_millis(
            F.lit(
                read_late_event_watermark_ms(
                    batch_df.sparkSession, checkpoint, batch_id
                )
            )
        )
        is_deduplicated = F.isnull("message")
        is_quarantined = F.isnotnull("set_aside")
        with cached(
            batch_df.where(
                is_deduplicated | (F.col("message.appended_at") <= watermark)
            )
        ) as df:
            late_ticks = filter_usable_ticks(
                decode_ticks(df.where(~is_deduplicated).select("message.*"))
            )
            silver.append_batch(
                df.where(is_deduplicated & ~is_quarantined).select(late_ticks.columns),
                batch_id,
            )
            quarantined_ticks = df.where(is_quarantined).select(late_ticks.columns)
            set_aside.append_batch(quarantined_ticks.union(late_ticks), batch_id)

    return start_foreach_batch(
        combined_df,
        route_batch,
        checkpoint,
        trigger,
        settings=SKIP_EMPTY_BATCHES_SETTINGS,
    )


def routed_tick_sink(spark: SparkSession, path: str) -> ParquetBatchSink:
    """Return a Parquet sink for either output of :func:`start_late_routing`."""
    return ParquetBatchSink(
        spark, path, f"{_TICK_WITH_OFFSET_SCHEMA}, seconds_behind bigint"
    )


def start_late_routing(
    messages: DataFrame,
    main: BatchSink,
    late: BatchSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    tolerance: int = MINUTE,
) -> StreamingQuery:
    """Decode each message and route it to exactly one of ``main`` and ``late``.

    A message is late if its timestamp is more than ``tolerance`` seconds behind the maximum
    timestamp at earlier offsets in its partition.
    """
    ticks = decode_ticks(messages).drop("event_time")
    timestamps = ticks.select("partition_id", "timestamp").where(
        F.isnotnull("timestamp")
    )
    by_partition = deduplicate_within_partitions(
        timestamps, ["partition_id"], order=["timestamp"]
    ).groupBy("partition_id")
    # One sentinel row per partition carries the maximum timestamp from previous batches. It sorts
    # before all real offsets and has a null arrival time.
    previous_max_df = by_partition.applyInPandasWithState(
        _track_previous_max_timestamp,
        outputStructType=timestamps.schema,
        stateStructType="timestamp bigint",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    ).withColumn("message_offset", F.lit(_MIN_OFFSET_SENTINEL))

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        ticks_with_lag = (
            OFFSET_TIMELINE.with_earlier(batch_df, newest=(F.max, F.col("timestamp")))
            .where(F.col("appended_at").isNotNull())
            .withColumn("seconds_behind", F.try_subtract("newest", "timestamp"))
            .drop("newest")
        )
        is_late = F.coalesce(F.col("seconds_behind") > tolerance, F.lit(False))
        with cached(batch_df), cached(ticks_with_lag):
            main.append_batch(ticks_with_lag.where(~is_late), batch_id)
            late.append_batch(ticks_with_lag.where(is_late), batch_id)

    combined_df = ticks.unionByName(previous_max_df, allowMissingColumns=True)
    return start_foreach_batch(combined_df, route_batch, checkpoint, trigger)


def _track_previous_max_timestamp(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a partition's maximum timestamp from previous batches and update it in state."""
    previous_max = list(state.get) if state.exists else []
    state.update(
        (max(previous_max + [int(chunk.timestamp.max()) for chunk in chunks]),)
    )
    if previous_max:
        yield pd.DataFrame({"partition_id": key, "timestamp": previous_max})
