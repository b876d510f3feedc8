"""Gold tables maintained by streaming aggregations over the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import FIVE_MINUTES, MINUTE, ingest_date
from ticklake.functions.prices import first_tick, last_tick, price_aggregates
from ticklake.operators.cleanse import filter_on_time_ticks, filter_usable_ticks
from ticklake.operators.ingest import decode_ticks
from ticklake.operators.summaries import compute_daily_stats
from ticklake.sources.lake import ParquetBatchSink, BatchSink, LakeTable
from ticklake.streaming.runtime import DEFAULT_TRIGGER, Trigger, start_foreach_batch
from ticklake.workspace import cached

# Merge session windows before the shuffle to avoid skew from high-volume symbols.
_MERGE_SESSIONS_EARLY = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def live_summary_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the target table for :func:`start_daily_summary`."""
    schema = (
        "date string, symbol string, high_price double, low_price double,"
        " avg_price double, tick_count bigint"
    )
    return LakeTable(spark, path, schema, partition_by="date")


def start_daily_summary(
    messages: DataFrame,
    table: LakeTable,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert the summary for each ingest date and symbol updated by a micro-batch.

    Late ticks are never dropped. Rows hold totals rather than increments, so writes are idempotent.
    """
    summary = compute_daily_stats(
        filter_usable_ticks(decode_ticks(messages)), ingest_date()
    )
    return _start_upserts(summary, table, ["date", "symbol"], checkpoint, trigger)


def latest_price_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the target table for :func:`start_latest_prices`."""
    schema = (
        "symbol string, price_usd double, timestamp bigint, first_seen_at timestamp"
    )
    return LakeTable(spark, path, schema)


def start_latest_prices(
    messages: DataFrame,
    table: LakeTable,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert each symbol's latest price and its first arrival time. Late ticks have no effect."""
    negated_arrival = (-F.unix_micros("appended_at")).alias("earliness")
    latest_prices = (
        filter_usable_ticks(decode_ticks(messages))
        .groupBy("symbol")
        .agg(F.max(F.struct("timestamp", "price_usd", negated_arrival)).alias("tick"))
        .select(
            "symbol",
            "tick.price_usd",
            "tick.timestamp",
            F.timestamp_micros(-F.col("tick.earliness")).alias("first_seen_at"),
        )
    )
    return _start_upserts(latest_prices, table, ["symbol"], checkpoint, trigger)


def candle_log(spark: SparkSession, path: str) -> ParquetBatchSink:
    """Return the Parquet sink for :func:`start_candles`."""
    schema = (
        "symbol string, bar_start timestamp, open_price double, high_price double,"
        " low_price double, close_price double, tick_count bigint"
    )
    return ParquetBatchSink(spark, path, schema)


def start_candles(
    messages: DataFrame,
    output: BatchSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Aggregate on-time ticks into one-minute OHLC candles, appending each once when finalized."""
    candles = (
        _watermarked_ticks(messages)
        .groupBy(F.window("event_time", f"{MINUTE} seconds"), "symbol")
        .agg(
            first_tick()["price_usd"].alias("open_price"),
            last_tick()["price_usd"].alias("close_price"),
            *price_aggregates(),
        )
        .withColumn("bar_start", F.col("window.start"))
        .drop("window", "avg_price")
    )
    return start_foreach_batch(candles, output.append_batch, checkpoint, trigger)


def silence_notice_sink(spark: SparkSession, path: str) -> ParquetBatchSink:
    """Return the Parquet sink for :func:`start_silence_notices`."""
    schema = (
        "symbol string, silent_from timestamp, active_from timestamp,"
        " tick_count bigint, last_price double"
    )
    return ParquetBatchSink(spark, path, schema)


def start_silence_notices(
    messages: DataFrame,
    output: BatchSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    silence: int = FIVE_MINUTES,
) -> StreamingQuery:
    """Append an inactivity notice when a symbol has no on-time tick for over ``silence`` seconds.

    Ticks from other symbols advance the watermark, so the notice is emitted without waiting for
    the inactive symbol to resume.
    """
    notices = (
        _watermarked_ticks(messages)
        .groupBy("symbol", F.session_window("event_time", f"{silence} seconds"))
        .agg(
            F.max("event_time").alias("silent_from"),
            F.min("event_time").alias("active_from"),
            F.count("*").alias("tick_count"),
            last_tick()["price_usd"].alias("last_price"),
        )
        .drop("session_window")
    )
    return start_foreach_batch(
        notices,
        output.append_batch,
        checkpoint,
        trigger,
        settings=_MERGE_SESSIONS_EARLY,
    )


def _watermarked_ticks(messages: DataFrame) -> DataFrame:
    ticks = filter_on_time_ticks(decode_ticks(messages), MINUTE)
    return ticks.withWatermark("event_time", f"{MINUTE} seconds")


def _start_upserts(
    df: DataFrame, table: LakeTable, keys: list[str], checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(batch_df, keys)

    return start_foreach_batch(df, upsert_batch, checkpoint, trigger, "update")
