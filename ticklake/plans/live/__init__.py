"""Streaming jobs that run against the recorded topic."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.wording import extract_webhook_message
from ticklake.plans.inputs import (
    build_daily_changelog,
    build_daily_replay,
    read_topic_ticks,
)
from ticklake.schemas import MESSAGE_KEY
from ticklake.sources.bronze import BronzeFiles
from ticklake.sources.lake import BatchSink
from ticklake.sources.recordings import TOPIC_MESSAGES
from ticklake.sources.webhook import Webhook, echo
from ticklake.streaming import alerts, averages, gold, routing, thresholds
from ticklake.streaming.deviations import DeviationDetector
from ticklake.streaming.fan_out import Consumers
from ticklake.streaming.runtime import AVAILABLE_NOW_TRIGGER, await_all_queries
from ticklake.workspace import make_temp_path

logger = logging.getLogger(__name__)


def moving_average_stream(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest average price for each five-minute window and symbol.

    All messages are available up front, so none is late. Windows slide by one minute, so each tick
    falls into five of them. The stream skips cleansing to keep latency low: zero and negative
    prices are included in the average, and ticks with a null symbol form their own group.
    """
    work_dir = make_temp_path(spark, "moving-average")
    changelog = averages.window_changelog_sink(spark, f"{work_dir}/changelog")
    messages = TOPIC_MESSAGES.stream(spark, data)
    query = averages.start_moving_average(
        messages, changelog, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    return averages.get_latest_windows(changelog.read()).drop("tick_count")


def moving_average_changelog(spark: SparkSession, data: str) -> DataFrame:
    """Replay the topic one day at a time and return every moving average update.

    The changelog shows what a reader of the gold table would have seen over time: one row per
    batch, window and symbol, with the running average. Late ticks are dropped from expired windows,
    and the number of dropped window assignments is logged.
    """
    changelog = build_daily_changelog(spark, data)
    dropped_count = averages.count_dropped_window_assignments(
        read_topic_ticks(spark, data), changelog
    )
    logger.log(
        logging.WARNING if dropped_count else logging.INFO,
        "%d contributions to expired windows were dropped",
        dropped_count,
    )
    return changelog.drop("tick_count")


def price_alert_stream(spark: SparkSession, data: str) -> DataFrame:
    """Compare each symbol's latest price per 30-second arrival slot with its last reported price.

    Subscribers receive regular updates, so no threshold applies: a symbol has a row for every slot
    with a tick. The trend is ``start`` for its first row, then ``up``, ``down`` or ``flat``.
    """
    sink = alerts.alert_sink(spark, make_temp_path(spark, "alerts"))
    return alerts.deduplicate_alerts(
        _drain(spark, data, alerts.start_price_alerts, sink)
    )


def alert_webhook_delivery(spark: SparkSession, data: str) -> DataFrame:
    """Post every price alert to an echo webhook and return the messages it received.

    This is a dry run of the alert job and opens no network connection. One request is sent per slot
    and symbol, with the message rendered from the template for its trend.
    """
    webhook = Webhook("https://webhook.invalid/alerts", transport=echo)
    sink = alerts.AlertWebhookSink(spark, make_temp_path(spark, "receipts"), webhook)
    receipts = _drain(spark, data, alerts.start_price_alerts, sink)
    received_message = extract_webhook_message(F.col("response")).alias("message")
    return alerts.deduplicate_alerts(receipts).select(
        "slot_start", "symbol", received_message
    )


def topic_fan_out(spark: SparkSession, data: str) -> DataFrame:
    """Run landing, moving averages and alerts concurrently and count their output per symbol.

    The three consumers read the same topic with separate checkpoints. Comparing their counts shows
    whether any consumer missed a symbol.
    """
    work_dir = make_temp_path(spark, "fan-out")
    consumers = Consumers(
        bronze=BronzeFiles(spark, f"{work_dir}/bronze"),
        averages=averages.window_changelog_sink(spark, f"{work_dir}/averages"),
        alerts=alerts.alert_sink(spark, f"{work_dir}/alerts"),
    )
    messages = TOPIC_MESSAGES.stream(spark, data)
    await_all_queries(
        consumers.start(messages, f"{work_dir}/checkpoints", AVAILABLE_NOW_TRIGGER)
    )
    return consumers.account()


def silver_dedup_stream(spark: SparkSession, data: str) -> DataFrame:
    """Stream deduplicated ticks from the topic directly into silver and return the table.

    Analysts get data before the next rebuild, and duplicates do not skew averages. The
    deduplication key is symbol, timestamp and price. Ticks that arrive more than an hour from their
    event time are quarantined to bound the state size. The topic is replayed one day at a time.
    """
    work_dir = make_temp_path(spark, "silver-feed")
    silver_sink = routing.silver_sink(spark, f"{work_dir}/silver")
    quarantine_sink = routing.quarantine_sink(spark, f"{work_dir}/set-aside")
    build_daily_replay(spark, data).play(
        lambda messages: routing.start_silver_feed(
            messages, silver_sink, quarantine_sink, f"{work_dir}/checkpoint"
        )
    )
    return silver_sink.read().select(
        "symbol", "timestamp", "price_usd", "event_time", "ingest_time"
    )


def daily_summary_stream(spark: SparkSession, data: str) -> DataFrame:
    """Maintain the daily summary with streaming upserts from the topic and return the table.

    This makes today's aggregates available without a rebuild from silver. There is one row per
    ingest date and symbol. All usable ticks are counted, including late ticks and duplicates.
    """
    table = gold.live_summary_table(spark, make_temp_path(spark, "live-summary"))
    return _drain(spark, data, gold.start_daily_summary, table)


def latest_price_stream(spark: SparkSession, data: str) -> DataFrame:
    """Maintain and return the latest price table. Late ticks never overwrite newer prices.

    The table serves lookups that cannot scan the history. For each symbol, it holds the highest
    price at the latest timestamp and the time that tick first reached the topic.
    """
    table = gold.latest_price_table(spark, make_temp_path(spark, "latest-prices"))
    return _drain(spark, data, gold.start_latest_prices, table)


def candle_stream(spark: SparkSession, data: str) -> DataFrame:
    """Return finalized one-minute candles.

    The output is append-only, for consumers that cannot handle updates. Only ticks that arrive
    within a minute are included, and a candle is emitted once any tick is a minute past its end.
    """
    sink = gold.candle_log(spark, make_temp_path(spark, "live-candles"))
    return _drain(spark, data, gold.start_candles, sink).drop("batch_id")


def feed_silence_stream(spark: SparkSession, data: str) -> DataFrame:
    """Return a notice for each period of more than five minutes in which a symbol had no ticks.

    An inactive feed sends nothing that could trigger an alert, so ticks from other symbols advance
    the watermark. Each notice describes the activity session that ended, including its last price.
    """
    sink = gold.silence_notice_sink(spark, make_temp_path(spark, "silences"))
    return _drain(spark, data, gold.start_silence_notices, sink).drop("batch_id")


def threshold_alert_stream(spark: SparkSession, data: str) -> DataFrame:
    """Return ticks that differ by at least 1% from their symbol's last reported price.

    This emits far fewer rows than the 30-second alerts but still reports cumulative drift. A
    symbol's first tick is always reported, and out-of-order ticks are ignored.
    """
    sink = thresholds.threshold_alert_log(
        spark, make_temp_path(spark, "threshold-alerts")
    )
    return _drain(spark, data, thresholds.start_threshold_alerts, sink).drop("batch_id")


def average_deviation_stream(spark: SparkSession, data: str) -> DataFrame:
    """Return ticks more than 0.5% away from their symbol's last completed moving average.

    This flags sudden moves and bad prices in real time. Each tick is compared with the average of
    the five full minutes before its own minute. Only ticks that arrive within a minute are included.
    """
    work_dir = make_temp_path(spark, "deviations")
    detector = DeviationDetector(spark, f"{work_dir}/flagged", f"{work_dir}/checkpoint")
    detector.start(
        TOPIC_MESSAGES.stream(spark, data), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    detector.flush()
    return detector.read()


def late_tick_stream(spark: SparkSession, data: str) -> DataFrame:
    """Return the side output of ticks more than a minute out of order within their partition.

    A watermark would drop these ticks silently. The side output keeps each one with its offset and
    its lag in seconds behind the maximum timestamp seen before it.
    """
    work_dir = make_temp_path(spark, "late-ticks")
    main_sink = routing.routed_tick_sink(spark, f"{work_dir}/main")
    late_sink = routing.routed_tick_sink(spark, f"{work_dir}/late")
    _drain(spark, data, routing.start_late_routing, main_sink, late_sink)
    return late_sink.read().select(
        *MESSAGE_KEY, "symbol", "price_usd", "timestamp", "seconds_behind"
    )


def _drain(
    spark: SparkSession,
    data: str,
    start: Callable[..., StreamingQuery],
    *outputs: BatchSink,
) -> DataFrame:
    """Run a streaming job to completion directly on the recorded topic and read its first sink."""
    messages = TOPIC_MESSAGES.stream(spark, data)
    checkpoint = make_temp_path(spark, "checkpoint")
    start(messages, *outputs, checkpoint, AVAILABLE_NOW_TRIGGER).awaitTermination()
    return outputs[0].read()
