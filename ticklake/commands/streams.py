"""Commands that start streaming jobs. Each returns its running queries keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticklake.commands.deployment import Deployment
from ticklake.sources.topics import require_offsets
from ticklake.streaming import (
    alerts,
    averages,
    fan_out,
    gold,
    ingest,
    routing,
    thresholds,
)
from ticklake.streaming.deviations import DeviationDetector

QueriesByName = dict[str, StreamingQuery]


def publish(lake: Deployment) -> QueriesByName:
    """Normalize exchange frames and publish them to the topic as ticks."""
    topic = lake.settings.topic()
    quote = lake.settings.quote_currency()
    return _start_stream(
        lake,
        "publish",
        ingest.start_publishing,
        lake.frame_stream(),
        topic,
        quote=quote,
    )


def land_bronze(lake: Deployment) -> QueriesByName:
    """Ingest raw topic messages into bronze without validation."""
    bronze = lake.bronze()
    return _start_stream(
        lake, "land-bronze", ingest.start_landing, lake.topic_stream("earliest"), bronze
    )


def moving_average(lake: Deployment) -> QueriesByName:
    """Append each symbol's five-minute moving average to the gold changelog."""
    start_query = averages.start_moving_average
    sink = lake.changelog()
    delay = _watermark_delay(lake)
    return _start_stream(
        lake, "moving-average", start_query, lake.topic_stream(), sink, delay=delay
    )


def price_alerts(lake: Deployment) -> QueriesByName:
    """Post each symbol's price change to the webhook every 30 seconds."""
    sink = lake.alert_delivery()
    checkpoint = lake.settings.checkpoint("alerts")
    trigger = lake.trigger(alerts.SLOT_TRIGGER)
    return {
        "alerts": alerts.start_price_alerts(
            lake.topic_stream(), sink, checkpoint, trigger
        )
    }


def consumers(lake: Deployment) -> QueriesByName:
    """Run land-bronze, moving-average and alerts side by side."""
    topic_consumers = fan_out.Consumers(
        lake.bronze(), lake.changelog(), lake.alert_delivery()
    )
    return topic_consumers.start(
        lake.topic_stream(),
        lake.path("checkpoint"),
        lake.trigger(),
        backlog=lake.topic_stream("earliest"),
        delay=_watermark_delay(lake),
    )


def silver_feed(lake: Deployment) -> QueriesByName:
    """Stream the topic directly into silver, deduplicating resent ticks."""
    sinks = [
        routing.silver_sink(lake.spark, lake.path("live-silver")),
        routing.quarantine_sink(lake.spark, lake.path("set-aside")),
    ]
    horizon = lake.settings.number(
        "RESEND_HORIZON_SECONDS", routing.LATENESS_THRESHOLD_SECONDS
    )
    start_query = routing.start_silver_feed
    messages = require_offsets(lake.topic_stream())
    return _start_stream(
        lake, "silver-feed", start_query, messages, *sinks, horizon=horizon
    )


def live_summary(lake: Deployment) -> QueriesByName:
    """Maintain a daily summary with streaming upserts."""
    table = gold.live_summary_table(lake.spark, lake.path("live-summary"))
    return _start_stream(
        lake, "live-summary", gold.start_daily_summary, lake.topic_stream(), table
    )


def latest_prices(lake: Deployment) -> QueriesByName:
    """Maintain a table of the latest price per symbol."""
    table = gold.latest_price_table(lake.spark, lake.path("latest-prices"))
    return _start_stream(
        lake, "latest-prices", gold.start_latest_prices, lake.topic_stream(), table
    )


def candles(lake: Deployment) -> QueriesByName:
    """Append each one-minute candle once it is finalized."""
    sink = gold.candle_log(lake.spark, lake.path("candles"))
    return _start_stream(lake, "candles", gold.start_candles, lake.topic_stream(), sink)


def silences(lake: Deployment) -> QueriesByName:
    """Append an inactivity notice when a symbol has no ticks for five minutes."""
    sink = gold.silence_notice_sink(lake.spark, lake.path("silences"))
    return _start_stream(
        lake, "silences", gold.start_silence_notices, lake.topic_stream(), sink
    )


def threshold_alerts(lake: Deployment) -> QueriesByName:
    """Append an alert when a price moves THRESHOLD_PERCENT from the last reported price."""
    sink = thresholds.threshold_alert_log(lake.spark, lake.path("threshold-alerts"))
    percent = lake.settings.amount("THRESHOLD_PERCENT", thresholds.THRESHOLD_PERCENT)
    start_query = thresholds.start_threshold_alerts
    messages = require_offsets(lake.topic_stream())
    return _start_stream(
        lake, "threshold-alerts", start_query, messages, sink, percent=percent
    )


def deviations(lake: Deployment) -> QueriesByName:
    """Flag ticks that deviate from their symbol's last completed moving average."""
    checkpoint = lake.settings.checkpoint("deviations")
    detector = DeviationDetector(lake.spark, lake.path("deviations"), checkpoint)
    query = detector.start(lake.topic_stream(), lake.trigger())
    if lake.drain:
        query.awaitTermination()
        detector.flush()
    return {"deviations": query}


def late_ticks(lake: Deployment) -> QueriesByName:
    """Route ticks that are over a minute out of order to a side output."""
    main_sink = routing.routed_tick_sink(lake.spark, lake.path("ordered-ticks"))
    late_sink = routing.routed_tick_sink(lake.spark, lake.path("late-ticks"))
    messages = require_offsets(lake.topic_stream())
    return _start_stream(
        lake, "late-ticks", routing.start_late_routing, messages, main_sink, late_sink
    )


def _start_stream(
    lake: Deployment,
    job_name: str,
    start_query: Callable[..., StreamingQuery],
    source: DataFrame,
    *sinks,
    **options,
) -> QueriesByName:
    """Start a streaming query with the deployment's trigger and the checkpoint for ``job_name``."""
    return {
        job_name: start_query(
            source,
            *sinks,
            lake.settings.checkpoint(job_name),
            lake.trigger(),
            **options,
        )
    }


def _watermark_delay(lake: Deployment) -> int:
    return lake.settings.number("WATERMARK_SECONDS", averages.WATERMARK_DELAY_SECONDS)
