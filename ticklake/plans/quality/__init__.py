"""Data quality audits for data ingested into the lake."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs.quarantine import quarantine_frames, quarantine_lines
from ticklake.operators import audit, feed_quality, gaps
from ticklake.operators.cleanse import filter_usable_ticks
from ticklake.operators.coverage import combine_coverage, summarize_coverage
from ticklake.operators.offsets import find_offset_gaps
from ticklake.plans.inputs import (
    read_tick_history,
    read_topic_ticks,
    read_usable_history,
)
from ticklake.sources.lake import replace_table
from ticklake.sources.recordings import (
    BRONZE_LINES,
    FEED_SUBSCRIPTIONS,
    TICKER_FRAMES,
    TOPIC_MESSAGES,
)
from ticklake.workspace import make_temp_path


def topic_bronze_reconcile(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile bronze with the topic for each partition.

    This validates bronze before topic messages expire. Messages are classified as matched, altered,
    missing from bronze, skipped or expired from the topic. Each status has a message count, an
    offset range and the number of lines landed more than once.
    """
    return audit.reconcile_landing(
        TOPIC_MESSAGES.read(spark, data), BRONZE_LINES.read(spark, data)
    )


def landing_lag(spark: SparkSession, data: str) -> DataFrame:
    """Compute how far bronze lags the topic per partition, in messages and seconds.

    Data loss is imminent when the lag approaches the topic's retention period. ``expired_messages``
    counts messages already lost. The check is cheap because it reads only offsets and timestamps.
    """
    return audit.compute_landing_lag(
        TOPIC_MESSAGES.read(spark, data), BRONZE_LINES.read(spark, data)
    )


def bronze_offset_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find offset ranges missing from bronze to detect lost files without reading the topic.

    There is one row per gap between two landed offsets in a partition. Each row names the file just
    before the gap as a starting point for investigation.
    """
    return find_offset_gaps(BRONZE_LINES.read(spark, data))


def frame_quarantine(spark: SparkSession, data: str) -> DataFrame:
    """Quarantine exchange frames that cannot be parsed into ticks, with a rejection reason for each.

    Publishing skips these frames silently, so a change in the exchange format would go unnoticed.
    The reason is the first that applies of ``not_json``, ``no_stream``, ``no_data``, ``bad_price``
    and ``bad_time``.
    """
    frames = TICKER_FRAMES.read(spark, data)
    quarantined_frames = quarantine_frames(
        frames, make_temp_path(spark, "frame-quarantine")
    )
    return quarantined_frames.select("frame_id", "reason", "frame")


def silver_reject_report(spark: SparkSession, data: str) -> DataFrame:
    """Quarantine the bronze lines that cleansing rejects and summarize all lines by outcome.

    This explains why silver has fewer rows than bronze. There is one row per partition and outcome
    (``kept`` or a rejection reason), with its share of the partition's lines.
    """
    lines = BRONZE_LINES.read(spark, data)
    return quarantine_lines(lines, make_temp_path(spark, "line-quarantine"))


def bronze_schema_drift(spark: SparkSession, data: str) -> DataFrame:
    """Detect schema drift by listing all keys and JSON types in bronze, expected or not.

    When a producer renames a field or sends a number as a string, parsing yields nulls rather than
    errors. Each top-level key and type is listed with the lines and files that contain it.
    """
    return audit.detect_schema_drift(BRONZE_LINES.read(spark, data))


def watermark_delay_sizing(spark: SparkSession, data: str) -> DataFrame:
    """Count the ticks that would be late under each candidate watermark delay.

    This quantifies the trade-off: a longer delay drops fewer ticks but keeps more state. A tick's
    lateness is how far its timestamp lags the maximum timestamp seen before it arrived.
    """
    return audit.compute_late_rates(read_topic_ticks(spark, data))


def resend_memory_sizing(spark: SparkSession, data: str) -> DataFrame:
    """Count the duplicate ticks that deduplication would miss under each candidate state TTL.

    The silver stream detects a duplicate only while the original is still in state. There is one
    row per candidate TTL, with the share of duplicates missed.
    """
    return audit.compute_missed_duplicate_rates(
        filter_usable_ticks(read_topic_ticks(spark, data))
    )


def symbol_spellings(spark: SparkSession, data: str) -> DataFrame:
    """Find symbol variants that differ only in case or surrounding whitespace.

    All jobs match symbols exactly, so variants split an asset's aggregates. Each variant is listed
    with the asset's most common spelling, its share of the ticks and the time it was last seen.
    """
    return feed_quality.find_symbol_variants(read_usable_history(spark, data))


def duplicate_tick_impact(spark: SparkSession, data: str) -> DataFrame:
    """Report duplicate and conflicting ticks per day and symbol, and their effect on the mean.

    Silver keeps duplicates, so this measures their impact by comparing the mean over all rows with
    the mean over distinct ticks. A conflict is a second with more than one distinct price.
    """
    return feed_quality.duplicate_impact(read_usable_history(spark, data))


def ingest_date_drift(spark: SparkSession, data: str) -> DataFrame:
    """Compare daily aggregates by ingest date with those by event date.

    Late ticks and collector clock skew assign prices to the wrong day in the summary. Each date and
    symbol has the count and mean under both groupings, and the number of ticks whose dates match.
    """
    return feed_quality.date_drift(read_usable_history(spark, data))


def ingest_lag_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute hourly quantiles of the ingest lag between the exchange and the collector.

    Rising tail latency means the collector is falling behind, and negative lag indicates clock
    skew. Counts and the maximum are exact. Percentiles have a rank error of at most 0.1%.
    """
    return feed_quality.compute_lag_quantiles(read_tick_history(spark, data))


def feed_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find gaps of more than five minutes per symbol, and their overlap with feed outages.

    Both low liquidity and collector failures cause gaps. A gap with no ``outage_seconds`` is
    specific to the symbol, because other symbols still had ticks.
    """
    return gaps.symbol_gaps(read_usable_history(spark, data))


def feed_outages(spark: SparkSession, data: str) -> DataFrame:
    """Find gaps of more than five minutes with no ticks for any symbol.

    These indicate a collector or connection failure rather than market inactivity. Each row spans
    from the last tick before the outage to the first tick after it.
    """
    return gaps.find_outages(read_usable_history(spark, data))


def feed_health(spark: SparkSession, data: str) -> DataFrame:
    """Classify each symbol as live, stale, silent or unlisted.

    Subscriptions are maintained manually and drift from the incoming data. A symbol is ``unlisted``
    if it has no subscription, ``silent`` if it has no ticks, and ``stale`` if it lags the latest
    tick overall by more than an hour.
    """
    return feed_quality.check_feed_health(
        read_usable_history(spark, data), FEED_SUBSCRIPTIONS.read(spark, data)
    )


def price_spikes(spark: SparkSession, data: str) -> DataFrame:
    """Find prices that deviate by more than 10% from their symbol's hourly median.

    Cleansing accepts any positive price, so a single outlier can set a day's high or low. The median
    is exact and computed over deduplicated ticks. Hours with fewer than five ticks are skipped.
    """
    return feed_quality.spikes(read_usable_history(spark, data))


def frozen_price_runs(spark: SparkSession, data: str) -> DataFrame:
    """Find runs of at least ten minutes in which all of a symbol's ticks had the same price.

    Volume checks cannot detect a feed that keeps repeating its last price. A run requires at least
    five observed seconds and ends only when the price changes.
    """
    return feed_quality.frozen_runs(read_usable_history(spark, data))


def feed_coverage_estimate(spark: SparkSession, data: str) -> DataFrame:
    """Count the seconds with a price per day, per symbol and overall from stored daily summaries.

    Tick counts alone do not show how evenly prices arrive. A null date or symbol marks a total over
    that dimension. The summaries are bitmaps with one bit per second, so counts are exact at every
    aggregation level.
    """
    summaries = summarize_coverage(read_usable_history(spark, data))
    return combine_coverage(replace_table(summaries, make_temp_path(spark, "coverage")))
