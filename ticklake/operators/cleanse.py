"""Validation rules and filters for ticks. Extra columns pass through unchanged."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import MINUTE, event_time
from ticklake.functions.prices import is_finite


def cleanse_ticks(ticks: DataFrame) -> DataFrame:
    """Keep complete, positively priced ticks for silver and add ``event_time``.

    Duplicates are not removed.
    """
    valid_ticks = ticks.filter(
        _has_symbol_and_timestamp() & (F.col("price_usd") > 0) & ~F.isnan("price_usd")
    )
    return valid_ticks.withColumn("event_time", event_time())


def cleansing_outcome() -> Column:
    """Return the first rejection reason for a parsed bronze line, or ``kept`` if it is valid."""
    price = F.col("price_usd")
    return (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("timestamp").isNull(), "no_timestamp")
        .when(price.isNull() | F.isnan(price), "no_price")
        .when(price <= 0, "not_positive")
        .otherwise("kept")
    )


def filter_usable_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks usable for analytics: those that pass the silver rules and have a finite price."""
    return ticks.filter(is_usable())


def is_usable() -> Column:
    """Check whether a tick has a symbol, a timestamp and a finite, positive price."""
    price = F.col("price_usd")
    return _has_symbol_and_timestamp() & (price > 0) & (price < math.inf)


def filter_reportable_ticks(ticks: DataFrame) -> DataFrame:
    """Keep complete ticks for alerting, allowing any finite price, including zero or negative."""
    return ticks.filter(_has_symbol_and_timestamp() & is_finite(F.col("price_usd")))


def filter_on_time_ticks(ticks: DataFrame, max_lag_seconds: int = MINUTE) -> DataFrame:
    """Keep usable ticks that reached the topic less than ``max_lag_seconds`` after event time.

    These ticks are never late for a watermark with the same delay, and clock skew cannot advance
    that watermark, so results do not depend on micro-batch boundaries.
    """
    lag = arrival_lag()
    return filter_usable_ticks(ticks).filter((lag >= 0) & (lag < max_lag_seconds))


def arrival_lag() -> Column:
    """Return the lag from a tick's ``event_time`` to its ``appended_at`` in fractional seconds."""
    return (F.unix_micros("appended_at") - F.unix_micros("event_time")) / 1_000_000


def _has_symbol_and_timestamp() -> Column:
    return F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
