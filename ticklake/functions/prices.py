"""Column expressions and aggregates for symbols and prices."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_QUOTE_CURRENCY = "usdt"


def feed_symbol(
    stream_name: Column | str, quote_currency: str = DEFAULT_QUOTE_CURRENCY
) -> Column:
    """Extract the base asset: the stream name up to the quote currency, in uppercase."""
    return F.upper(F.substring_index(stream_name, quote_currency, 1))


def is_finite(price: Column) -> Column:
    """Check that ``price`` is finite, using comparisons that can be pushed down to the file scan.

    Spark orders NaN above infinity, so no separate NaN check is needed.
    """
    return (price > -math.inf) & (price < math.inf)


def first_tick(price_col: str = "price_usd") -> Column:
    """Aggregate: ``(timestamp, price_usd)`` of the earliest tick; the lowest price breaks ties."""
    return F.min(F.struct("timestamp", F.col(price_col).alias("price_usd")))


def last_tick(price_col: str = "price_usd") -> Column:
    """Aggregate: ``(timestamp, price_usd)`` of the latest tick; the highest price breaks ties."""
    return F.max(F.struct("timestamp", F.col(price_col).alias("price_usd")))


def price_aggregates() -> list[Column]:
    """Return aggregate expressions for the high, low and average price and the tick count."""
    return [
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        F.avg("price_usd").alias("avg_price"),
        F.count("*").alias("tick_count"),
    ]


def merged_price_aggregates() -> list[Column]:
    """Return expressions that merge :func:`price_aggregates` rows, weighting by tick count."""
    return [
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        weighted_mean("avg_price", "tick_count").alias("avg_price"),
        F.sum("tick_count").alias("tick_count"),
    ]


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate ``value_col`` to its weighted mean; null if the weights sum to zero."""
    return F.try_divide(F.sum(F.col(value_col) * F.col(weight_col)), F.sum(weight_col))


def percent_change(price: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or 0 if ``previous`` is 0."""
    return F.when(previous == 0, 0.0).otherwise((price - previous) / previous * 100)


def trend(price: Column, previous: Column) -> Column:
    """Classify a move as ``up``, ``down`` or ``flat``, or ``start`` if ``previous`` is null."""
    return (
        F.when(previous.isNull(), "start")
        .when(price > previous, "up")
        .when(price < previous, "down")
        .otherwise("flat")
    )
