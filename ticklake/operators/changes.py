"""Latest prices and price changes between consecutive reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import floor_to, seconds_to_timestamp
from ticklake.functions.prices import last_tick, percent_change, trend
from ticklake.operators.bars import aggregate_per_second, compute_prices_per_second
from ticklake.operators.timeline import Timeline

# Reporting interval for each symbol's price.
SLOT_SECONDS = 30


def get_latest_ticks(ticks: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return the latest tick per group, breaking timestamp ties by highest price."""
    # Hash-aggregate per second first to avoid sorting every tick.
    per_second = aggregate_per_second(
        ticks, F.max("price_usd").alias("price_usd"), keys=keys
    )
    return _get_latest_prices(per_second, keys)


def _get_latest_prices(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = prices.groupBy(*keys).agg(last_tick().alias("tick"))
    return latest.select(*keys, "tick.price_usd", "tick.timestamp")


def compute_price_changes(
    ticks: DataFrame, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Compare each symbol's latest price per event-time slot with that of its preceding slot."""
    bucketed = compute_prices_per_second(ticks).withColumn(
        "slot_start", floor_to("timestamp", slot_seconds)
    )
    reports = _get_latest_prices(bucketed, ["slot_start", "symbol"])
    paired = Timeline("slot_start").with_previous(reports, previous_price="price_usd")
    return with_change_metrics(paired)


def with_change_metrics(reports: DataFrame) -> DataFrame:
    """Compute each report's price difference, percent change and trend from ``previous_price``."""
    price = F.col("price_usd")
    previous_price = F.col("previous_price")
    return reports.select(
        seconds_to_timestamp("slot_start"),
        "symbol",
        "timestamp",
        "price_usd",
        "previous_price",
        (price - previous_price).alias("diff"),
        percent_change(price, previous_price).alias("pct_change"),
        trend(price, previous_price).alias("trend"),
    )


def get_latest_records(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compact a changelog to the row with the highest ``batch_id`` for each value of ``keys``."""
    columns = [name for name in changelog.columns if name != "batch_id"]
    latest_values = [
        F.max_by(name, "batch_id").alias(name) for name in columns if name not in keys
    ]
    return changelog.groupBy(*keys).agg(*latest_values).select(*columns)
