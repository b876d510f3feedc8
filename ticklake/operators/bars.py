"""Aggregation of usable ticks into one row per symbol and interval.

Downstream analytics build on these bars. Each symbol's ticks are partitioned across many tasks,
and its output is bounded by the number of intervals, whatever its volume. Times are epoch seconds.

Selecting a first or last tick makes Spark sort, so ticks are first hash-aggregated per second.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    floor_to,
    seconds_to_timestamp,
)
from ticklake.functions.prices import (
    first_tick,
    last_tick,
    merged_price_aggregates,
    price_aggregates,
)
from ticklake.operators.spreading import repartition_by_size
from ticklake.operators.timeline import Timeline

SECOND_TIMELINE = Timeline("timestamp", dense=True)
FIVE_MINUTE_TIMELINE = Timeline("bar_start")
HOURLY_TIMELINE = Timeline("bar_start", block_length=30 * DAY)

CANDLE_LENGTHS = (MINUTE, FIVE_MINUTES, HOUR, DAY)


def aggregate_per_second(
    ticks: DataFrame, *agg_exprs: Column, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute ``agg_exprs`` grouped by ``keys`` and observed second.

    Each five-minute bucket stays in one partition, so its seconds can be aggregated further locally.
    """
    bucketed = ticks.withColumn("_stretch", floor_to("timestamp", FIVE_MINUTES))
    by_second = repartition_by_size(bucketed, "_stretch", *keys).groupBy(
        "_stretch", *keys, "timestamp"
    )
    return by_second.agg(*agg_exprs).drop("_stretch")


def compute_prices_per_second(ticks: DataFrame) -> DataFrame:
    """Return the highest price for each symbol and observed second."""
    return aggregate_per_second(ticks, F.max("price_usd").alias("price_usd"))


def compute_closes(ticks: DataFrame, length: int) -> DataFrame:
    """Return the ``close_price`` per symbol and ``length``-second bar, omitting empty bars."""
    bars = compute_prices_per_second(ticks).groupBy(
        floor_to("timestamp", length).alias("bar_start"), "symbol"
    )
    return bars.agg(last_tick()["price_usd"].alias("close_price"))


def build_bars(ticks: DataFrame, length: int) -> DataFrame:
    """Build ``length``-second bars with their ``open`` and ``close`` ticks and price aggregates."""
    group_keys = ("symbol", "timestamp")
    per_second = (
        repartition_by_size(ticks, *group_keys)
        .groupBy(*group_keys)
        .agg(*price_aggregates())
    )
    return per_second.groupBy(
        floor_to("timestamp", length).alias("bar_start"), "symbol"
    ).agg(
        first_tick("low_price").alias("open"),
        last_tick("high_price").alias("close"),
        *merged_price_aggregates(),
    )


def build_candles(
    ticks: DataFrame, lengths: Sequence[int] = CANDLE_LENGTHS
) -> DataFrame:
    """Build OHLC candles at several resolutions by rolling up the shortest bars."""
    if any(length % min(lengths) for length in lengths):
        raise ValueError("Every candle length must be a multiple of the shortest")
    start = F.col("bar_start")
    length = F.col("bar_seconds")
    candles = (
        build_bars(ticks, min(lengths))
        .withColumn(
            "bar_seconds", F.explode(F.lit(list(lengths)).cast("array<bigint>"))
        )
        .groupBy(
            (start - F.pmod(start, length)).alias("bar_start"), "symbol", "bar_seconds"
        )
        .agg(
            F.min("open").alias("open"),
            F.max("close").alias("close"),
            *merged_price_aggregates(),
        )
    )
    return candles.select(
        "bar_seconds",
        "symbol",
        seconds_to_timestamp("bar_start"),
        F.col("open.price_usd").alias("open_price"),
        "high_price",
        "low_price",
        F.col("close.price_usd").alias("close_price"),
        "avg_price",
        "tick_count",
    )


def get_consecutive_closes(closes: DataFrame, length: int) -> DataFrame:
    """Add the ``previous_close`` of the immediately preceding ``length``-second bar.

    Bars that follow an empty interval are dropped.
    """
    timeline = Timeline("bar_start", block_length=500 * length)

    def get_previous_close(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_close": F.max("close_price").over(
                window.rangeBetween(-length, -1)
            )
        }

    paired = timeline.with_nearby(closes, get_previous_close, before=length)
    return paired.filter(F.col("previous_close").isNotNull())


def compute_hourly_returns(hourly_closes: DataFrame) -> DataFrame:
    """Compute each symbol's ``log_return`` between adjacent hours that both have a close."""
    ratio = F.col("close_price") / F.col("previous_close")
    paired = get_consecutive_closes(hourly_closes, HOUR)
    return paired.select("symbol", "bar_start", F.log(ratio).alias("log_return"))
