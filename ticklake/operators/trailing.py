"""Trailing time-window aggregates for every observed second."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, FIVE_MINUTES, floor_to
from ticklake.operators.bars import aggregate_per_second, compute_prices_per_second
from ticklake.operators.spreading import repartition_by_size
from ticklake.operators.timeline import Reducer

# Functions that merge a reducer's two partial aggregates, either of which may be null.
_COMBINERS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.max: F.greatest,
    F.min: F.least,
}


def with_trailing_aggregates(
    df: DataFrame,
    window_size: int,
    include_own: bool,
    **aggregates: tuple[Reducer, Column]
) -> DataFrame:
    """For each ``name=(reducer, value)``, add a trailing aggregate per symbol.

    The input must have one row per symbol and timestamp. The window spans ``window_size`` seconds
    and ends at the current second if ``include_own``, otherwise just before it.

    Spark recomputes a sliding frame for each row, which takes 86,400 steps for a one-day window.
    With time split into blocks of ``window_size``, every window is a suffix of one block plus a
    prefix of the next. Both are running aggregates, which take one step per row.
    """
    is_carried = F.col("_carried")
    replicated = df.withColumn("_carried", F.explode(F.lit([False, True]))).withColumns(
        {
            "_block": floor_to("timestamp", window_size)
            + F.when(is_carried, window_size).otherwise(0),
            "_phase": F.pmod("timestamp", F.lit(window_size)),
        }
    )
    block_window = Window.partitionBy("_block", "symbol")
    prefix_end, suffix_end = (0, -1) if include_own else (-1, 0)
    prefix = block_window.orderBy("_phase").rangeBetween(
        Window.unboundedPreceding, prefix_end
    )
    suffix = block_window.orderBy(F.desc("_phase")).rangeBetween(
        Window.unboundedPreceding, suffix_end
    )
    columns = {
        name: _COMBINERS[reducer](
            reducer(F.when(~is_carried, value)).over(prefix),
            reducer(F.when(is_carried, value)).over(suffix),
        )
        for name, (reducer, value) in aggregates.items()
    }
    evaluated = repartition_by_size(replicated, "_block", "symbol").withColumns(columns)
    return evaluated.filter(~is_carried).drop("_carried", "_block", "_phase")


def compute_trailing_stats(
    ticks: DataFrame, window_size: int = FIVE_MINUTES
) -> DataFrame:
    """Compute tick count, mean, high and low over ``window_size`` seconds per observed second."""
    per_second_stats = aggregate_per_second(
        ticks,
        F.count("*").alias("tick_count"),
        F.sum("price_usd").alias("price_sum"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
    )
    trailing_stats = with_trailing_aggregates(
        per_second_stats,
        window_size,
        include_own=True,
        tick_count=(F.sum, F.col("tick_count")),
        price_sum=(F.sum, F.col("price_sum")),
        high_price=(F.max, F.col("high_price")),
        low_price=(F.min, F.col("low_price")),
    )
    mean = (F.col("price_sum") / F.col("tick_count")).alias("avg_price")
    return trailing_stats.select(
        "symbol", "timestamp", "tick_count", mean, "high_price", "low_price"
    )


def find_breakouts(
    ticks: DataFrame, window_size: int = DAY, min_seconds: int = 10
) -> DataFrame:
    """Find per-second prices outside the range of the preceding ``window_size`` seconds.

    The window must contain at least ``min_seconds`` observed seconds.
    """
    price = F.col("price_usd")
    prior_ranges = with_trailing_aggregates(
        compute_prices_per_second(ticks),
        window_size,
        include_own=False,
        prior_seconds=(F.sum, F.lit(1)),
        prior_high=(F.max, price),
        prior_low=(F.min, price),
    )
    side = F.when(price > F.col("prior_high"), "high").when(
        price < F.col("prior_low"), "low"
    )
    return prior_ranges.filter(
        (F.col("prior_seconds") >= min_seconds) & side.isNotNull()
    ).select(
        "symbol",
        "timestamp",
        "price_usd",
        side.alias("side"),
        "prior_high",
        "prior_low",
    )
