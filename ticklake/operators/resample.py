"""Time alignment of prices: validity intervals, resampling and as-of joins."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    floor_to,
    seconds_to_timestamp,
)
from ticklake.functions.prices import weighted_mean
from ticklake.operators.bars import (
    SECOND_TIMELINE,
    aggregate_per_second,
    compute_prices_per_second,
)
from ticklake.operators.changes import get_latest_ticks
from ticklake.operators.timeline import Timeline
from ticklake.workspace import materialize


def asof_join(
    left: DataFrame, right: DataFrame, timeline: Timeline, tolerance: int
) -> DataFrame:
    """Add ``match``: the latest right row at most ``tolerance`` before each left row, or null.

    Both sides need the timeline's key and position columns, and ``right`` must be unique on them.
    The sides are unioned and sorted, so cost scales with the sum of their sizes, not the product.
    """
    position = timeline.position
    candidates = right.select(*timeline.keys, position, F.struct("*").alias("_offer"))

    def build_match_column(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rangeBetween(Window.unboundedPreceding, 0)
        return {"match": F.last("_offer", ignorenulls=True).over(running_window)}

    combined = left.unionByName(candidates, allowMissingColumns=True)
    matched = timeline.with_nearby(combined, build_match_column, before=tolerance)
    within_tolerance = F.col(position) - F.col("match")[position] <= tolerance
    return matched.filter(F.col("_offer").isNull()).select(
        *left.columns, F.when(within_tolerance, F.col("match")).alias("match")
    )


def with_price_expiry(prices: DataFrame, max_age: int = FIVE_MINUTES) -> DataFrame:
    """Add the expiry time ``until``: the symbol's next timestamp, at most ``max_age`` later."""

    def build_expiry_column(window: WindowSpec) -> dict[str, Column]:
        return {
            "until": F.least(
                F.lead("timestamp").over(window), F.col("timestamp") + max_age
            )
        }

    return SECOND_TIMELINE.with_nearby(prices, build_expiry_column, after=max_age)


def compute_hourly_twap(ticks: DataFrame, max_age: int = FIVE_MINUTES) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and hour."""
    start = F.col("timestamp")
    expiry = F.col("until")
    hour = F.col("hour_start")
    hours = F.sequence(floor_to(start, HOUR), floor_to(expiry - 1, HOUR), F.lit(HOUR))
    return (
        with_price_expiry(compute_prices_per_second(ticks), max_age)
        .withColumn("hour_start", F.explode(hours))
        .withColumn("seconds", F.least(expiry, hour + HOUR) - F.greatest(start, hour))
        .groupBy("symbol", "hour_start")
        .agg(
            F.sum("seconds").alias("covered_seconds"),
            weighted_mean("price_usd", "seconds").alias("weighted_price"),
        )
        .withColumn("hour_start", seconds_to_timestamp("hour_start"))
    )


def resample_prices(
    ticks: DataFrame, step: int = MINUTE, max_age: int = FIVE_MINUTES
) -> DataFrame:
    """Resample each symbol's price to multiples of ``step`` seconds, adding ``age_seconds``.

    Prices are forward-filled for less than ``max_age``, so longer gaps stay empty. Only the latest
    tick at or before each grid point can appear in the result, so the others are dropped first.
    """
    grid_start = floor_to(F.col("timestamp") + (step - 1), step)
    grid_end = floor_to(F.col("until") - 1, step)
    latest = get_latest_ticks(
        ticks.withColumn("grid_time", grid_start), ["grid_time", "symbol"]
    )
    return (
        with_price_expiry(latest, max_age)
        .filter(grid_start <= grid_end)
        .withColumn(
            "grid_time", F.explode(F.sequence(grid_start, grid_end, F.lit(step)))
        )
        .select(
            "symbol",
            seconds_to_timestamp("grid_time"),
            "price_usd",
            (F.col("grid_time") - F.col("timestamp")).alias("age_seconds"),
        )
    )


def compute_cross_rates(
    ticks: DataFrame, base: str | None = None, max_age: int = FIVE_MINUTES
) -> DataFrame:
    """Express the per-second prices of all other symbols in units of the ``base`` symbol.

    The base defaults to the symbol with the most ticks. The rate is null unless there is a base
    price at most ``max_age`` seconds old. Each base price is exploded to one row per second of
    its validity interval, which turns the lookup into an equi-join on the timestamp.
    """
    agg_exprs = [
        F.max("price_usd").alias("price_usd"),
        F.count("*").alias("tick_count"),
    ]
    prices = materialize(aggregate_per_second(ticks, *agg_exprs), "seconds")
    base_symbol = F.lit(
        _find_most_active_symbol(prices) if base is None else base
    ).cast("string")
    is_base = F.col("symbol") == base_symbol
    base_prices = with_price_expiry(prices.filter(is_base), max_age + 1).select(
        F.col("timestamp").alias("base_timestamp"),
        F.col("price_usd").alias("base_price"),
        F.explode(F.sequence("timestamp", F.col("until") - 1)).alias("timestamp"),
    )
    # Spark's size estimate ignores exploded rows, so force a sort-merge join to avoid a broadcast.
    joined = prices.filter(~is_base).join(
        base_prices.hint("merge"), "timestamp", "left"
    )
    return joined.select(
        "symbol",
        "timestamp",
        "price_usd",
        base_symbol.alias("base_symbol"),
        "base_timestamp",
        "base_price",
        (F.col("price_usd") / F.col("base_price")).alias("rate"),
    )


def _find_most_active_symbol(per_second_stats: DataFrame) -> str | None:
    """Return the symbol with the most ticks, breaking ties alphabetically, or None if empty."""
    totals = per_second_stats.groupBy("symbol").agg(
        F.sum("tick_count").alias("tick_count")
    )
    most_active = totals.orderBy(F.desc("tick_count"), "symbol").first()
    return most_active["symbol"] if most_active else None
