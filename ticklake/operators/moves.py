"""Price movement analytics: movers, volatility, drawdowns, market index and alert follow-through."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, FIVE_MINUTES, HOUR, format_date, utc_date
from ticklake.functions.prices import percent_change
from ticklake.operators.bars import (
    HOURLY_TIMELINE,
    SECOND_TIMELINE,
    compute_closes,
    get_consecutive_closes,
    compute_prices_per_second,
)
from ticklake.operators.changes import compute_price_changes
from ticklake.operators.resample import asof_join
from ticklake.operators.timeline import Timeline
from ticklake.workspace import materialize


def find_top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by percent change from the previous day's close."""
    pct_change = F.col("pct_change")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(pct_change).desc(), "symbol"
    )
    return (
        get_consecutive_closes(compute_closes(ticks, DAY), DAY)
        .withColumn(
            "pct_change", percent_change(F.col("close_price"), F.col("previous_close"))
        )
        .filter(pct_change != 0)
        .withColumn("date", utc_date("bar_start"))
        .withColumn("side", F.when(pct_change > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            format_date(),
            "side",
            "place",
            "symbol",
            "close_price",
            "previous_close",
            pct_change,
        )
    )


def compute_daily_volatility(ticks: DataFrame) -> DataFrame:
    """Compute daily realized volatility and downside volatility from five-minute log returns."""
    day_window = Window.partitionBy("symbol", "date").orderBy("bar_start")
    log_return = F.col("log_return")
    downside_return = F.least(log_return, F.lit(0.0))
    return (
        compute_closes(ticks, FIVE_MINUTES)
        .withColumn("date", utc_date("bar_start"))
        .withColumn(
            "log_return",
            F.log(F.col("close_price") / F.lag("close_price").over(day_window)),
        )
        .filter(log_return.isNotNull())
        .groupBy("date", "symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.sqrt(F.sum(downside_return * downside_return)).alias(
                "downside_volatility"
            ),
        )
        .withColumn("date", format_date())
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and when the price first recovered to its peak.

    Ties go to the earliest trough. A symbol whose price never fell has a drawdown of 0 and null
    peak, trough and recovery columns.
    """
    prices_per_second = materialize(compute_prices_per_second(ticks), "seconds")
    timestamp = F.col("timestamp")
    price = F.col("price_usd")
    peak_price = F.col("peak_price")
    drawdown_struct = F.struct(
        (1 - price / peak_price).alias("drawdown"),
        (-timestamp).alias("earliness"),
        price.alias("trough_price"),
        peak_price,
    )
    max_drawdowns = (
        SECOND_TIMELINE.with_earlier(prices_per_second, peak_price=(F.max, price))
        .filter(drawdown_struct["drawdown"] > 0)
        .groupBy("symbol")
        .agg(F.max(drawdown_struct).alias("fall"))
        .select("symbol", "fall.*")
    )

    trough_time = -F.col("earliness")
    time_at_peak = F.when(price >= peak_price, timestamp)
    return (
        prices_per_second.join(
            materialize(max_drawdowns, "worst-falls"), "symbol", "left"
        )
        .groupBy("symbol")
        .agg(
            F.coalesce(F.max("drawdown"), F.lit(0.0)).alias("drawdown"),
            F.timestamp_seconds(F.min(time_at_peak)).alias("peak_time"),
            F.max("peak_price").alias("peak_price"),
            F.timestamp_seconds(F.max(trough_time)).alias("trough_time"),
            F.max("trough_price").alias("trough_price"),
            F.timestamp_seconds(
                F.min(F.when(timestamp > trough_time, time_at_peak))
            ).alias("recovery_time"),
        )
    )


def compute_chained_index(ticks: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Chain the median hourly return across symbols into an index, with advance/decline counts."""
    ratio = F.col("close_price") / F.col("previous_close")
    consecutive_closes = get_consecutive_closes(compute_closes(ticks, HOUR), HOUR)
    hourly_stats = consecutive_closes.groupBy("bar_start").agg(
        F.count_if(ratio > 1).alias("rising"),
        F.count_if(ratio < 1).alias("falling"),
        F.count_if(ratio == 1).alias("unchanged"),
        F.median(ratio).alias("median_ratio"),
    )
    market_timeline = replace(HOURLY_TIMELINE, keys=())
    chained = market_timeline.with_earlier(
        hourly_stats, growth=(F.sum, F.log("median_ratio"))
    )
    index_level = (
        base_level * F.exp(F.coalesce("growth", F.lit(0.0))) * F.col("median_ratio")
    )
    return chained.select(
        F.timestamp_seconds("bar_start").alias("hour_start"),
        "rising",
        "falling",
        "unchanged",
        "median_ratio",
        index_level.alias("index_level"),
    )


def classify_follow_through(
    ticks: DataFrame,
    threshold_pct: float = 0.5,
    min_delay: int = FIVE_MINUTES,
    max_delay: int = 900,
) -> DataFrame:
    """Classify whether each price change of at least ``threshold_pct`` continued or reversed.

    The outcome uses the first price from ``min_delay`` to ``max_delay`` seconds after the alert.
    """
    timestamp = F.col("timestamp")
    price = F.col("price_usd")
    pct_change = F.col("pct_change")
    prices_per_second = compute_prices_per_second(ticks)
    alerts = compute_price_changes(ticks).filter(F.abs(pct_change) >= threshold_pct)
    # Negate the timestamps to turn the backward as-of join into a forward one.
    matched = asof_join(
        alerts.select(
            "symbol",
            (-(timestamp + min_delay)).alias("countdown"),
            timestamp,
            price,
            pct_change,
        ),
        prices_per_second.select("symbol", (-timestamp).alias("countdown"), price),
        Timeline("countdown", dense=True),
        tolerance=max_delay - min_delay,
    )
    later_price = F.col("match.price_usd")
    outcome = (
        F.when(later_price.isNull(), "unknown")
        .when(later_price == price, "flat")
        .when((later_price > price) == (pct_change > 0), "continued")
        .otherwise("reversed")
    )
    return matched.select(
        "symbol",
        "timestamp",
        price,
        pct_change,
        later_price.alias("later_price"),
        outcome.alias("outcome"),
    )
