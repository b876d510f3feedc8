"""Price summaries per symbol and period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import (
    FIVE_MINUTES,
    MINUTE,
    format_date,
    floor_to,
    ingest_date,
)
from ticklake.functions.prices import merged_price_aggregates, price_aggregates


def compute_daily_stats(ticks: DataFrame, date: Column) -> DataFrame:
    """Compute high, low and mean price and tick count per ``date`` (as a string) and symbol."""
    stats = ticks.groupBy(date.alias("date"), "symbol").agg(*price_aggregates())
    return stats.withColumn("date", format_date())


def daily_summary(silver: DataFrame) -> DataFrame:
    """Compute high, low and mean price per *ingest* date and symbol.

    Ticks without a parseable ingest time are grouped under a null date for each symbol.
    """
    return compute_daily_stats(silver, ingest_date()).drop("tick_count")


def compute_period_summaries(ticks: DataFrame) -> DataFrame:
    """Roll up the daily summary to weekly, monthly and all-time levels.

    Ticks without an ingest date count only towards the all-time level.
    """
    date = F.col("date").cast("date")
    periods = F.create_map(
        F.lit("week"),
        F.trunc(date, "week").cast("string"),
        F.lit("month"),
        F.substring("date", 1, len("yyyy-MM")),
        F.lit("all"),
        F.lit("all"),
    )
    return (
        compute_daily_stats(ticks, ingest_date())
        .select("*", F.explode(periods).alias("level", "period"))
        .filter(F.col("period").isNotNull())
        .groupBy("level", "period", "symbol")
        .agg(*merged_price_aggregates(), F.count("date").alias("active_days"))
    )


def compute_daily_quantiles(ticks: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate price quantiles per ingest date and symbol, with rank error ``1 / accuracy``."""
    levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    aggregated = ticks.groupBy(ingest_date().alias("date"), "symbol").agg(
        F.count("*").alias("tick_count"),
        F.percentile_approx("price_usd", list(levels.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(levels)
    ]
    return aggregated.select(format_date(), "symbol", "tick_count", *quantiles)


def compute_moving_average(
    ticks: DataFrame, size: int = FIVE_MINUTES, slide: int = MINUTE
) -> DataFrame:
    """Compute mean price and tick count per symbol in ``size``-second windows sliding by ``slide``.

    The input is not cleansed: null symbols form their own group, and ticks with a null price are
    counted but excluded from the mean. For a stream, set a watermark on ``event_time`` first.
    """
    panes = ticks.withColumns(
        {
            "price_sum": F.col("price_usd"),
            "price_count": F.col("price_usd").isNotNull().cast("bigint"),
            "tick_count": F.lit(1),
        }
    )
    totals = [
        F.sum(name).alias(name) for name in ("price_sum", "price_count", "tick_count")
    ]
    if not ticks.isStreaming and size % slide == 0:
        # Ticks in one slide interval belong to the same windows, so pre-aggregate them.
        pane = F.timestamp_seconds(floor_to(F.unix_seconds("event_time"), slide))
        panes = panes.groupBy(pane.alias("event_time"), "symbol").agg(*totals)
    window = F.window("event_time", f"{size} seconds", f"{slide} seconds")
    return (
        panes.groupBy(window, "symbol")
        .agg(*totals)
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "symbol",
            F.try_divide("price_sum", "price_count").alias("avg_price"),
            "tick_count",
        )
    )
