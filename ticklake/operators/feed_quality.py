"""Data quality checks on tick history: duplicates, clock drift, spikes and frozen prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.clock import (
    HOUR,
    MINUTE,
    ntz_to_epoch_seconds,
    format_date,
    floor_to,
    ingest_timestamp_ntz,
    ingest_date,
    seconds_to_timestamp,
    utc_date,
)
from ticklake.functions.once import with_pushdown_barrier
from ticklake.functions.prices import DEFAULT_QUOTE_CURRENCY, feed_symbol, weighted_mean
from ticklake.operators.bars import SECOND_TIMELINE, compute_prices_per_second
from ticklake.operators.medians import compute_lower_medians
from ticklake.operators.runs import find_runs
from ticklake.operators.spreading import repartition_by_size
from ticklake.workspace import materialize

_SECOND_KEY = ("symbol", "timestamp")
_TICK_KEY = (*_SECOND_KEY, "price_usd")


def duplicate_impact(ticks: DataFrame) -> DataFrame:
    """Compare counts and mean prices before and after deduplication, per event date and symbol.

    Rows with the same symbol, timestamp and price are duplicates. Seconds with conflicting prices
    are also counted.
    """
    per_second = (
        repartition_by_size(_deduplicate_ticks(ticks), *_SECOND_KEY)
        .groupBy(*_SECOND_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_ticks"),
            weighted_mean("price_usd", "copies").alias("avg_price"),
            F.avg("price_usd").alias("distinct_avg_price"),
        )
    )
    per_day = per_second.groupBy(utc_date().alias("date"), "symbol").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_ticks").alias("distinct_ticks"),
        F.count_if(F.col("distinct_ticks") > 1).alias("conflicting_seconds"),
        weighted_mean("avg_price", "row_count").alias("avg_price"),
        weighted_mean("distinct_avg_price", "distinct_ticks").alias(
            "distinct_avg_price"
        ),
    )
    return per_day.withColumn("date", format_date())


def _deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, recording each tick's occurrence count in ``copies``."""
    return (
        repartition_by_size(ticks, *_TICK_KEY)
        .groupBy(*_TICK_KEY)
        .agg(F.count("*").alias("copies"))
    )


def find_symbol_variants(ticks: DataFrame) -> DataFrame:
    """Find symbols that differ from a more frequent one only in case or surrounding whitespace.

    Every job compares symbols exactly, so variants split an asset's metrics across several keys.
    """
    symbol_stats = ticks.groupBy("symbol").agg(
        F.count("*").alias("tick_count"), F.max("timestamp").alias("last_seen")
    )
    asset_window = Window.partitionBy(
        F.lower(F.regexp_replace("symbol", r"^\s+|\s+$", ""))
    )
    canonical_symbol = F.min_by(
        "symbol", F.struct(-F.col("tick_count"), "symbol")
    ).over(asset_window)
    return symbol_stats.select(
        "symbol",
        canonical_symbol.alias("usual_symbol"),
        "tick_count",
        (F.col("tick_count") / F.sum("tick_count").over(asset_window)).alias("share"),
        seconds_to_timestamp("last_seen"),
    ).filter(F.col("symbol") != F.col("usual_symbol"))


def date_drift(ticks: DataFrame) -> DataFrame:
    """Compare each symbol's daily tick count and mean price by ingest date and by event date."""
    date_columns = [ingest_date().alias("ingest"), utc_date().alias("event")]
    date_pairs = ticks.groupBy("symbol", *date_columns).agg(
        F.count("*").alias("ticks"), F.sum("price_usd").alias("price_sum")
    )
    is_ingest_date, is_event_date = (
        F.col("date").eqNullSafe(F.col(name)) for name in ("ingest", "event")
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    def avg_price_if(condition: Column) -> Column:
        return F.try_divide(sum_if("price_sum", condition), sum_if("ticks", condition))

    return (
        date_pairs.withColumn(
            "date", F.explode(F.array_distinct(F.array("ingest", "event")))
        )
        .groupBy("date", "symbol")
        .agg(
            sum_if("ticks", is_ingest_date).alias("ingest_ticks"),
            sum_if("ticks", is_event_date).alias("event_ticks"),
            sum_if("ticks", is_ingest_date & is_event_date).alias("shared_ticks"),
            avg_price_if(is_ingest_date).alias("ingest_avg"),
            avg_price_if(is_event_date).alias("event_avg"),
        )
        .withColumn("date", format_date())
    )


def compute_lag_quantiles(ticks: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Compute approximate quantiles of ingestion lag, in seconds, per ingest hour.

    The relative rank error is ``1 / accuracy``. Ticks need event and ingest times, but no price.
    """
    probabilities = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
    tick_times = ticks.select(
        "timestamp",
        with_pushdown_barrier({"at": ntz_to_epoch_seconds(ingest_timestamp_ntz())}),
    )
    lag = F.col("at") - F.col("timestamp")
    hourly_stats = (
        tick_times.dropna()
        .groupBy(floor_to("at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(lag > MINUTE).alias("over_minute"),
            F.max(lag).alias("max_lag"),
            F.percentile_approx(lag, list(probabilities.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
    return hourly_stats.select(
        seconds_to_timestamp("hour_start"),
        "tick_count",
        "over_minute",
        "max_lag",
        *quantiles
    )


def check_feed_health(
    ticks: DataFrame,
    subscriptions: DataFrame,
    stale_after: int = HOUR,
    quote: str = DEFAULT_QUOTE_CURRENCY,
) -> DataFrame:
    """Classify each symbol as live, stale, silent (no ticks) or unlisted (no subscription).

    Age is relative to the latest tick of any symbol, so historical data can be checked too.
    """
    aggregations = [
        F.count("*").alias("tick_count"),
        F.max("timestamp").alias("newest"),
    ]
    tick_stats = materialize(ticks.groupBy("symbol").agg(*aggregations), "received")
    latest_timestamp = F.lit(tick_stats.agg(F.max("newest")).first()[0]).cast("bigint")
    tick_stats = tick_stats.withColumn(
        "age_seconds", latest_timestamp - F.col("newest")
    )
    subscribed = subscriptions.groupBy(
        feed_symbol("stream_name", quote).alias("symbol")
    ).agg(
        F.count("*").alias("subscription_count"),
        F.min("subscribed_at").alias("subscribed_at"),
    )
    status = (
        F.when(F.col("subscription_count") == 0, "unlisted")
        .when(F.col("tick_count") == 0, "silent")
        .when(F.col("age_seconds") > stale_after, "stale")
        .otherwise("live")
    )
    count_columns = ["subscription_count", "tick_count"]
    symbols = subscribed.join(tick_stats, "symbol", "full").fillna(0, count_columns)
    return symbols.select(
        "symbol", *count_columns, "subscribed_at", "age_seconds", status.alias("status")
    )


def spikes(
    ticks: DataFrame, low: float = 0.9, high: float = 1.1, min_ticks: int = 5
) -> DataFrame:
    """Find distinct ticks below ``low`` or above ``high`` times the symbol's exact hourly median."""
    group_keys = ["hour", "symbol"]
    distinct_ticks = materialize(
        _deduplicate_ticks(ticks).select(*_TICK_KEY), "distinct-ticks"
    )
    ticks_with_hour = distinct_ticks.withColumn("hour", floor_to("timestamp", HOUR))
    medians = compute_lower_medians(ticks_with_hour, group_keys, "price_usd").filter(
        F.col("size") >= min_ticks
    )
    ratio = F.col("price_usd") / F.col("median")
    return (
        ticks_with_hour.join(materialize(medians.drop("size"), "medians"), group_keys)
        .filter(~ratio.between(low, high))
        .select(*_TICK_KEY, F.col("median").alias("median_price"), ratio.alias("ratio"))
    )


def frozen_runs(
    ticks: DataFrame, min_seconds: int = 5, min_span: int = 10 * MINUTE
) -> DataFrame:
    """Find runs of at least ``min_span`` seconds in which a symbol ticked at a constant price."""
    runs = find_runs(
        compute_prices_per_second(ticks), SECOND_TIMELINE, "price_usd", min_seconds
    )
    return runs.filter(F.col("run_end") - F.col("run_start") >= min_span).select(
        "symbol",
        seconds_to_timestamp("run_start"),
        seconds_to_timestamp("run_end"),
        "price_usd",
        F.col("run_rows").alias("observed_seconds"),
    )
