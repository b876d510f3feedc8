"""Daily price summary with outliers removed by iterative sigma clipping."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import ingest_date
from ticklake.functions.prices import weighted_mean
from ticklake.workspace import materialize

_GROUP_KEYS = ["day", "symbol"]
_NULL_DAY_SENTINEL = ""
_SUMMARY_SCHEMA = (
    "day string, symbol string, high_price double, low_price double, avg_price double,"
    " kept_ticks bigint, removed_ticks bigint"
)

# Fraction of the mean added to the clipping threshold, so rounding errors do not remove prices.
_TOLERANCE = 1e-9


def compute_clipped_summary(
    ticks: DataFrame, num_stddevs: float = 3.0, prices_per_task: int = 2_000_000
) -> DataFrame:
    """Compute the sigma-clipped high, low and mean price per ingest date and symbol.

    Each iteration removes prices more than ``num_stddevs`` standard deviations from the mean of
    those remaining, until convergence. Ticks are first aggregated to distinct prices with counts.
    Groups with up to ``prices_per_task`` distinct prices are clipped within a single task; larger
    groups use one distributed aggregation per iteration.
    """
    price_counts = ticks.groupBy(ingest_date().alias("day"), "symbol", "price_usd").agg(
        F.count("*").alias("ticks")
    )
    day = F.coalesce(F.col("day").cast("string"), F.lit(_NULL_DAY_SENTINEL))
    prices = materialize(price_counts.withColumn("day", day), "prices")
    large_groups = (
        prices.groupBy(*_GROUP_KEYS).count().filter(F.col("count") > prices_per_task)
    )

    def clip_in_memory(df: DataFrame) -> DataFrame:
        return df.groupBy(*_GROUP_KEYS).applyInArrow(
            lambda group: _clip_group(group, num_stddevs), _SUMMARY_SCHEMA
        )

    if large_groups.isEmpty():
        summary = clip_in_memory(prices)
    else:
        large_summary = _clip_distributed(
            prices.join(large_groups, _GROUP_KEYS, "semi"), num_stddevs
        )
        summary = clip_in_memory(
            prices.join(large_groups, _GROUP_KEYS, "anti")
        ).unionByName(large_summary)
    return summary.select(
        F.nullif("day", F.lit(_NULL_DAY_SENTINEL)).alias("date"), *summary.columns[1:]
    )


def _clip_group(group: pa.Table, num_stddevs: float) -> pa.Table:
    prices = group["price_usd"].to_numpy()
    counts = group["ticks"].to_numpy()
    total = counts.sum()
    while True:
        weights = counts / counts.sum()
        mean = (weights * prices).sum()
        distances = np.abs(prices - mean)
        is_inlier = (
            distances
            <= num_stddevs * np.sqrt((weights * distances**2).sum()) + _TOLERANCE * mean
        )
        if is_inlier.all():
            break
        prices = prices[is_inlier]
        counts = counts[is_inlier]
    return pa.table(
        {
            **{name: group[name][:1] for name in _GROUP_KEYS},
            "high_price": [prices.max()],
            "low_price": [prices.min()],
            "avg_price": [mean],
            "kept_ticks": [counts.sum()],
            "removed_ticks": [total - counts.sum()],
        }
    )


def _clip_distributed(prices: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip large groups with distributed aggregations.

    A group's inliers always form a contiguous price range, so each iteration only narrows its bounds.
    """
    prices = materialize(prices, "large-groups")
    price = F.col("price_usd")
    mean = F.col("avg_price")

    def compute_stats(inliers: DataFrame) -> DataFrame:
        # Take moments around the previous mean, as raw squares would lose floating-point precision.
        centred = inliers.withColumns(
            {"offset": price - mean, "square": (price - mean) ** 2}
        )
        variance = (
            weighted_mean("square", "ticks") - weighted_mean("offset", "ticks") ** 2
        )
        stats = centred.groupBy(*_GROUP_KEYS, "all_ticks").agg(
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            weighted_mean("price_usd", "ticks").alias("avg_price"),
            F.sum("ticks").alias("kept_ticks"),
            F.sqrt(F.greatest(variance, F.lit(0.0))).alias("deviation"),
        )
        return materialize(stats, "clipping-pass")

    def is_inlier(value: Column) -> Column:
        return (
            F.abs(value - mean) <= num_stddevs * F.col("deviation") + _TOLERANCE * mean
        )

    totals = prices.groupBy(*_GROUP_KEYS).agg(
        F.sum("ticks").alias("all_ticks"),
        weighted_mean("price_usd", "ticks").alias("avg_price"),
    )
    group_stats = compute_stats(prices.join(totals, _GROUP_KEYS))
    low = F.col("low_price")
    high = F.col("high_price")
    while not group_stats.filter(~is_inlier(low) | ~is_inlier(high)).isEmpty():
        inliers = prices.join(group_stats, _GROUP_KEYS).filter(
            price.between(low, high) & is_inlier(price)
        )
        group_stats = compute_stats(inliers)
    removed_count = F.col("all_ticks") - F.col("kept_ticks")
    return group_stats.withColumn("removed_ticks", removed_count).drop(
        "all_ticks", "deviation"
    )
