"""Feed coverage: the number of distinct seconds with at least one tick.

A bitmap with one bit per second of the day is as small as a good sketch, about 12 KB before
compression. Unlike a sketch, it gives exact counts regardless of duplicates and row order.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, format_date, utc_date

# Spark's bitmaps have a fixed size, so each day is split across several.
_BITMAP_BITS = 32768
_BITMAP_COLUMNS = [f"seconds_{index}" for index in range(math.ceil(DAY / _BITMAP_BITS))]


def summarize_coverage(ticks: DataFrame) -> DataFrame:
    """Aggregate the tick count and bitmaps of covered seconds per event date and symbol."""
    second_of_day = F.pmod("timestamp", F.lit(DAY))
    bitmaps = [
        F.bitmap_construct_agg(
            F.when(
                F.floor(second_of_day / _BITMAP_BITS) == index,
                second_of_day % _BITMAP_BITS,
            )
        ).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    ]
    daily_groups = ticks.groupBy("symbol", utc_date().alias("date"))
    return daily_groups.agg(F.count("*").alias("tick_count"), *bitmaps)


def combine_coverage(summaries: DataFrame) -> DataFrame:
    """Count ticks and covered seconds per date and symbol, with totals marked by null keys."""
    tick_count = F.sum("tick_count").alias("tick_count")
    covered_seconds = sum(F.bitmap_count(name) for name in _BITMAP_COLUMNS).alias(
        "covered_seconds"
    )
    feed_summaries = summaries.groupBy("date").agg(
        tick_count, *(F.bitmap_or_agg(name).alias(name) for name in _BITMAP_COLUMNS)
    )
    daily_counts = summaries.unionByName(
        feed_summaries, allowMissingColumns=True
    ).select("date", "symbol", "tick_count", covered_seconds)
    # Days are disjoint, so their distinct counts are additive.
    totals = daily_counts.groupingSets(
        [["date", "symbol"], ["symbol"]], "date", "symbol"
    ).agg(tick_count, F.sum("covered_seconds").alias("covered_seconds"))
    return totals.withColumn("date", format_date())
