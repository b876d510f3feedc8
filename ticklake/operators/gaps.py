"""Detection of per-symbol tick gaps and feed-wide outages.

A gap longer than the threshold cannot fit inside a bucket of that length. Ticks are therefore
aggregated to the first and last timestamp of each bucket, and only the buckets are sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import FIVE_MINUTES, floor_to, seconds_to_timestamp
from ticklake.operators.timeline import Timeline
from ticklake.workspace import materialize

_SYMBOL_TIMELINE = Timeline("bucket")
_FEED_TIMELINE = Timeline("bucket", keys=())


def find_outages(ticks: DataFrame, longer_than: int = FIVE_MINUTES) -> DataFrame:
    """Find gaps of over ``longer_than`` seconds with no ticks from any symbol."""
    buckets = _build_feed_buckets(_build_symbol_buckets(ticks, longer_than))
    return buckets.filter(_gap_seconds() > longer_than).select(*_gap_columns())


def symbol_gaps(ticks: DataFrame, longer_than: int = FIVE_MINUTES) -> DataFrame:
    """Find each symbol's gaps of over ``longer_than`` seconds and their overlap with outages.

    The outage time within a gap is the cumulative outage time at its end minus that at its start.
    """
    buckets = _build_symbol_buckets(ticks, longer_than)
    outage_seconds = F.when(_gap_seconds() > longer_than, _gap_seconds()).otherwise(0)
    prior_totals = _FEED_TIMELINE.with_earlier(
        _build_feed_buckets(buckets), earlier=(F.sum, outage_seconds)
    )
    cumulative_outage = (F.coalesce("earlier", F.lit(0)) + outage_seconds).alias(
        "so_far"
    )
    outage_totals = materialize(
        prior_totals.select("bucket", cumulative_outage), "outage-totals"
    )
    outage_overlap = F.col("outage_at_end") - F.col("outage_at_start")
    return (
        _SYMBOL_TIMELINE.with_previous(buckets, gap_start="last", start_bucket="bucket")
        .filter(_gap_seconds() > longer_than)
        .join(outage_totals.toDF("start_bucket", "outage_at_start"), "start_bucket")
        .join(outage_totals.toDF("bucket", "outage_at_end"), "bucket")
        .select("symbol", *_gap_columns(), outage_overlap.alias("outage_seconds"))
    )


def _build_symbol_buckets(ticks: DataFrame, length: int) -> DataFrame:
    buckets = ticks.groupBy(floor_to("timestamp", length).alias("bucket"), "symbol")
    bounds = buckets.agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    return materialize(bounds, "buckets")


def _build_feed_buckets(symbol_buckets: DataFrame) -> DataFrame:
    """Merge buckets across symbols and add the previous bucket's last second as ``gap_start``."""
    aggregations = [F.min("first").alias("first"), F.max("last").alias("last")]
    buckets = symbol_buckets.groupBy("bucket").agg(*aggregations)
    return _FEED_TIMELINE.with_previous(buckets, gap_start="last")


def _gap_seconds() -> Column:
    return F.col("first") - F.col("gap_start")


def _gap_columns() -> list[Column]:
    gap_end = F.timestamp_seconds("first")
    return [
        seconds_to_timestamp("gap_start"),
        gap_end.alias("gap_end"),
        _gap_seconds().alias("gap_seconds"),
    ]
