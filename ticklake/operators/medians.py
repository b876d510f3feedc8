"""Exact medians of groups that may be too large to sort in one task.

A histogram locates the bin containing each group's median and the median's rank within it.
Oversized bins are subdivided iteratively, so only the values in each group's final bin are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.workspace import materialize

_NUM_BINS = 2048


def compute_lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute each group's ``size`` and ``median``, using the lower middle value for even sizes.

    Values must be finite and positive, and keys must be non-null.
    """
    keys, value = list(keys), F.col(value_column)
    low, high = F.col("low"), F.col("high")

    def find_median_bins(candidates: DataFrame, bin_id: Column) -> DataFrame:
        """Return the bin of each group that contains the candidate at the target ``rank``."""
        binned = candidates.groupBy(*keys, "size", "rank", bin_id.alias("bin"))
        bins = binned.agg(
            F.count("*").alias("count"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        count = F.col("count")
        running_window = Window.partitionBy(*keys).orderBy("bin")
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        group_size = F.coalesce("size", F.sum(count).over(group_window))
        rank_in_bin = F.coalesce("rank", F.ceil(group_size / 2)) - (
            F.sum(count).over(running_window) - count
        )
        return (
            bins.withColumns({"size": group_size, "rank": rank_in_bin})
            .filter(F.col("rank").between(1, count))
            .drop("bin")
        )

    def get_rows_in_bins(bins: DataFrame) -> DataFrame:
        return df.join(bins, keys).filter(value.between(low, high))

    # The initial bins have equal width on a log scale, so they need no per-group statistics.
    unranked = df.withColumns(
        dict.fromkeys(["size", "rank"], F.lit(None).cast("bigint"))
    )
    bins = materialize(
        find_median_bins(unranked, F.floor(F.log(value) * _NUM_BINS)), "median-bins"
    )
    while not bins.filter((F.col("count") > rows_per_task) & (low < high)).isEmpty():
        refined_bin_id = F.floor(F.try_divide(value - low, high - low) * _NUM_BINS)
        bins = materialize(
            find_median_bins(get_rows_in_bins(bins), refined_bin_id), "median-bins"
        )
    return find_median_bins(get_rows_in_bins(bins), value).select(
        *keys, "size", low.alias("median")
    )
