"""Downsampling of price series for charts."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from ticklake.functions.clock import DAY, floor_to
from ticklake.operators.bars import compute_prices_per_second


def simplify_lines(ticks: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Simplify the price series of each symbol and day to a polyline with no redundant vertices.

    Linear interpolation stays within ``tolerance`` times the price of every dropped point.
    Each group has at most one point per second of its day, which bounds task memory.
    """

    def simplify(points: pa.Table) -> pa.Table:
        points = points.sort_by("timestamp").drop_columns("day")
        timestamps, prices = (
            points[name].to_numpy().tolist() for name in ("timestamp", "price_usd")
        )
        return points.take(list(_select_vertices(timestamps, prices, tolerance)))

    prices = compute_prices_per_second(ticks)
    by_day = prices.withColumn("day", floor_to("timestamp", DAY)).groupBy(
        "symbol", "day"
    )
    return by_day.applyInArrow(simplify, prices.schema)


def _select_vertices(
    timestamps: Sequence[int], prices: Sequence[float], tolerance: float
) -> Iterator[int]:
    """Yield vertex indices, greedily extending each segment as far as ``tolerance`` allows.

    Every segment is maximal, so removing any vertex would exceed the tolerance.
    """
    vertex, num_points = 0, len(timestamps)
    yield vertex
    while vertex < num_points - 1:
        start_time = timestamps[vertex]
        start_price = prices[vertex]
        # The range of slopes within tolerance of all points skipped so far.
        min_slope, max_slope = -math.inf, math.inf
        for index in range(vertex + 1, num_points):
            elapsed = timestamps[index] - start_time
            slope = (prices[index] - start_price) / elapsed
            if min_slope <= slope <= max_slope:
                vertex = index
            margin = prices[index] * tolerance / elapsed
            min_slope = max(min_slope, slope - margin)
            max_slope = min(max_slope, slope + margin)
            if min_slope > max_slope:
                break
        yield vertex
