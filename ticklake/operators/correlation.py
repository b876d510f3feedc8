"""Pairwise return correlations between symbols.

A self-join on the hour would shuffle one row per pair of symbols *and hour*. Instead symbols are
hashed into tiles, and each task multiplies the return matrices of two tiles. Tasks emit only the
final correlations.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.components import connected_components
from ticklake.workspace import materialize

_PAIR_SCHEMA = "first string, second string, shared_hours bigint, correlation double"

# Target number of cells in a tile's symbol-by-hour matrix.
_TILE_CELLS = 4_000_000

# A variance below this fraction of the sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_TOLERANCE = 1e-6


def compute_pairwise_correlations(
    returns: DataFrame,
    min_hours: int,
    min_correlation: float | None = None,
    tile_symbols: int = 128,
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair sharing at least ``min_hours`` hours.

    The correlation is null if either series is constant over the shared hours. If
    ``min_correlation`` is set, only pairs at or above it are emitted.
    """
    series = materialize(
        collect_return_series(returns).where(F.size("hours") >= min_hours), "series"
    )
    num_symbols, max_length = series.agg(F.count("*"), F.max(F.size("hours"))).first()
    symbols_per_tile = max(1, min(tile_symbols, _TILE_CELLS // (max_length or 1)))
    num_tiles = max(1, math.ceil(num_symbols / symbols_per_tile))

    def correlate_tile_pair(key: tuple, group: pa.Table) -> pa.Table:
        left, right = (group.filter(pc.equal(group["tile"], tile)) for tile in key)
        return _correlate_tiles(
            left, right, key[0] == key[1], min_hours, min_correlation
        )

    tile_pairs = (
        series.withColumn("tile", F.pmod(F.xxhash64("symbol"), F.lit(num_tiles)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
    )
    return (
        tile_pairs.groupBy("low", "high")
        .applyInArrow(correlate_tile_pair, _PAIR_SCHEMA)
        .select(
            F.least("first", "second").alias("symbol_a"),
            F.greatest("first", "second").alias("symbol_b"),
            "shared_hours",
            "correlation",
        )
    )


def group_correlated_symbols(
    symbols: DataFrame,
    returns: DataFrame,
    min_hours: int = 24,
    min_correlation: float = 0.75,
) -> DataFrame:
    """Group ``symbols`` by connected component in the graph of strongly correlated pairs."""
    pairs = compute_pairwise_correlations(returns, min_hours, min_correlation)
    bidirectional_edges = F.array(
        F.struct(F.col("symbol_a").alias("node"), F.col("symbol_b").alias("neighbour")),
        F.struct(F.col("symbol_b").alias("node"), F.col("symbol_a").alias("neighbour")),
    )
    edges = materialize(pairs.select(F.inline(bidirectional_edges)), "links")
    components = connected_components(edges)
    node_stats = components.join(
        components.groupBy("component").agg(F.count("*").alias("group_size")),
        "component",
    ).join(edges.groupBy("node").agg(F.count("*").alias("link_count")), "node")
    return symbols.join(
        node_stats.withColumnRenamed("node", "symbol"), "symbol", "left"
    ).select(
        "symbol",
        F.coalesce("component", "symbol").alias("group_symbol"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("link_count", F.lit(0)).alias("link_count"),
    )


def collect_return_series(returns: DataFrame) -> DataFrame:
    """Collect aligned ``hours`` and ``returns`` arrays into one row per symbol (140 KB a year)."""
    points = returns.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("bar_start", "log_return"))).alias(
            "points"
        )
    )
    return points.select(
        "symbol",
        F.col("points.bar_start").alias("hours"),
        F.col("points.log_return").alias("returns"),
    )


def build_return_matrix(
    series: pa.Table | pa.RecordBatch, hours: np.ndarray
) -> np.ndarray:
    """Pivot :func:`collect_return_series` rows to a matrix over sorted ``hours``; gaps are NaN."""
    matrix = np.full((series.num_rows, len(hours)), np.nan)
    row_indices = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["hours"])
    )
    observed_hours = pc.list_flatten(series["hours"]).to_numpy()
    mask = np.isin(observed_hours, hours)
    values = pc.list_flatten(series["returns"]).to_numpy()
    matrix[row_indices[mask], np.searchsorted(hours, observed_hours[mask])] = values[
        mask
    ]
    return matrix


def _correlate_tiles(
    left: pa.Table,
    right: pa.Table,
    same_tile: bool,
    min_hours: int,
    min_correlation: float | None,
) -> pa.Table:
    hours = np.intersect1d(
        *(pc.list_flatten(tile["hours"]).to_numpy() for tile in (left, right))
    )
    x = build_return_matrix(left, hours)
    y = build_return_matrix(right, hours)
    shared_hours, correlation = _pearson(x, y)
    mask = shared_hours >= min_hours
    if min_correlation is not None:
        mask &= correlation >= min_correlation
    rows, columns = np.nonzero(np.triu(mask, 1) if same_tile else mask)
    return pa.table(
        {
            "first": left["symbol"].take(rows),
            "second": right["symbol"].take(columns),
            "shared_hours": shared_hours[rows, columns].astype(np.int64),
            "correlation": pa.array(correlation[rows, columns], from_pandas=True),
        }
    )


def _pearson(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise-complete counts and correlations between the rows of ``x`` and ``y``."""
    has_x = (~np.isnan(x)).astype(float)
    has_y = (~np.isnan(y)).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    counts = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / counts
        sq_dev_y = sum_sq_y - sum_y**2 / counts
        correlation = (x @ y.T - sum_x * sum_y / counts) / np.sqrt(sq_dev_x * sq_dev_y)
    unstable = (sq_dev_x < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    correlation[unstable] = np.nan
    for row, column in zip(*np.nonzero(unstable & (counts > 1))):
        overlap = has_x[row] * has_y[column] > 0
        if np.ptp(x[row, overlap]) > 0 and np.ptp(y[column, overlap]) > 0:
            correlation[row, column] = np.corrcoef(x[row, overlap], y[column, overlap])[
                0, 1
            ]
    return counts, np.clip(correlation, -1.0, 1.0)
