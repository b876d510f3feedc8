"""Tests that approximate results stay within their error bounds, checked by brute force."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    load_all_ticks,
    to_pandas,
    group_by_bar,
    get_close_prices,
    load_valid_ticks,
)
from ticklake.operators.neighbours import find_nearest_neighbours, assign_probe_cells
from ticklake.plans import market, quality


def assert_quantile(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> None:
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= rank_error * len(values) + 1


def test_daily_quantiles_are_within_rank_error_bound(spark, data):
    ticks = load_valid_ticks(data)
    daily_prices = ticks.groupby(
        [ticks.ingested.dt.strftime("%Y-%m-%d").fillna(""), "symbol"]
    ).price_usd
    result = to_pandas(market.daily_price_quantiles(spark, data)).fillna({"date": ""})
    assert sorted(zip(result.date, result.symbol)) == sorted(daily_prices.groups)
    for row in result.itertuples():
        prices = daily_prices.get_group((row.date, row.symbol))
        assert row.tick_count == len(prices)
        assert row.p05 <= row.p50 <= row.p95
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert_quantile(prices, estimate, quantile, 0.01)


def test_lag_quantiles_are_within_rank_error_bound(spark, data):
    ticks = load_all_ticks(data).dropna(subset=["timestamp", "ingested"])
    ingested_epoch = (ticks.ingested - pd.Timestamp(0)) // pd.Timedelta(seconds=1)
    hourly_lags = (ingested_epoch - ticks.timestamp).groupby(
        ingested_epoch // 3600 * 3600
    )
    result = to_pandas(quality.ingest_lag_quantiles(spark, data))
    assert sorted(result.hour_start) == sorted(hourly_lags.groups)
    for row in result.itertuples():
        lags = hourly_lags.get_group(row.hour_start)
        assert (row.tick_count, row.max_lag) == (len(lags), lags.max())
        assert row.over_minute == (lags > 60).sum()
        for estimate, quantile in [
            (row.p50_lag, 0.5),
            (row.p95_lag, 0.95),
            (row.p99_lag, 0.99),
        ]:
            assert_quantile(lags, estimate, quantile, 0.001)


def max_interpolation_error(points: pd.Series, vertices: pd.Series) -> float:
    """Return the maximum relative error of linear interpolation over the span of ``vertices``."""
    points_in_range = points.loc[vertices.index[0] : vertices.index[-1]]
    return np.abs(
        np.interp(points_in_range.index, vertices.index, vertices)
        / points_in_range.to_numpy()
        - 1
    ).max()


def test_chart_simplification_is_within_tolerance_with_no_redundant_points(spark, data):
    simplified_lines = group_by_bar(
        to_pandas(market.chart_simplification(spark, data)), 86400
    )
    daily_ticks = group_by_bar(load_valid_ticks(data), 86400)
    assert simplified_lines.groups.keys() == daily_ticks.groups.keys()
    for key, ticks in daily_ticks:
        points = ticks.groupby("timestamp").price_usd.max()
        vertices = (
            simplified_lines.get_group(key)
            .set_index("timestamp")
            .price_usd.sort_index()
        )
        assert vertices.index.is_unique and vertices.equals(points[vertices.index])
        assert (vertices.index[0], vertices.index[-1]) == (
            points.index[0],
            points.index[-1],
        )
        assert max_interpolation_error(points, vertices) <= 0.005 + 1e-9
        for i in range(1, len(vertices) - 1):
            assert (
                max_interpolation_error(points, vertices.iloc[[i - 1, i + 1]])
                > 0.005 - 1e-9
            )


def get_hourly_price_vectors(data_dir: str) -> dict[tuple[str, int], np.ndarray]:
    closes_by_hour = defaultdict(dict)
    for (symbol, bar_start), close in get_close_prices(data_dir, 300).items():
        closes_by_hour[symbol, bar_start // 3600 * 3600][
            bar_start % 3600 // 300
        ] = close
    return {
        key: pd.Series(bars).reindex(range(12)).ffill().bfill().to_numpy()
        for key, bars in closes_by_hour.items()
        if len(bars) >= 4 and len(set(bars.values())) > 1
    }


def assert_matches_near_optimal(
    matches: pd.DataFrame,
    similarities: np.ndarray,
    tolerance: float,
    share: float = 1.0,
) -> None:
    """Assert that at least ``share`` of the matches score within ``tolerance`` of the exact top k.

    The ``id`` and ``match_id`` columns of ``matches`` index into the ``similarities`` matrix.
    """
    np.fill_diagonal(similarities, -np.inf)
    n_points = len(similarities)
    k = min(5, n_points - 1)
    matches = matches.sort_values(["id", "place"])
    assert list(matches.id) == list(np.repeat(np.arange(n_points), k))
    assert list(matches.place) == list(range(1, k + 1)) * n_points
    assert not matches.duplicated(["id", "match_id"]).any()
    assert np.allclose(
        matches.similarity, similarities[matches.id, matches.match_id], 0, 1e-6
    )
    scores = matches.similarity.to_numpy().reshape(n_points, k)
    assert (np.diff(scores) <= 0).all()
    assert (scores >= -np.sort(-similarities)[:, :k] - tolerance - 1e-6).mean() >= share


def test_similar_hours_approximate_exact_nearest_neighbours(spark, data):
    vectors = get_hourly_price_vectors(data)
    ids = {key: index for index, key in enumerate(vectors)}
    result = to_pandas(market.similar_price_hours(spark, data))
    matches = result.assign(
        id=[ids[key] for key in zip(result.symbol, result.hour_start)],
        match_id=[
            ids[key] for key in zip(result.match_symbol, result.match_hour_start)
        ],
    )
    assert_matches_near_optimal(
        matches, np.corrcoef(list(vectors.values())), 0.01, share=0.98
    )


@pytest.mark.parametrize("count, copies", [(2, 0), (4, 2), (600, 0), (600, 200)])
def test_neighbours_are_exact_when_all_cells_are_probed(spark, count, copies):
    vectors = np.random.default_rng(count).standard_normal((count, 6))
    vectors[:copies] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    matches = to_pandas(find_nearest_neighbours(points_df, 5, probes=100, cell_size=25))
    assert_matches_near_optimal(matches, vectors @ vectors.T, 0)


def test_comparisons_per_point_stay_bounded_as_input_grows(spark):
    vectors = np.random.default_rng(0).standard_normal((6000, 5))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )

    def count_comparisons_per_point(n_points: int) -> float:
        probes = to_pandas(
            assign_probe_cells(points_df.where(f"id < {n_points}"), 12, 15).drop(
                "vector"
            )
        )
        return probes.groupby("cell").home.transform("sum").sum() / n_points

    assert count_comparisons_per_point(6000) < 1.5 * count_comparisons_per_point(600)
    matches = to_pandas(find_nearest_neighbours(points_df, 5, cell_size=15))
    assert_matches_near_optimal(matches, vectors @ vectors.T, 0.01, share=0.98)
