"""Tests comparing models with brute-force references and with baselines on held-out hours."""

import itertools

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
from tests.building import START_EPOCH, write_recordings, make_tick_rows
from tests.comparing import assert_same_rows
from ticklake.models.market_factor import compute_factor_loadings
from ticklake.operators.bars import compute_hourly_returns
from ticklake.plans import learning
from ticklake.plans.inputs import read_history_closes

HOUR, DAY = 3600, 86400


def get_training_cutoff(data_dir: str) -> int:
    return load_valid_ticks(data_dir).timestamp.max() // HOUR * HOUR - 72 * HOUR


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    return (scores.rank()[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def assert_leading_factor(result: pd.DataFrame, data_dir: str) -> None:
    closes = get_close_prices(data_dir, HOUR)
    returns = pd.Series(
        {
            (symbol, start): np.log(price / closes[symbol, start - HOUR])
            for (symbol, start), price in closes.items()
            if (symbol, start - HOUR) in closes
        }
    ).unstack(0)
    returns = returns.loc[:, (returns.count() >= 12) & (returns.nunique() > 1)]
    vectors = (returns - returns.mean()).fillna(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(vectors.T @ vectors)
    leading_eigenvector = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())

    assert sorted(result.symbol) == sorted(returns.columns)
    result = result.set_index("symbol").loc[returns.columns]
    assert list(result.return_count) == list(returns.count())
    assert np.allclose(result.loading, leading_eigenvector, atol=1e-5)
    assert np.allclose(result.variance_share, eigenvalues[-1] / len(result))


def test_loadings_match_leading_eigenvector(spark, data):
    assert_leading_factor(to_pandas(learning.market_factor_loadings(spark, data)), data)


def test_loadings_converge_when_basis_cannot_span_all_hours(spark, recorded):
    returns_df = compute_hourly_returns(read_history_closes(spark, recorded, HOUR))
    assert_leading_factor(
        to_pandas(compute_factor_loadings(returns_df, basis_cells=10_000)), recorded
    )


def test_factor_non_convergence_is_logged(spark, recorded, monkeypatch, caplog):
    monkeypatch.setattr("ticklake.models.market_factor._MAX_PASSES", 1)
    returns_df = compute_hourly_returns(read_history_closes(spark, recorded, HOUR))
    loadings = to_pandas(compute_factor_loadings(returns_df, basis_cells=1)).loading
    assert (
        len(loadings)
        and np.isfinite(loadings).all()
        and "did not settle" in caplog.text
    )


def test_next_move_classifier_is_comparable_to_momentum_baseline(spark, recorded):
    closes = get_close_prices(recorded, HOUR)
    cutoff = get_training_cutoff(recorded)
    expected = [
        (symbol, start, closes[symbol, start + HOUR] > price)
        for (symbol, start), price in closes.items()
        if start >= cutoff
        and (symbol, start - HOUR) in closes
        and (symbol, start + HOUR) in closes
    ]
    result = to_pandas(learning.next_move_classifier(spark, recorded))
    assert sorted(zip(result.symbol, result.hour_start, result.went_up)) == sorted(
        expected
    )

    symbol_hours = zip(result.symbol, result.hour_start)
    momentum = pd.Series(
        [
            closes[symbol, start] / closes[symbol, start - HOUR]
            for symbol, start in symbol_hours
        ]
    )
    probabilities = result.up_probability
    labels = result.went_up
    assert probabilities.between(0, 1).all()
    assert ((probabilities - labels) ** 2).mean() <= 0.26
    assert roc_auc(labels, probabilities) >= roc_auc(labels, momentum) - 0.02


def test_range_forecast_outperforms_median_baseline(spark, recorded):
    hourly_groups = group_by_bar(load_valid_ticks(recorded), HOUR)
    ranges = np.log(hourly_groups.price_usd.max() / hourly_groups.price_usd.min())[
        hourly_groups.timestamp.nunique() > 1
    ]
    ranges, cutoff = ranges.to_dict(), get_training_cutoff(recorded)
    examples = [
        (symbol, start, log_range, ranges[symbol, start + HOUR])
        for (symbol, start), log_range in ranges.items()
        if (symbol, start + HOUR) in ranges
    ]
    forecast_df = learning.volatility_forecast(spark, recorded)
    assert_same_rows(
        forecast_df.drop("predicted_range"),
        [row for row in examples if row[1] >= cutoff],
    )

    result = to_pandas(forecast_df)
    training_median = np.median([row[3] for row in examples if row[1] + HOUR < cutoff])
    assert result.predicted_range.between(0, np.inf, inclusive="left").all()
    mae = (result.predicted_range - result.next_range).abs().mean()
    assert mae <= 0.98 * (training_median - result.next_range).abs().mean()


@pytest.mark.parametrize(
    "plan", [learning.next_move_classifier, learning.volatility_forecast]
)
def test_predictions_have_no_lookahead_bias(spark, awkward, tmp_path, plan):
    ticks = load_valid_ticks(awkward).drop(columns="ingested")
    perturbation_start = get_training_cutoff(awkward) + 10 * HOUR
    future_mask = ticks.timestamp >= perturbation_start
    ticks.loc[future_mask, "price_usd"] *= np.random.default_rng(0).uniform(
        0.5, 2, future_mask.sum()
    )
    perturbed_dir = write_recordings(tmp_path, raw_ticks=ticks.itertuples(index=False))

    def get_predictions(data_dir):
        result = to_pandas(plan(spark, data_dir))
        return list(
            result[result.hour_start < perturbation_start]
            .iloc[:, [0, 1, -1]]
            .itertuples(index=False)
        )

    expected = get_predictions(awkward)
    assert len(expected) > 10
    assert_same_rows(get_predictions(perturbed_dir), expected, tolerance=1e-6)


def within_cluster_sum_of_squares(points: pd.DataFrame, labels) -> float:
    return ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


def test_trading_days_are_assigned_to_nearest_centroid(spark, data):
    prices = group_by_bar(load_valid_ticks(data), DAY).price_usd
    daily_bars = prices.agg(["first", "last", "min", "max", "size"])
    expected = [
        (
            str(pd.Timestamp(start, unit="s").date()),
            symbol,
            *np.log([last / first, high / low, n]),
        )
        for (symbol, start), first, last, low, high, n in daily_bars.itertuples()
    ]
    clustered_df = learning.trading_day_clusters(spark, data)
    assert_same_rows(clustered_df.drop("cluster"), expected)

    result = to_pandas(clustered_df)
    points = result[["day_return", "day_range", "activity"]]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest == result.cluster).mean() >= 0.98
    quadrants = [points.day_return > 0, points.activity > 0]
    assert within_cluster_sum_of_squares(
        points, result.cluster
    ) <= within_cluster_sum_of_squares(points, quadrants)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_days_form_separate_clusters(spark, tmp_path, kinds):
    tick_counts = [1] * 40 + list(range(1, kinds + 1))
    rows = [
        (f"S{index}", 0, 5.0)
        for index, count in enumerate(tick_counts)
        for _ in range(count)
    ]
    data_dir = write_recordings(tmp_path, raw_ticks=make_tick_rows(rows))
    result = to_pandas(learning.trading_day_clusters(spark, data_dir))
    assert result.cluster.nunique() == kinds
    assert (result.groupby("activity").cluster.nunique() == 1).all()


def test_anomaly_scoring_classifies_every_tick(spark, data):
    result = to_pandas(learning.tick_anomaly_scores(spark, data))
    assert len(result) == len(load_all_ticks(data))
    scored = result[result.verdict != "invalid"]
    assert len(scored) == len(load_valid_ticks(data))
    assert np.isfinite(scored.score).all() and (scored.expected_price > 0).all()


def test_distinguishes_feed_faults_from_market_crash_and_level_shift(spark, tmp_path):
    rng = np.random.default_rng(3)
    seconds = np.arange(0, DAY, 100)
    crash_time, jump_time = 30_000, 60_000
    market_factor = np.cumsum(rng.normal(0, 0.001, len(seconds))) - 0.2 * (
        seconds >= crash_time
    )
    rows = [("A", 5, -1.0), (None, 5, 1.0)]
    injected_faults = set()
    for symbol in "ABCDEF":
        idiosyncratic = np.cumsum(rng.normal(0, 0.0005, len(seconds)))
        prices = 100 * np.exp(
            market_factor
            + idiosyncratic
            + 0.3 * (seconds >= jump_time) * (symbol == "A")
        )
        for index in rng.choice(len(seconds), 4, replace=False):
            prices[index] *= rng.choice([0.1, 0.7, 1.5, 10])
            injected_faults.add((symbol, START_EPOCH + seconds[index]))
        rows += zip(itertools.repeat(symbol), seconds.tolist(), prices)

    data_dir = write_recordings(tmp_path, raw_ticks=make_tick_rows(rows))
    ticks_by_verdict = dict(
        list(
            to_pandas(learning.tick_anomaly_scores(spark, data_dir)).groupby("verdict")
        )
    )
    keys_by_verdict = {
        verdict: set(zip(ticks.symbol, ticks.timestamp))
        for verdict, ticks in ticks_by_verdict.items()
    }
    assert keys_by_verdict["feed_fault"] == injected_faults
    assert {
        (symbol, START_EPOCH + crash_time) for symbol in "ABCDEF"
    } <= keys_by_verdict["market_move"]
    assert ("A", START_EPOCH + jump_time) in keys_by_verdict["symbol_move"]
    assert len(keys_by_verdict["invalid"]) == 2


def test_stale_price_is_feed_fault_unless_symbol_is_pegged(spark, tmp_path):
    rng = np.random.default_rng(4)
    seconds = np.arange(0, DAY, 100)
    market_factor = np.cumsum(rng.normal(0, 0.001, len(seconds)))
    stale_mask = (seconds >= 30_000) & (seconds < 34_000)
    rows = [
        ("PEG", second, 1.0 + 1e-4 * (second // 9000 % 2))
        for second in seconds.tolist()
    ]
    for symbol in "ABCDE":
        prices = 100 * np.exp(
            market_factor + np.cumsum(rng.normal(0, 0.0005, len(seconds)))
        )
        if symbol == "A":
            prices[stale_mask] = prices[stale_mask][0]
        rows += zip(itertools.repeat(symbol), seconds.tolist(), prices)

    data_dir = write_recordings(tmp_path, raw_ticks=make_tick_rows(rows))
    faults = to_pandas(
        learning.tick_anomaly_scores(spark, data_dir).where("verdict = 'feed_fault'")
    )
    assert set(faults.symbol) == {"A"}
    assert sorted(faults.timestamp) == list(START_EPOCH + seconds[stale_mask])


def test_regimes_alternate_and_cover_every_observed_hour(spark, data):
    result = to_pandas(learning.volatility_regimes(spark, data)).sort_values(
        "regime_start"
    )
    assert result.observed_hours.sum() == len(get_close_prices(data, HOUR))
    for _, segments in result.groupby("symbol"):
        for previous, current in itertools.pairwise(segments.itertuples()):
            assert (
                previous.regime != current.regime
                and previous.regime_end <= current.regime_start
            )


def test_detects_turbulent_regime_for_low_and_high_volatility_symbols(spark, tmp_path):
    rng = np.random.default_rng(5)
    seconds = np.arange(0, 5 * DAY, 300)
    rows = [("PEG", second, 1.0) for second in seconds.tolist()]
    for symbol, base_volatility in [("QUIET", 0.0001), ("WILD", 0.01)]:
        prices = np.exp(
            np.cumsum(
                rng.normal(0, base_volatility * np.where(seconds // DAY == 2, 6, 1))
            )
        )
        prices[100] *= 10
        rows += zip(itertools.repeat(symbol), seconds.tolist(), prices)

    data_dir = write_recordings(tmp_path, raw_ticks=make_tick_rows(rows))
    result = to_pandas(learning.volatility_regimes(spark, data_dir))
    turbulent_regimes = result[result.regime == "turbulent"]
    assert sorted(turbulent_regimes.symbol) == ["QUIET", "WILD"]
    assert np.allclose(
        turbulent_regimes.regime_start, START_EPOCH + 2 * DAY, rtol=0, atol=2 * HOUR
    )
    assert np.allclose(
        turbulent_regimes.regime_end, START_EPOCH + 3 * DAY, rtol=0, atol=2 * HOUR
    )
