"""Operator tests on small synthetic datasets whose results can be computed by hand.

Ticks are (symbol, seconds after START_EPOCH, price) tuples. The cases cover boundary conditions.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import START_EPOCH, make_df, datetime_at, make_ticks_df
from tests.comparing import assert_same_rows
from ticklake.functions.clock import DAY, HOUR
from ticklake.operators import (
    audit,
    bars,
    feed_quality,
    gaps,
    indicators,
    moves,
    resample,
    trailing,
)


def to_relative_seconds(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the given timestamp or epoch-second columns to seconds after START_EPOCH."""
    return df.withColumns(
        {column: F.col(column).cast("bigint") - START_EPOCH for column in columns}
    )


def test_candles_break_timestamp_ties_with_lowest_open_and_highest_close(spark):
    ticks = [
        ("A", 0, 3.0),
        ("A", 0, 2.0),
        ("A", 59, 1.0),
        ("A", 59, 4.0),
        ("A", 60, 10.0),
    ]
    candles = bars.build_candles(make_ticks_df(spark, ticks), lengths=[60, 120])
    expected = [
        (60, "A", 0, 2.0, 4.0, 1.0, 4.0, 2.5, 4),
        (60, "A", 60, 10.0, 10.0, 10.0, 10.0, 10.0, 1),
        (120, "A", 0, 2.0, 10.0, 1.0, 10.0, 4.0, 5),
    ]
    assert_same_rows(to_relative_seconds(candles, "bar_start"), expected)


def test_resample_forward_fills_across_midnight_for_under_five_minutes(spark):
    ticks = [("A", DAY - 170, 1.0), ("A", DAY - 121, 2.0), ("A", DAY - 60, 3.0)]
    grid = to_relative_seconds(
        resample.resample_prices(make_ticks_df(spark, ticks)), "grid_time"
    )
    forward_filled = [("A", DAY - 60 + age, 3.0, age) for age in range(0, 300, 60)]
    assert_same_rows(grid, [("A", DAY - 120, 2.0, 1), *forward_filled])


def test_twap_splits_price_duration_at_hour_boundary(spark):
    ticks = [("A", HOUR - 200, 1.0), ("A", HOUR - 200, 1.0), ("A", HOUR - 50, 5.0)]
    twap = to_relative_seconds(
        resample.compute_hourly_twap(make_ticks_df(spark, ticks)), "hour_start"
    )
    assert_same_rows(twap, [("A", 0, 200, 2.0), ("A", HOUR, 250, 5.0)])


def test_cross_rate_requires_base_price_at_most_five_minutes_old(spark):
    ticks = [("BASE", 10, 4.0), ("BASE", 20, 8.0)]
    ticks += [("A", second, 2.0) for second in (9, 10, 19, 320, 321)]
    rates = to_relative_seconds(
        resample.compute_cross_rates(make_ticks_df(spark, ticks), "BASE"), "timestamp"
    )
    expected = [(9, None), (10, 0.5), (19, 0.5), (320, 0.25), (321, None)]
    assert_same_rows(rates.select("timestamp", "rate"), expected)


def test_max_drawdown_uses_earliest_peak_and_trough_on_ties(spark):
    prices = [8.0, 10.0, 9.0, 10.0, 5.0, 5.0, 9.9, 10.0, 5.0]
    ticks = [("A", day * DAY, price) for day, price in enumerate(prices)]
    drawdowns = moves.compute_max_drawdowns(
        make_ticks_df(spark, [*ticks, ("UP", 0, 1.0), ("UP", 1, 2.0)])
    )
    expected = [("A", 0.5, DAY, 10.0, 4 * DAY, 5.0, 7 * DAY), ("UP", 0.0, *[None] * 5)]
    assert_same_rows(
        to_relative_seconds(drawdowns, "peak_time", "trough_time", "recovery_time"),
        expected,
    )


def test_follow_through_uses_first_price_at_least_five_minutes_later(spark):
    ticks = [("A", 0, 100.0), ("A", 40, 101.0), ("A", 339, 101.2), ("A", 340, 100.9)]
    ticks += [("B", 0, 100.0), ("B", 40, 99.0), ("B", 941, 99.0)]
    classified_moves = moves.classify_follow_through(make_ticks_df(spark, ticks))
    expected = [("A", 100.9, "reversed"), ("B", None, "unknown")]
    assert_same_rows(
        classified_moves.select("symbol", "later_price", "outcome"), expected
    )


def test_trailing_window_excludes_tick_exactly_five_minutes_old(spark):
    ticks = [("A", 100, 9.0), ("A", 399, 1.0), ("A", 400, 2.0), ("A", 400, 3.0)]
    stats = to_relative_seconds(
        trailing.compute_trailing_stats(make_ticks_df(spark, ticks)), "timestamp"
    )
    expected = [
        (100, 1, 9.0, 9.0, 9.0),
        (399, 2, 5.0, 9.0, 1.0),
        (400, 3, 2.0, 3.0, 1.0),
    ]
    assert_same_rows(stats.drop("symbol"), expected)


def test_breakout_lookback_is_exactly_one_day(spark):
    ticks = [("A", 5, 9.0), ("A", 500, 1.0), ("A", DAY + 5, 7.0), ("A", DAY + 6, 8.0)]
    breakouts = to_relative_seconds(
        trailing.find_breakouts(make_ticks_df(spark, ticks), min_seconds=2), "timestamp"
    )
    assert_same_rows(breakouts, [("A", DAY + 6, 8.0, "high", 7.0, 1.0)])


def test_indicators_match_pandas_for_custom_periods(spark):
    prices = pd.Series(
        100 * np.exp(np.random.default_rng(0).normal(0, 0.01, 700).cumsum())
    )
    ticks = [("A", 300 * bar, price) for bar, price in prices.items()]
    closes = bars.compute_closes(make_ticks_df(spark, ticks), 300)

    def assert_column(result: DataFrame, column: str, expected: pd.Series) -> None:
        rows = [
            (START_EPOCH + 300 * bar, value) for bar, value in expected.dropna().items()
        ]
        assert_same_rows(result.select("bar_start", column), rows, tolerance=1e-8)

    def ema(values: pd.Series, span: int) -> pd.Series:
        return values.ewm(span=span, adjust=False).mean()

    signal = ema(ema(prices, 3) - ema(prices, 50), 7)
    assert_column(
        indicators.compute_macd(closes, fast=3, slow=50, signal=7),
        "macd_signal",
        signal,
    )
    upper_band = prices.rolling(4).mean() + 3 * prices.rolling(4).std(ddof=0)
    assert_column(
        indicators.compute_bollinger_bands(closes, 4, deviations=3),
        "upper_band",
        upper_band,
    )


def test_gap_counts_as_outage_only_while_all_symbols_are_inactive(spark):
    ticks = [
        ("A", 0, 1.0),
        ("A", 300, 1.0),
        ("B", 500, 1.0),
        ("B", 1000, 1.0),
        ("A", 1100, 1.0),
    ]
    symbol_gaps = to_relative_seconds(
        gaps.symbol_gaps(make_ticks_df(spark, ticks)), "gap_start", "gap_end"
    )
    assert_same_rows(
        symbol_gaps, [("A", 300, 1100, 800, 500), ("B", 500, 1000, 500, 500)]
    )


def test_spike_detection_excludes_duplicates_from_median(spark):
    ticks = [("A", second, 100.0 + second) for second in range(5)] + [
        ("A", 9, 500.0)
    ] * 10
    ticks += [("THIN", 0, 1.0), ("THIN", 1, 1.0), ("THIN", 2, 9.0)]
    spikes = to_relative_seconds(
        feed_quality.spikes(make_ticks_df(spark, ticks)), "timestamp"
    )
    assert_same_rows(spikes, [("A", 9, 500.0, 102.0, 500 / 102)])


def test_landing_lag_distinguishes_pending_from_expired_messages(spark):
    messages = [
        (partition, 10 + second, datetime_at(second), None)
        for partition in range(3)
        for second in (0, 7)
    ]
    lines = [("file", 0, 17, ""), ("file", 1, 5, "")]
    lag = audit.compute_landing_lag(
        make_df(spark, "topic_messages", messages),
        make_df(spark, "bronze_lines", lines),
    )
    assert_same_rows(
        lag, [(0, 17, 17, 0, 0, 0), (1, 5, 17, 2, 7, 4), (2, None, 17, 2, 7, 0)]
    )
