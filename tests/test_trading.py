"""Tests for the trailing-stop backtest and value at risk. Prices generated here are synthetic."""

import itertools
import random

import pytest

from tests.building import START_EPOCH, make_ticks_df
from tests.comparing import assert_same_rows, collect_rows, run_sql
from ticklake.functions.clock import DAY, HOUR
from ticklake.operators.backtest import TrailingStop, simulate_trades
from ticklake.operators.bars import compute_closes
from ticklake.operators.risk import compute_hourly_risk
from ticklake.plans import market
from ticklake.plans.equivalent_sql import prepend_input_ctes


def simulate_trades_sequentially(
    price_rows: list[tuple], rule: TrailingStop
) -> list[tuple]:
    """Compute reference trades by iterating over ``(symbol, time, price)`` rows in order."""
    trades = []
    for symbol, symbol_rows in itertools.groupby(
        sorted(price_rows), lambda row: row[0]
    ):
        series = [row[1:] for row in symbol_rows]
        fills = []
        equity = 1.0
        low = high = series[0][1]
        for (_, price), next_tick in itertools.pairwise(series):
            low, high = min(low, price), max(high, price)
            if (
                price <= rule.fall * high
                if len(fills) % 2
                else price >= rule.rise * low
            ):
                fills.append(next_tick)
                low = high = price
        for buy_fill, sell_fill in zip(fills[::2], fills[1::2]):
            growth = sell_fill[1] / buy_fill[1] * rule.after_fees
            equity *= growth
            trades.append((symbol, *buy_fill, *sell_fill, growth, equity))
        if len(fills) % 2:
            trades.append((symbol, *fills[-1], None, None, None, None))
    return trades


def test_signals_fill_at_next_available_price_regardless_of_gap(spark):
    # The higher of two prices in one second signals a buy at exactly 2%; it fills days later.
    ticks = [("A", 0, 110.0), ("A", 1, 100.0), ("A", 2, 102.0), ("A", 2, 50.0)]
    ticks += [
        ("A", 3 * DAY, 200.0),
        ("A", 3 * DAY + 1, 196.0),
        ("A", 3 * DAY + 2, 300.0),
    ]
    # The sell's fill price signals the next buy, whose fill price in turn signals the next sell.
    ticks += [("A", 4 * DAY, 100.0), ("A", 5 * DAY, 50.0)]
    ticks += [("OPEN", 0, 1.0), ("OPEN", 1, 2.0), ("OPEN", 2, 3.0), ("OPEN", 3, 1.0)]
    ticks += [("UNFILLED", 0, 1.0), ("UNFILLED", 1, 2.0), ("ALONE", 0, 1.0)]
    expected = [
        (
            "A",
            START_EPOCH + 3 * DAY,
            200.0,
            START_EPOCH + 3 * DAY + 2,
            300.0,
            1.497,
            1.497,
        ),
        (
            "A",
            START_EPOCH + 4 * DAY,
            100.0,
            START_EPOCH + 5 * DAY,
            50.0,
            0.499,
            1.497 * 0.499,
        ),
        ("OPEN", START_EPOCH + 2, 3.0, None, None, None, None),
    ]
    assert_same_rows(simulate_trades(make_ticks_df(spark, ticks)), expected)


@pytest.mark.parametrize(
    "rule, block_length",
    [
        (TrailingStop(), 1),
        (TrailingStop(), 7),
        (TrailingStop(), DAY),
        (TrailingStop(1.06, 0.995), 40),
        (TrailingStop(1.005, 0.94), 40),
    ],
)
def test_trades_are_independent_of_block_length(spark, rule, block_length):
    rng, ticks = random.Random(block_length), []
    for step in (0.001, 0.004, 0.015):
        factors = (rng.choice([1 - step, 1, 1 + step]) for _ in range(2000))
        random_walk = itertools.accumulate(
            factors, lambda price, factor: price * factor, initial=100.0
        )
        ticks += [
            (f"WALK {step}", second, price) for second, price in enumerate(random_walk)
        ]
    # A rise between these price levels can trigger a signal when the reverse move does not.
    price_levels = [99.97, 99.99, 100.0, 100.01, 101.0, 101.99, 102.0, 102.02, 102.04]
    ticks += [("EDGE", second, rng.choice(price_levels)) for second in range(2000)]
    expected = simulate_trades_sequentially(
        [(symbol, START_EPOCH + second, price) for symbol, second, price in ticks], rule
    )
    assert len(expected) > 20
    assert_same_rows(
        simulate_trades(make_ticks_df(spark, ticks), rule, block_length), expected
    )


def test_backtest_matches_sequential_simulation(spark, data):
    price_rows = collect_rows(
        run_sql(prepend_input_ctes("SELECT * FROM second_prices"), data)
    )
    expected = simulate_trades_sequentially(price_rows, TrailingStop())
    assert expected
    assert_same_rows(market.trailing_stop_backtest(spark, data), expected)


def test_value_at_risk_uses_only_prior_losses_across_gaps(spark):
    # Hourly losses are 0.5, 0.2 and 0.2, then 0.2, 0.75 and -1 after a multi-week gap.
    prices_by_hour = {
        0: 100.0,
        1: 50.0,
        2: 40.0,
        3: 32.0,
        2000: 10.0,
        2001: 8.0,
        2002: 2.0,
        2003: 4.0,
    }
    ticks_df = make_ticks_df(
        spark, [("A", hour * HOUR, price) for hour, price in prices_by_hour.items()]
    )
    expected = [
        ("A", START_EPOCH + 2001 * HOUR, 0.2, 0.2, 0.35, False),
        ("A", START_EPOCH + 2002 * HOUR, 0.75, 0.2, 0.2, True),
        ("A", START_EPOCH + 2003 * HOUR, -1.0, 0.2, 0.475, False),
    ]
    assert_same_rows(
        compute_hourly_risk(compute_closes(ticks_df, HOUR), history=3, tail=2), expected
    )
