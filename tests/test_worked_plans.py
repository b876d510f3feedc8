"""End-to-end plan tests on small synthetic datasets with hand-computed results.

Ticks are (symbol, seconds after START_EPOCH, price) tuples. START_EPOCH is Monday, 2024-01-01.
"""

import math

import pytest

from tests.building import (
    START_EPOCH,
    format_time_at,
    message,
    datetime_at,
    write_recordings,
    make_tick_rows,
)
from tests.comparing import assert_same_rows
from ticklake.functions.clock import DAY, HOUR
from ticklake.plans import market, quality

MONDAY, TUESDAY = "2024-01-01", "2024-01-02"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on the given ticks, topic messages and other recordings."""

    def run_plan(plan, ticks=(), raw_ticks=(), topic=(), **recordings):
        messages = [
            (offset % 2, offset, datetime_at(arrival), value)
            for offset, (arrival, value) in enumerate(topic)
        ]
        history = [*make_tick_rows(ticks), *raw_ticks]
        data_dir = write_recordings(
            tmp_path, raw_ticks=history, topic_messages=messages, **recordings
        )
        return plan(spark, data_dir)

    return run_plan


def make_bar_ticks(symbol: str, closes: list[float]) -> list[tuple]:
    """Build one tick per closing price, placed in every other five-minute bar."""
    return [(symbol, 600 * i, float(close)) for i, close in enumerate(closes)]


def test_latest_tick_ignores_non_finite_prices_and_breaks_ties_by_highest_price(run):
    ticks = [
        ("A", 1, 9.0),
        ("A", 5, 2.0),
        ("A", 5, 3.0),
        ("A", 9, math.nan),
        ("a", 0, -1.0),
    ]
    expected = [("A", 3.0, START_EPOCH + 5), ("a", -1.0, START_EPOCH)]
    assert_same_rows(run(market.latest_tick_per_symbol, ticks), expected)


def test_price_changes_handle_gaps_and_zero_prices(run):
    prices = {0: 9.0, 29: 4.0, 30: 0.0, 2 * DAY: 2.0, 3 * DAY: 2.0}
    ticks = [("A", second, price) for second, price in prices.items()]
    changes = run(market.price_change_history, ticks).drop(
        "symbol", "timestamp", "price_usd"
    )
    expected = [
        (START_EPOCH, None, None, None, "start"),
        (START_EPOCH + 30, 4.0, -4.0, -100.0, "down"),
        (START_EPOCH + 2 * DAY, 0.0, 2.0, 0.0, "up"),
        (START_EPOCH + 3 * DAY, 2.0, 0.0, 0.0, "flat"),
    ]
    assert_same_rows(changes, expected)


def test_top_movers_require_previous_day_close_and_break_ties_by_symbol(run):
    closes = {
        "B": (2.0, 3.0),
        "A": (4.0, 6.0),
        "C": (10.0, 9.0),
        "D": (8.0, 2.0),
        "E": (1.0, 1.0),
    }
    ticks = [
        (symbol, day * DAY, close)
        for symbol, prices in closes.items()
        for day, close in enumerate(prices)
    ]
    movers = run(market.daily_top_movers, [*ticks, ("F", -DAY, 1.0), ("F", DAY, 9.0)])
    expected = [
        (TUESDAY, "gainer", 1, "A", 6.0, 4.0, 50.0),
        (TUESDAY, "gainer", 2, "B", 3.0, 2.0, 50.0),
        (TUESDAY, "loser", 1, "D", 2.0, 8.0, -75.0),
        (TUESDAY, "loser", 2, "C", 9.0, 10.0, -10.0),
    ]
    assert_same_rows(movers, expected)


def test_realized_volatility_excludes_returns_across_midnight(run):
    ticks = [*make_bar_ticks("A", [1, math.exp(3), math.exp(-1)]), ("A", DAY, 50.0)]
    assert_same_rows(
        run(market.realized_volatility, ticks), [(MONDAY, "A", 2, 5.0, 4.0)]
    )


def test_market_index_compounds_median_price_ratio(run):
    closes = {"A": (1.0, 4.0, 4.0), "B": (2.0, 1.0, 2.0), "C": (3.0, 6.0)}
    ticks = [
        (symbol, hour * HOUR, close)
        for symbol, prices in closes.items()
        for hour, close in enumerate(prices)
    ]
    expected = [
        (START_EPOCH + HOUR, 2, 1, 0, 2.0, 200.0),
        (START_EPOCH + 2 * HOUR, 1, 0, 1, 1.5, 300.0),
    ]
    assert_same_rows(run(market.market_index, ticks), expected)


def test_rollup_averages_are_weighted_by_tick_count(run):
    ticks = [("A", -1, 9.0), ("A", 0, 1.0), ("A", 0, 1.0), ("A", 6 * DAY, 4.0)]
    expected = [
        ("week", "2023-12-25", "A", 9.0, 9.0, 9.0, 1, 1),
        ("week", MONDAY, "A", 4.0, 1.0, 2.0, 3, 2),
        ("month", "2023-12", "A", 9.0, 9.0, 9.0, 1, 1),
        ("month", "2024-01", "A", 4.0, 1.0, 2.0, 3, 2),
        ("all", "all", "A", 10.0, 1.0, 5.0, 5, 3),
    ]
    assert_same_rows(
        run(market.summary_rollup, ticks, [("A", 10.0, START_EPOCH, "soon")]), expected
    )


def test_crossover_requires_prior_above_or_below_state(run):
    crossovers = run(
        market.moving_average_crossovers, make_bar_ticks("A", [10] * 20 + [12, 4, 20])
    )
    expected = [
        ("A", START_EPOCH + 12_600, "below", 9.2, 9.8),
        ("A", START_EPOCH + 13_200, "above", 11.2, 10.3),
    ]
    assert_same_rows(crossovers, expected)


def test_rsi_seeds_with_simple_averages_then_applies_smoothing(run):
    # Total gains of 42 and losses of 14 average 3 and 1. A loss of 26 brings both averages to 39/14.
    ticks = make_bar_ticks("A", [10] * 13 + [52, 38, 12]) + make_bar_ticks(
        "FLAT", [1] * 15
    )
    expected = [
        ("A", START_EPOCH + 8400, 38.0, 75.0),
        ("A", START_EPOCH + 9000, 12.0, 50.0),
        ("FLAT", START_EPOCH + 8400, 1.0, 50.0),
    ]
    assert_same_rows(run(market.relative_strength_index, ticks), expected)


def test_duplicates_skew_mean_and_conflicts_are_counted_per_second(run):
    ticks = [*[("A", 0, 1.0)] * 3, ("A", 0, 2.0), ("A", 1, 6.0)]
    expected = [(MONDAY, "A", 5, 3, 1, 2.2, 3.0)]
    assert_same_rows(run(quality.duplicate_tick_impact, ticks), expected)


def test_late_tick_is_counted_under_next_ingest_date(run):
    rows = [
        ("A", 1.0, START_EPOCH, format_time_at(0)),
        ("A", 2.0, START_EPOCH, format_time_at(DAY)),
        ("A", 6.0, START_EPOCH, None),
    ]
    expected = [
        (MONDAY, "A", 1, 3, 1, 1.0, 3.0),
        (TUESDAY, "A", 1, 0, 0, 2.0, None),
        (None, "A", 1, 0, 0, 6.0, None),
    ]
    assert_same_rows(run(quality.ingest_date_drift, raw_ticks=rows), expected)


def test_feed_is_stale_after_more_than_one_hour(run):
    subscriptions = [
        ("ausdt@x", datetime_at(7)),
        ("ausdt", None),
        ("busdt", None),
        ("dusdt", None),
    ]
    ticks = [("A", 1, 1.0), ("B", 0, 1.0), ("C", HOUR + 1, 1.0)]
    expected = [
        ("A", 2, 1, START_EPOCH + 7, HOUR, "live"),
        ("B", 1, 1, None, HOUR + 1, "stale"),
        ("C", 0, 1, None, 0, "unlisted"),
        ("D", 1, 0, None, None, "silent"),
    ]
    assert_same_rows(
        run(quality.feed_health, ticks, feed_subscriptions=subscriptions), expected
    )


def test_feed_coverage_counts_distinct_seconds_across_symbols(run):
    ticks = [("A", 0, 1.0), ("A", 0, 2.0), ("B", 0, 1.0), ("A", DAY, 1.0)]
    expected = [
        (MONDAY, "A", 2, 1),
        (MONDAY, "B", 1, 1),
        (MONDAY, None, 3, 1),
        (None, None, 4, 2),
    ]
    expected += [
        (TUESDAY, "A", 1, 1),
        (TUESDAY, None, 1, 1),
        (None, "A", 3, 2),
        (None, "B", 1, 1),
    ]
    assert_same_rows(run(quality.feed_coverage_estimate, ticks), expected)


def test_lateness_is_measured_only_against_earlier_arrivals(run):
    arrivals = [(100, 100), (0, 100), (90, 101), (39, 102)]
    messages = [message("A", second, 1.0, arrival) for second, arrival in arrivals]
    expected = [
        (0, 2, 0.5),
        (10, 1, 0.25),
        (60, 1, 0.25),
        (300, 0, 0.0),
        (HOUR, 0, 0.0),
    ]
    assert_same_rows(
        run(quality.watermark_delay_sizing, topic=messages), [*expected, (DAY, 0, 0.0)]
    )


def test_outage_requires_gap_over_five_minutes_across_all_symbols(run):
    ticks = [
        (symbol, DAY + second, 1.0)
        for symbol, second in zip("ABAB", [-700, -400, -100, 201])
    ]
    expected = [(START_EPOCH + DAY - 100, START_EPOCH + DAY + 201, 301)]
    assert_same_rows(run(quality.feed_outages, ticks), expected)


def test_most_frequent_symbol_spelling_is_canonical(run):
    ticks = [
        ("AB", 0, 1.0),
        ("AB", 1, 1.0),
        ("ab", 2, 1.0),
        (" AB", 3, 1.0),
        ("A B", 4, 1.0),
    ]
    expected = [
        ("ab", "AB", 1, 0.25, START_EPOCH + 2),
        (" AB", "AB", 1, 0.25, START_EPOCH + 3),
    ]
    assert_same_rows(run(quality.symbol_spellings, ticks), expected)


def test_duplicate_arriving_after_deduplication_horizon_is_missed(run):
    arrivals = {"A": (0, 10), "B": (0, 5, 61), "C": (0,)}
    messages = [
        message(symbol, 0, 1.0, arrival)
        for symbol, times in arrivals.items()
        for arrival in times
    ]
    expected = [(0, 2, 1.0), (10, 1, 0.5), (60, 1, 0.5), (300, 0, 0.0), (HOUR, 0, 0.0)]
    assert_same_rows(
        run(quality.resend_memory_sizing, topic=messages), [*expected, (DAY, 0, 0.0)]
    )
