"""Market analytics over the tick history.

Unless stated otherwise, each plan reads the usable ticks: those with a symbol, a timestamp and a
finite positive price. When a plan needs one price per second, it uses the highest price in that
second. A bar's close is the price at its last observed second.
"""

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.clock import FIVE_MINUTES, HOUR
from ticklake.jobs.gold_upkeep import backfill_candles, write_backtest
from ticklake.operators import (
    bars,
    changes,
    indicators,
    moves,
    resample,
    summaries,
    trailing,
)
from ticklake.operators.charts import simplify_lines
from ticklake.operators.cleanse import filter_reportable_ticks
from ticklake.operators.clipping import compute_clipped_summary
from ticklake.operators.correlation import (
    group_correlated_symbols,
    compute_pairwise_correlations,
)
from ticklake.operators.risk import compute_hourly_risk
from ticklake.operators.shapes import find_similar_hours
from ticklake.plans.inputs import (
    read_history_closes,
    read_tick_history,
    read_usable_history,
)
from ticklake.workspace import materialize, make_temp_path


def latest_tick_per_symbol(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest finite price for each symbol.

    This is the price an alert would currently report, so zero and negative prices are included.
    Ties on timestamp are broken by the highest price.
    """
    return changes.get_latest_ticks(
        filter_reportable_ticks(read_tick_history(spark, data))
    )


def price_change_history(spark: SparkSession, data: str) -> DataFrame:
    """Compute the price changes that alerts would have reported, in 30-second event-time slots.

    Unlike live alerts, which depend on arrival time, the result is reproducible. There is one row
    per symbol and non-empty slot, compared with the symbol's previous row.
    """
    return changes.compute_price_changes(
        filter_reportable_ticks(read_tick_history(spark, data))
    )


def price_candles(spark: SparkSession, data: str) -> DataFrame:
    """Write one-minute, five-minute, hourly and daily candles by resolution and return them.

    Charts read candles instead of raw ticks. Each non-empty bar has an open, high, low, close, mean
    and tick count. Ties on timestamp use the lowest price for the open and the highest for the close.
    """
    return backfill_candles(
        read_usable_history(spark, data), make_temp_path(spark, "candles")
    )


def summary_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Compute the weekly, monthly and all-time high, low and mean price.

    Every tick has equal weight, because averaging daily means would overweight days with few ticks.
    Periods are based on ingest date, and weeks are labeled by their Monday.
    """
    return summaries.compute_period_summaries(read_usable_history(spark, data))


def daily_price_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate median and tail prices per ingest date and symbol.

    Unlike the high and low, the 5th and 95th percentiles are robust to a single outlier. Each
    quantile is an observed price, with a rank error of at most 1%.
    """
    return summaries.compute_daily_quantiles(read_usable_history(spark, data))


def clipped_daily_summary(spark: SparkSession, data: str) -> DataFrame:
    """Compute the daily summary after removing outliers by iterative sigma clipping.

    One outlier can inflate the standard deviation enough to mask others, so prices more than three
    standard deviations from the mean are removed repeatedly until none remain. Each row includes
    the number of ticks kept and removed.
    """
    return compute_clipped_summary(read_usable_history(spark, data))


def daily_top_movers(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten gainers and losers for each day.

    This provides a daily market overview. Symbols are ranked by the day-over-day percentage change
    in their close, and must have a close on both days.
    """
    return moves.find_top_movers(read_usable_history(spark, data))


def realized_volatility(spark: SparkSession, data: str) -> DataFrame:
    """Compute daily realized volatility per symbol from five-minute returns.

    This makes risk comparable across differently priced assets. Volatility is the square root of
    the day's sum of squared log returns. Downside volatility uses negative returns only.
    """
    return moves.compute_daily_volatility(read_usable_history(spark, data))


def max_drawdown(spark: SparkSession, data: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery time for each symbol.

    The maximum drawdown is the largest peak-to-trough loss, relative to the peak price. The
    recovery time is null if the price has not returned to the peak.
    """
    return moves.compute_max_drawdowns(read_usable_history(spark, data))


def value_at_risk(spark: SparkSession, data: str) -> DataFrame:
    """Compute hourly value at risk (VaR) and expected shortfall per symbol, and flag VaR breaches.

    These metrics are used to set position limits. Over the symbol's previous 100 hourly losses, VaR
    is the fifth largest and expected shortfall is the mean of the five largest, so about 5% of hours
    should be ``breached``. Both metrics use only ticks from before the hour they apply to.
    """
    return compute_hourly_risk(read_history_closes(spark, data, HOUR))


def trailing_stop_backtest(spark: SparkSession, data: str) -> DataFrame:
    """Backtest buying 2% above a low and selling 2% below a high, then write and return the trades.

    This measures the return of a trend-following strategy. Orders are filled at the symbol's next
    observed second, and each trade pays 0.2% in fees. ``equity`` is the compounded value of one unit
    of starting capital after the trade. Open trades have only their entry fields set.
    """
    return write_backtest(
        read_usable_history(spark, data), make_temp_path(spark, "backtest")
    )


def market_index(spark: SparkSession, data: str) -> DataFrame:
    """Compute an hourly chain-linked index from the median return across symbols.

    The median makes the index robust to individual symbols and bad prices. The base value is 100,
    and each hour also has counts of advancing, declining and unchanged symbols.
    """
    return moves.compute_chained_index(read_usable_history(spark, data))


def alert_follow_through(spark: SparkSession, data: str) -> DataFrame:
    """Classify large 30-second moves by whether they had continued or reversed five minutes later.

    This shows whether alerts are actionable. Each move of at least 0.5% is compared with the first
    price five to fifteen minutes later, and is ``unknown`` if there is no such price.
    """
    return moves.classify_follow_through(read_usable_history(spark, data))


def time_weighted_average(spark: SparkSession, data: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP).

    A simple mean is biased toward periods with many ticks. Here each price is valid until the next
    one, for at most five minutes. ``covered_seconds`` is how much of the hour had a valid price.
    """
    return resample.compute_hourly_twap(read_usable_history(spark, data))


def price_grid_fill(spark: SparkSession, data: str) -> DataFrame:
    """Resample prices to a one-minute grid, forward-filling for up to five minutes.

    Comparing symbols requires aligned timestamps. Each grid point has the latest price at or before
    it, along with that price's age. Gaps are not filled beyond the five-minute limit.
    """
    return resample.resample_prices(read_usable_history(spark, data))


def cross_rates(spark: SparkSession, data: str) -> DataFrame:
    """Express all prices in units of the most active symbol.

    This shows how an asset performs against that reference symbol instead of the dollar. The
    reference price may be up to five minutes old. If there is none, the rate is null.
    """
    return resample.compute_cross_rates(read_usable_history(spark, data))


def trailing_average_per_tick(spark: SparkSession, data: str) -> DataFrame:
    """Compute the trailing five-minute mean, high and low at each observed second.

    Minute-aligned windows lag a tick by up to a minute, whereas these windows end at the tick's own
    second. Later ticks never affect a row, so backtests can use the results without look-ahead bias.
    """
    return trailing.compute_trailing_stats(read_usable_history(spark, data))


def rolling_day_breakouts(spark: SparkSession, data: str) -> DataFrame:
    """Find the timestamps at which a price breaks out of its preceding 24-hour range.

    New highs and lows are a common trading signal. A range requires at least ten observed seconds.
    Each row has the breakout direction and both bounds of the range.
    """
    return trailing.find_breakouts(read_usable_history(spark, data))


def bollinger_bands(spark: SparkSession, data: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around the mean of 20 five-minute closes.

    A close outside the bands is unusual given the symbol's recent volatility. Empty bars are
    skipped, and output starts at each symbol's 20th bar.
    """
    return indicators.compute_bollinger_bands(
        read_history_closes(spark, data, FIVE_MINUTES)
    )


def moving_average_crossovers(spark: SparkSession, data: str) -> DataFrame:
    """Find the bars where the 5-bar moving average of closes crosses the 20-bar moving average.

    A crossover signals a trend reversal. ``side`` is the position of the short average after the
    crossover, so a symbol's rows alternate between ``above`` and ``below``.
    """
    return indicators.find_crossovers(read_history_closes(spark, data, FIVE_MINUTES))


def exponential_averages(spark: SparkSession, data: str) -> DataFrame:
    """Compute exponential moving averages (EMAs) and MACD over each symbol's full history.

    EMAs respond to trends faster than simple moving averages. The spans are 12 and 26 five-minute
    bars. MACD is the difference between the two EMAs, and its signal line has a span of 9.
    """
    return indicators.compute_macd(read_history_closes(spark, data, FIVE_MINUTES))


def relative_strength_index(spark: SparkSession, data: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) over each symbol's full history.

    RSI is the share of gains in recent five-minute price changes, scaled from 0 to 100. Extreme
    values indicate an oversold or overbought symbol, and a constant price gives 50.
    """
    return indicators.compute_rsi(read_history_closes(spark, data, FIVE_MINUTES))


def return_correlations(spark: SparkSession, data: str) -> DataFrame:
    """Correlate hourly returns for symbol pairs with at least eight overlapping hours.

    This shows which assets diversify risk and which move together. Each pair has one row, computed
    over its overlapping hours. The correlation is null if either series has zero variance.
    """
    return compute_pairwise_correlations(
        bars.compute_hourly_returns(read_history_closes(spark, data, HOUR)), min_hours=8
    )


def correlation_groups(spark: SparkSession, data: str) -> DataFrame:
    """Group symbols into the connected components of their correlation graph.

    The groups represent market sectors inferred from prices. An edge requires a correlation of at
    least 0.75 over 24 or more overlapping hours. Every symbol has a row, and each group is labeled
    by its lexicographically smallest symbol.
    """
    hourly_closes = materialize(read_history_closes(spark, data, HOUR), "hourly-closes")
    return group_correlated_symbols(
        hourly_closes.select("symbol").distinct(),
        bars.compute_hourly_returns(hourly_closes),
    )


def chart_simplification(spark: SparkSession, data: str) -> DataFrame:
    """Simplify the price line for each symbol and day, staying within 0.5% of every price.

    This preserves a chart's shape, including spikes, with a fraction of the data. Each day's first
    and last points are always retained, and no retained point is redundant.
    """
    return simplify_lines(read_usable_history(spark, data))


def similar_price_hours(spark: SparkSession, data: str) -> DataFrame:
    """For each symbol and hour, find the five most similar hourly price patterns across all symbols.

    This finds other occurrences of a pattern. Similarity is the correlation of the twelve
    five-minute closes. The search is approximate: each hour is compared with a fixed number of
    clusters of similar patterns, and nearly every match is within 0.01 of the exact match at the
    same rank.
    """
    return find_similar_hours(read_usable_history(spark, data))
