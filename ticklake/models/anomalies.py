"""Detect price anomalies and distinguish feed faults from real moves.

A real move is market-wide or persistent; a fault is neither. Each symbol's market ``beta`` and
idiosyncratic ``noise`` are estimated from five-minute median prices. Each tick is then compared
with a market-adjusted expected price derived from the surrounding bars. This looks ahead to later
bars, so it is a historical audit and not a live signal. A price that stays stale while the market
moves is also a fault, unless the symbol does not track the market or its price is often unchanged.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, FIVE_MINUTES, HOUR, floor_to
from ticklake.operators.bars import FIVE_MINUTE_TIMELINE
from ticklake.operators.cleanse import is_usable, filter_usable_ticks
from ticklake.operators.runs import find_runs
from ticklake.workspace import materialize

# Bars farther apart than this are treated as unrelated.
_MAX_BAR_DISTANCE = 6 * HOUR
_BAR_TIMELINE = replace(FIVE_MINUTE_TIMELINE, block_length=4 * DAY)

# Minimum number of symbols for a market return, so that a single fault cannot move the market.
_MIN_MARKET_SYMBOLS = 3

# Outlier cutoff on excess log returns when estimating beta, and the floor for the noise estimate.
_MAX_NORMAL_RETURN = 0.1
_MIN_NOISE = 0.001

# Symbols with a smaller absolute beta are treated as pegged and exempt from stale price detection.
_MIN_UNPEGGED_BETA = 0.25

# 90% of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645


def compute_bar_levels(ticks: DataFrame) -> DataFrame:
    """Compute the log median price (``level``) per symbol and bar, with the ``market`` level."""
    grouped = filter_usable_ticks(ticks).groupBy(_bar_start(), "symbol")
    median = F.percentile_approx("price_usd", 0.5, 100)
    levels = materialize(grouped.agg(F.log(median).alias("level")), "levels")

    def compute_return(window: WindowSpec) -> dict[str, Column]:
        previous_level = F.max("level").over(window.rangeBetween(-FIVE_MINUTES, -1))
        return {"step": F.col("level") - previous_level}

    median_return = F.when(
        F.count("step") >= _MIN_MARKET_SYMBOLS, F.median("step")
    ).otherwise(0.0)
    returns = _BAR_TIMELINE.with_nearby(levels, compute_return, before=FIVE_MINUTES)
    market_returns = returns.groupBy("bar_start").agg(median_return.alias("step"))
    market = replace(_BAR_TIMELINE, keys=()).with_earlier(
        market_returns, earlier=(F.sum, F.col("step"))
    )
    level = (F.coalesce("earlier", F.lit(0.0)) + F.col("step")).alias("market")
    return materialize(
        levels.join(market.select("bar_start", level), "bar_start"), "market-levels"
    )


def estimate_symbol_profiles(levels: DataFrame) -> DataFrame:
    """Estimate each symbol's market ``beta`` and residual volatility (``noise``).

    ``stillness`` is the smoothed fraction of bars whose level is unchanged from the previous bar.
    """

    def compute_returns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_move": F.col(name) - _lag_bars(1, F.col(name), window)
            for name in ("level", "market")
        }

    returns = _BAR_TIMELINE.with_nearby(
        levels, compute_returns, before=_MAX_BAR_DISTANCE
    )
    symbol_return = F.col("level_move")
    market_return = F.col("market_move")

    def sum_with_prior(term: Column) -> Column:
        # A prior of one small move matching the market pulls beta towards 1 when data is sparse.
        inlier_term = F.when(
            F.abs(symbol_return - market_return) <= _MAX_NORMAL_RETURN, term
        ).otherwise(0.0)
        return F.sum(inlier_term) + (10 * _MIN_NOISE) ** 2

    beta = sum_with_prior(symbol_return * market_return) / sum_with_prior(
        market_return * market_return
    )
    betas = returns.groupBy("symbol").agg(beta.alias("beta"))
    residual_std = (
        F.percentile_approx(
            F.abs(symbol_return - F.col("beta") * market_return), 0.9, 100
        )
        / _Z_SCORE_90
    )
    noise = F.greatest(residual_std, F.lit(_MIN_NOISE)).alias("noise")
    unchanged_rate = (
        (F.count_if(symbol_return == 0) + 1) / (F.count(symbol_return) + 2)
    ).alias("stillness")
    return (
        returns.join(betas, "symbol")
        .groupBy("symbol", "beta")
        .agg(noise, unchanged_rate)
    )


def score_ticks(
    ticks: DataFrame, levels: DataFrame, profiles: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Add ``expected_price``, an anomaly ``score`` in units of noise, and ``verdict`` to each tick.

    The verdict is ``invalid`` if the tick cannot be scored and ``feed_fault`` if its score exceeds
    ``threshold``. Otherwise, if the expected price itself jumped by more than the threshold, it is
    ``market_move`` or ``symbol_move``, whichever explains more of the jump. All other ticks are
    ``normal``.
    """
    expected = F.col("expected")
    jump = F.col("jump")
    noise = F.col("noise")
    deviation = F.abs(F.col("level") - expected) / F.col("leeway")
    score = F.when(is_usable(), F.greatest(deviation, "surprise"))
    verdict = (
        F.when(F.col("score").isNull(), "invalid")
        .when(F.col("score") > threshold, "feed_fault")
        .when(F.abs(jump) <= threshold * noise, "normal")
        .when(F.abs(jump - F.col("market_jump")) < F.abs("market_jump"), "market_move")
        .otherwise("symbol_move")
    )
    expected_prices = _compute_expected_prices(levels, profiles).join(
        _find_stale_levels(levels, profiles), ["bar_start", "symbol"], "left"
    )
    expected_prices = materialize(expected_prices, "expectations")
    return (
        ticks.select("*", _bar_start(), F.log("price_usd").alias("level"))
        .join(expected_prices, ["bar_start", "symbol"], "left")
        .withColumn("surprise", F.col("standstills")[F.col("level")])
        .withColumns({"expected_price": F.exp(expected), "score": score})
        .select(*ticks.columns, "expected_price", "score", verdict.alias("verdict"))
    )


def _compute_expected_prices(levels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each bar's ``expected`` log price, bar-to-bar ``jump`` and tolerance (``leeway``)."""
    market_component = F.col("followed")
    expected = F.col("expected")
    enriched_levels = (
        levels.join(profiles, "symbol", "left")
        .fillna({"beta": 1.0, "noise": _MIN_NOISE})
        .withColumn("followed", F.col("beta") * F.col("market"))
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        # A five-bar median is robust to one or two faulty bars but tracks a persistent level shift.
        residual = F.col("level") - market_component
        residuals = F.array(
            residual,
            *(_lag_bars(offset, residual, window) for offset in (-2, -1, 1, 2)),
        )
        return {
            "around": F.sort_array(F.array_compact(residuals)),
            "market_jump": F.coalesce(
                market_component - _lag_bars(1, market_component, window), F.lit(0.0)
            ),
        }

    median_residual = F.get("around", ((F.size("around") - 1) / 2).cast("int"))
    bars = _BAR_TIMELINE.with_nearby(
        enriched_levels,
        build_window_columns,
        before=_MAX_BAR_DISTANCE,
        after=_MAX_BAR_DISTANCE,
    ).select(
        "symbol",
        "bar_start",
        "noise",
        "market_jump",
        (median_residual + market_component).alias("expected"),
    )

    def compute_jumps(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.coalesce(expected - _lag_bars(offset, expected, window), F.lit(0.0))
            for name, offset in [("jump", 1), ("next_jump", -1)]
        }

    # Widen the tolerance during a real move, when a bar's ticks span the old and new levels.
    tolerance = F.hypot("noise", F.hypot("jump", "next_jump") / 2)
    jumps = _BAR_TIMELINE.with_nearby(
        bars, compute_jumps, before=_MAX_BAR_DISTANCE, after=_MAX_BAR_DISTANCE
    )
    return jumps.withColumn("leeway", tolerance).drop("next_jump")


def _find_stale_levels(levels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Map the stale price levels in or next to each bar to their negative log probability."""
    stale_runs = find_runs(levels.drop("market"), _BAR_TIMELINE, "level", 3).join(
        profiles, "symbol"
    )
    for boundary in ("run_start", "run_end"):
        market = levels.select("symbol", "bar_start", "market").toDF(
            "symbol", boundary, f"at_{boundary}"
        )
        stale_runs = stale_runs.join(market, ["symbol", boundary])
    is_move_expected = (F.abs("beta") >= _MIN_UNPEGGED_BETA) & F.expr(
        "at_run_start != at_run_end"
    )
    step = F.lit(FIVE_MINUTES)
    bar_starts = F.explode(
        F.sequence(F.col("run_start") - step, F.col("run_end") + step, step)
    )
    stale_scores = (
        stale_runs.filter(is_move_expected)
        .withColumn("bar_start", bar_starts)
        .groupBy("bar_start", "symbol", "level")
        .agg(F.max((1 - F.col("run_rows")) * F.log("stillness")).alias("surprise"))
    )
    scores_by_level = F.map_from_entries(F.collect_list(F.struct("level", "surprise")))
    return stale_scores.groupBy("bar_start", "symbol").agg(
        scores_by_level.alias("standstills")
    )


def _lag_bars(offset: int, value: Column, window: WindowSpec) -> Column:
    """Lag ``value`` by ``offset`` bars (lead if negative); null beyond ``_MAX_BAR_DISTANCE``."""
    distance = F.abs(F.col("bar_start") - F.lag("bar_start", offset).over(window))
    return F.when(distance <= _MAX_BAR_DISTANCE, F.lag(value, offset).over(window))


def _bar_start() -> Column:
    return floor_to("timestamp", FIVE_MINUTES).alias("bar_start")
