"""Technical indicators over each symbol's five-minute closes. Empty bars are skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import seconds_to_timestamp
from ticklake.operators.bars import FIVE_MINUTE_TIMELINE as BARS

# Differences below these fractions of the price are treated as floating-point error.
_CROSSOVER_TOLERANCE = 1e-9
_MACD_TOLERANCE = 1e-8


def compute_bollinger_bands(
    closes: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute the ``length``-bar moving average with bands at ``deviations`` standard deviations."""
    close = F.col("close_price")
    # Offsets from the latest close preserve precision and are exactly 0 for a constant price.
    offsets = [recent_close - close for recent_close in _recent_closes(length)]
    moments = _filter_full_windows(closes, length).withColumns(
        {
            "shift": _mean(offsets),
            "square": _mean([offset * offset for offset in offsets]),
        }
    )
    middle_band = close + F.col("shift")
    half_width = deviations * F.sqrt(F.col("square") - F.col("shift") * F.col("shift"))
    return moments.select(
        "symbol",
        seconds_to_timestamp("bar_start"),
        "close_price",
        middle_band.alias("middle_band"),
        (middle_band + half_width).alias("upper_band"),
        (middle_band - half_width).alias("lower_band"),
    )


def find_crossovers(closes: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Find the bars where the ``fast`` simple moving average crosses the ``slow`` one."""
    recent_closes = _recent_closes(slow)
    averages = _filter_full_windows(closes, slow).select(
        "symbol",
        "bar_start",
        _mean(recent_closes[-fast:]).alias("fast_avg"),
        _mean(recent_closes).alias("slow_avg"),
    )
    spread = F.col("fast_avg") - F.col("slow_avg")
    with_side = averages.filter(
        F.abs(spread) > _CROSSOVER_TOLERANCE * F.col("slow_avg")
    ).withColumn("side", F.when(spread > 0, "above").otherwise("below"))
    return (
        BARS.with_previous(with_side, previous_side="side")
        .filter(F.col("side") != F.col("previous_side"))
        .select(
            "symbol", seconds_to_timestamp("bar_start"), "side", "fast_avg", "slow_avg"
        )
    )


def compute_macd(
    closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow exponential moving averages (EMAs), MACD and its signal line.

    An EMA equals the close minus a decayed sum of price changes. An EMA of an EMA is a fixed linear
    combination of the two single EMAs, so one pass also yields the signal line.
    """
    if signal in (fast, slow):
        raise ValueError("The signal span must differ from the two other spans")
    spans = {"fast": fast, "slow": slow, "signal": signal}
    decay = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    close = F.col("close_price")
    price_change = F.coalesce(close - F.col("previous_close"), F.lit(0.0))
    decayed_sums = BARS.with_decayed_sums(
        BARS.with_previous(closes, previous_close="close_price"),
        **{name: (price_change * decay[name], decay[name]) for name in spans},
    )

    def apply_signal_ema(name: str) -> Column:
        weight = decay[name] * (1 - decay["signal"]) / (decay[name] - decay["signal"])
        return weight * F.col(name) + (1 - weight) * F.col("signal")

    def zero_if_negligible(value: Column) -> Column:
        tolerance = _MACD_TOLERANCE * (close - F.col("slow"))
        return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)

    return decayed_sums.select(
        "symbol",
        seconds_to_timestamp("bar_start"),
        "close_price",
        (close - F.col("fast")).alias("ema_fast"),
        (close - F.col("slow")).alias("ema_slow"),
        zero_if_negligible(F.col("slow") - F.col("fast")).alias("macd"),
        zero_if_negligible(apply_signal_ema("slow") - apply_signal_ema("fast")).alias(
            "macd_signal"
        ),
    )


def compute_rsi(closes: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index once ``length`` price changes are available."""
    decay = (length - 1) / length
    indexed_closes = BARS.with_earlier(
        closes,
        moves=(F.sum, F.lit(1)),
        previous=(F.max, F.struct("bar_start", "close_price")),
    )
    price_change = F.coalesce(
        F.col("close_price") - F.col("previous.close_price"), F.lit(0.0)
    )
    # The seed average weights the first changes equally, so cancel out their later decay here.
    warm_up_weight = F.pow(decay, -F.greatest(length - F.col("moves"), F.lit(0)))
    weighted_changes = indexed_closes.select(
        *closes.columns, "moves", (price_change * warm_up_weight / length).alias("move")
    )
    averages = BARS.with_decayed_sums(
        weighted_changes,
        gain=(F.greatest("move", F.lit(0.0)), decay),
        loss=(F.greatest(-F.col("move"), F.lit(0.0)), decay),
    )
    gain_ratio = F.coalesce(
        F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(0.5)
    )
    return averages.filter(F.col("moves") >= length).select(
        "symbol",
        seconds_to_timestamp("bar_start"),
        "close_price",
        (100 * gain_ratio).alias("rsi"),
    )


def _filter_full_windows(closes: DataFrame, length: int) -> DataFrame:
    windowed = BARS.with_recent(closes, "close_price", length, "recent")
    return windowed.filter(F.size("recent") == length)


def _recent_closes(length: int) -> list[Column]:
    return [F.get("recent", index) for index in range(length)]


def _mean(values: list[Column]) -> Column:
    return sum(values[1:], values[0]) / len(values)
