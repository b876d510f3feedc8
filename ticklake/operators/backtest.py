"""Trailing-stop backtest: buy after a rise from the low, sell after a fall from the high.

Each signal depends on the previous one, but no task has to process a symbol's full history. The
only state carried between days is a signed watermark, the *mark*: the lowest price since the last
signal while flat, or the negated highest price while long.

1. For each symbol and day, compute the few possible closing marks and the condition for each.
2. Fold each symbol's daily summaries in time order to get each day's opening mark.
3. For each symbol and day, generate signals starting from the opening mark.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, floor_to, seconds_to_timestamp
from ticklake.operators.bars import compute_prices_per_second
from ticklake.operators.timeline import Timeline
from ticklake.workspace import materialize

_OUTCOMES_SCHEMA = "array<struct<side: int, peak: double, closing: double>>"
_INITIAL_STRIDE = 256


@dataclass(frozen=True)
class TrailingStop:
    """Strategy that buys at ``rise`` times the low and sells at ``fall`` times the high.

    ``after_fees`` is the fraction of each trade's proceeds left after fees.
    """

    rise: float = 1.02
    fall: float = 0.98
    after_fees: float = 0.998

    def __post_init__(self):
        if not 0 < self.fall < 1 < self.rise:
            raise ValueError("The rise must be above 1, and the fall between 0 and 1")

    def follow(
        self, prices: np.ndarray, mark: float, start: int = 0
    ) -> tuple[list[int], float]:
        """Scan ``prices`` from ``start`` and return the signal indices and the closing mark."""
        signals, stride = [], _INITIAL_STRIDE
        while start < len(prices):
            # Applying the mark's sign to the prices turns a fall from a high into a rise from a low.
            values = np.copysign(prices[start : start + stride], mark)
            lows = np.minimum(np.minimum.accumulate(values), mark)
            triggers = np.flatnonzero(values >= self._factor(mark) * lows)
            if len(triggers):
                signals.append(start + int(triggers[0]))
                mark = -values[triggers[0]]
                start = signals[-1] + 1
                stride = _INITIAL_STRIDE
            else:
                mark = lows[-1]
                start = start + stride
                stride = 2 * stride
        return signals, float(mark)

    def outcomes(self, prices: np.ndarray) -> list[dict]:
        """Return the possible ``closing`` marks, given that ``prices`` trigger at least one signal.

        An opening mark maps to the first outcome with its sign (``side``) whose ``peak`` would
        trigger a signal. The first signal occurs either at a new peak or at the first move within
        ``prices`` that triggers regardless of the mark. Peaks with no reversal between them have
        the same closing mark, so only the last is kept.
        """
        results = []
        for side in (1, -1):
            values = side * prices
            triggers = np.flatnonzero(
                values >= self._factor(side) * np.minimum.accumulate(values)
            )
            prefix = values[: triggers[0]] if len(triggers) else values
            highs = np.maximum.accumulate(prefix)
            peaks = np.union1d(highs[prefix <= self._factor(-side) * highs], highs[-1:])
            candidates = [
                *zip(peaks.tolist(), np.searchsorted(highs, peaks)),
                *zip([math.inf], triggers),
            ]
            for peak, index in candidates:
                _, closing_mark = self.follow(prices, -values[index], index + 1)
                results.append({"side": side, "peak": peak, "closing": closing_mark})
        return results

    def _factor(self, side: float) -> float:
        return self.rise if side > 0 else self.fall


def simulate_trades(
    ticks: DataFrame, strategy: TrailingStop = TrailingStop(), block_length: int = DAY
) -> DataFrame:
    """Simulate each symbol's trades under ``strategy``, returning one row per filled buy.

    A signal is filled at the symbol's next observed second, if there is one. ``growth`` is the exit
    price over the entry price after fees, and ``equity`` is its cumulative product. For open trades,
    these and the exit columns are null. ``block_length`` does not affect the trades.
    """
    fills = materialize(_compute_fills(ticks, strategy, block_length), "fills")
    paired = Timeline("countdown", block_length=block_length).with_previous(
        fills.withColumn("countdown", -F.col("time")),
        exit_time="time",
        exit_price="price",
    )
    growth = F.col("exit_price") / F.col("price") * strategy.after_fees
    trades = materialize(paired.where("is_buy").withColumn("growth", growth), "trades")
    compounded = Timeline("time", block_length=block_length).with_earlier(
        trades, earlier=(F.product, F.col("growth"))
    )
    return compounded.select(
        "symbol",
        F.timestamp_seconds("time").alias("entry_time"),
        F.col("price").alias("entry_price"),
        seconds_to_timestamp("exit_time"),
        "exit_price",
        "growth",
        (F.coalesce("earlier", F.lit(1.0)) * F.col("growth")).alias("equity"),
    )


def _compute_fills(
    ticks: DataFrame, strategy: TrailingStop, block_length: int
) -> DataFrame:
    """Return the fill ``time``, ``price`` and ``is_buy`` flag for each filled signal."""

    @F.pandas_udf("array<int>")
    def find_signals(prices: pd.Series, marks: pd.Series) -> pd.Series:
        return pd.Series(
            [strategy.follow(*block)[0] for block in zip(prices, marks)], dtype=object
        )

    def build_fill(tick_index: Column, signal_index: Column) -> Column:
        tick = F.coalesce(F.get("seconds", tick_index + 1), "following")
        is_buy = (signal_index % 2 == 0) == (F.col("mark") > 0)
        return tick.withField("is_buy", is_buy)

    tick = F.struct(F.col("timestamp").alias("time"), F.col("price_usd").alias("price"))
    blocks = (
        compute_prices_per_second(ticks)
        .groupBy(floor_to("timestamp", block_length).alias("block"), "symbol")
        .agg(F.sort_array(F.collect_list(tick)).alias("seconds"))
    )
    blocks = materialize(blocks, "price-blocks")
    return (
        blocks.join(_compute_block_start_states(blocks, strategy), ["block", "symbol"])
        .withColumn("signals", find_signals("seconds.price", "mark"))
        .select("symbol", F.inline(F.transform("signals", build_fill)))
        .where(F.isnotnull("time"))
    )


def _compute_block_start_states(blocks: DataFrame, strategy: TrailingStop) -> DataFrame:
    """Return each block's opening ``mark`` and the next block's first tick (``following``)."""

    @F.pandas_udf(_OUTCOMES_SCHEMA)
    def compute_outcomes(prices: pd.Series) -> pd.Series:
        return prices.map(strategy.outcomes)

    def append_closing_mark(marks: Column, block: Column) -> Column:
        mark = F.element_at(marks, -1)
        threshold = F.when(mark > 0, strategy.rise).otherwise(strategy.fall) * mark
        triggered = F.filter(
            block["outcomes"],
            lambda x: (x["side"] == F.sign(mark)) & (x["peak"] >= threshold),
        )
        no_signal_mark = F.least(
            mark, F.when(mark > 0, block["low"]).otherwise(-block["high"])
        )
        return F.array_append(
            marks, F.coalesce(F.get(triggered, 0)["closing"], no_signal_mark)
        )

    def build_start_state(block: Column, index: Column) -> Column:
        next_tick = F.get("blocks", index + 1)["first"].alias("following")
        mark = F.get("marks", index).alias("mark")
        return F.struct(block["block"].alias("block"), mark, next_tick)

    summaries = blocks.select(
        "symbol",
        "block",
        F.col("seconds")[0].alias("first"),
        F.array_min("seconds.price").alias("low"),
        F.array_max("seconds.price").alias("high"),
        compute_outcomes("seconds.price").alias("outcomes"),
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct(*summaries.columns[1:])))
    return (
        summaries.groupBy("symbol")
        .agg(sorted_blocks.alias("blocks"))
        .withColumn(
            "marks",
            F.aggregate("blocks", F.array(F.lit(math.inf)), append_closing_mark),
        )
        .select("symbol", F.inline(F.transform("blocks", build_start_state)))
    )
