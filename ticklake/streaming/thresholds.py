"""Threshold alerts: a symbol is reported only when its price changes by a given percentage.

Each report depends on the previous one, but a high-volume symbol's ticks need not all be shuffled
to one task. Consider a run of ticks with the same symbol, event second and arrival-time slice.
Regardless of the previously reported price, the first report in the run is a running high or low,
and it determines all later reports in the run. Slices can therefore be pre-filtered in parallel
to the candidate ticks that could be reported.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticklake.functions.clock import floor_to
from ticklake.functions.prices import percent_change
from ticklake.operators.cleanse import filter_usable_ticks
from ticklake.operators.ingest import decode_ticks
from ticklake.schemas import MESSAGE_KEY
from ticklake.sources.lake import ParquetBatchSink, BatchSink
from ticklake.streaming.runtime import DEFAULT_TRIGGER, Trigger, start_foreach_batch

# Minimum percentage change from the last reported price that triggers an alert.
THRESHOLD_PERCENT = 1.0

_ORDER_COLUMNS = ["arrival", *MESSAGE_KEY]
_GROUPS_PER_PARTITION = 8
_REPORT_SCHEMA = (
    "partition_id bigint, message_offset bigint, symbol string, timestamp bigint,"
    " price_usd double, previous_price double"
)


def threshold_alert_log(spark: SparkSession, path: str) -> ParquetBatchSink:
    """Return the Parquet sink for :func:`start_threshold_alerts`."""
    return ParquetBatchSink(spark, path, f"{_REPORT_SCHEMA}, pct_change double")


def start_threshold_alerts(
    messages: DataFrame,
    alerts: BatchSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    percent: float = THRESHOLD_PERCENT,
    slice_seconds: int = 1,
) -> StreamingQuery:
    """Append an alert when a price differs from the last reported price by at least ``percent``.

    Small changes accumulate because the baseline is the last reported price, not the last observed
    one. Ticks are processed in arrival order, and those with out-of-order timestamps are ignored.
    """
    ticks = filter_usable_ticks(decode_ticks(messages)).select(
        *MESSAGE_KEY,
        "symbol",
        "timestamp",
        "price_usd",
        F.unix_micros("appended_at").alias("arrival"),
        floor_to(F.unix_seconds("appended_at"), slice_seconds).alias("slice"),
    )
    num_partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(
        F.xxhash64("symbol", "slice"), F.lit(_GROUPS_PER_PARTITION * num_partitions)
    )
    candidates = ticks.groupBy(bucket).applyInArrow(
        lambda table: _filter_report_candidates(table, percent), ticks.schema
    )
    reports = candidates.groupBy("symbol").applyInPandasWithState(
        partial(_report, percent),
        outputStructType=_REPORT_SCHEMA,
        stateStructType="newest_timestamp bigint, reported_price double",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    pct_change = percent_change(F.col("price_usd"), F.col("previous_price"))
    reports = reports.withColumn("pct_change", pct_change)
    return start_foreach_batch(reports, alerts.append_batch, checkpoint, trigger)


def _report(
    percent: float, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a symbol's candidate ticks that meet the threshold, tracking its last reported price."""
    ticks = pd.concat(chunks).sort_values(_ORDER_COLUMNS)
    max_timestamp, reported_price = (
        state.get if state.exists else (ticks.timestamp.min(), None)
    )
    ticks = ticks[ticks.timestamp >= ticks.timestamp.cummax().clip(lower=max_timestamp)]
    previous_prices = {}
    for index, price in enumerate(ticks.price_usd.tolist()):
        if reported_price is None or _meets_change_threshold(
            price, reported_price, percent
        ):
            previous_prices[index], reported_price = reported_price, price
    if len(ticks):
        state.update((int(ticks.timestamp.max()), reported_price))
    reports = ticks.iloc[list(previous_prices)].drop(columns=["arrival", "slice"])
    yield reports.assign(previous_price=np.array(list(previous_prices.values()), float))


def _filter_report_candidates(ticks: pa.Table, percent: float) -> pa.Table:
    """Filter complete slices to the ticks that could be reported for some prior reported price."""
    ticks = ticks.sort_by([(name, "ascending") for name in ("symbol", *_ORDER_COLUMNS)])
    symbol_ids = ticks["symbol"].combine_chunks().dictionary_encode().indices
    keys = (
        ticks.select(["slice", "timestamp"])
        .append_column("symbol", symbol_ids)
        .to_pandas()
    )
    is_in_order = keys.timestamp >= keys.groupby(["symbol", "slice"]).timestamp.cummax()
    ticks = ticks.filter(is_in_order.to_numpy())
    run_ids = (~keys[is_in_order].duplicated()).cumsum().to_numpy()

    prices = ticks["price_usd"].to_pandas()
    running_extrema = [
        run_ids,
        prices.groupby(run_ids).cummax(),
        prices.groupby(run_ids).cummin(),
    ]
    is_candidate = np.append(np.diff(running_extrema, prepend=0).any(axis=0), False)
    next_indices = _find_next_report_indices(prices.to_numpy(), percent)
    next_indices = np.append(
        np.where(np.append(run_ids, 0)[next_indices] == run_ids, next_indices, -1), -1
    )
    while (next_indices >= 0).any():
        is_candidate[next_indices[is_candidate]] = True
        next_indices = next_indices[next_indices]
    return ticks.filter(is_candidate[:-1])


def _meets_change_threshold(
    prices: np.ndarray | float, baseline: np.ndarray | float, percent: float
):
    return abs((prices - baseline) / baseline * 100) >= percent


def _find_next_report_indices(prices: np.ndarray, percent: float) -> np.ndarray:
    """Return, for each price, the index of the next price that differs by at least ``percent``.

    The index is ``len(prices)`` if there is none. The search uses vectorized binary lifting over a
    min/max sparse table, skipping a range when neither its high nor its low meets the threshold.
    """
    num_prices = len(prices)
    strides = [1 << level for level in range(num_prices.bit_length())]
    sparse_table = [(prices, prices)]
    for stride in strides[:-1]:
        highs, lows = sparse_table[-1]
        shifted_indices = np.minimum(np.arange(num_prices) + stride, num_prices - 1)
        sparse_table.append(
            (
                np.maximum(highs, highs[shifted_indices]),
                np.minimum(lows, lows[shifted_indices]),
            )
        )
    next_indices = np.arange(1, num_prices + 1)
    for stride, (highs, lows) in zip(reversed(strides), reversed(sparse_table)):
        range_starts = np.minimum(next_indices, num_prices - 1)
        meets_threshold = _meets_change_threshold(
            highs[range_starts], prices, percent
        ) | _meets_change_threshold(lows[range_starts], prices, percent)
        next_indices = np.where(meets_threshold, next_indices, next_indices + stride)
    return np.minimum(next_indices, num_prices)
