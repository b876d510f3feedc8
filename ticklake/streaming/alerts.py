"""Streaming price alerts that compare each symbol's latest price with its last reported price."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticklake.functions.clock import floor_to
from ticklake.functions.wording import (
    ALERT_TEMPLATES,
    format_alert_message,
    build_webhook_body,
)
from ticklake.operators.changes import (
    SLOT_SECONDS,
    get_latest_records,
    with_change_metrics,
)
from ticklake.operators.cleanse import filter_reportable_ticks
from ticklake.operators.ingest import decode_ticks
from ticklake.sources.lake import ParquetBatchSink, BatchSink
from ticklake.sources.webhook import RECEIPT_SCHEMA, Webhook
from ticklake.streaming.runtime import (
    Trigger,
    start_foreach_batch,
    processing_time_trigger,
)
from ticklake.streaming.thinning import deduplicate_within_partitions

SLOT_TRIGGER = processing_time_trigger(SLOT_SECONDS)

_ALERT_SCHEMA = (
    "slot_start timestamp, symbol string, timestamp bigint, price_usd double,"
    " previous_price double, diff double, pct_change double, trend string"
)
_REPORT_STATE_SCHEMA = (
    "slot_start bigint, timestamp bigint, price_usd double, previous_price double"
)


class _ReportState(NamedTuple):
    slot_start: int
    timestamp: int
    price_usd: float
    previous_price: float | None


def alert_sink(spark: SparkSession, path: str) -> ParquetBatchSink:
    """Return the Parquet sink for price alerts."""
    return ParquetBatchSink(spark, path, _ALERT_SCHEMA)


class AlertWebhookSink:
    """A sink that formats each alert, posts it to a webhook and stores the delivery receipt."""

    def __init__(
        self,
        spark: SparkSession,
        receipts_path: str,
        webhook: Webhook,
        templates: Mapping[str, str] = ALERT_TEMPLATES,
    ):
        schema = f"{_ALERT_SCHEMA}, message string, {RECEIPT_SCHEMA}"
        self._receipts = ParquetBatchSink(spark, receipts_path, schema)
        self._webhook = webhook
        self._templates = templates

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Post each alert in a micro-batch, using its slot and symbol as the request key."""
        request_key = F.concat_ws(
            "/", F.unix_seconds("slot_start"), F.url_encode("symbol")
        )
        requests = df.withColumn(
            "message", format_alert_message(self._templates)
        ).withColumns(
            {"request_key": request_key, "body": build_webhook_body(F.col("message"))}
        )
        self._receipts.append_batch(self._webhook.deliver(requests), batch_id)

    def read(self) -> DataFrame:
        """Return all alerts with their messages and webhook responses."""
        return self._receipts.read()


def start_price_alerts(
    messages: DataFrame,
    alerts: BatchSink,
    checkpoint: str,
    trigger: Trigger = SLOT_TRIGGER,
) -> StreamingQuery:
    """Write one alert per slot for each symbol with ticks in that slot. No threshold is applied.

    With ``SLOT_TRIGGER``, slots use processing time, so a backlog produces one alert per symbol
    rather than many stale ones. With any other trigger, slots use arrival time, which makes
    replays reproducible.
    """
    time_col = (
        F.current_timestamp() if trigger == SLOT_TRIGGER else F.col("appended_at")
    )
    changes = track_price_changes(
        filter_reportable_ticks(decode_ticks(messages)), time_col
    )
    return start_foreach_batch(
        changes, alerts.append_batch, checkpoint, trigger, "update"
    )


def track_price_changes(ticks: DataFrame, time_col: Column) -> DataFrame:
    """Compute streaming price changes per slot of ``time_col``. State never expires.

    If a batch ends mid-slot and the next batch contains a newer tick for that slot, the alert is
    revised; :func:`deduplicate_alerts` keeps the latest revision.
    """
    slot = floor_to(F.unix_seconds(time_col), SLOT_SECONDS).alias("slot_start")
    slotted_ticks = ticks.select("symbol", slot, "timestamp", "price_usd")
    candidates = deduplicate_within_partitions(
        slotted_ticks, ["slot_start", "symbol"], order=["timestamp", "price_usd"]
    )
    reports = candidates.groupBy("symbol").applyInPandasWithState(
        _report,
        outputStructType=f"symbol string, {_REPORT_STATE_SCHEMA}",
        stateStructType=_REPORT_STATE_SCHEMA,
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return with_change_metrics(reports)


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest alert for each slot and symbol."""
    return get_latest_records(alerts, ["slot_start", "symbol"])


def _report(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a symbol's latest and previous price per slot, keeping its last report in state."""
    last_report = _ReportState(*state.get) if state.exists else None
    reports = _get_latest_tick_per_slot(chunks, last_report and last_report.slot_start)
    previous_price = None
    if last_report:
        first_row = next(reports.itertuples())
        if first_row.slot_start > last_report.slot_start:
            previous_price = last_report.price_usd
        elif (first_row.timestamp, first_row.price_usd) > (
            last_report.timestamp,
            last_report.price_usd,
        ):
            previous_price = last_report.previous_price
        else:
            previous_price = last_report.price_usd
            reports = reports.iloc[1:]
    if reports.empty:
        return
    prices = [previous_price, *reports.price_usd]
    latest_row = reports.iloc[-1]
    state.update(
        (int(latest_row.slot_start), int(latest_row.timestamp), prices[-1], prices[-2])
    )
    yield reports.assign(previous_price=np.array(prices[:-1], dtype=float))


def _get_latest_tick_per_slot(
    chunks: Iterator[pd.DataFrame], open_slot: int | None
) -> pd.DataFrame:
    """Return a symbol's latest tick per slot, reassigning closed-slot ticks to ``open_slot``."""

    def deduplicate_by_slot(ticks: pd.DataFrame) -> pd.DataFrame:
        sorted_ticks = ticks.sort_values(["slot_start", "timestamp", "price_usd"])
        return sorted_ticks.drop_duplicates("slot_start", keep="last")

    first, *rest = (
        deduplicate_by_slot(
            chunk.assign(slot_start=chunk.slot_start.clip(lower=open_slot))
        )
        for chunk in chunks
    )
    return deduplicate_by_slot(pd.concat([first, *rest])) if rest else first
