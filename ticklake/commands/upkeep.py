"""Maintenance commands that repair, merge and compact the stored layers."""

import logging

from ticklake.commands.deployment import Deployment
from ticklake.functions.clock import utc_date
from ticklake.jobs import bronze_upkeep, gold_upkeep, silver_upkeep
from ticklake.operators.backtest import TrailingStop
from ticklake.operators.cleanse import filter_usable_ticks
from ticklake.operators.ingest import decode_ticks, parse_lines
from ticklake.operators.summaries import compute_daily_stats
from ticklake.settings import SettingsError
from ticklake.sources.bronze import read_connector_lines
from ticklake.sources.topics import require_offsets
from ticklake.workspace import cached

logger = logging.getLogger(__name__)


def import_bronze(lake: Deployment) -> None:
    """Import the Kafka Connect files in CONNECTOR_PATH into bronze, with their offsets."""
    bronze = lake.bronze_with_offsets()
    added = bronze_upkeep.import_lines(
        bronze, read_connector_lines(lake.spark, lake.path("connector"))
    )
    logger.info("Lines added: %d", added.count())


def catch_up(lake: Deployment) -> None:
    """Backfill the topic messages that are missing from bronze."""
    bronze = lake.bronze_with_offsets()
    added = bronze_upkeep.backfill_missing_messages(
        bronze, require_offsets(lake.topic_messages())
    )
    logger.info("Lines added: %s", dict(added.groupBy("reason").count().collect()))


def compact(lake: Deployment) -> None:
    """Compact bronze into a few large files, keeping one line per message."""
    bronze_upkeep.compact(lake.bronze_with_offsets())


def merge_silver(lake: Deployment) -> None:
    """Merge and deduplicate the topic into silver. The first run bootstraps from bronze."""
    silver = silver_upkeep.merged_silver_table(lake.spark, lake.path("merged-silver"))
    ticks = decode_ticks(lake.topic_messages())
    if not silver.partitions():
        silver_upkeep.merge_ticks(
            silver, parse_lines(lake.bronze().read()), origin="bronze"
        )
    silver_upkeep.merge_ticks(silver, ticks, origin="topic")


def reload_silver(lake: Deployment) -> None:
    """Reload the ingest-date partitions the topic covers. The first run bootstraps from bronze."""
    silver = silver_upkeep.dated_silver_table(lake.spark, lake.path("dated-silver"))
    messages = lake.topic_messages()
    if not silver.partitions():
        silver_upkeep.load_dated_silver(silver, parse_lines(lake.bronze().read()))
    dates = silver_upkeep.reload_dates(silver, messages)
    logger.info("Dates reloaded: %s", ", ".join(map(str, dates)))


def retention(lake: Deployment) -> None:
    """Append TICKS_PATH to tiered silver if LOAD_NAME is set; downsample old ticks to bars."""
    silver = silver_upkeep.tiered_silver_table(lake.spark, lake.path("tiered-silver"))
    retention_days = lake.settings.number(
        "RETENTION_DAYS", silver_upkeep.RETENTION_DAYS
    )
    if load_name := lake.settings.get("LOAD_NAME"):
        silver_upkeep.append_tiered_ticks(silver, lake.stored_ticks(), load_name)
    silver_upkeep.apply_retention(silver, retention_days)


def fold_summary(lake: Deployment) -> None:
    """Merge the load LOAD_NAME from TICKS_PATH into the event-date summary."""
    summary = gold_upkeep.event_date_summary_table(
        lake.spark, lake.path("event-summary")
    )
    (load_name,) = lake.settings.require("LOAD_NAME")
    with cached(
        compute_daily_stats(filter_usable_ticks(lake.stored_ticks()), utc_date())
    ) as daily_stats:
        if not gold_upkeep.merge_into_summary(summary, daily_stats, load_name):
            logger.warning("The load %s was applied before", load_name)


def backfill_averages(lake: Deployment) -> None:
    """Backfill moving averages from all of silver, overwriting any previous backfill."""
    path = lake.path("average-history")
    gold_upkeep.backfill_averages(lake.silver_ticks(), path)


def backfill_candles(lake: Deployment) -> None:
    """Backfill one-minute, five-minute, hourly and daily candles from all of silver."""
    path = lake.path("candle-history")
    gold_upkeep.backfill_candles(lake.silver_ticks(), path)


def backtest(lake: Deployment) -> None:
    """Backtest a trailing stop on all of silver and write its trades, replacing previous results."""
    path = lake.path("trades")
    try:
        strategy = TrailingStop(
            lake.settings.amount("BACKTEST_RISE", TrailingStop.rise),
            lake.settings.amount("BACKTEST_FALL", TrailingStop.fall),
            lake.settings.amount("BACKTEST_AFTER_FEES", TrailingStop.after_fees),
        )
    except ValueError as error:
        raise SettingsError(f"BACKTEST_RISE, BACKTEST_FALL: {error}") from error
    gold_upkeep.write_backtest(lake.silver_ticks(), path, strategy)


def repair_averages(lake: Deployment) -> None:
    """Upsert the latest windows from the changelog and repair those that dropped late ticks."""
    windows = gold_upkeep.window_table(lake.spark, lake.path("windows"))
    ticks = decode_ticks(lake.topic_messages())
    gold_upkeep.upsert_latest_windows(windows, lake.changelog().read())
    gold_upkeep.repair_windows(windows, ticks)
