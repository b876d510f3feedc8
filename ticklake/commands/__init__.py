"""Registry of jobs by CLI command name. Each job is configured from the deployment settings.

Commands resolve all required settings before writing anything, so they fail fast if one is
missing.
"""

from ticklake.commands import audits, forecasts, layers, streams, upkeep

# Streaming jobs run until stopped or, with --drain, until all available data is processed.
STREAMING_JOBS = {
    "publish": streams.publish,
    "land-bronze": streams.land_bronze,
    "moving-average": streams.moving_average,
    "alerts": streams.price_alerts,
    "consumers": streams.consumers,
    "silver-feed": streams.silver_feed,
    "live-summary": streams.live_summary,
    "latest-prices": streams.latest_prices,
    "candles": streams.candles,
    "silences": streams.silences,
    "threshold-alerts": streams.threshold_alerts,
    "deviations": streams.deviations,
    "late-ticks": streams.late_ticks,
}

# Batch jobs run once and are safe to retry after a failure.
BATCH_JOBS = {
    "silver": layers.silver,
    "wide-silver": layers.wide_silver,
    "daily-summary": layers.daily_summary,
    "nightly": layers.nightly,
    "chain": layers.chain,
    "republish": layers.republish,
    "import-bronze": upkeep.import_bronze,
    "catch-up": upkeep.catch_up,
    "compact": upkeep.compact,
    "merge-silver": upkeep.merge_silver,
    "reload-silver": upkeep.reload_silver,
    "retention": upkeep.retention,
    "fold-summary": upkeep.fold_summary,
    "backfill-averages": upkeep.backfill_averages,
    "backfill-candles": upkeep.backfill_candles,
    "backtest": upkeep.backtest,
    "repair-averages": upkeep.repair_averages,
    "quarantine-frames": audits.quarantine_frames,
    "quarantine-lines": audits.quarantine_lines,
    "audit-landing": audits.audit_landing,
    "audit-schema": audits.audit_schema,
    "audit-arrivals": audits.audit_arrivals,
    "audit-feed": audits.audit_feed,
    "train": forecasts.train,
    "forecast": forecasts.forecast,
}
