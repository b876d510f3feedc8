"""Data quality commands for a live lake. Each audit overwrites its tables under ``reports``."""

import logging

from pyspark.sql import DataFrame

from ticklake.commands.deployment import Deployment
from ticklake.jobs import quarantine
from ticklake.operators import audit, feed_quality, gaps
from ticklake.operators.cleanse import filter_usable_ticks
from ticklake.operators.ingest import decode_ticks
from ticklake.operators.offsets import find_offset_gaps
from ticklake.schemas import FRAME_SCHEMA, SUBSCRIPTION_SCHEMA
from ticklake.sources.lake import replace_table
from ticklake.sources.topics import require_offsets

logger = logging.getLogger(__name__)


def quarantine_frames(lake: Deployment) -> None:
    """Quarantine the frames in FRAMES_PATH that cannot be converted to ticks."""
    path = lake.path("frame-quarantine")
    frames = lake.spark.read.schema(FRAME_SCHEMA).parquet(lake.path("frames"))
    rejected = quarantine.quarantine_frames(frames, path)
    logger.info(
        "Frames rejected: %s", dict(rejected.groupBy("reason").count().collect())
    )


def quarantine_lines(lake: Deployment) -> None:
    """Quarantine the bronze lines rejected during cleansing."""
    path = lake.path("line-quarantine")
    report = quarantine.quarantine_lines(lake.bronze_lines(), path)
    logger.info(
        "Lines: %s", dict(report.groupBy("outcome").sum("line_count").collect())
    )


def audit_landing(lake: Deployment) -> None:
    """Report bronze ingestion lag and any missing, altered or duplicated topic messages."""
    reports_path = lake.path("reports")
    bronze_df = lake.bronze_with_offsets().read()
    messages = require_offsets(lake.topic_messages())
    _write_report(
        audit.compute_landing_lag(messages, bronze_df), f"{reports_path}/landing-lag"
    )
    _write_report(
        audit.reconcile_landing(messages, bronze_df), f"{reports_path}/landing-status"
    )
    _write_report(find_offset_gaps(lake.bronze_lines()), f"{reports_path}/offset-gaps")


def audit_schema(lake: Deployment) -> None:
    """Report schema drift by listing all keys and JSON types sent by producers."""
    reports_path = lake.path("reports")
    _write_report(
        audit.detect_schema_drift(lake.bronze_lines()), f"{reports_path}/schema-drift"
    )


def audit_arrivals(lake: Deployment) -> None:
    """Report late and duplicate ticks to help tune WATERMARK_SECONDS and RESEND_HORIZON_SECONDS."""
    reports_path = lake.path("reports")
    ticks = decode_ticks(lake.topic_messages())
    _write_report(audit.compute_late_rates(ticks), f"{reports_path}/late-shares")
    _write_report(
        audit.compute_missed_duplicate_rates(filter_usable_ticks(ticks)),
        f"{reports_path}/resend-shares",
    )


def audit_feed(lake: Deployment) -> None:
    """Report gaps, spikes, frozen prices, duplicates and date drift in silver."""
    reports_path = lake.path("reports")
    ticks = lake.silver_ticks()
    checks = {
        "gaps": gaps.symbol_gaps,
        "spikes": feed_quality.spikes,
        "frozen-prices": feed_quality.frozen_runs,
        "repeats": feed_quality.duplicate_impact,
        "date-drift": feed_quality.date_drift,
    }
    for name, check in checks.items():
        _write_report(check(ticks), f"{reports_path}/{name}")
    if path := lake.settings.get("SUBSCRIPTIONS_PATH"):
        subscriptions = lake.spark.read.schema(SUBSCRIPTION_SCHEMA).parquet(path)
        health = feed_quality.check_feed_health(
            ticks, subscriptions, quote=lake.settings.quote_currency()
        )
        _write_report(health, f"{reports_path}/health")


def _write_report(report: DataFrame, path: str) -> None:
    logger.info("%d rows in %s", replace_table(report, path).count(), path)
