"""Commands that build each medallion layer from its upstream layer."""

import logging

from ticklake.commands.deployment import Deployment
from ticklake.jobs import medallion
from ticklake.jobs.nightly import NightlyJob
from ticklake.jobs.wide_silver import rebuild_wide_silver
from ticklake.operators.ingest import encode_ticks

logger = logging.getLogger(__name__)


def silver(lake: Deployment) -> None:
    """Rebuild silver from all of bronze."""
    path = lake.path("silver")
    medallion.rebuild_silver(lake.bronze().read(), path)


def wide_silver(lake: Deployment) -> None:
    """Rebuild silver, preserving extra fields added by producers."""
    path = lake.path("silver")
    non_null_counts = rebuild_wide_silver(lake.bronze().read(), path)
    logger.info("Filled rows per column: %s", dict(non_null_counts.collect()))


def daily_summary(lake: Deployment) -> None:
    """Rebuild the gold daily summary from silver."""
    medallion.publish_daily_summary(lake.spark, lake.path("silver"), lake.summary())


def nightly(lake: Deployment) -> None:
    """Rebuild silver and its daily summary, and report restatements of published metrics."""
    lines = lake.bronze().read()
    report_path = lake.path("restatements")
    report = NightlyJob(lake.path("silver"), lake.nightly_summary(), report_path).run(
        lines
    )
    logger.info("Daily figures: %s", dict(report.groupBy("outcome").count().collect()))


def chain(lake: Deployment) -> None:
    """Process pending frames end to end: topic, bronze, silver and daily summary."""
    pipeline = medallion.MedallionPipeline(
        topic=lake.settings.topic("earliest"),
        bronze=lake.bronze(),
        silver_path=lake.path("silver"),
        gold=lake.summary(),
        checkpoints=lake.path("checkpoint"),
        quote=lake.settings.quote_currency(),
    )
    pipeline.run(lake.frame_stream())


def republish(lake: Deployment) -> None:
    """Publish the stored ticks in TICKS_PATH to the topic."""
    lake.settings.topic().publish(encode_ticks(lake.stored_ticks()))
