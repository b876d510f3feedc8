"""Fan-out of the topic to its three standard consumers, which run concurrently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.ingest import parse_lines
from ticklake.sources.bronze import BronzeFiles
from ticklake.sources.lake import BatchSink, LakeTable
from ticklake.streaming.alerts import (
    SLOT_TRIGGER,
    deduplicate_alerts,
    start_price_alerts,
)
from ticklake.streaming.averages import (
    WATERMARK_DELAY_SECONDS,
    get_latest_windows,
    start_moving_average,
)
from ticklake.streaming.ingest import start_landing
from ticklake.streaming.runtime import DEFAULT_TRIGGER, AVAILABLE_NOW_TRIGGER, Trigger


@dataclass(frozen=True)
class Consumers:
    """The bronze ingestion, moving average and alert consumers, configured by their sinks."""

    bronze: BronzeFiles | LakeTable
    averages: BatchSink
    alerts: BatchSink

    def start(
        self,
        messages: DataFrame,
        checkpoints: str,
        trigger: Trigger = DEFAULT_TRIGGER,
        backlog: DataFrame | None = None,
        delay: int = WATERMARK_DELAY_SECONDS,
    ) -> dict[str, StreamingQuery]:
        """Start all three queries. Alerts use ``SLOT_TRIGGER`` unless ``trigger`` is availableNow.

        Each query has its own directory under ``checkpoints``, so it can fail and restart
        independently. Bronze reads ``backlog``, if given: the same topic from its earliest offset.
        ``delay`` is the moving average's watermark delay in seconds.
        """
        bronze_source = messages if backlog is None else backlog
        alert_trigger = (
            AVAILABLE_NOW_TRIGGER if trigger == AVAILABLE_NOW_TRIGGER else SLOT_TRIGGER
        )
        return {
            "land-bronze": start_landing(
                bronze_source, self.bronze, f"{checkpoints}/land-bronze", trigger
            ),
            "moving-average": start_moving_average(
                messages,
                self.averages,
                f"{checkpoints}/moving-average",
                trigger,
                delay=delay,
            ),
            "alerts": start_price_alerts(
                messages, self.alerts, f"{checkpoints}/alerts", alert_trigger
            ),
        }

    def account(self) -> DataFrame:
        """Count the bronze lines, windows and alerts written for each symbol."""
        outputs = {
            "landed_lines": parse_lines(self.bronze.read()),
            "average_windows": get_latest_windows(self.averages.read()),
            "alerts": deduplicate_alerts(self.alerts.read()),
        }
        lines, windows, alerts = (
            df.select("symbol", F.lit(name).alias("output"))
            for name, df in outputs.items()
        )
        counts = [F.count_if(F.col("output") == name).alias(name) for name in outputs]
        return lines.union(windows).union(alerts).groupBy("symbol").agg(*counts)
