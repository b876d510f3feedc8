"""Helpers to start and monitor streaming queries. Every query resumes from its checkpoint."""

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from ticklake.session import configured, is_local
from ticklake.sources.files import Folder

logger = logging.getLogger(__name__)

# Keyword arguments for DataStreamWriter.trigger.
Trigger = Mapping[str, str | bool]
DEFAULT_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# For queries that emit nothing when only the watermark advances. The next batch evicts old state.
SKIP_EMPTY_BATCHES_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}

# On a cluster, state can exceed the executor heap. RocksDB stores it on local disk and checkpoints
# only each batch's changes.
_CLUSTER_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted filesystem, Spark's default checkpoint file manager spawns a process per file rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def processing_time_trigger(seconds: int) -> Trigger:
    """Return a trigger that starts a micro-batch at the given interval if there is work to do."""
    return {"processingTime": f"{seconds} seconds"}


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query named after its checkpoint. The SQL ``settings`` apply only to this query."""
    writer = writer.queryName(checkpoint).option("checkpointLocation", checkpoint)
    with configured(
        spark, {**_default_settings(spark, checkpoint), **(settings or {})}
    ):
        return writer.trigger(**trigger).start()


def has_started_batches(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the checkpoint's offset log records any started batch."""
    return bool(Folder(spark, checkpoint).find("offsets/[0-9]*"))


def count_committed_batches(spark: SparkSession, checkpoint: str) -> int:
    """Return the number of batches committed to the checkpoint."""
    commits = Folder(spark, checkpoint).find("commits/[0-9]*")
    return max((int(name.removeprefix("commits/")) + 1 for name in commits), default=0)


def read_late_event_watermark_ms(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> int:
    """Return the watermark (epoch ms) that a batch's stateful operators use to drop late rows.

    This is the previous batch's watermark, as recorded in the checkpoint's offset log.
    """
    if batch_id == 0:
        return 0
    _, metadata, *_ = (
        Folder(spark, checkpoint).read_text(f"offsets/{batch_id - 1}").splitlines()
    )
    return json.loads(metadata)["batchWatermarkMs"]


def _default_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return environment-specific defaults for settings not already configured on the session."""
    if is_local(spark):
        # Spark never coalesces state partitions, and the default of 200 overloads a single machine.
        settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    else:
        settings = dict(_CLUSTER_STATE_SETTINGS)
    if Folder(spark, checkpoint).is_mounted():
        settings |= _MOUNTED_CHECKPOINT_SETTINGS
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def start_foreach_batch(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch of ``rows``."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(batch_handler)
    return start_query(rows.sparkSession, writer, checkpoint, trigger, settings)


def await_all_queries(
    queries: Mapping[str, StreamingQuery], poll_seconds: float = 1
) -> None:
    """Wait for all queries to terminate. Failures are logged immediately and raised at the end."""
    running, failures = dict(queries), {}
    while running:
        for name, query in list(running.items()):
            try:
                if not query.awaitTermination(poll_seconds):
                    continue
            except StreamingQueryException as error:
                logger.error("Stream %s failed: %s", name, error)
                failures[name] = error
            del running[name]
    if failures:
        raise ExceptionGroup(
            f"Streams failed: {', '.join(failures)}", list(failures.values())
        )


class ProgressLogger(StreamingQueryListener):
    """Logs one line per micro-batch, including the number of updates dropped by the watermark."""

    def onQueryStarted(self, event) -> None:
        logger.info("Stream %s started from %s", event.id, event.name)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        logger.info(
            "Stream %s, batch %d: %d rows read, %d rows of state, %d late updates dropped",
            progress.id,
            progress.batchId,
            progress.numInputRows,
            sum(state.numRowsTotal for state in progress.stateOperators),
            sum(state.numRowsDroppedByWatermark for state in progress.stateOperators),
        )

    def onQueryTerminated(self, event) -> None:
        logger.info("Stream %s ended", event.id)
