"""Streaming ingestion from exchange frames to the topic, and from the topic to bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.prices import DEFAULT_QUOTE_CURRENCY
from ticklake.operators.ingest import encode_ticks, to_bronze_lines, normalize_frames
from ticklake.session import JVM_CASE_MAPPING
from ticklake.sources.bronze import BronzeFiles, to_bronze_rows
from ticklake.sources.lake import CheckpointMismatchError, LakeTable
from ticklake.sources.topics import Topic, require_offsets
from ticklake.streaming.runtime import (
    DEFAULT_TRIGGER,
    Trigger,
    start_foreach_batch,
    has_started_batches,
    start_query,
)


def start_publishing(
    frames: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    quote: str = DEFAULT_QUOTE_CURRENCY,
) -> StreamingQuery:
    """Publish a JSON tick for each valid exchange frame, skipping invalid frames."""
    publisher = topic.publisher(encode_ticks(normalize_frames(frames, quote)))
    return start_query(
        frames.sparkSession, publisher, checkpoint, trigger, JVM_CASE_MAPPING
    )


def start_landing(
    messages: DataFrame,
    bronze: BronzeFiles | LakeTable,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Write the raw text of each message to bronze exactly once, without validation."""
    spark = messages.sparkSession
    lines = to_bronze_lines(messages)
    if isinstance(bronze, BronzeFiles):
        # With a fresh checkpoint, Spark's file sink would silently skip new batches as duplicates.
        if not has_started_batches(spark, checkpoint) and bronze.has_batches():
            raise CheckpointMismatchError(bronze.path)
        return start_query(spark, bronze.lander(lines), checkpoint, trigger)
    bronze_df = to_bronze_rows(require_offsets(lines))
    return start_foreach_batch(bronze_df, bronze.append_batch, checkpoint, trigger)
