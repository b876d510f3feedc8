"""Audits of the topic and bronze layer for data loss, corruption, duplicates and schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, FIVE_MINUTES, HOUR, MINUTE
from ticklake.operators.ingest import bronze_line, explode_json_fields, message_text
from ticklake.operators.timeline import Timeline
from ticklake.schemas import MESSAGE_KEY
from ticklake.workspace import materialize

# The JSON types that producers are expected to use for the tick fields.
EXPECTED_TYPES = {
    "symbol": ["string"],
    "price_usd": ["integer", "float"],
    "timestamp": ["integer"],
    "ingest_time": ["string"],
}

CANDIDATE_DELAYS = (0, 10, MINUTE, FIVE_MINUTES, HOUR, DAY)

# Global ordering of messages by arrival time in microseconds.
_ARRIVAL_TIMELINE = Timeline("arrival", keys=(), block_length=MINUTE * 1_000_000)


def reconcile_landing(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Count matched, altered, not landed, skipped and expired messages per partition.

    Messages are compared with their bronze lines by 64-bit hash to avoid shuffling the payloads.
    """
    expected_hash = F.when(message_text().isNotNull(), F.xxhash64(bronze_line()))
    sent = messages.select(
        *MESSAGE_KEY, F.lit(True).alias("sent"), expected_hash.alias("expected")
    )
    landed = lines.select(*MESSAGE_KEY, F.xxhash64("line").alias("found"))
    line_count = F.count("found")
    expected_hash = F.max("expected")
    status = (
        F.when(F.count("sent") == 0, "expired")
        .when((line_count == 0) & expected_hash.isNotNull(), "not_landed")
        .when(line_count == 0, "skipped")
        .when(
            (F.min("found") == expected_hash) & (F.max("found") == expected_hash),
            "matched",
        )
        .otherwise("altered")
    )
    reconciled = (
        sent.unionByName(landed, allowMissingColumns=True)
        .groupBy(*MESSAGE_KEY)
        .agg(
            status.alias("status"),
            F.greatest(line_count - 1, F.lit(0)).alias("extra_copies"),
        )
    )
    return reconciled.groupBy("partition_id", "status").agg(
        F.count("*").alias("message_count"),
        F.min("message_offset").alias("first_offset"),
        F.max("message_offset").alias("last_offset"),
        F.sum("extra_copies").alias("extra_copies"),
    )


def compute_landing_lag(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the bronze ingestion backlog and lag for each topic partition.

    ``lag_seconds`` is the time from the oldest pending message to the partition's latest message.
    ``expired_messages`` counts messages past the last landed offset that expired before landing.
    """
    offset = F.col("message_offset")
    landed_offset = F.col("last_landed_offset")
    end_offsets = lines.groupBy("partition_id").agg(
        F.max(offset).alias("last_landed_offset")
    )
    arrival = F.unix_seconds("appended_at")
    is_pending = landed_offset.isNull() | (offset > landed_offset)
    lag = F.max(arrival) - F.min(F.when(is_pending, arrival))
    return (
        messages.join(materialize(end_offsets, "ends"), "partition_id", "left")
        .groupBy("partition_id", "last_landed_offset")
        .agg(
            F.max(offset).alias("last_offset"),
            F.count_if(is_pending).alias("waiting_messages"),
            F.coalesce(lag, F.lit(0)).alias("lag_seconds"),
            F.greatest(F.min(offset) - landed_offset - 1, F.lit(0)).alias(
                "expired_messages"
            ),
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """List the top-level keys and JSON types in bronze, and whether they match the tick schema."""
    field_name = F.col("field_name")
    json_type = F.col("json_type")
    is_expected = F.lit(False)
    for field, allowed_types in EXPECTED_TYPES.items():
        is_expected |= (field_name == field) & json_type.isin(allowed_types)
    return (
        explode_json_fields(lines)
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_path").alias("file_count"),
        )
        .withColumn("expected", is_expected)
    )


def with_outcome_shares(counts: DataFrame) -> DataFrame:
    """Add ``share``: each ``line_count`` as a fraction of its partition's total."""
    total = F.sum("line_count").over(Window.partitionBy("partition_id"))
    return counts.withColumn("share", F.col("line_count") / total)


def compute_late_rates(
    ticks: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the decoded messages that would be late under each watermark delay in ``delays``.

    Lateness is how far a message's timestamp trails the maximum timestamp among earlier arrivals.
    """
    arrivals = (
        ticks.filter(F.col("timestamp").isNotNull())
        .groupBy(F.unix_micros("appended_at").alias("arrival"), "timestamp")
        .agg(F.count("*").alias("ticks"))
    )
    count = F.col("ticks")
    # Reference the count so that neither timeline scan prunes it and both reuse one shuffle.
    max_timestamp = (F.max, F.when(count > 0, F.col("timestamp")))
    running_max = _ARRIVAL_TIMELINE.with_earlier(arrivals, newest=max_timestamp)
    late = _count_above_thresholds(
        running_max, F.try_subtract("newest", "timestamp"), count, delays
    )
    return late.toDF("delay_seconds", "late_ticks", "late_share")


def compute_missed_duplicate_rates(
    ticks: DataFrame, state_ttls: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the duplicated ticks that deduplication would miss for each state TTL, in seconds.

    A decoded tick is missed if its last copy arrived more than the TTL after its first.
    """
    arrival = F.unix_micros("appended_at")
    duplicates = (
        ticks.groupBy("symbol", "timestamp", "price_usd")
        .agg(
            F.count("*").alias("copies"),
            (F.max(arrival) - F.min(arrival)).alias("micros"),
        )
        .filter(F.col("copies") > 1)
    )
    missed = _count_above_thresholds(
        duplicates, F.col("micros") / 1_000_000, F.lit(1), state_ttls
    )
    return missed.toDF("memory_seconds", "missed_ticks", "missed_share")


def _count_above_thresholds(
    df: DataFrame, value: Column, weight: Column, thresholds: Sequence[int]
) -> DataFrame:
    """Return the total ``weight`` and share of the rows whose ``value`` exceeds each threshold."""
    per_threshold = [
        F.struct(
            F.lit(threshold).cast("bigint").alias("limit"),
            F.coalesce(F.sum(F.when(value > threshold, weight)), F.lit(0)).alias(
                "beyond"
            ),
        )
        for threshold in thresholds
    ]
    totals = df.agg(
        F.array(*per_threshold).alias("per_limit"), F.sum(weight).alias("total")
    )
    counts = totals.select(F.inline("per_limit"), "total")
    return counts.select(
        "limit", "beyond", F.try_divide("beyond", "total").alias("share")
    )
