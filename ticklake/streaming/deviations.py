"""Detection of ticks that deviate from their symbol's last completed moving average."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import FIVE_MINUTES, MINUTE
from ticklake.functions.prices import percent_change
from ticklake.operators.cleanse import filter_on_time_ticks
from ticklake.operators.ingest import decode_ticks
from ticklake.schemas import MESSAGE_KEY
from ticklake.sources.lake import ParquetBatchSink
from ticklake.streaming.runtime import (
    DEFAULT_TRIGGER,
    Trigger,
    start_foreach_batch,
    count_committed_batches,
)
from ticklake.workspace import cached

_FLAGGED_SCHEMA = (
    "partition_id bigint, message_offset bigint, symbol string, price_usd double,"
    " window_end timestamp, avg_price double, pct_deviation double"
)


class DeviationDetector:
    """Flags on-time ticks that deviate by more than ``percent`` from the prior five-minute average.

    A single windowed aggregation holds all state. Each window spans a five-minute baseline, whose
    ticks are pre-aggregated before the shuffle, and the following minute, whose ticks remain
    individual rows. Spark emits both together once the window is finalized, and no symbol becomes
    a hot key.
    """

    def __init__(
        self, spark: SparkSession, path: str, checkpoint: str, percent: float = 0.5
    ):
        self._spark = spark
        self._checkpoint = checkpoint
        self._percent = percent
        self._flagged = ParquetBatchSink(spark, path, _FLAGGED_SCHEMA)

    def start(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the query on ``messages``, resuming from the checkpoint if one exists."""
        ticks = filter_on_time_ticks(decode_ticks(messages), MINUTE)
        window = F.window(
            "event_time", f"{FIVE_MINUTES + MINUTE} seconds", f"{MINUTE} seconds"
        )
        is_candidate = (
            F.col("timestamp") >= F.unix_seconds("window.start") + FIVE_MINUTES
        )
        candidate_tick = F.when(
            is_candidate, F.struct(*MESSAGE_KEY, "price_usd")
        ).alias("tick")
        aggregates = (
            ticks.withWatermark("event_time", f"{MINUTE} seconds")
            .select("*", window)
            .groupBy("window", "symbol", candidate_tick)
            .agg(F.sum("price_usd").alias("sum"), F.count("*").alias("count"))
        )
        return start_foreach_batch(aggregates, self._judge, self._checkpoint, trigger)

    def flush(self) -> None:
        """Evaluate ticks pending in the state store against the data received so far.

        Call this after the query has stopped. Results are written under the next batch ID, so a
        resumed query overwrites them.
        """
        if next_batch_id := count_committed_batches(self._spark, self._checkpoint):
            state = self._spark.read.format("statestore").load(self._checkpoint)
            aggregates = state.select("key.*", "value.*")
            self._judge(
                aggregates.toDF("window", "symbol", "tick", "sum", "count"),
                next_batch_id,
            )

    def read(self) -> DataFrame:
        """Return the flagged ticks."""
        return self._flagged.read().drop("batch_id")

    def _judge(self, aggregates: DataFrame, batch_id: int) -> None:
        with cached(aggregates):
            avg_price = (F.col("sum") / F.col("count")).alias("avg_price")
            baselines = aggregates.filter(F.isnull("tick")).select(
                "window", "symbol", avg_price
            )
            joined_df = aggregates.filter(F.isnotnull("tick")).join(
                baselines, ["window", "symbol"]
            )
            deviation = percent_change(F.col("tick.price_usd"), F.col("avg_price"))
            outliers = joined_df.filter(F.abs(deviation) > self._percent).select(
                "tick.*",
                "symbol",
                F.timestamp_seconds(F.unix_seconds("window.end") - MINUTE).alias(
                    "window_end"
                ),
                "avg_price",
                deviation.alias("pct_deviation"),
                # Restore duplicate ticks, which are grouped together if the topic has no offsets.
                F.explode(F.sequence(F.lit(1), "count")),
            )
            self._flagged.append_batch(outliers, batch_id)
