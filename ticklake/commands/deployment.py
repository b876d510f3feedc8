"""Resolve sources and sinks from the deployment settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.jobs import medallion, nightly
from ticklake.operators.cleanse import filter_usable_ticks
from ticklake.operators.ingest import extract_frames
from ticklake.schemas import FRAME_SCHEMA, TICK_SCHEMA
from ticklake.settings import Settings, SettingsError
from ticklake.sources.bronze import BronzeFiles, bronze_table
from ticklake.sources.jdbc import JdbcBatchSink, JdbcTable
from ticklake.sources.lake import BatchSink, LakeTable, ReplaceableTable
from ticklake.streaming.alerts import AlertWebhookSink
from ticklake.streaming.averages import WINDOW_KEY, window_changelog_sink
from ticklake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    processing_time_trigger,
)


@dataclass(frozen=True)
class Deployment:
    """Access to a lake's sources and sinks. With ``drain``, streams stop once caught up."""

    spark: SparkSession
    settings: Settings
    drain: bool = False

    def path(self, layer: str) -> str:
        """Return the storage path of a layer."""
        return self.settings.path(layer)

    def trigger(self, live_trigger: Trigger | None = None) -> Trigger:
        """Return the streaming trigger.

        Use available-now when draining. Otherwise use ``live_trigger``, falling back to a
        processing-time trigger of ``TRIGGER_SECONDS``.
        """
        if self.drain:
            return AVAILABLE_NOW_TRIGGER
        return live_trigger or processing_time_trigger(
            self.settings.number("TRIGGER_SECONDS", 0)
        )

    def frame_stream(self) -> DataFrame:
        """Stream exchange frames from Kafka if configured, otherwise from the frames directory."""
        if topic_name := self.settings.get("KAFKA_FRAMES_TOPIC"):
            return extract_frames(
                self.settings.kafka_topic(topic_name, "earliest").stream(self.spark)
            )
        return self.spark.readStream.schema(FRAME_SCHEMA).parquet(self.path("frames"))

    def topic_stream(self, starting_offsets: str = "latest") -> DataFrame:
        """Read the tick topic as a stream. ``starting_offsets`` applies only to the first run."""
        return self.settings.topic(starting_offsets).stream(self.spark)

    def topic_messages(self) -> DataFrame:
        """Read all messages retained in the tick topic as a batch."""
        return self.settings.topic().read(self.spark)

    def stored_ticks(self) -> DataFrame:
        """Read the batch of typed ticks in ``TICKS_PATH``."""
        return self.spark.read.schema(TICK_SCHEMA).parquet(self.path("ticks"))

    def bronze(self) -> BronzeFiles | LakeTable:
        """Return the bronze layer in the format set by ``BRONZE_FORMAT``."""
        path = self.path("bronze")
        bronze_format = self.settings.get("BRONZE_FORMAT", "lines")
        if bronze_format == "lines":
            return BronzeFiles(
                self.spark, path, self.settings.number("BRONZE_RECORDS_PER_FILE", 0)
            )
        if bronze_format == "table":
            return bronze_table(self.spark, path)
        raise SettingsError(
            f"BRONZE_FORMAT is {bronze_format!r}, but must be 'lines' or 'table'"
        )

    def bronze_with_offsets(self) -> LakeTable:
        """Return bronze for jobs that need per-line message offsets. Requires the table format."""
        bronze = self.bronze()
        if not isinstance(bronze, LakeTable):
            raise SettingsError(
                "This job needs each line's offset: BRONZE_FORMAT must be 'table'"
            )
        return bronze

    def bronze_lines(self) -> DataFrame:
        """Read bronze lines with their source ``file_path``."""
        return self.bronze().read().withColumn("file_path", F.input_file_name())

    def silver_ticks(self) -> DataFrame:
        """Read the silver ticks that are usable for analytics."""
        return filter_usable_ticks(
            medallion.read_silver(self.spark, self.path("silver"))
        )

    def summary(self) -> ReplaceableTable:
        """Return the gold daily summary table, backed by the database or the lake."""
        table_name = self.settings.get("SUMMARY_TABLE", "daily_summary")
        if database := self.settings.database():
            return JdbcTable(self.spark, database, table_name)
        return medallion.summary_table(self.spark, f"{self.path('gold')}/{table_name}")

    def nightly_summary(self) -> ReplaceableTable:
        """Return the daily summary table with tick counts.

        The table is read before its first write, so it must initially read as empty.
        """
        table_name = self.settings.get("NIGHTLY_TABLE", "nightly_summary")
        if database := self.settings.database():
            table = JdbcTable(self.spark, database, table_name)
            table.create(nightly.SUMMARY_SCHEMA)
            return table
        return LakeTable(
            self.spark, f"{self.path('gold')}/{table_name}", nightly.SUMMARY_SCHEMA
        )

    def changelog(self) -> BatchSink:
        """Return the gold moving-average changelog sink, backed by the database or the lake."""
        table_name = self.settings.get("MOVING_AVERAGE_TABLE", "moving_average")
        if database := self.settings.database():
            return JdbcBatchSink(self.spark, database, table_name, WINDOW_KEY)
        return window_changelog_sink(self.spark, f"{self.path('gold')}/{table_name}")

    def alert_delivery(self) -> BatchSink:
        """Return the webhook sink, which records deliveries in the alerts directory."""
        return AlertWebhookSink(
            self.spark, self.path("alerts"), self.settings.webhook()
        )
