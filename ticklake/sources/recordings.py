"""Readers for recorded datasets, each stored as one Parquet file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticklake import schemas


@dataclass(frozen=True)
class Recording:
    """A recorded dataset."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the recording as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the recording as a stream, with all rows available from the start."""
        # The streaming file source accepts a single file only if the path is a glob.
        return spark.readStream.schema(self.schema).parquet(
            f"{data_dir}/{{{self.name}.parquet}}"
        )


RAW_TICKS = Recording("raw_ticks", schemas.TICK_SCHEMA)
TICKER_FRAMES = Recording("ticker_frames", schemas.FRAME_SCHEMA)
TOPIC_MESSAGES = Recording("topic_messages", schemas.MESSAGE_SCHEMA)
BRONZE_LINES = Recording("bronze_lines", schemas.BRONZE_LINE_SCHEMA)
FEED_SUBSCRIPTIONS = Recording("feed_subscriptions", schemas.SUBSCRIPTION_SCHEMA)
