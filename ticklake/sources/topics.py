"""The tick topic, backed by Kafka or by a Parquet directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticklake.schemas import MESSAGE_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``starting_offsets`` applies to a consumer's first run; later runs resume from its checkpoint.
    A nonzero ``messages_per_batch`` splits a backlog into micro-batches. The split is by offset
    rather than time, so a partition can fall behind the watermark.
    ``client`` holds additional Kafka client properties, such as authentication settings.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    messages_per_batch: int = 0
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        options = self.stream_options(spark.sparkContext.defaultParallelism)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently retained in the topic."""
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def publish(self, df: DataFrame) -> None:
        """Publish each ``value`` as a message with no key."""
        df.select("value").write.format("kafka").options(**self.write_options()).save()

    def publisher(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer equivalent to :meth:`publish`."""
        return (
            df.select("value")
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def read_options(self, tasks: int) -> dict[str, str]:
        """Return Kafka source options that split the read across ``tasks`` Spark partitions."""
        # Without minPartitions, decoding is limited to one task per Kafka partition.
        return self._client_options() | {
            "subscribe": self.name,
            "minPartitions": str(tasks),
        }

    def stream_options(self, tasks: int) -> dict[str, str]:
        """Return :meth:`read_options` plus the starting offsets and optional rate limit."""
        options = self.read_options(tasks) | {"startingOffsets": self.starting_offsets}
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {"kafka.acks": "all"} | self._client_options() | {"topic": self.name}

    def _client_options(self) -> dict[str, str]:
        properties = {"bootstrap.servers": self.servers, **self.client}
        return {f"kafka.{name}": value for name, value in properties.items()}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for running the lake without Kafka brokers.

    Published messages get a partition and an arrival time, but no offset. A directory supports
    either one streaming publisher or any number of batch publishers.
    """

    path: str
    partitions: int = 3

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a stream."""
        return spark.readStream.schema(MESSAGE_SCHEMA).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the directory."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, df: DataFrame) -> None:
        """Append each ``value`` as a message."""
        self._messages(df).write.parquet(self.path, mode="append")

    def publisher(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer equivalent to :meth:`publish`."""
        return (
            self._messages(df).writeStream.format("parquet").option("path", self.path)
        )

    def _messages(self, df: DataFrame) -> DataFrame:
        return df.select(
            (F.spark_partition_id() % self.partitions)
            .cast("bigint")
            .alias("partition_id"),
            F.current_timestamp().alias("appended_at"),
            "value",
        )


Topic = KafkaTopic | FolderTopic


def require_offsets(messages_df: DataFrame) -> DataFrame:
    """Add a check that fails the job when it reads a null ``message_offset``."""
    error_msg = (
        "This job needs message offsets, which ticks published to a folder do not have"
    )
    return messages_df.withColumn(
        "message_offset", F.coalesce("message_offset", F.raise_error(error_msg))
    )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the lake's message schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("message_offset"),
        F.col("timestamp").alias("appended_at"),
        "value",
    )
