"""The two storage formats of the bronze layer.

:class:`BronzeFiles` stores plain JSON Lines, the format most tools expect. :func:`bronze_table`
also stores each line's offset, which catch-up ingestion, compaction and auditing require.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticklake.sources.files import Folder
from ticklake.sources.lake import LakeTable

# Kafka Connect's S3 sink names each file TOPIC+PARTITION+FIRST_OFFSET.json.
_CONNECTOR_FILE_GLOB = "*+*+*.json"
_CONNECTOR_FILE_NAME_PATTERN = r"\+(\d+)\+(\d+)\.json$"


@dataclass(frozen=True)
class BronzeFiles:
    """JSON Lines files in ``partition=N`` directories. ``records_per_file=0`` means no limit."""

    spark: SparkSession
    path: str
    records_per_file: int = 0

    def read(self) -> DataFrame:
        """Read each ``line`` with its ``partition_id``.

        If a streaming query wrote the directory, Spark reads only files from committed batches.
        The path may also be a glob matching files written by another tool.
        """
        raw_df = self.spark.read.schema("value string").text(self.path)
        partition_col = (
            F.col("partition") if "partition" in raw_df.columns else F.lit(None)
        )
        return raw_df.select(
            partition_col.cast("bigint").alias("partition_id"),
            F.col("value").alias("line"),
        )

    def write(self, df: DataFrame) -> None:
        """Write the lines in ``df`` to a new directory as partitioned text files."""
        _to_file_rows(df).write.options(**self._options()).partitionBy(
            "partition"
        ).text(self.path)

    def lander(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that writes the lines in ``df`` exactly once."""
        writer = _to_file_rows(df).writeStream.format("text").partitionBy("partition")
        return writer.options(path=self.path, **self._options())

    def has_batches(self) -> bool:
        """Return whether a streaming query has committed any batches to this path."""
        return bool(Folder(self.spark, self.path).find("_spark_metadata/[0-9]*"))

    def _options(self) -> dict[str, int]:
        return {"maxRecordsPerFile": self.records_per_file}


def bronze_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the bronze table with offsets. ``copies`` counts the ingested lines per row."""
    schema = "partition_id bigint, message_offset bigint, line string, copies bigint"
    return LakeTable(spark, path, schema, partition_by="partition_id")


def to_bronze_rows(df: DataFrame) -> DataFrame:
    """Convert lines to :func:`bronze_table` rows by setting ``copies`` to 1."""
    return df.withColumn("copies", F.lit(1))


def read_connector_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read lines from the Kafka Connect output files under ``path``.

    A line's offset is the starting offset in the file name plus its position in the file. This
    assumes the connector skipped no messages. Files are read whole; their size is bounded by the
    connector's ``flush.size``.
    """
    files_df = spark.read.text(
        path,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=_CONNECTOR_FILE_GLOB,
    )
    partition_col, first_offset_col = (
        F.regexp_extract(
            "_metadata.file_name", _CONNECTOR_FILE_NAME_PATTERN, group
        ).cast("bigint")
        for group in (1, 2)
    )
    lines_df = files_df.select(
        partition_col.alias("partition_id"),
        first_offset_col.alias("first_offset"),
        F.posexplode(F.split("value", r"\r?\n")).alias("place", "line"),
    )
    offset_col = (F.col("first_offset") + F.col("place")).alias("message_offset")
    return lines_df.filter(F.col("line") != "").select(
        "partition_id", offset_col, "line"
    )


def _to_file_rows(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition_id").alias("partition"), F.col("line").alias("value")
    )
