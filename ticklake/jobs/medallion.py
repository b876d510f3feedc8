"""Core medallion jobs: bronze to silver, silver to gold, and the end-to-end pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.prices import DEFAULT_QUOTE_CURRENCY
from ticklake.operators.cleanse import cleanse_ticks
from ticklake.operators.ingest import parse_lines
from ticklake.operators.summaries import daily_summary
from ticklake.schemas import TICK_FIELDS
from ticklake.sources.bronze import BronzeFiles
from ticklake.sources.files import Folder
from ticklake.sources.lake import LakeTable, ReplaceableTable, replace_table
from ticklake.sources.topics import Topic
from ticklake.streaming.ingest import start_landing, start_publishing
from ticklake.streaming.runtime import AVAILABLE_NOW_TRIGGER


def write_silver(ticks: DataFrame, path: str) -> DataFrame:
    """Overwrite the silver table with the cleansed ``ticks``, and return it."""
    return replace_table(cleanse_ticks(ticks.select(*TICK_FIELDS)), path)


def rebuild_silver(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the silver table with the valid ticks from the bronze ``lines``, and return it."""
    return write_silver(parse_lines(lines), path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a Parquet directory of silver ticks, regardless of subdirectory names.

    Partition discovery is used only when the data is partitioned by a tick field. Spark then skips
    files outside those partitions, so a mixed layout raises ``ValueError`` to avoid a partial read.
    """
    recursive_df = spark.read.parquet(path, recursiveFileLookup=True)
    has_tick_partitions = any(
        Folder(spark, path).find(f"{name}=*") for name in TICK_FIELDS
    )
    if set(TICK_FIELDS) <= set(recursive_df.columns) and not has_tick_partitions:
        return recursive_df
    layouts = {
        tuple(f"/{name}=" in file for name in TICK_FIELDS)
        for file in recursive_df.inputFiles()
    }
    if len(layouts) > 1:
        raise ValueError(
            f"{path} is partitioned by a tick field, but has files in no partition"
        )
    return spark.read.parquet(path) if any(layouts.pop()) else recursive_df


def summary_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the gold daily summary as a lake table, for running without a database."""
    schema = "date string, symbol string, high_price double, low_price double, avg_price double"
    return LakeTable(spark, path, schema)


def publish_daily_summary(
    spark: SparkSession, silver_path: str, gold: ReplaceableTable
) -> None:
    """Overwrite ``gold`` with the daily summary of the entire silver table."""
    gold.replace(daily_summary(read_silver(spark, silver_path)))


@dataclass(frozen=True)
class MedallionPipeline:
    """End-to-end pipeline from exchange frames to the gold daily summary."""

    topic: Topic
    bronze: BronzeFiles | LakeTable
    silver_path: str
    gold: ReplaceableTable
    checkpoints: str
    quote: str = DEFAULT_QUOTE_CURRENCY

    def run(self, frames: DataFrame) -> None:
        """Process all available frames from a stream through each layer in order.

        The first two steps resume from checkpoints and the others rebuild their output, so the
        pipeline is safe to rerun after an interruption at any point.
        """
        spark = frames.sparkSession
        publish_checkpoint = f"{self.checkpoints}/publish"
        start_publishing(
            frames, self.topic, publish_checkpoint, AVAILABLE_NOW_TRIGGER, self.quote
        ).awaitTermination()
        bronze_checkpoint = f"{self.checkpoints}/land-bronze"
        start_landing(
            self.topic.stream(spark),
            self.bronze,
            bronze_checkpoint,
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
        rebuild_silver(self.bronze.read(), self.silver_path)
        publish_daily_summary(spark, self.silver_path, self.gold)
