"""Input readers and builders shared by several plans."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.clock import DAY
from ticklake.jobs.medallion import read_silver
from ticklake.operators.bars import compute_closes
from ticklake.operators.cleanse import filter_usable_ticks
from ticklake.operators.ingest import decode_ticks, parse_lines
from ticklake.schemas import TICK_FIELDS
from ticklake.sources.files import Folder
from ticklake.sources.recordings import BRONZE_LINES, RAW_TICKS, TOPIC_MESSAGES
from ticklake.sources.replay import Replay, arrival_slot_start
from ticklake.streaming.averages import start_moving_average, window_changelog_sink
from ticklake.workspace import make_temp_path


def read_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded ticks, or the silver ticks if ``data_dir`` is the lake's silver layer."""
    if Folder(spark, data_dir).exists(f"{RAW_TICKS.name}.parquet"):
        return RAW_TICKS.read(spark, data_dir)
    return read_silver(spark, data_dir).select(*TICK_FIELDS)


def read_usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical ticks that have a symbol, a timestamp and a finite, positive price."""
    return filter_usable_ticks(read_tick_history(spark, data_dir))


def read_history_closes(spark: SparkSession, data_dir: str, length: int) -> DataFrame:
    """Return the closing prices of the usable history, in bars of ``length`` seconds."""
    return compute_closes(read_usable_history(spark, data_dir), length)


def read_topic_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the recorded topic messages."""
    return decode_ticks(TOPIC_MESSAGES.read(spark, data_dir))


def read_bronze_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the recorded bronze lines."""
    return parse_lines(BRONZE_LINES.read(spark, data_dir))


def build_daily_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Build a replay of the recorded topic with one batch per arrival day."""
    return Replay(TOPIC_MESSAGES.read(spark, data_dir), arrival_slot_start(DAY))


def build_daily_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the moving average over the recorded topic in daily batches and return its changelog."""
    work_dir = make_temp_path(spark, "changelog")
    changelog = window_changelog_sink(spark, f"{work_dir}/changelog")
    replay = build_daily_replay(spark, data_dir)
    replay.play(
        lambda messages: start_moving_average(
            messages, changelog, f"{work_dir}/checkpoint"
        )
    )
    return changelog.read()
