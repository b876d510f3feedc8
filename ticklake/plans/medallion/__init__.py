"""Plans that build the medallion layers: frames, topic, bronze, silver and gold."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs.medallion import (
    MedallionPipeline,
    publish_daily_summary,
    rebuild_silver,
    summary_table,
    write_silver,
)
from ticklake.jobs.nightly import SUMMARY_SCHEMA, NightlyJob
from ticklake.jobs.wide_silver import rebuild_wide_silver
from ticklake.operators.ingest import decode_ticks, encode_ticks, to_bronze_lines
from ticklake.operators.offsets import find_missing_messages, build_offset_bitmaps
from ticklake.plans.inputs import read_tick_history, read_topic_ticks
from ticklake.schemas import TICK_FIELDS
from ticklake.sources.bronze import BronzeFiles
from ticklake.sources.lake import LakeTable
from ticklake.sources.recordings import BRONZE_LINES, TICKER_FRAMES, TOPIC_MESSAGES
from ticklake.sources.topics import FolderTopic
from ticklake.streaming.ingest import start_landing, start_publishing
from ticklake.streaming.runtime import AVAILABLE_NOW_TRIGGER
from ticklake.workspace import materialize, make_temp_path


def publish_ticks(spark: SparkSession, data: str) -> DataFrame:
    """Stream exchange frames into a topic as ticks and return the published ticks.

    A single flat schema decouples consumers from the exchange format. The symbol is the part of the
    feed name before the quote currency, the event time is truncated to seconds, and the receipt time
    becomes the ingest time. Frames without a feed name, a numeric price or an integer time are
    skipped.
    """
    work_dir = make_temp_path(spark, "publish")
    topic = FolderTopic(f"{work_dir}/topic")
    frames = TICKER_FRAMES.stream(spark, data)
    start_publishing(
        frames, topic, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return decode_ticks(topic.read(spark)).select(*TICK_FIELDS)


def republish_ticks(spark: SparkSession, data: str) -> DataFrame:
    """Republish the full tick history without cleansing and return the published ticks.

    This lets a new or fixed consumer replay ticks that have expired from the topic. Each row becomes
    one message that decodes to the same four values, including nulls and NaN.
    """
    topic = FolderTopic(make_temp_path(spark, "republish"))
    topic.publish(encode_ticks(read_tick_history(spark, data)))
    return decode_ticks(topic.read(spark)).select(*TICK_FIELDS)


def decode_topic_ticks(spark: SparkSession, data: str) -> DataFrame:
    """Decode each message into a typed tick, keeping its offset so bad records can be traced.

    No messages are dropped. Missing fields and fields of the wrong type are null. If the payload is
    not a single complete UTF-8 JSON object, all tick fields are null.
    """
    return read_topic_ticks(spark, data).drop("appended_at")


def land_bronze(spark: SparkSession, data: str) -> DataFrame:
    """Land the topic in bronze as JSON Lines files and return their contents.

    Bronze is the raw source for rebuilding all other layers after topic messages expire, so no
    validation is applied. Each message that contains text becomes one line in its partition's
    directory, with line breaks replaced by spaces.
    """
    work_dir = make_temp_path(spark, "landing")
    bronze = BronzeFiles(spark, f"{work_dir}/bronze")
    messages = TOPIC_MESSAGES.stream(spark, data)
    start_landing(
        messages, bronze, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return bronze.read()


def bronze_to_silver(spark: SparkSession, data: str) -> DataFrame:
    """Rebuild silver from the bronze files and return the table.

    Silver is the layer analysts query: typed ticks with a symbol, a timestamp and a positive price,
    plus an ``event_time`` derived from the timestamp. Values are unchanged and duplicates are kept.
    """
    work_dir = make_temp_path(spark, "silver")
    return rebuild_silver(
        _stage_bronze_files(spark, data, work_dir).read(), f"{work_dir}/silver"
    )


def silver_extra_fields(spark: SparkSession, data: str) -> DataFrame:
    """Rebuild silver with every field found in bronze and count the non-null values per column.

    A fixed schema silently drops fields that producers add. The result has one row for each column
    of the silver table, with its non-null count.
    """
    work_dir = make_temp_path(spark, "wide-silver")
    return rebuild_wide_silver(
        _stage_bronze_files(spark, data, work_dir).read(), f"{work_dir}/silver"
    )


def daily_summary(spark: SparkSession, data: str) -> DataFrame:
    """Write silver and gold, and return the high, low and mean price per ingest date and symbol.

    Daily reports read this table. The date comes from the collector's clock, so a day's aggregates
    are complete once that day ends. Ticks with an unparseable ingest time have a null date.
    """
    work_dir = make_temp_path(spark, "daily-summary")
    gold = summary_table(spark, f"{work_dir}/gold")
    write_silver(read_tick_history(spark, data), f"{work_dir}/silver")
    publish_daily_summary(spark, f"{work_dir}/silver", gold)
    return gold.read()


def frames_to_daily_summary(spark: SparkSession, data: str) -> DataFrame:
    """Run the pipeline from exchange frames through topic, bronze and silver to the daily summary.

    Each layer is written and read back as in production, which exercises the pipeline end to end.
    The result is the summary table, with each frame counted under the date it was received.
    """
    work_dir = make_temp_path(spark, "chain")
    pipeline = MedallionPipeline(
        topic=FolderTopic(f"{work_dir}/topic"),
        bronze=BronzeFiles(spark, f"{work_dir}/bronze"),
        silver_path=f"{work_dir}/silver",
        gold=summary_table(spark, f"{work_dir}/gold"),
        checkpoints=f"{work_dir}/checkpoints",
    )
    pipeline.run(TICKER_FRAMES.stream(spark, data))
    return pipeline.gold.read()


def nightly_restatement_report(spark: SparkSession, data: str) -> DataFrame:
    """Run the nightly rebuild twice and report which daily aggregates the second run changed.

    A rebuild silently overwrites published dates, which downstream consumers need to know about.
    The first run reads the recorded bronze data. The second reads the full topic, converted to
    bronze lines again, plus the existing lines for expired messages. Each date and symbol has its
    tick count and mean from both runs, and is ``added``, ``removed``, ``restated`` or ``unchanged``.
    """
    work_dir = make_temp_path(spark, "nightly")
    summary = LakeTable(spark, f"{work_dir}/gold", SUMMARY_SCHEMA)
    nightly_job = NightlyJob(f"{work_dir}/silver", summary, f"{work_dir}/restatements")
    lines = BRONZE_LINES.read(spark, data)
    messages = TOPIC_MESSAGES.read(spark, data)
    nightly_job.run(lines)
    expired_lines = find_missing_messages(
        lines, materialize(build_offset_bitmaps(messages), "retained")
    )
    return nightly_job.run(
        to_bronze_lines(messages).select("line").union(expired_lines.select("line"))
    )


def _stage_bronze_files(spark: SparkSession, data: str, work: str) -> BronzeFiles:
    """Stage the recorded bronze lines unchanged, using the landing job's file layout."""
    bronze = BronzeFiles(spark, f"{work}/bronze")
    bronze.write(BRONZE_LINES.read(spark, data))
    return bronze
