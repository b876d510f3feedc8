"""Table maintenance plans. Each stages a layer from the recorded data, then runs a job on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.clock import format_date, ingest_date, utc_date
from ticklake.functions.prices import merged_price_aggregates, price_aggregates
from ticklake.jobs import bronze_upkeep, gold_upkeep, silver_upkeep
from ticklake.plans.inputs import (
    read_bronze_ticks,
    build_daily_changelog,
    read_tick_history,
    read_topic_ticks,
    read_usable_history,
)
from ticklake.sources.bronze import bronze_table, to_bronze_rows
from ticklake.sources.lake import LakeTable
from ticklake.sources.recordings import BRONZE_LINES, TOPIC_MESSAGES
from ticklake.workspace import materialize, make_temp_path

_NEW_INGEST_DAYS = 3


def bronze_catch_up(spark: SparkSession, data: str) -> DataFrame:
    """Backfill topic messages that are missing from bronze and return the added lines.

    This repairs bronze after an outage or file loss, provided the topic still retains the messages.
    Each line fills an offset gap (``hole``) or follows the last landed offset (``tail``). Existing
    files are not modified.
    """
    return bronze_upkeep.backfill_missing_messages(
        _stage_bronze_table(spark, data), TOPIC_MESSAGES.read(spark, data)
    )


def bronze_compaction(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate bronze by message, compact it into fewer files and return the table.

    Listing and opening small files costs more than reading them. For a message landed more than
    once, the longest line is kept and ``copies`` records the original line count.
    """
    bronze = _stage_bronze_table(spark, data)
    bronze_upkeep.compact(bronze)
    return bronze.read()


def silver_incremental_merge(spark: SparkSession, data: str) -> DataFrame:
    """Build silver from bronze, then merge in the topic's ticks without creating duplicates.

    Only event dates with incoming ticks are rewritten. The merge key is symbol, timestamp and price.
    Each tick keeps its earliest valid ingest time, and ``origin`` records which sources contained it.
    """
    silver = silver_upkeep.merged_silver_table(
        spark, make_temp_path(spark, "merged-silver")
    )
    silver_upkeep.merge_ticks(silver, read_bronze_ticks(spark, data), origin="bronze")
    silver_upkeep.merge_ticks(silver, read_topic_ticks(spark, data), origin="topic")
    columns = [
        "symbol",
        "timestamp",
        "price_usd",
        "ingest_time",
        "event_time",
        "origin",
    ]
    return silver.read().select(*columns)


def silver_date_backfill(spark: SparkSession, data: str) -> DataFrame:
    """Reload the ingest dates that the topic covers and summarize silver by date and symbol.

    This repairs recent dates after a fault in bronze without reprocessing any others. ``reloaded``
    flags the dates whose rows now come from the topic.
    """
    silver = silver_upkeep.dated_silver_table(
        spark, make_temp_path(spark, "dated-silver")
    )
    silver_upkeep.load_dated_silver(silver, read_bronze_ticks(spark, data))
    reloaded_dates = silver_upkeep.reload_dates(
        silver, TOPIC_MESSAGES.read(spark, data)
    )
    is_reloaded = F.coalesce(
        F.col("ingest_date").isin(reloaded_dates), F.lit(False)
    ).alias("reloaded")
    return (
        silver.read()
        .groupBy("ingest_date", "symbol")
        .agg(F.count("*").alias("tick_count"), F.avg("price_usd").alias("avg_price"))
        .select(
            format_date("ingest_date"), "symbol", "tick_count", "avg_price", is_reloaded
        )
    )


def silver_retention(spark: SparkSession, data: str) -> DataFrame:
    """Downsample ticks older than a week to minute bars and summarize silver by date and symbol.

    Old raw ticks are rarely needed but use most of the storage. Bars include their tick counts, so
    each day's high, low and mean are preserved while ``stored_rows`` decreases.
    """
    silver = silver_upkeep.tiered_silver_table(
        spark, make_temp_path(spark, "tiered-silver")
    )
    silver_upkeep.append_tiered_ticks(silver, read_tick_history(spark, data), "history")
    silver_upkeep.apply_retention(silver)
    metric_columns = [
        "stored_rows",
        "tick_count",
        "high_price",
        "low_price",
        "avg_price",
    ]
    return (
        silver_upkeep.as_bars(silver.read())
        .groupBy("date", "symbol", "tier")
        .agg(F.count("*").alias("stored_rows"), *merged_price_aggregates())
        .select(format_date(), "symbol", "tier", *metric_columns)
    )


def daily_summary_upsert(spark: SparkSession, data: str) -> DataFrame:
    """Upsert the three latest ingest dates into an event-date summary built from all other ticks.

    Late ticks belong to earlier event dates, which are updated without rereading their existing
    ticks. ``outcome`` indicates whether the load inserted a row, updated it or left it untouched.
    """
    date_columns = [ingest_date().alias("day"), utc_date().alias("date")]
    aggregates = (
        read_usable_history(spark, data)
        .groupBy(*date_columns, "symbol")
        .agg(*price_aggregates())
    )
    aggregates = materialize(aggregates.withColumn("date", format_date()), "figures")
    latest_days = (
        aggregates.select("day")
        .distinct()
        .orderBy(F.desc("day"))
        .take(_NEW_INGEST_DAYS)
    )
    is_new = F.coalesce(
        F.col("day").isin([row["day"] for row in latest_days]), F.lit(False)
    )

    summary = gold_upkeep.event_date_summary_table(
        spark, make_temp_path(spark, "event-days")
    )
    gold_upkeep.merge_into_summary(summary, aggregates.filter(~is_new), "history")
    gold_upkeep.merge_into_summary(summary, aggregates.filter(is_new), "latest")
    outcome = (
        F.when(F.col("first_load") == "latest", "inserted")
        .when(F.col("last_load") == "latest", "updated")
        .otherwise("untouched")
    )
    return summary.read().withColumn("outcome", outcome).drop("first_load", "last_load")


def moving_average_backfill(spark: SparkSession, data: str) -> DataFrame:
    """Backfill the five-minute moving average over all usable history and return the table.

    This fills in the windows from before the stream started. Unlike the stream, the backfill
    includes all late ticks and excludes invalid prices. Each row also has its tick count.
    """
    return gold_upkeep.backfill_averages(
        read_usable_history(spark, data), make_temp_path(spark, "backfill")
    )


def moving_average_repair(spark: SparkSession, data: str) -> DataFrame:
    """Repair and return the windows from which the stream dropped late ticks.

    The stream drops late ticks to bound its state, and this job corrects the results afterwards.
    Each row has the number of dropped ticks and the average before and after the repair.
    """
    windows = gold_upkeep.window_table(spark, make_temp_path(spark, "windows"))
    gold_upkeep.upsert_latest_windows(windows, build_daily_changelog(spark, data))
    gold_upkeep.repair_windows(windows, read_topic_ticks(spark, data))
    repaired_windows = windows.read().filter(F.col("dropped_ticks") > 0)
    return repaired_windows.withColumnRenamed("avg_price", "repaired_avg").select(
        "window_start", "symbol", "dropped_ticks", "streamed_avg", "repaired_avg"
    )


def _stage_bronze_table(spark: SparkSession, data: str) -> LakeTable:
    bronze = bronze_table(spark, make_temp_path(spark, "bronze"))
    bronze.append(to_bronze_rows(BRONZE_LINES.read(spark, data)))
    return bronze
