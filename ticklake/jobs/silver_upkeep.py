"""Incremental silver maintenance. Each job rewrites only the affected date partitions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.clock import (
    MINUTE,
    event_time,
    floor_to,
    ingest_timestamp_ntz,
    ingest_date,
    utc_date,
)
from ticklake.functions.prices import merged_price_aggregates
from ticklake.operators.cleanse import filter_usable_ticks
from ticklake.operators.ingest import decode_ticks
from ticklake.schemas import SILVER_SCHEMA, TICK_FIELDS, TICK_SCHEMA
from ticklake.sources.lake import LakeTable, LoadId
from ticklake.workspace import materialize

# Number of most recent calendar days for which ticks are kept at full resolution.
RETENTION_DAYS = 7

# Bit flags let the origins of duplicate ticks be aggregated without a sort.
_ORIGIN_BITS = {"bronze": 1, "topic": 2, "both": 3}


def merged_silver_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the deduplicated silver table, partitioned by event date."""
    return LakeTable(
        spark, path, f"{SILVER_SCHEMA}, origin string, date date", partition_by="date"
    )


def merge_ticks(silver: LakeTable, ticks: DataFrame, origin: str) -> None:
    """Idempotently merge ``ticks`` into a :func:`merged_silver_table`.

    Deduplication keeps each tick's earliest valid ingest time. Its ``origin`` is ``bronze`` or
    ``topic``, and becomes ``both`` once it has been received from both sources.
    """
    incoming_df = filter_usable_ticks(ticks).select(
        *TICK_FIELDS, F.lit(origin).alias("origin")
    )
    dates = []
    if silver.partitions():
        incoming_df = materialize(incoming_df, "incoming-ticks")
        dates = silver.partitions_of(incoming_df.withColumn("date", utc_date()))
    origin_names = F.lit(list(_ORIGIN_BITS))
    origin_bits = F.lit(list(_ORIGIN_BITS.values()))
    origin_mask = F.bit_or(
        F.map_from_arrays(origin_names, origin_bits)[F.col("origin")]
    )
    merged_df = (
        incoming_df.unionByName(silver.read(dates).select(*incoming_df.columns))
        .groupBy("timestamp", "symbol", "price_usd")
        .agg(
            F.min(ingest_timestamp_ntz()).cast("string").alias("ingest_time"),
            F.map_from_arrays(origin_bits, origin_names)[origin_mask].alias("origin"),
        )
        .withColumns({"event_time": event_time(), "date": utc_date()})
    )
    silver.replace_partitions(silver.clustered(merged_df), dates)


def dated_silver_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the silver table partitioned by ingest date. Duplicate ticks are retained."""
    return LakeTable(
        spark, path, f"{SILVER_SCHEMA}, ingest_date date", partition_by="ingest_date"
    )


def load_dated_silver(silver: LakeTable, ticks: DataFrame) -> None:
    """Overwrite a :func:`dated_silver_table` with the usable ``ticks``.

    Ticks are stored roughly in arrival order, so each task writes to few date partitions and no
    shuffle is needed.
    """
    silver.replace(_with_ingest_date(ticks))


def reload_dates(silver: LakeTable, messages: DataFrame) -> list[date]:
    """Rebuild from ``messages`` the partitions for their arrival dates, and return those dates.

    The topic is the source of truth for those dates, so a date with no usable ticks is emptied.
    """
    arrival_date = utc_date(F.unix_seconds("appended_at")).alias("ingest_date")
    dates = sorted(silver.partitions_of(messages.select(arrival_date)))
    ticks = _with_ingest_date(decode_ticks(messages)).filter(
        F.col("ingest_date").isin(dates)
    )
    silver.replace_partitions(ticks, dates)
    return dates


def tiered_silver_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the silver table partitioned by event date, with a ``tier`` of ``ticks`` or ``bars``.

    Both tiers share one table, so a single commit writes a day's bars and removes its ticks.
    """
    bar_schema = (
        "high_price double, low_price double, avg_price double, tick_count bigint"
    )
    schema = f"date date, tier string, {TICK_SCHEMA}, {bar_schema}"
    return LakeTable(spark, path, schema, partition_by="date")


def append_tiered_ticks(silver: LakeTable, ticks: DataFrame, load_name: str) -> None:
    """Append usable ``ticks`` to a :func:`tiered_silver_table`, skipping already applied loads."""
    if silver.holds(LoadId(load_name)):
        return
    date_and_tier = [utc_date().alias("date"), F.lit("ticks").alias("tier")]
    silver.append(
        filter_usable_ticks(ticks).select(*TICK_FIELDS, *date_and_tier),
        LoadId(load_name),
    )


def apply_retention(silver: LakeTable, retention_days: int = RETENTION_DAYS) -> None:
    """Downsample ticks before the table's latest ``retention_days`` calendar days to minute bars.

    Late ticks for an already downsampled day are merged into that day's bars on the next run.
    """
    dates = [date.fromisoformat(partition) for partition in silver.partitions()]
    expired_dates = [
        day for day in dates if max(dates) - day >= timedelta(days=retention_days)
    ]
    dates_to_downsample = silver.partitions_of(
        silver.read(expired_dates).filter(F.col("tier") == "ticks")
    )
    if not dates_to_downsample:
        return
    bars = (
        as_bars(silver.read(dates_to_downsample))
        .groupBy("date", "symbol", floor_to("timestamp", MINUTE).alias("timestamp"))
        .agg(*merged_price_aggregates(), F.lit("bars").alias("tier"))
    )
    silver.replace_partitions(silver.clustered(bars), dates_to_downsample)


def as_bars(tiered_df: DataFrame) -> DataFrame:
    """Populate the bar columns for both tiers, treating each tick as a single-tick bar."""
    price_cols = ("high_price", "low_price", "avg_price")
    prices = {name: F.coalesce(name, "price_usd") for name in price_cols}
    return tiered_df.withColumns(
        {**prices, "tick_count": F.coalesce("tick_count", F.lit(1))}
    )


def _with_ingest_date(ticks: DataFrame) -> DataFrame:
    return filter_usable_ticks(ticks).select(
        *TICK_FIELDS,
        event_time().alias("event_time"),
        ingest_date().alias("ingest_date"),
    )
