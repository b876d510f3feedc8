"""Jobs that backfill gold tables and correct them for late-arriving ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.clock import event_time, utc_date
from ticklake.functions.prices import merged_price_aggregates
from ticklake.operators.backtest import TrailingStop, simulate_trades
from ticklake.operators.bars import build_candles
from ticklake.operators.summaries import compute_moving_average
from ticklake.sources.lake import LakeTable, LoadId, replace_table
from ticklake.streaming.averages import WINDOW_SCHEMA, get_latest_windows
from ticklake.workspace import materialize

_WINDOW_KEYS = ["window_start", "symbol"]


def backfill_averages(ticks: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the moving average of all ``ticks``, and return it."""
    return replace_table(
        compute_moving_average(ticks.withColumn("event_time", event_time())), path
    )


def backfill_candles(ticks: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with candles partitioned by resolution, and return it."""
    return replace_table(build_candles(ticks), path, partition_by="bar_seconds")


def write_backtest(
    ticks: DataFrame, path: str, strategy: TrailingStop = TrailingStop()
) -> DataFrame:
    """Overwrite the table at ``path`` with the simulated trades of ``strategy``, and return it."""
    return replace_table(simulate_trades(ticks, strategy), path, inputs=[ticks])


def event_date_summary_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the summary table by event date and symbol, tracking each row's first and last load."""
    schema = (
        "date string, symbol string, high_price double, low_price double, avg_price double,"
        " tick_count bigint, first_load string, last_load string"
    )
    return LakeTable(spark, path, schema, partition_by="date")


def merge_into_summary(
    summary: LakeTable, aggregates_df: DataFrame, load_name: str
) -> bool:
    """Merge a load into an :func:`event_date_summary_table` without rereading earlier ticks.

    ``aggregates_df`` holds the load's price aggregates by event date and symbol. It is read twice,
    so it should be materialized. Returns False, and changes nothing, if a load with this name was
    already merged.
    """
    load_id = LoadId(load_name)
    if summary.holds(load_id):
        return False
    dates = summary.partitions_of(aggregates_df)
    current_load = F.lit(load_name)
    is_unchanged = F.count("last_load") == F.count("*")
    merged_df = (
        summary.read(dates)
        .unionByName(aggregates_df, allowMissingColumns=True)
        .groupBy("date", "symbol")
        .agg(
            *merged_price_aggregates(),
            F.coalesce(F.max("first_load"), current_load).alias("first_load"),
            F.when(is_unchanged, F.max("last_load"))
            .otherwise(current_load)
            .alias("last_load"),
        )
    )
    summary.replace_partitions(summary.clustered(merged_df), dates, load_id)
    return True


def window_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the moving average table, keyed by window and symbol.

    Repaired rows also record the original streaming average and the number of dropped ticks.
    """
    schema = f"{WINDOW_SCHEMA}, dropped_ticks bigint, streamed_avg double, date date"
    return LakeTable(spark, path, schema, partition_by="date")


def upsert_latest_windows(table: LakeTable, changelog: DataFrame) -> None:
    """Upsert the latest changelog rows into a :func:`window_table`, preserving repairs."""
    latest_df = _with_date_column(get_latest_windows(changelog)).withColumn(
        "dropped_ticks", F.lit(0)
    )
    if table.partitions():
        table.upsert(
            materialize(
                _filter_windows_with_more_ticks(latest_df, table).select("new.*"),
                "windows",
            ),
            _WINDOW_KEYS,
        )
    else:
        table.replace(table.clustered(latest_df))


def repair_windows(table: LakeTable, ticks: DataFrame) -> None:
    """Recompute windows from the decoded ``ticks`` and upsert those whose tick count increased.

    This is idempotent, because a repaired window already includes all of its ticks.
    """
    table.recover()
    previously_dropped = F.coalesce("stored.dropped_ticks", F.lit(0))
    streamed_avg = F.when(previously_dropped > 0, F.col("streamed_avg"))
    repairs_df = _filter_windows_with_more_ticks(
        _with_date_column(compute_moving_average(ticks)), table
    ).select(
        "new.*",
        (previously_dropped + F.col("more_ticks")).alias("dropped_ticks"),
        streamed_avg.otherwise(F.col("stored.avg_price")).alias("streamed_avg"),
    )
    table.upsert(materialize(repairs_df, "repairs"), _WINDOW_KEYS)


def _filter_windows_with_more_ticks(df: DataFrame, table: LakeTable) -> DataFrame:
    """Join ``new`` to ``stored`` windows, keeping those with a positive ``more_ticks`` delta."""
    join_condition = [
        F.col(f"new.{key}").eqNullSafe(F.col(f"stored.{key}")) for key in _WINDOW_KEYS
    ]
    joined_df = df.alias("new").join(
        table.read().alias("stored"), join_condition, "left"
    )
    count_delta = F.col("new.tick_count") - F.coalesce("stored.tick_count", F.lit(0))
    return joined_df.withColumn("more_ticks", count_delta).filter(count_delta > 0)


def _with_date_column(windows: DataFrame) -> DataFrame:
    return windows.withColumn("date", utc_date(F.unix_seconds("window_start")))
