"""Detect runs of consecutive equal values along a timeline (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklake.operators.timeline import BLOCK_COLUMN, Timeline


def find_runs(
    df: DataFrame, timeline: Timeline, value_col: str, min_rows: int = 1, **sums: Column
) -> DataFrame:
    """Return one row per maximal run of at least ``min_rows`` rows with the same ``value_col``.

    Each run has ``run_start``, ``run_end``, ``run_rows`` and the given ``sums``. Runs are detected
    per block. Only the first and last run of each block are then sorted across the whole series,
    to merge runs that span block boundaries.
    """
    keys = timeline.keys
    position = F.col(timeline.position)
    totals = [F.sum(name).alias(name) for name in ("run_rows", *sums)]
    run_aggs = [
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        *totals,
    ]

    block_window = timeline.within_block()
    at_edge = (
        F.lag(position).over(block_window).isNull()
        | F.lead(position).over(block_window).isNull()
    )
    initial_columns = {
        "run_start": position,
        "run_end": position,
        "run_rows": F.lit(1),
        **sums,
    }
    block_runs = (
        timeline.by_block(timeline.in_blocks(df))
        .withColumns(
            {
                "run": _running_count(
                    _differs_from_previous(value_col, block_window), block_window
                ),
                "at_edge": at_edge,
            }
        )
        .withColumns(initial_columns)
        .groupBy(BLOCK_COLUMN, *keys, "run", value_col)
        .agg(F.bool_or("at_edge").alias("at_edge"), *run_aggs)
        .filter(F.col("at_edge") | (F.col("run_rows") >= min_rows))
        .withColumn("inner_start", F.when(~F.col("at_edge"), F.col("run_start")))
    )
    merge_window = Window.partitionBy(*keys, "inner_start").orderBy("run_start")
    is_new_run = _differs_from_previous(value_col, merge_window) | (F.col("run") > 1)
    return (
        block_runs.withColumn("run", _running_count(is_new_run, merge_window))
        .groupBy(*keys, "inner_start", "run", value_col)
        .agg(*run_aggs)
        .filter(F.col("run_rows") >= min_rows)
        .drop("inner_start", "run")
    )


def _differs_from_previous(value_col: str, window: WindowSpec) -> Column:
    return ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))


def _running_count(condition: Column, window: WindowSpec) -> Column:
    return F.count_if(condition).over(window.rowsBetween(Window.unboundedPreceding, 0))
