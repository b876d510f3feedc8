"""Tests that larger inputs increase the task count rather than per-task memory usage."""

import re
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import (
    START_EPOCH,
    write_recordings,
    table,
    make_tick_rows,
    make_ticks_df,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.test_physical_plans import get_all_physical_plans
from ticklake.functions.clock import DAY
from ticklake.jobs.silver_upkeep import append_tiered_ticks, tiered_silver_table
from ticklake.operators.bars import compute_prices_per_second
from ticklake.plans import market, quality
from ticklake.plans.inputs import read_usable_history
from ticklake.schemas import TICK_SCHEMA
from ticklake.session import configured

STRETCHES = "_stretch, symbol"
BLOCKS = "_block, symbol"
SYMBOL_TIMESTAMP_KEYS = "symbol, timestamp"


def small_task_config(spark, data_dir: str):
    """Temporarily size tasks so that the ticks in ``data_dir`` require two tasks per core."""
    input_bytes = (Path(data_dir) / "raw_ticks.parquet").stat().st_size
    bytes_per_task = input_bytes // (2 * spark.sparkContext.defaultParallelism)
    return configured(spark, {"spark.ticklake.inputBytesPerTask": str(bytes_per_task)})


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_fixed_shuffle_keys(spark, plan, data_dir: str) -> set[str]:
    """Return the keys of each shuffle with a fixed partition count, which AQE cannot coalesce."""
    plan_text = re.sub(r"#\d+L?", "", get_all_physical_plans(spark, plan, data_dir))
    return set(
        re.findall(r"hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", plan_text)
    )


def test_partition_size_stays_bounded_as_input_grows(spark, tmp_path):
    small_dir, large_dir = (
        write_recordings(
            tmp_path / str(count),
            raw_ticks=make_tick_rows(("A", 20 * n, 1.0) for n in range(count)),
        )
        for count in (10_000, 80_000)
    )
    with small_task_config(spark, small_dir):
        small_max_rows, large_max_rows = (
            max_partition_rows(
                compute_prices_per_second(read_usable_history(spark, data_dir))
            )
            for data_dir in (small_dir, large_dir)
        )
    assert large_max_rows < 2 * small_max_rows


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (market.alert_follow_through, {STRETCHES, BLOCKS}),
        (market.latest_tick_per_symbol, {STRETCHES}),
        (market.price_candles, {SYMBOL_TIMESTAMP_KEYS}),
        (market.time_weighted_average, {STRETCHES, BLOCKS}),
        (market.trailing_average_per_tick, {STRETCHES, BLOCKS}),
    ],
)
def test_per_second_aggregation_and_sort_shuffles_scale_with_input(
    spark, awkward, plan, shuffles
):
    with small_task_config(spark, awkward):
        assert get_fixed_shuffle_keys(spark, plan, awkward) == shuffles
        assert_matches_sql(plan(spark, awkward), plan, awkward)


@pytest.mark.parametrize(
    ("plan", "later"),
    [
        (quality.duplicate_tick_impact, [SYMBOL_TIMESTAMP_KEYS]),
        (quality.price_spikes, []),
    ],
)
def test_deduplication_shuffles_scale_with_input(spark, awkward, plan, later):
    with small_task_config(spark, awkward):
        assert get_fixed_shuffle_keys(spark, plan, awkward) == {
            "symbol, timestamp, price_usd",
            *later,
        }
        assert_matches_sql(plan(spark, awkward), plan, awkward)


def test_frozen_price_shuffles_scale_with_input(spark, tmp_path):
    frozen_ticks = [("A", second, 2.0) for second in range(DAY - 600, 3 * DAY + 1, 600)]
    data_dir = write_recordings(
        tmp_path,
        raw_ticks=make_tick_rows(
            [("A", 0, 1.0), *frozen_ticks, ("A", 3 * DAY + 1, 3.0)]
        ),
    )
    expected = [
        ("A", START_EPOCH + DAY - 600, START_EPOCH + 3 * DAY, 2.0, len(frozen_ticks))
    ]
    with small_task_config(spark, data_dir):
        assert get_fixed_shuffle_keys(spark, quality.frozen_price_runs, data_dir) == {
            STRETCHES,
            BLOCKS,
        }
        assert_same_rows(quality.frozen_price_runs(spark, data_dir), expected)


def test_task_writes_ticks_without_buffering_entire_input(spark, tmp_path):
    three_day_rows = make_tick_rows(("A", n % 3 * DAY, 1.0) for n in range(9000))
    (batch,) = table("raw_ticks", three_day_rows).to_batches()

    def yield_batches_and_wait_for_files(_):
        yield from [batch] * 3
        deadline = time.monotonic() + 30
        while len(list(tmp_path.glob("_staged/**/part-*.parquet"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds its ticks back")
            time.sleep(0.05)
        yield batch

    silver = tiered_silver_table(spark, str(tmp_path))
    ticks_df = spark.range(1, numPartitions=1).mapInArrow(
        yield_batches_and_wait_for_files, TICK_SCHEMA
    )
    append_tiered_ticks(silver, ticks_df, "history")
    assert silver.read().count() == 36_000 and len(silver.files()) == 3


def test_task_handles_more_date_partitions_than_concurrent_writers(spark, tmp_path):
    history = [("A", day * DAY + second, 1.0) for second in (0, 1) for day in range(70)]
    silver = tiered_silver_table(spark, str(tmp_path))
    append_tiered_ticks(silver, make_ticks_df(spark, history).coalesce(1), "history")
    assert_same_rows(
        silver.read().select("timestamp"),
        [(START_EPOCH + second,) for _, second, _ in history],
    )
    assert len(silver.files()) == 70
