"""Tests for the properties of Spark's physical plans that determine how the jobs scale."""

import contextlib
import io
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ticklake.operators.cleanse import cleanse_ticks
from ticklake.operators.ingest import decode_ticks, encode_ticks, normalize_frames
from ticklake.operators.summaries import daily_summary
from ticklake.plans import market, quality
from ticklake.session import configured
from ticklake.sources.recordings import RAW_TICKS, TICKER_FRAMES, TOPIC_MESSAGES

PYTHON_OPERATOR_PATTERN = re.compile("EvalPython|InPandas|InArrow")


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_all_physical_plans(spark, plan, data_dir: str) -> str:
    """Return the physical plans of ``plan``'s intermediate writes and final result, in order."""
    physical_plans = []

    def capture_plan_on_write(df: DataFrame) -> DataFrameWriter:
        physical_plans.append(get_physical_plan(df))
        return DataFrameWriter(df)

    # Disable AQE, which only shows shuffle reuse in the plan after execution.
    with (
        configured(spark, {"spark.sql.adaptive.enabled": "false"}),
        mock.patch.object(
            type(spark.range(0)), "write", property(capture_plan_on_write)
        ),
    ):
        physical_plans.append(get_physical_plan(plan(spark, data_dir)))
    return "".join(physical_plans)


def test_messages_are_parsed_once_without_shuffle_or_python_udfs(spark, awkward):
    physical_plan = get_physical_plan(
        cleanse_ticks(decode_ticks(TOPIC_MESSAGES.read(spark, awkward)))
    )
    assert physical_plan.count("from_json(") == 1
    assert "Exchange" not in physical_plan and not PYTHON_OPERATOR_PATTERN.search(
        physical_plan
    )


def test_frames_are_encoded_without_shuffle_or_python_udfs(spark, awkward):
    physical_plan = get_physical_plan(
        encode_ticks(normalize_frames(TICKER_FRAMES.read(spark, awkward)))
    )
    assert "Exchange" not in physical_plan and not PYTHON_OPERATOR_PATTERN.search(
        physical_plan
    )


def test_daily_summary_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, awkward
):
    physical_plan = get_physical_plan(daily_summary(RAW_TICKS.read(spark, awkward)))
    assert (
        "ReadSchema: struct<symbol:string,price_usd:double,ingest_time:string>"
        in physical_plan
    )
    assert (
        physical_plan.count("hashpartitioning") == 1 and "partial_avg" in physical_plan
    )


def test_latest_tick_uses_single_scan_with_filter_pushdown_and_no_join(spark, awkward):
    physical_plan = get_physical_plan(market.latest_tick_per_symbol(spark, awkward))
    (pushed_filters,) = re.findall("PushedFilters: .*", physical_plan)
    assert (
        "IsNotNull(symbol)" in pushed_filters
        and "LessThan(price_usd,Infinity)" in pushed_filters
    )
    assert "Join" not in physical_plan and "ingest_time" not in physical_plan


@pytest.mark.parametrize(
    "plan",
    [market.latest_tick_per_symbol, market.price_candles, market.bollinger_bands],
)
def test_raw_ticks_are_hash_aggregated_before_any_sort(spark, awkward, plan):
    plan_text = get_all_physical_plans(spark, plan, awkward)
    assert plan_text.index(") HashAggregate") < plan_text.index(") Sort")


@pytest.mark.parametrize(
    "plan",
    [
        market.price_change_history,
        market.alert_follow_through,
        market.time_weighted_average,
        market.price_grid_fill,
        market.cross_rates,
        market.max_drawdown,
        market.value_at_risk,
        market.market_index,
        market.trailing_average_per_tick,
        market.rolling_day_breakouts,
        market.bollinger_bands,
        market.moving_average_crossovers,
        market.exponential_averages,
        market.relative_strength_index,
        quality.frozen_price_runs,
        quality.watermark_delay_sizing,
    ],
)
def test_time_series_are_scanned_once_preaggregated_and_windowed_by_block(
    spark, awkward, plan
):
    plan_text = get_all_physical_plans(spark, plan, awkward)
    assert plan_text.count(awkward) == 1
    assert plan_text.index("partial_") < plan_text.index("windowspecdefinition(")
    assert "windowspecdefinition(_block#" in plan_text
    assert not re.search(
        "Cartesian|NestedLoop", plan_text
    ) and not PYTHON_OPERATOR_PATTERN.search(plan_text)


@pytest.mark.parametrize(
    "plan",
    [
        market.price_candles,
        market.summary_rollup,
        market.correlation_groups,
        market.trailing_stop_backtest,
        quality.duplicate_tick_impact,
        quality.ingest_date_drift,
        quality.feed_gaps,
        quality.price_spikes,
    ],
)
def test_multi_level_aggregations_scan_history_once(spark, awkward, plan):
    assert get_all_physical_plans(spark, plan, awkward).count(awkward) == 1
