"""Tests for how operators split large groups, using low limits to force splits on small data."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from ticklake.operators.bars import compute_hourly_returns
from ticklake.operators.clipping import compute_clipped_summary
from ticklake.operators.components import connected_components
from ticklake.operators.correlation import compute_pairwise_correlations
from ticklake.operators.medians import compute_lower_medians
from ticklake.operators.offsets import find_offset_gaps
from ticklake.operators.resample import asof_join
from ticklake.operators.runs import find_runs
from ticklake.operators.timeline import Timeline
from ticklake.plans import market
from ticklake.plans.inputs import read_history_closes, read_usable_history
from ticklake.streaming.thinning import deduplicate_within_partitions

SHORT_BLOCK_TIMELINE = Timeline("at", block_length=7)


def generate_random_series(seed: int) -> dict[str, list[tuple[int, float]]]:
    """Return (position, value) series: dense, sparse (skipping many blocks) and single-row."""
    rng = random.Random(seed)
    return {
        symbol: [
            (position, rng.choice([1.0, 1.0, 1.0, 2.0, 5.0]))
            for position in sorted(rng.sample(range(-50, 150), count))
        ]
        for symbol, count in {"dense": 170, "sparse": 12, "single": 1}.items()
    }


SERIES = generate_random_series(0)


def make_series_df(spark, series=SERIES):
    rows = [(symbol, *point) for symbol, points in series.items() for point in points]
    return spark.createDataFrame(rows, "symbol string, at bigint, value double")


def expected_running_aggregate(agg_func) -> list[tuple]:
    """Return each SERIES row with ``agg_func`` of its symbol's values up to and including it."""
    return [
        (symbol, *point, agg_func([value for _, value in points[: index + 1]]))
        for symbol, points in SERIES.items()
        for index, point in enumerate(points)
    ]


def test_previous_values_carry_across_empty_blocks(spark):
    expected = expected_running_aggregate(
        lambda values: values[-2] if len(values) > 1 else None
    )
    assert_same_rows(
        SHORT_BLOCK_TIMELINE.with_previous(make_series_df(spark), previous="value"),
        expected,
    )


def test_running_totals_carry_across_blocks(spark):
    expected = expected_running_aggregate(lambda values: sum(values[:-1]) or None)
    totals_df = SHORT_BLOCK_TIMELINE.with_earlier(
        make_series_df(spark), total=(F.sum, F.col("value"))
    )
    assert_same_rows(totals_df, expected)


def test_trailing_window_spans_multiple_blocks(spark):
    recent_df = SHORT_BLOCK_TIMELINE.with_recent(
        make_series_df(spark), "value", 9, "recent"
    )
    assert_same_rows(recent_df, expected_running_aggregate(lambda values: values[-9:]))


def test_decayed_sums_do_not_reset_at_block_boundaries(spark):
    expected = expected_running_aggregate(
        lambda values: sum(v * 0.9**lag for lag, v in enumerate(values[::-1]))
    )
    decayed_df = SHORT_BLOCK_TIMELINE.with_decayed_sums(
        make_series_df(spark), decayed=(F.col("value"), 0.9)
    )
    assert_same_rows(decayed_df, expected)


@pytest.mark.parametrize("tolerance", [0, 3, 20])
def test_asof_join_matches_within_tolerance(spark, tolerance):
    right_series = generate_random_series(1)
    expected = [
        (
            symbol,
            position,
            max(
                (t for t, _ in right_series[symbol] if 0 <= position - t <= tolerance),
                default=None,
            ),
        )
        for symbol, points in SERIES.items()
        for position, _ in points
    ]
    joined_df = asof_join(
        make_series_df(spark),
        make_series_df(spark, right_series),
        SHORT_BLOCK_TIMELINE,
        tolerance,
    )
    assert_same_rows(
        joined_df.select("symbol", "at", F.col("match.at").alias("offer")), expected
    )


@pytest.mark.parametrize("min_rows", [1, 4])
def test_runs_are_merged_across_blocks(spark, min_rows):
    expected = []
    for symbol, points in SERIES.items():
        for value, run in itertools.groupby(points, key=lambda point: point[1]):
            positions = [position for position, _ in run]
            expected.append(
                (symbol, value, positions[0], positions[-1], len(positions))
            )
    runs_df = find_runs(make_series_df(spark), SHORT_BLOCK_TIMELINE, "value", min_rows)
    assert_same_rows(runs_df, [run for run in expected if run[-1] >= min_rows])


def test_medians_are_exact_when_bins_are_subdivided(spark):
    rng = random.Random(2)
    groups = {
        "narrow": [1 + rng.random() * 1e-9 for _ in range(300)] + [1.0004],
        "wide": [10 ** rng.uniform(-9, 9) for _ in range(100)],
        "stuck": [3.0] * 50,
    }
    rows = [
        (name, *row) for name, values in groups.items() for row in enumerate(values)
    ]
    with_duplicates_df = spark.createDataFrame(
        rows + rows[:40], "name string, id int, value double"
    )
    expected = [
        (name, len(values), statistics.median_low(values))
        for name, values in groups.items()
    ]
    medians_df = compute_lower_medians(
        with_duplicates_df.distinct(), ["name"], "value", rows_per_task=5
    )
    assert_same_rows(medians_df, expected, tolerance=0)


def test_clipping_across_tasks_matches_reference_sql(spark, awkward):
    clipped_df = compute_clipped_summary(
        read_usable_history(spark, awkward), prices_per_task=50
    )
    assert_matches_sql(clipped_df, market.clipped_daily_summary, awkward)


def test_correlations_are_independent_of_tile_size(spark, awkward):
    returns_df = compute_hourly_returns(read_history_closes(spark, awkward, 3600))
    correlations_df = compute_pairwise_correlations(returns_df, 8, tile_symbols=2)
    assert_matches_sql(correlations_df, market.return_correlations, awkward)


def test_long_path_graph_forms_single_component(spark):
    path_nodes = random.Random(3).sample(range(60), 60)
    edges = [*itertools.pairwise(path_nodes), (100, 101)]
    edges += [(neighbour, node) for node, neighbour in edges]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    assert dict(collect_rows(components_df)) == {
        **dict.fromkeys(path_nodes, 0),
        100: 100,
        101: 100,
    }


def test_offset_gaps_are_detected_at_bitmap_word_and_block_boundaries(spark):
    offsets = [*range(3, 63), *range(64, 200), 255, 256, 319, 49_999, 50_001, 10**12]
    lines_df = make_df(
        spark, "bronze_lines", [(f"f{offset}", 0, offset, "") for offset in offsets]
    )
    expected = [
        (0, low + 1, high - 1, high - low - 1, f"f{low}")
        for low, high in itertools.pairwise(offsets)
        if high > low + 1
    ]
    assert_same_rows(find_offset_gaps(lines_df), expected)


def test_deduplication_keeps_one_row_per_partition_for_hot_key(spark):
    df = spark.range(60_000, numPartitions=2)
    keyed_df = df.withColumn("key", F.when(F.col("id") > 1, "busy"))
    expected = [(1, None), (29_999, "busy"), (59_999, "busy")]
    assert_same_rows(
        deduplicate_within_partitions(keyed_df, ["key"], order=["id"]), expected
    )
