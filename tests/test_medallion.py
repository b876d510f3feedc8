"""Tests for the pipeline from frames to daily summary. All ticks, valid or not, are synthetic."""

from pyspark.sql import functions as F

from tests.building import (
    START_EPOCH,
    append_parquet_file,
    format_time_at,
    make_frame_json,
    make_bronze_lines_df,
    datetime_at,
    make_replay,
    make_tick_json,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.faults import delete_last_commit
from ticklake.jobs import medallion
from ticklake.jobs.quarantine import quarantine_lines
from ticklake.jobs.wide_silver import rebuild_wide_silver
from ticklake.operators.summaries import daily_summary
from ticklake.schemas import FRAME_SCHEMA, TICK_FIELDS
from ticklake.sources.bronze import BronzeFiles, bronze_table
from ticklake.sources.topics import FolderTopic
from ticklake.streaming.ingest import start_landing

VALID_LINES = [
    make_tick_json("A", 10, 100.0),
    make_tick_json("A", 10, 100.0),
    make_tick_json("A", 43200, 400.0),
    make_tick_json("A", 86399, 500.0, ingest_time=format_time_at(86401)),
    make_tick_json("B", 10, 10.0, ingest_time=None),
    make_tick_json("B", 11, 30.0, ingest_time="2024-02-30 00:00:00"),
]
REJECTED_LINES = {
    make_tick_json("C", 10, 0.0): "not_positive",
    make_tick_json("C", 10, -1.0): "not_positive",
    make_tick_json("C", 10, float("nan")): "no_price",
    make_tick_json("C", 10, None): "no_price",
    make_tick_json(None, 10, 5.0): "no_symbol",
    make_tick_json("D", None, 5.0): "no_timestamp",
    "{broken": "not_json",
}
EXPECTED_SUMMARY = [
    ("2024-01-01", "A", 400.0, 100.0, 200.0),
    ("2024-01-02", "A", 500.0, 500.0, 500.0),
    (None, "B", 30.0, 10.0, 20.0),
]


def test_silver_and_summary_rebuilds_are_idempotent(spark, tmp_path):
    gold = medallion.summary_table(spark, f"{tmp_path}/gold")
    for _ in range(2):
        medallion.rebuild_silver(
            make_bronze_lines_df(spark, [*VALID_LINES, *REJECTED_LINES]),
            f"{tmp_path}/silver",
        )
        medallion.publish_daily_summary(spark, f"{tmp_path}/silver", gold)
    silver_df = spark.read.parquet(f"{tmp_path}/silver")
    assert silver_df.columns == [*TICK_FIELDS, "event_time"]
    assert [row[2] == row[4] for row in collect_rows(silver_df)] == [True] * len(
        VALID_LINES
    )
    assert_same_rows(spark.read.parquet(gold.path), EXPECTED_SUMMARY)


def test_reads_layers_written_by_external_tools(spark, tmp_path):
    for partition, lines in enumerate(
        [VALID_LINES[:3], VALID_LINES[3:], REJECTED_LINES]
    ):
        partition_dir = tmp_path / "bronze" / f"partition={partition}"
        partition_dir.mkdir(parents=True)
        (partition_dir / f"ticks+{partition}+0000000000.json").write_text(
            "\n".join(lines)
        )
    for path in (f"{tmp_path}/bronze", f"{tmp_path}/bronze/*/*"):
        silver_df = medallion.rebuild_silver(
            BronzeFiles(spark, path).read(), f"{tmp_path}/silver"
        )
        assert silver_df.count() == len(VALID_LINES)
    silver_df.withColumn("day", F.to_date("event_time")).write.partitionBy(
        "day"
    ).parquet(f"{tmp_path}/plain")
    assert_same_rows(
        daily_summary(medallion.read_silver(spark, f"{tmp_path}/plain")),
        EXPECTED_SUMMARY,
    )


def test_rejected_lines_are_quarantined_with_source_location(spark, tmp_path):
    quarantine_lines(
        make_bronze_lines_df(spark, [*REJECTED_LINES, *VALID_LINES]), str(tmp_path)
    )
    expected = [
        (f"file-{offset // 3}", 0, offset, *case)
        for offset, case in enumerate(REJECTED_LINES.items())
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_extra_field_preserves_mixed_type_values(spark, tmp_path):
    notes = [1, "one", {"deep": [1]}, True, None]
    lines = [make_tick_json("A", ts, 1.0, note=note) for ts, note in enumerate(notes)]
    lines += [make_tick_json("A", 9, -1.0, only_in_dropped=1), '{"only_in_broken": 1']
    non_null_counts = dict(
        collect_rows(
            rebuild_wide_silver(make_bronze_lines_df(spark, lines), str(tmp_path))
        )
    )
    assert (
        non_null_counts["note"],
        non_null_counts["only_in_dropped"],
        len(non_null_counts),
    ) == (4, 0, 7)
    silver_df = medallion.read_silver(spark, str(tmp_path)).select(
        F.col("timestamp") - START_EPOCH, "note"
    )
    assert_same_rows(silver_df, enumerate(["1", "one", '{"deep":[1]}', "true", None]))


def test_rebuild_with_thousands_of_extra_fields_overwrites_existing_silver(
    spark, tmp_path
):
    medallion.rebuild_silver(make_bronze_lines_df(spark, VALID_LINES), str(tmp_path))
    line = make_tick_json(
        "A", 0, 1.0, **{f"key{index}": index for index in range(2001)}
    )
    non_null_counts = collect_rows(
        rebuild_wide_silver(make_bronze_lines_df(spark, [line]), str(tmp_path))
    )
    silver_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(non_null_counts, [(name, 1) for name in silver_df.columns])
    assert (silver_df.count(), len(silver_df.columns)) == (1, 2006)


def land_with_crash_before_commit(spark, bronze, checkpoint) -> list[tuple]:
    """Write two batches to bronze and return the expected rows.

    Simulates a crash after the first batch is written but before its checkpoint commit.
    """
    batches = [[(0, b"same")] * 5, [(1, b"same"), (1, b"other")]]
    replay = make_replay(spark, *batches)
    replay.play(
        lambda messages_df: start_landing(messages_df, bronze, str(checkpoint)),
        batches=1,
    )
    delete_last_commit(checkpoint)
    replay.play(lambda messages_df: start_landing(messages_df, bronze, str(checkpoint)))
    return [(0, value.decode()) for batch in batches for _, value in batch]


def test_bronze_files_store_messages_exactly_once_and_respect_record_limit(
    spark, tmp_path
):
    bronze = BronzeFiles(spark, f"{tmp_path}/bronze", records_per_file=2)
    expected = land_with_crash_before_commit(spark, bronze, tmp_path / "checkpoint")
    partition_dir = tmp_path / "bronze" / "partition=0"
    assert (
        max(len(file.read_text().splitlines()) for file in partition_dir.glob("part-*"))
        <= 2
    )
    (partition_dir / "part-unfinished.txt").write_text("half a li")
    assert_same_rows(bronze.read(), expected)


def test_bronze_table_stores_messages_exactly_once(spark, tmp_path):
    bronze = bronze_table(spark, f"{tmp_path}/bronze")
    expected = land_with_crash_before_commit(spark, bronze, tmp_path / "checkpoint")
    assert_same_rows(bronze.read().select("partition_id", "line"), expected)


def test_pipeline_rerun_does_not_double_count_frames(spark, tmp_path):
    pipeline = medallion.MedallionPipeline(
        topic=FolderTopic(f"{tmp_path}/topic"),
        bronze=BronzeFiles(spark, f"{tmp_path}/bronze"),
        silver_path=f"{tmp_path}/silver",
        gold=medallion.summary_table(spark, f"{tmp_path}/gold"),
        checkpoints=f"{tmp_path}/checkpoints",
    )
    for prices in (["1", "1", "n/a"], ["7"]):
        frames = [
            (0, datetime_at(0), make_frame_json("ausdt@ticker", 0, price))
            for price in prices
        ]
        append_parquet_file(tmp_path / "frames", "ticker_frames", frames)
        pipeline.run(
            spark.readStream.schema(FRAME_SCHEMA).parquet(f"{tmp_path}/frames")
        )
        delete_last_commit(tmp_path / "checkpoints" / "publish")
    assert_same_rows(pipeline.gold.read(), [("2024-01-01", "A", 7.0, 1.0, 3.0)])
