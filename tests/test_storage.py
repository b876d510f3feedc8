"""Tests for lake tables, batch sinks, JDBC tables and temporary directories."""

import uuid
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_file_mtimes
from tests.faults import (
    simulate_separate_process,
    dying_during_swap,
    fail_first_task_attempt,
)
from ticklake.session import configured
from ticklake.sources.files import Folder
from ticklake.sources.jdbc import JdbcConfig, JdbcBatchSink, JdbcTable
from ticklake.sources.lake import (
    ParquetBatchSink,
    CheckpointMismatchError,
    LakeTable,
    LoadId,
    replace_table,
)
from ticklake.workspace import materialize, make_temp_path, materialize_with_cleanup

SCHEMA = "day string, symbol string, price double"
ROWS = [("a", "X", 1.0), ("a", None, 2.0), (None, "X", 3.0), ("b=/ %:", "X", 4.0)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    lake_table = LakeTable(spark, str(tmp_path), SCHEMA, partition_by="day")
    lake_table.replace(rows)
    return lake_table


@pytest.fixture
def database():
    """Return the config for an in-memory Derby database embedded in the Spark process."""
    return JdbcConfig(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


def with_failing_last_row(rows):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    price = F.col("price")
    return rows.withColumn(
        "price", F.when(price < 4, -price).otherwise(F.raise_error("lost"))
    )


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    with pytest.raises(Exception, match="lost"):
        table.replace(with_failing_last_row(rows))
    assert_same_rows(spark.read.parquet(table.path).select(rows.columns), ROWS)


def test_task_retries_do_not_duplicate_rows(table, rows):
    table.replace(fail_first_task_attempt(rows))
    assert_same_rows(table.read(), ROWS)


def test_replace_archives_files_from_previous_run(spark, table, rows, tmp_path):
    previous_files = {file.name for file in get_file_mtimes(tmp_path)}
    with simulate_separate_process():
        table.replace(rows.filter("price = 1"))
    assert_same_rows(spark.read.parquet(table.path), [("X", 1.0, "a")])
    assert {
        file.stem for file in get_file_mtimes(tmp_path / "_replaced", "**/*.replaced")
    } == previous_files
    assert not previous_files & {file.name for file in get_file_mtimes(tmp_path)}


def test_next_run_completes_interrupted_swap(spark, table, rows):
    with dying_during_swap():
        table.replace(rows.filter("price > 2"), LoadId("monday"))
    with simulate_separate_process():
        assert table.holds(LoadId("monday"))
    assert_same_rows(
        spark.read.parquet(table.path).select("day", "symbol", "price"), ROWS[2:]
    )


def test_replace_table_rejects_output_path_containing_input(spark, table):
    with pytest.raises(ValueError, match="would replace the input"):
        replace_table(spark.read.parquet(f"{table.path}/day=a"), table.path)
    assert_same_rows(table.read(), ROWS)


def test_repeated_upserts_leave_no_stale_files(spark, table, rows, tmp_path):
    for price in range(20):
        table.upsert(rows.withColumn("price", F.lit(price)), ["day", "symbol"])
    assert_same_rows(
        spark.read.parquet(table.path).select("price"), [(19.0,)] * len(ROWS)
    )
    assert len(get_file_mtimes(tmp_path)) == 3


def test_upsert_matches_null_keys_and_preserves_other_partitions(
    spark, table, tmp_path
):
    original_mtimes = get_file_mtimes(tmp_path / "day=a")
    updates = [(None, "X", 30.0), (None, None, 5.0), ("b=/ %:", "X", 40.0)]
    table.upsert(spark.createDataFrame(updates, SCHEMA), ["day", "symbol"])
    assert_same_rows(table.read(), ROWS[:2] + updates)
    assert get_file_mtimes(tmp_path / "day=a") == original_mtimes


def test_replace_partitions_clears_partition_with_no_new_rows(table, rows):
    table.replace_partitions(rows.filter("price = 1"), ["a", None])
    assert_same_rows(table.read(), [ROWS[0], ROWS[3]])


def test_table_appends_each_batch_only_once(table, rows):
    for batch_id in (0, 1, 1):
        table.append_batch(rows, batch_id)
    with pytest.raises(CheckpointMismatchError):
        table.append_batch(rows, 0)
    assert_same_rows(table.read(), ROWS * 3)


def test_parquet_sink_rejects_batch_id_reset(spark, tmp_path, rows):
    sink = ParquetBatchSink(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1):
        sink.append_batch(rows, batch_id)
    with pytest.raises(CheckpointMismatchError):
        sink.append_batch(rows.limit(0), 0)
    assert sink.read().count() == 2 * len(ROWS)


def test_parquet_sink_reads_last_successful_batch_attempt(spark, tmp_path, rows):
    sink = ParquetBatchSink(spark, str(tmp_path), SCHEMA)
    assert sink.read().isEmpty()
    sink.append_batch(rows.limit(1), 7)
    sink.append_batch(rows, 7)
    with pytest.raises(Exception, match="lost"):
        sink.append_batch(with_failing_last_row(rows), 7)
    assert_same_rows(sink.read(), [(7, *row) for row in ROWS])


def test_jdbc_table_is_replaced_only_if_input_evaluates_successfully(
    spark, database, rows
):
    table = JdbcTable(spark, database, "summary")
    table.replace(rows.withColumn("price", F.lit(0.0)))
    table.replace(rows)
    with pytest.raises(Exception, match="lost"):
        table.replace(with_failing_last_row(rows))
    assert_same_rows(database.read(spark, "summary"), ROWS)


def test_jdbc_table_is_rewritten_after_duplicate_task_commit(spark, database, rows):
    original_write = JdbcConfig.write
    pending_duplicates = [rows.limit(1)]

    def write_with_duplicate(self, rows, table, mode):
        original_write(self, rows, table, mode)
        if pending_duplicates:
            original_write(self, pending_duplicates.pop(), table, "append")

    with mock.patch.object(JdbcConfig, "write", write_with_duplicate):
        JdbcTable(spark, database, "summary").replace(rows)
    assert_same_rows(database.read(spark, "summary"), ROWS)


def test_jdbc_sink_deduplicates_redelivered_batch(spark, database, rows):
    sink = JdbcBatchSink(spark, database, "changelog", ["day", "symbol"])
    for batch_id, rounding_error in [(0, 0.0), (1, 0.0), (1, 1e-13)]:
        sink.append_batch(
            rows.withColumn("price", F.col("price") + rounding_error), batch_id
        )
    assert_same_rows(
        sink.read(), [(batch_id, *row) for batch_id in (0, 1) for row in ROWS]
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    files = materialize(rows, "copy").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_deletes_intermediate_files(spark, rows):
    existing_df = materialize(rows, "earlier")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(existing_df, "step"))
        return intermediate_dfs[0]

    assert_same_rows(
        materialize_with_cleanup(compute, "result").union(existing_df), ROWS * 2
    )
    assert not any(
        Folder(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_outer_cleanup_deletes_nested_results(spark, rows):
    files = []

    def track_files(df):
        files.extend(df.inputFiles())
        return df

    def compute():
        before_df = track_files(materialize(rows, "before"))
        inner_df = track_files(
            materialize_with_cleanup(
                lambda: track_files(materialize(before_df, "step")), "inner"
            )
        )
        return track_files(materialize(inner_df.union(before_df), "after"))

    assert_same_rows(materialize_with_cleanup(compute, "outer"), ROWS * 2)
    assert files and not any(Folder(spark, file).exists() for file in files)


def test_temp_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_temp_path(mock_spark, "work")


def test_session_config_is_restored_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(InterruptedError), configured(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise InterruptedError
    assert spark.conf.getAll == original_conf
