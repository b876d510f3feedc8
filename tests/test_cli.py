"""End-to-end tests for every CLI command, using local directories in place of external services."""

import json
import math
import uuid

import pytest

from tests.building import (
    START_EPOCH,
    append_parquet_file,
    make_frame_json,
    datetime_at,
    make_tick_json,
    make_tick_rows,
)
from tests.comparing import assert_same_rows, collect_rows
from ticklake.cli import main
from ticklake.plans.catalog import PLANS
from ticklake.session import configured
from ticklake.sources.jdbc import JdbcConfig
from ticklake.sources.lake import CheckpointMismatchError

# Synthetic (symbol, second, price, arrival) ticks: one is a duplicate and one is two hours late.
TICKS = [
    ("A", 0, 100.0, 0),
    ("A", 0, 100.0, 1),
    ("A", 70, 103.0, 70),
    ("B", 7200, 5.0, 7200),
    ("A", 10, 101.0, 7300),
]


@pytest.fixture
def run(spark, tmp_path):
    """Yield a function that runs CLI commands against a data lake in ``tmp_path``."""
    path_settings = {
        f"{name.upper()}_PATH": str(tmp_path / name) for name in ("topic", "gold")
    }

    def run_command(command: str, **settings: str) -> None:
        main(command.split(), {"LAKE_PATH": str(tmp_path), **path_settings, **settings})

    # Commands modify these configs on the shared SparkSession, so restore them afterwards.
    config_keys = ["spark.sql.session.timeZone", "spark.sql.caseSensitive"]
    with configured(spark, {name: spark.conf.get(name) for name in config_keys}):
        yield run_command


@pytest.fixture
def topic(tmp_path):
    messages = [
        (0, offset, datetime_at(arrival), make_tick_json(*tick).encode())
        for offset, (*tick, arrival) in enumerate(TICKS)
    ]
    append_parquet_file(tmp_path / "topic", "topic_messages", messages)


@pytest.fixture
def stored_ticks(tmp_path):
    append_parquet_file(
        tmp_path / "ticks", "raw_ticks", make_tick_rows(tick[:3] for tick in TICKS)
    )


@pytest.fixture
def row_count(spark, tmp_path):
    """Return a function that counts the rows of a table or log in the lake."""

    def count_rows(name: str) -> int:
        return spark.read.parquet(str(tmp_path / name)).count()

    return count_rows


def test_frames_load_to_database_via_individual_commands_or_chain(
    spark, run, row_count, tmp_path
):
    settings = {"GOLD_PATH": "", "QUOTE_CURRENCY": "eur"}
    settings["JDBC_URL"] = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    steps = ["publish --drain", "land-bronze --drain", "silver", "daily-summary"]
    for price, commands in [("1", steps), ("3", ["chain", "quarantine-frames"])]:
        frames = [make_frame_json("aeur@ticker", 0, price), "not json"]
        append_parquet_file(
            tmp_path / "frames",
            "ticker_frames",
            [(0, datetime_at(0), text) for text in frames],
        )
        for command in commands:
            run(command, **settings)
    summary_df = JdbcConfig(settings["JDBC_URL"]).read(spark, "daily_summary")
    assert_same_rows(summary_df, [("2024-01-01", "A", 3.0, 1.0, 2.0)])
    assert row_count("frame-quarantine") == 2


@pytest.mark.parametrize(
    "command, outputs",
    [
        ("silver-feed", {"live-silver": 3, "set-aside": 1}),
        ("live-summary", {"live-summary": 2}),
        ("latest-prices", {"latest-prices": 2}),
        ("candles", {"candles": 2}),
        ("silences", {"silences": 1}),
        ("threshold-alerts", {"threshold-alerts": 3}),
        ("deviations", {"deviations": 1}),
        ("late-ticks", {"ordered-ticks": 4, "late-ticks": 1}),
    ],
)
def test_streaming_command_drains_topic_to_outputs(
    run, topic, row_count, command, outputs
):
    run(f"{command} --drain")
    assert {name: row_count(name) for name in outputs} == outputs


def test_deviations_drain_evaluates_final_minutes_once(run, row_count, tmp_path):
    for ticks, expected_count in [
        ([(0, 100.0), (60, 103.0)], 1),
        ([(61, 90.0), (900, 1.0)], 2),
    ]:
        messages = [
            (0, ts, datetime_at(ts), make_tick_json("A", ts, price).encode())
            for ts, price in ticks
        ]
        append_parquet_file(tmp_path / "topic", "topic_messages", messages)
        run("deviations --drain")
        assert row_count("deviations") == expected_count


def test_settings_override_streaming_defaults(run, topic, row_count):
    run("threshold-alerts --drain", THRESHOLD_PERCENT="3.5")
    run("silver-feed --drain", RESEND_HORIZON_SECONDS="9000")
    assert (row_count("threshold-alerts"), row_count("live-silver")) == (2, 4)


def test_standalone_consumer_resumes_from_combined_run(run, topic, row_count):
    for command in ("consumers", "moving-average", "alerts"):
        run(f"{command} --drain")
    run("repair-averages")
    assert row_count("alerts") == 4
    assert row_count("gold/moving_average") == row_count("windows") == 11


def test_bronze_and_silver_jobs_write_expected_row_counts(
    run, topic, row_count, tmp_path
):
    outputs = {
        "catch-up": ("bronze", 5),
        "compact": ("bronze", 5),
        "quarantine-lines": ("line-quarantine", 0),
        "merge-silver": ("merged-silver", 4),
        "reload-silver": ("dated-silver", 5),
        "wide-silver": ("silver", 5),
        "backfill-averages": ("average-history", 11),
        "backfill-candles": ("candle-history", 9),
        f"run latest_tick_per_symbol {tmp_path}/silver --output {tmp_path}/latest": (
            "latest",
            2,
        ),
    }
    for command, (name, expected_count) in outputs.items():
        run(command, BRONZE_FORMAT="table")
        assert row_count(name) == expected_count, command


@pytest.mark.parametrize("in_database", [False, True])
def test_nightly_rebuild_reports_changes_from_stored_summary(
    spark, run, tmp_path, in_database
):
    jdbc_settings = {
        "GOLD_PATH": "",
        "JDBC_URL": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
    }
    (tmp_path / "bronze").mkdir()
    for price, change in [
        (1.0, (0, None, 1, 1.0, "added")),
        (3.0, (1, 1.0, 2, 2.0, "restated")),
    ]:
        (tmp_path / "bronze" / f"{price}.json").write_text(
            make_tick_json("A", 0, price)
        )
        run("nightly", **(jdbc_settings if in_database else {}))
        report_df = spark.read.parquet(str(tmp_path / "restatements"))
        assert_same_rows(report_df, [("2024-01-01", "A", *change)])


def test_backtest_overwrites_previous_output_but_never_its_input(
    run, row_count, tmp_path
):
    prices = [
        ("A", second, price) for second, price in enumerate([100.0, 103.0, 104.0])
    ]
    append_parquet_file(tmp_path / "silver", "raw_ticks", make_tick_rows(prices))
    for rise_threshold, expected_count in [("1.02", 1), ("1.01", 1), ("1.5", 0)]:
        run("backtest", BACKTEST_RISE=rise_threshold)
        assert row_count("trades") == expected_count
    with pytest.raises(ValueError, match="would replace the input"):
        run("backtest", TRADES_PATH=str(tmp_path / "silver"))
    with pytest.raises(SystemExit):
        run("backtest", BACKTEST_FALL="2")


def test_landing_rejects_new_checkpoint_to_prevent_data_loss(run, topic, tmp_path):
    run("land-bronze --drain")
    with pytest.raises(CheckpointMismatchError):
        run("land-bronze --drain", CHECKPOINT_PATH=str(tmp_path / "elsewhere"))


def test_daily_summary_handles_wide_silver_columns_differing_by_case(
    run, row_count, tmp_path
):
    (tmp_path / "bronze").mkdir()
    (tmp_path / "bronze" / "ticks.json").write_text(
        make_tick_json("A", 0, 1.0, Symbol="a")
    )
    run("wide-silver")
    run("daily-summary")
    assert row_count("gold/daily_summary") == 1


def test_connector_files_are_imported_once_and_audited(
    spark, run, topic, row_count, tmp_path
):
    partition_dir = tmp_path / "connector" / "topics" / "ticks" / "partition=0"
    partition_dir.mkdir(parents=True)
    lines = [make_tick_json(*tick[:3]) + "\n" for tick in TICKS]
    (partition_dir / "ticks+0+0000000000.json").write_text(lines[0] + lines[1])
    (partition_dir / "ticks+0+0000000003.json").write_text(lines[3])
    for command in ("import-bronze", "import-bronze", "audit-landing", "audit-schema"):
        run(command, BRONZE_FORMAT="table")

    def read_report(name, *columns):
        return spark.read.parquet(f"{tmp_path}/reports/{name}").select(*columns)

    assert row_count("bronze") == 3
    expected_statuses = [("matched", 3), ("not_landed", 2)]
    assert_same_rows(
        read_report("landing-status", "status", "message_count"), expected_statuses
    )
    assert_same_rows(
        read_report("landing-lag", "last_landed_offset", "waiting_messages"), [(3, 1)]
    )
    assert_same_rows(
        read_report("schema-drift", "expected", "file_count"), [(True, 1)] * 4
    )
    ((first_missing, file_before),) = collect_rows(
        read_report("offset-gaps", "first_missing", "file_before")
    )
    assert first_missing == 2 and f"{tmp_path}/bronze" in file_before


def test_arrival_and_feed_audits_write_reports(run, topic, row_count, tmp_path):
    append_parquet_file(
        tmp_path / "feeds",
        "feed_subscriptions",
        [("ausdt@ticker", None), ("cusdt", None)],
    )
    for command in ("land-bronze --drain", "silver", "audit-arrivals", "audit-feed"):
        run(command, SUBSCRIPTIONS_PATH=str(tmp_path / "feeds"))
    expected_counts = {
        "late-shares": 6,
        "resend-shares": 6,
        "gaps": 0,
        "repeats": 2,
        "health": 3,
    }
    assert {
        name: row_count(f"reports/{name}") for name in expected_counts
    } == expected_counts


def test_saved_models_forecast_hour_without_ticks(spark, run, tmp_path):
    end = 120 * 3600
    sine_ticks = [("A", ts, 100 + math.sin(ts / 30_000)) for ts in range(0, end, 1200)]
    append_parquet_file(
        tmp_path / "silver",
        "raw_ticks",
        make_tick_rows([*sine_ticks, ("GONE", 0, 1.0)]),
    )
    for command in ("train", "forecast", "forecast"):
        run(command, MODEL_VERSION="first", FORECAST_TIME=str(START_EPOCH + end + 5))

    metrics = json.loads(
        (tmp_path / "models/first/next-move/held_out.json").read_text()
    )
    assert metrics["model_squared_error"] < metrics["baseline_squared_error"]
    forecast_df = spark.read.parquet(f"{tmp_path}/forecasts").drop("date")
    ((symbol, hour, up_probability, predicted_range),) = collect_rows(forecast_df)
    assert (symbol, hour) == ("A", START_EPOCH + end)
    assert up_probability < 0.5 and 0 < predicted_range < 0.01


def test_jobs_apply_named_load_once(run, stored_ticks, row_count, caplog):
    for command in ("retention", "fold-summary", "fold-summary"):
        run(command, LOAD_NAME="monday", RETENTION_DAYS="0")
    assert (row_count("tiered-silver"), row_count("event-summary")) == (3, 2)
    assert "The load monday was applied before" in caplog.text


def test_job_requiring_offsets_fails_on_topic_without_offsets(
    run, stored_ticks, row_count
):
    run("republish")
    assert row_count("topic") == len(TICKS)
    with pytest.raises(ExceptionGroup) as exc_info:
        run("late-ticks --drain")
    assert exc_info.group_contains(Exception, match="needs message offsets")


@pytest.mark.parametrize(
    "command, settings, problem",
    [
        (
            "daily-summary",
            {"GOLD_PATH": ""},
            "POSTGRES_DB, POSTGRES_USER, POSTGRES_PASSWORD",
        ),
        ("moving-average", {"GOLD_PATH": ""}, "POSTGRES_PASSWORD"),
        ("silver", {"BRONZE_PATH": "s3a://bucket/bronze"}, "MINIO_ACCESS_KEY"),
        ("alerts", {"TOPIC_PATH": ""}, "KAFKA_BOOTSTRAP_SERVERS"),
        ("silver", {"LAKE_PATH": ""}, "SILVER_PATH or LAKE_PATH"),
        ("compact", {}, "BRONZE_FORMAT"),
        ("train", {}, "MODEL_VERSION"),
    ],
)
def test_job_fails_fast_on_missing_setting(
    run, tmp_path, capsys, command, settings, problem
):
    with pytest.raises(SystemExit, match="2"):
        run(command, **settings)
    assert problem in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_plans_command_lists_every_plan_with_summary(capsys):
    main(["plans"], {})
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, summary in lines if summary.endswith(".")] == list(PLANS)


def test_describe_command_prints_details_for_every_plan(capsys):
    for name in PLANS:
        main(["describe", name], {})
        assert "\n\n" in capsys.readouterr().out, name
