"""Tests for settings and the derived connector options. All hosts and secrets are fake."""

from unittest import mock

import pytest

from tests.building import START_EPOCH, datetime_at
from tests.comparing import collect_rows
from ticklake.schemas import MESSAGE_SCHEMA
from ticklake.settings import Settings, SettingsError
from ticklake.sources.topics import KafkaTopic

DATABASE_ENV = {
    "POSTGRES_DB": "gold",
    "POSTGRES_USER": "writer",
    "POSTGRES_PASSWORD": "made-up",
}
OBJECT_STORE_CREDENTIALS = {
    "MINIO_ACCESS_KEY": "made-up-id",
    "MINIO_SECRET_KEY": "made-up-secret",
}


def test_layer_path_defaults_to_lake_subdirectory_unless_overridden():
    settings = Settings(
        {"LAKE_PATH": "/lake/", "LIVE_SILVER_PATH": "/fast/", "BRONZE_PATH": ""}
    )
    assert (settings.path("bronze"), settings.path("live-silver")) == (
        "/lake/bronze",
        "/fast",
    )
    assert settings.checkpoint("alerts") == "/lake/checkpoint/alerts"


def test_object_store_requires_credentials_only_when_used():
    assert Settings({"LAKE_PATH": "/lake"}).spark_settings() == {}
    with pytest.raises(SettingsError, match="MINIO_ACCESS_KEY, MINIO_SECRET_KEY"):
        Settings({"SILVER_PATH": "s3a://bucket/silver"}).spark_settings()


@pytest.mark.parametrize(
    "endpoint, ssl", [("http://store:9000", "false"), ("https://s", "true")]
)
def test_object_store_uses_configured_endpoint_with_path_style_access(endpoint, ssl):
    spark_conf = Settings(
        {**OBJECT_STORE_CREDENTIALS, "MINIO_ENDPOINT": endpoint}
    ).spark_settings("s3a://bucket")
    assert {
        key.removeprefix("spark.hadoop.fs.s3a."): value
        for key, value in spark_conf.items()
    } == {
        "endpoint": endpoint,
        "access.key": "made-up-id",
        "secret.key": "made-up-secret",
        "path.style.access": "true",
        "connection.ssl.enabled": ssl,
    }


def test_database_requires_complete_credentials():
    options = (
        Settings({**DATABASE_ENV, "POSTGRES_HOST": "db"}).database().options("summary")
    )
    assert options["url"] == "jdbc:postgresql://db:5432/gold"
    assert (options["user"], options["password"]) == ("writer", "made-up")
    with pytest.raises(SettingsError, match="Not set: POSTGRES_PASSWORD"):
        Settings({**DATABASE_ENV, "POSTGRES_PASSWORD": ""}).database()


def test_repr_does_not_leak_secrets():
    settings = Settings(
        {**DATABASE_ENV, "WEBHOOK_URL": "https://webhook.invalid/made-up"}
    )
    assert "made-up" not in repr([settings, settings.database(), settings.webhook()])


def test_numeric_settings_reject_non_numeric_values():
    with pytest.raises(SettingsError, match="RETENTION_DAYS is 'week'"):
        Settings({"RETENTION_DAYS": "week"}).number("RETENTION_DAYS", 7)
    with pytest.raises(SettingsError, match="THRESHOLD_PERCENT is '1%'"):
        Settings({"THRESHOLD_PERCENT": "1%"}).amount("THRESHOLD_PERCENT", 1.0)


def test_new_consumer_starts_at_latest_offsets_and_sets_min_partitions():
    topic = Settings(
        {"KAFKA_BOOTSTRAP_SERVERS": "a:1,b:2", "KAFKA_TOPIC": "prices"}
    ).topic()
    assert topic.stream_options(tasks=64) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "prices",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    assert topic.write_options()["topic"] == "prices"


def test_max_offsets_per_trigger_is_set_when_configured():
    topic = Settings(
        {"KAFKA_BOOTSTRAP_SERVERS": "a:1", "KAFKA_MESSAGES_PER_BATCH": "9"}
    ).topic()
    assert topic.stream_options(tasks=1)["maxOffsetsPerTrigger"] == "9"


def test_connector_packages_match_configured_services():
    def get_artifact_ids(**environment: str) -> list[str]:
        return [
            coordinate.split(":")[1]
            for coordinate in Settings(environment).connector_packages()
        ]

    services_env = {
        "KAFKA_BOOTSTRAP_SERVERS": "a:1",
        "LAKE_PATH": "s3a://lake",
        **DATABASE_ENV,
    }
    assert get_artifact_ids(**services_env) == [
        "spark-sql-kafka-0-10_2.13",
        "postgresql",
        "hadoop-aws",
    ]
    assert get_artifact_ids(**services_env, SPARK_PACKAGES="a:b:1, c:d:2") == ["b", "d"]
    assert (
        get_artifact_ids(**services_env, SPARK_PACKAGES="none")
        == get_artifact_ids(LAKE_PATH="/lake")
        == []
    )


def test_kafka_client_properties_apply_to_source_and_sink():
    auth_env = {"KAFKA_CLIENT_SASL_JAAS_CONFIG": "made-up"}
    topic = Settings({"KAFKA_BOOTSTRAP_SERVERS": "a:1", **auth_env}).topic()
    for options in (topic.stream_options(tasks=1), topic.write_options()):
        assert options["kafka.sasl.jaas.config"] == "made-up"
    assert "made-up" not in repr(topic)


def make_mock_connector() -> mock.Mock:
    """Return a mock Spark reader or writer that records how it is configured."""
    connector = mock.Mock()
    connector.format.return_value = connector.options.return_value = connector
    return connector


@pytest.mark.parametrize("method, reader", [("read", "read"), ("stream", "readStream")])
def test_kafka_source_maps_records_to_message_schema(spark, method, reader):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    connector = make_mock_connector()
    connector.load.return_value = spark.createDataFrame(
        [(None, b"{}", 2, 9, datetime_at(0))], schema
    )
    with mock.patch.object(type(spark), reader, connector):
        messages_df = getattr(KafkaTopic("a:1", "prices"), method)(spark)
    connector.format.assert_called_once_with("kafka")
    options = connector.options.call_args.kwargs
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "a:1",
        "prices",
    )
    assert options.get("startingOffsets") == ("latest" if method == "stream" else None)
    assert messages_df.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    assert collect_rows(messages_df) == [(2, 9, START_EPOCH, b"{}")]


@pytest.mark.parametrize(
    "method, writer", [("publish", "write"), ("publisher", "writeStream")]
)
def test_kafka_sink_writes_only_value_column(spark, method, writer):
    messages_df = spark.createDataFrame([("A", b"{}")], "key string, value binary")
    connector = make_mock_connector()
    written_rows = []

    def capture_rows_on_write(df) -> mock.Mock:
        written_rows.extend(collect_rows(df))
        return connector

    with mock.patch.object(type(messages_df), writer, property(capture_rows_on_write)):
        getattr(KafkaTopic("a:1", "prices"), method)(messages_df)
    connector.format.assert_called_once_with("kafka")
    options = {"kafka.bootstrap.servers": "a:1", "kafka.acks": "all", "topic": "prices"}
    connector.options.assert_called_once_with(**options)
    assert written_rows == [(b"{}",)] and connector.save.called == (method == "publish")
