"""Deployment settings for the topic, storage, database and webhook, read from the environment."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyspark

from ticklake.functions.prices import DEFAULT_QUOTE_CURRENCY
from ticklake.sources.jdbc import JdbcConfig
from ticklake.sources.topics import FolderTopic, KafkaTopic, Topic
from ticklake.sources.webhook import Webhook

# Prefix for Kafka client properties, e.g. KAFKA_CLIENT_SECURITY_PROTOCOL sets security.protocol.
_KAFKA_CLIENT = "KAFKA_CLIENT_"

_KAFKA_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
_POSTGRES_PACKAGE = "org.postgresql:postgresql:42.7.4"
_S3_PACKAGE = "org.apache.hadoop:hadoop-aws:3.4.2"


class SettingsError(RuntimeError):
    """Raised when a required setting is missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Typed access to environment variables. Empty variables are treated as unset."""

    environment: Mapping[str, str] = field(repr=False)

    def get(self, name: str, default: str = "") -> str:
        """Return the value of ``name`` as a string."""
        return self.environment.get(name) or default

    def number(self, name: str, default: int) -> int:
        """Return the value of ``name`` as a non-negative integer."""
        raw_value = self.get(name, str(default))
        if not raw_value.isdecimal():
            raise SettingsError(f"{name} is {raw_value!r}, but must be a whole number")
        return int(raw_value)

    def amount(self, name: str, default: float) -> float:
        """Return the value of ``name`` as a non-negative float."""
        raw_value = self.get(name, str(default))
        if not raw_value.replace(".", "", 1).isdecimal():
            raise SettingsError(
                f"{name} is {raw_value!r}, but must be a number such as {default}"
            )
        return float(raw_value)

    def require(self, *names: str) -> list[str]:
        """Return the values of ``names``, or raise one error listing all missing variables."""
        missing = [name for name in names if not self.get(name)]
        if missing:
            raise SettingsError(f"Not set: {', '.join(missing)}")
        return [self.get(name) for name in names]

    def path(self, layer: str) -> str:
        """Return a layer's path (e.g. ``SILVER_PATH``), defaulting to ``LAKE_PATH/<layer>``."""
        env_var = f"{layer.upper().replace('-', '_')}_PATH"
        if self.get(env_var):
            return self.get(env_var).rstrip("/")
        if self.get("LAKE_PATH"):
            return f"{self.get('LAKE_PATH').rstrip('/')}/{layer}"
        raise SettingsError(f"Not set: {env_var} or LAKE_PATH")

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.path('checkpoint')}/{job_name}"

    def quote_currency(self) -> str:
        """Return the quote currency, which marks the end of the symbol in a feed name."""
        return self.get("QUOTE_CURRENCY", DEFAULT_QUOTE_CURRENCY)

    def topic(self, starting_offsets: str = "latest") -> Topic:
        """Return the tick topic: file-backed if ``TOPIC_PATH`` is set, otherwise Kafka."""
        if self.get("TOPIC_PATH"):
            return FolderTopic(self.get("TOPIC_PATH"))
        return self.kafka_topic(self.get("KAFKA_TOPIC", "ticks"), starting_offsets)

    def kafka_topic(self, name: str, starting_offsets: str) -> KafkaTopic:
        """Return the named Kafka topic on the configured brokers."""
        (servers,) = self.require("KAFKA_BOOTSTRAP_SERVERS")
        client_properties = {
            env_var.removeprefix(_KAFKA_CLIENT).lower().replace("_", "."): value
            for env_var, value in self.environment.items()
            if env_var.startswith(_KAFKA_CLIENT) and value
        }
        return KafkaTopic(
            servers,
            name,
            self.get("KAFKA_STARTING_OFFSETS", starting_offsets),
            self.number("KAFKA_MESSAGES_PER_BATCH", KafkaTopic.messages_per_batch),
            client_properties,
        )

    def database(self) -> JdbcConfig | None:
        """Return the gold JDBC config, or None if ``GOLD_PATH`` stores gold tables in the lake."""
        if self.get("GOLD_PATH"):
            return None
        if self.get("JDBC_URL"):
            return JdbcConfig(self.get("JDBC_URL"))
        db_name, user, password = self.require(
            "POSTGRES_DB", "POSTGRES_USER", "POSTGRES_PASSWORD"
        )
        host = self.get("POSTGRES_HOST", "postgres")
        port = self.number("POSTGRES_PORT", 5432)
        url = f"jdbc:postgresql://{host}:{port}/{db_name}"
        return JdbcConfig(url, user, password, "org.postgresql.Driver")

    def webhook(self) -> Webhook:
        """Return the alert webhook, which sends nothing if no URL is configured."""
        return Webhook(self.get("WEBHOOK_URL") or self.get("DISCORD_WEBHOOK_URL"))

    def connector_packages(self, *extra_paths: str) -> list[str]:
        """Return the Maven packages a new session needs for the configured services.

        ``SPARK_PACKAGES`` overrides the list. Set it to ``none`` if they are already installed.
        """
        if override := self.get("SPARK_PACKAGES"):
            return (
                []
                if override == "none"
                else [name.strip() for name in override.split(",")]
            )
        required = {
            _KAFKA_PACKAGE: self.get("KAFKA_BOOTSTRAP_SERVERS"),
            _POSTGRES_PACKAGE: self.get("POSTGRES_DB")
            or ":postgresql:" in self.get("JDBC_URL"),
            _S3_PACKAGE: self._uses_object_store(extra_paths),
        }
        return [package for package, is_required in required.items() if is_required]

    def spark_settings(self, *extra_paths: str) -> dict[str, str]:
        """Return the Spark config for S3-compatible storage if any path uses ``s3a://``."""
        if not self._uses_object_store(extra_paths):
            return {}
        access_key, secret_key = self.require("MINIO_ACCESS_KEY", "MINIO_SECRET_KEY")
        endpoint = self.get("MINIO_ENDPOINT", "http://minio:9000")
        options = {
            "endpoint": endpoint,
            "access.key": access_key,
            "secret.key": secret_key,
            "path.style.access": "true",
            "connection.ssl.enabled": str(not endpoint.startswith("http://")).lower(),
        }
        return {f"spark.hadoop.fs.s3a.{name}": value for name, value in options.items()}

    def _uses_object_store(self, extra_paths: tuple[str, ...]) -> bool:
        paths = [
            value for name, value in self.environment.items() if name.endswith("_PATH")
        ]
        return any(path.startswith("s3a://") for path in (*paths, *extra_paths))
