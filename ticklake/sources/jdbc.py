"""Gold tables in a SQL database, written and read by the executors in parallel."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.workspace import cached

logger = logging.getLogger(__name__)

_MAX_REPLACE_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC URL, credentials and the maximum number of concurrent connections per job."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 8

    def options(self, table: str) -> dict[str, str]:
        """Return the Spark JDBC options for ``table``."""
        options = {
            "url": self.url,
            "dbtable": table,
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
            "batchsize": "10000",
            "fetchsize": "10000",
            # Truncate instead of dropping the table to preserve its indexes, grants and views.
            "truncate": "true",
            "reWriteBatchedInserts": (
                "true" if self.url.startswith("jdbc:postgresql:") else None
            ),
        }
        return {name: value for name, value in options.items() if value is not None}

    def read(self, spark: SparkSession, table: str, **options: str | int) -> DataFrame:
        """Read ``table``, passing any extra ``options`` to Spark's JDBC source."""
        return (
            spark.read.format("jdbc").options(**self.options(table), **options).load()
        )

    def total(self, spark: SparkSession, table: str, agg_expr: str) -> int | None:
        """Push a SQL aggregate over ``table`` down to the database and return the result."""
        return self.read(spark, f"(SELECT {agg_expr} n FROM {table}) t").first()[0]

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        """Write ``df`` to ``table`` using the given Spark save mode."""
        # Repartition to cap the number of connections without reducing upstream parallelism.
        # Exclude doubles from the partition key: floating-point sums can differ when recomputed.
        partition_cols = [name for name, dtype in df.dtypes if dtype != "double"]
        repartitioned_df = df.repartition(self.connections, *partition_cols)
        repartitioned_df.write.format("jdbc").options(**self.options(table)).mode(
            mode
        ).save()


@dataclass(frozen=True)
class JdbcTable:
    """A database table that stores the full output of a batch job."""

    spark: SparkSession
    database: JdbcConfig
    name: str

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        self.database.write(self.spark.createDataFrame([], schema), self.name, "ignore")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, keeping existing rows until ``df`` is materialized.

        If an executor is lost just after committing, Spark retries the task and inserts duplicates.
        The row count is therefore validated after each write, which is retried on a mismatch.
        """
        with cached(df):
            expected = df.count()
            for _ in range(_MAX_REPLACE_ATTEMPTS):
                self.database.write(df, self.name, "overwrite")
                actual = self.database.total(self.spark, self.name, "count(*)")
                if actual == expected:
                    return
                logger.warning(
                    "%s holds %d rows in place of %d", self.name, actual, expected
                )
        raise RuntimeError(
            f"{self.name} could not be replaced; is another job writing to it?"
        )

    def read(self) -> DataFrame:
        """Read all rows from the table."""
        return self.database.read(self.spark, self.name)


@dataclass(frozen=True)
class JdbcBatchSink:
    """An append-only JDBC streaming sink. Rows must be unique by ``keys`` within a micro-batch."""

    spark: SparkSession
    database: JdbcConfig
    name: str
    keys: Sequence[str]

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch with its ``batch_id``, which identifies the latest row per key."""
        batch_df = df.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
        self.database.write(batch_df, self.name, "append")

    def read(self) -> DataFrame:
        """Read all rows, dropping duplicates caused by task or batch retries."""
        last_batch_id = self.database.total(self.spark, self.name, 'max("batch_id")')
        df = self.database.read(
            self.spark,
            self.name,
            partitionColumn="batch_id",
            lowerBound=0,
            upperBound=(last_batch_id or 0) + 1,
            numPartitions=self.database.connections,
        )
        return df.dropDuplicates(["batch_id", *self.keys])
