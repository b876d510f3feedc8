"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklake.session import configured
from ticklake.workspace import materialize

CARRIED_COLUMN = "carried"

_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
# Without this, Spark keeps a completed write's shuffle files until the next garbage collection.
_EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def carried(names: Sequence[str]) -> list[Column]:
    """Pack pass-through columns into a struct to avoid name collisions with operator columns."""
    return [F.struct(*map(named, names)).alias(CARRIED_COLUMN)] if names else []


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` as UTF-8 bytes, and ``extra_columns``."""
    text = F.col("text").cast("binary").alias("text")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text, *extra_columns
    )


def with_carried_field(ddl: str, source_schema: StructType) -> StructType:
    """Parse the ``ddl`` schema and append the ``carried`` struct if ``source_schema`` has one."""
    carried_fields = [field for field in source_schema if field.name == CARRIED_COLUMN]
    return StructType([*StructType.fromDDL(ddl), *carried_fields])


def store(rows: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by materializing a compressed copy on shared storage."""
    with configured(rows.sparkSession, _EAGER_SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label, _COMPACT_WRITE_OPTIONS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    totals: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column] = F.sum,
) -> DataFrame:
    """Add ``totals``, aggregated by ``keys``, to each row. Null is treated as a regular key.

    This is a skew-resistant window aggregate. Groups are salted with a hash of ``salt_by`` and
    pre-aggregated, so the window sees one row per salt. Totals are joined back on group and salt.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows.sparkSession)))
    group_key = F.struct(*keys)
    salted_df = rows.withColumns({"_group": group_key, "_cell": salt})
    totals_df = salted_df.groupBy("_group", "_cell").agg(
        *(agg_func(value).alias(name) for name, value in totals.items())
    )
    group_window = Window.partitionBy("_group")
    totals_df = totals_df.withColumns(
        {name: agg_func(name).over(group_window) for name in totals}
    )
    return salted_df.join(totals_df, ["_group", "_cell"]).drop("_group", "_cell")
