"""Salted joins for skewed join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SALT_COLUMN = "_cell"


def compute_salt(spark: SparkSession, spread: str) -> Column:
    """Return a salt: the hash of the ``spread`` column modulo the shuffle partition count."""
    return F.pmod(
        F.xxhash64(spread), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    spread: str,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting ``join_key`` with a hash of the ``spread`` column.

    Rows of ``right`` are replicated only for the salts that occur with their key. ``left`` is
    scanned twice unless ``keys``, which needs the same two columns, is given to replace one scan.
    """
    salt = compute_salt(left.sparkSession, spread)
    replicated = (
        (keys or left)
        .select(join_key, salt.alias(_SALT_COLUMN))
        .distinct()
        .join(right, join_key)
    )
    return (
        left.withColumn(_SALT_COLUMN, salt)
        .join(replicated, [join_key, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )
