"""Repartitioning that scales the partition count with the input size.

Spark coalesces shuffle partitions by compressed size. A tick takes about ten bytes compressed but
about a hundred in each hash table or sort, so coalesced tasks can need gigabytes of memory. A
shuffle with an explicit partition count is not coalesced.
"""

from pyspark.sql import DataFrame

_BYTES_PER_TASK_KEY = "spark.ticklake.inputBytesPerTask"

# About half a million ticks in Parquet.
_DEFAULT_BYTES_PER_TASK = 4 << 20

# Beyond this, shuffle blocks get tiny. Only a higher `spark.sql.shuffle.partitions` raises the cap.
_MAX_TASKS = 20_000

_UNKNOWN_SIZE = 2**63 - 1


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for an aggregation or window, targeting a fixed input size per task.

    Return ``df`` unchanged if one task per core is enough or the input size is unknown.
    """
    spark = df.sparkSession
    bytes_per_task = int(
        spark.conf.get(_BYTES_PER_TASK_KEY, str(_DEFAULT_BYTES_PER_TASK))
    )
    max_partitions = max(
        _MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_partitions = min(
        _estimate_input_bytes(df) // bytes_per_task + 1, max_partitions
    )
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(num_partitions, *keys)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest source table of ``df``, based on Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)
