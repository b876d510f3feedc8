"""Temporary directories on storage shared by all executors."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ticklake.session import is_local
from ticklake.sources.files import Folder, make_run_scoped_name

# Per-thread stack of temp paths for each active `materialize_with_cleanup` call, innermost last.
_TEMP_PATH_STACKS: dict[int, list[list[str]]] = {}


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticklake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this Spark application's directory under the shared root."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_root(spark)}/ticklake/{app_id}/{make_run_scoped_name(label)}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing a Parquet copy that survives executor loss.

    Spark knows the copy's size when it plans a join. It broadcasts a copy that is within
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles a larger one. ``options`` are passed to
    the Parquet writer.
    """
    spark = rows.sparkSession
    path = make_temp_path(spark, label)
    if scopes := _TEMP_PATH_STACKS.get(threading.get_ident()):
        scopes[-1].append(path)
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    compute_fn: Callable[[], DataFrame],
    label: str,
    materialize_fn: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Materialize the result of ``compute_fn``, then delete its intermediate materializations.

    Calls can be nested: an inner call's result is treated as an intermediate of the outer call.
    """
    scopes = _TEMP_PATH_STACKS.setdefault(threading.get_ident(), [])
    scopes.append([])
    try:
        rows = compute_fn()
    finally:
        temp_paths = scopes.pop()
    result = materialize_fn(rows, label)
    for parent, _, name in (path.rpartition("/") for path in temp_paths):
        Folder(rows.sparkSession, parent).delete_own(name)
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
