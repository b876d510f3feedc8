"""Tables stored as plain Parquet directories, compatible with any Parquet reader.

Spark's overwrite mode deletes existing files before writing new ones, and cannot overwrite a path
the job is reading. This module writes new files to a hidden staging directory and then swaps them
in. Replaced files written by the same run are deleted. Files from earlier runs or other tools are
never deleted: they are archived in the hidden ``_replaced`` directory for the owner to expire.
"""

import json
import re
import uuid
from collections.abc import Collection, Sequence
from posixpath import join, split
from typing import NamedTuple, Protocol
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklake.session import configured
from ticklake.sources.files import Folder, make_run_scoped_name

# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_STREAM_LOAD_NAME = "stream"
_SWAP_MANIFEST_FILE = "_swap.json"

# By default, a task sorts its rows by partition before writing. Keeping one writer open per
# partition avoids the sort. A task that exceeds this limit sorts only its remaining rows.
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_DEFAULT_MAX_FILE_WRITERS = "64"


class CheckpointMismatchError(RuntimeError):
    """Raised when batch IDs restart, which would skip batches or shadow an earlier stream's."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} was written from another checkpoint; use that or a new output"
        )


class ReplaceableTable(Protocol):
    """A table that a batch job overwrites with its full output."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def read(self) -> DataFrame:
        """Read the current rows."""


class BatchSink(Protocol):
    """A sink for the micro-batches of a streaming query."""

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. The last batch may be replayed after a crash."""

    def read(self) -> DataFrame:
        """Read the rows of all batches, without duplicates from replays."""


class LoadId(NamedTuple):
    """An idempotency key used to detect loads that have already been applied.

    An ordered source, such as a stream, uses a fixed ``name`` and an increasing ``number``.
    """

    name: str
    number: int = 0


class LakeTable:
    """A single-writer Parquet table, optionally partitioned by one column.

    A write that fails during staging has no effect. A write that fails during the swap is
    completed by the next job that modifies the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by = partition_by
        self._root = Folder(spark, self.path)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``partitions``."""
        return self._read_paths(
            list(filter(self._root.exists, self._folders(partitions)))
        )

    def recover(self) -> None:
        """Complete any interrupted swap. Jobs that modify the table call this before reading."""
        for path in self._root.find(f"_staged/*/{_SWAP_MANIFEST_FILE}"):
            self._complete(
                path.rpartition("/")[0], **json.loads(self._root.read_text(path))
            )

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the table with ``df``."""
        self.swap(self.stage(df), self.files(), load_id)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection, load_id: LoadId | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, emptying any that have no rows in ``df``."""
        self.swap(self.stage(df), self.files(partitions), load_id)

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> DataFrame:
        """Append ``df`` and return the new rows, read back from storage."""
        return self._read_paths(self.swap(self.stage(df), [], load_id))

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. A replay of the last batch is skipped; older ones are rejected."""
        last_batch_id = self.last_load(_STREAM_LOAD_NAME)
        if last_batch_id is None or batch_id > last_batch_id:
            self.swap(self.stage(df), [], LoadId(_STREAM_LOAD_NAME, batch_id))
        elif batch_id < last_batch_id:
            raise CheckpointMismatchError(self.path)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, matching existing rows on ``keys`` with null-safe equality.

        Only affected partitions are rewritten, so ``keys`` must determine the partition.
        ``df`` is evaluated several times, so it should be cached or materialized.
        """
        self.recover()
        affected = self.partitions_of(df)
        if not affected:
            return
        join_cond = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
        ]
        unmatched_df = (
            self.read(affected).alias("stored").join(df.alias("new"), join_cond, "anti")
        )
        self.replace_partitions(
            self.clustered(unmatched_df.unionByName(df.to(self.schema))), affected
        )

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new hidden staging directory and return its relative path."""
        self.recover()
        for orphaned_dir in self._root.find("_staged/*"):
            self._root.retire(orphaned_dir, "_replaced")
        staging_dir = f"_staged/{make_run_scoped_name(uuid.uuid4().hex)}"
        spark = df.sparkSession
        writer = df.to(self.schema).write
        with configured(
            spark,
            {
                _MAX_FILE_WRITERS_KEY: spark.conf.get(
                    _MAX_FILE_WRITERS_KEY, _DEFAULT_MAX_FILE_WRITERS
                )
            },
        ):
            writer.parquet(f"{self.path}/{staging_dir}", partitionBy=self.partition_by)
        return staging_dir

    def read_staged(self, staging_dir: str) -> DataFrame:
        """Read staged rows that have not yet been committed to the table."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{staging_dir}")

    def swap(
        self, staging_dir: str, old: Collection[str], load_id: LoadId | None = None
    ) -> list[str]:
        """Replace the ``old`` files with the staged files and return the new relative paths."""
        target_paths = {}
        for file in self._root.data_files(staging_dir):
            parent, name = split(file)
            target_paths[file] = join(parent, make_run_scoped_name(name))
        moves, old = dict(target_paths), list(old)
        if load_id:
            self._root.write_text(f"{staging_dir}/_load", "")
            moves["_load"] = (
                f"{_load_marker_folder(load_id.name)}/{make_run_scoped_name(str(load_id.number))}"
            )
            old += [
                marker
                for marker in self._marks(load_id.name)
                if marker != moves["_load"]
            ]
        self._root.write_text(
            f"{staging_dir}/{_SWAP_MANIFEST_FILE}",
            json.dumps({"moves": moves, "old": old}),
        )
        self._complete(staging_dir, moves, old)
        return list(target_paths.values())

    def files(self, partitions: Collection | None = None) -> list[str]:
        """List the table's data files, optionally restricted to ``partitions``."""
        self.recover()
        folders = self._folders(partitions)
        return [
            join(folder, file)
            for folder in folders
            for file in self._root.data_files(folder)
        ]

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to produce fewer, larger files. Spark splits oversized partitions."""
        return df.hint("rebalance", *([self.partition_by] if self.partition_by else []))

    def partitions(self) -> set[str]:
        """Return the values of the existing partition directories as strings."""
        self.recover()
        folders = self._root.find(f"{self.partition_by}=*")
        return {unquote(folder.partition("=")[2]) for folder in folders}

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values that ``df`` would be written to."""
        partition_col = F.col(self.partition_by) if self.partition_by else F.lit(None)
        return [row[0] for row in df.select(partition_col).distinct().collect()]

    def last_load(self, name: str) -> int | None:
        """Return the sequence number of the last applied load with this name, if any."""
        self.recover()
        return max(
            (int(marker.rpartition("-")[2]) for marker in self._marks(name)),
            default=None,
        )

    def holds(self, load_id: LoadId) -> bool:
        """Return whether the load has already been applied."""
        last_applied = self.last_load(load_id.name)
        return last_applied is not None and last_applied >= load_id.number

    def _marks(self, load_name: str) -> list[str]:
        return self._root.find(f"{_load_marker_folder(load_name)}/*")

    def _folders(self, partitions: Collection | None) -> set[str]:
        if partitions is None or self.partition_by is None:
            return {""}
        return {_partition_folder(self.partition_by, value) for value in partitions}

    def _complete(
        self, staging_dir: str, moves: dict[str, str], old: list[str]
    ) -> None:
        """Apply a swap idempotently. New files are moved in first so no rows are ever missing."""
        for source, target in moves.items():
            if not self._root.exists(target):
                self._root.rename(f"{staging_dir}/{source}", target)
        for path in (*old, staging_dir):
            self._root.retire(path, staging_dir.replace("_staged", "_replaced"))

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            null_struct = F.lit(None).cast(self.schema).alias("row")
            return self.spark.range(0).select(null_struct).select("row.*").limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(join(self.path, path) for path in paths)).to(
            self.schema
        )


class ParquetBatchSink:
    """A streaming sink that writes plain Parquet, one ``batch_id`` partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = LakeTable(
            spark, path, f"batch_id bigint, {schema}", partition_by="batch_id"
        )

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Replaying the last batch overwrites it; older ones are rejected."""
        if self._table.holds(LoadId(_STREAM_LOAD_NAME, batch_id + 1)):
            raise CheckpointMismatchError(self._table.path)
        batch_df = df.withColumn("batch_id", F.lit(batch_id))
        self._table.replace_partitions(
            batch_df, [batch_id], LoadId(_STREAM_LOAD_NAME, batch_id)
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` column."""
        return self._table.read()


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    inputs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return its new contents.

    Raises ``ValueError`` if ``path`` contains any of the input files of ``df``. If ``df`` is read
    from a materialized copy, pass its upstream DataFrames as ``inputs`` so they are checked too.
    """
    output = urlsplit(Folder(df.sparkSession, path).address())
    for source in (
        urlsplit(file) for input_df in (df, *inputs) for file in input_df.inputFiles()
    ):
        if source[:2] == output[:2] and f"{source.path}/".startswith(
            f"{output.path.rstrip('/')}/"
        ):
            raise ValueError(
                f"The output {path} would replace the input {source.geturl()}"
            )
    table = LakeTable(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    if partition_by and not table.files():
        # An empty partitioned write produces no files, but readers need one to infer the schema.
        LakeTable(df.sparkSession, path, df.schema).replace(table.read())
    return table.read()


def _load_marker_folder(load_name: str) -> str:
    return f"_loads/of-{quote(load_name, safe='')}"


def _partition_folder(column: str, value) -> str:
    """Return the directory name Spark uses for a partition value."""
    if value in (None, ""):
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    return f"{column}=" + _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )
