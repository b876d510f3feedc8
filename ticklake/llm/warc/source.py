"""The ``warc`` Spark data source: read and write WARC archives with one row per record."""

import io
import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklake.llm.storage import open_storage
from ticklake.llm.warc import records

# Columns that map directly to WARC headers.
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_HEADER_COLUMNS = {
    "file": "string",
    "offset": "long",
    **dict.fromkeys(HEADER_NAMES, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
}
_BLOCK_COLUMNS = {
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}
COLUMNS = _HEADER_COLUMNS | _BLOCK_COLUMNS

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_NULL_FILTERS = (datasource.IsNull, datasource.IsNotNull, datasource.EqualNullSafe)
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 2 << 10
_MIN_SPLIT_BYTES = 1 << 20


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(COLUMNS), **options
) -> DataFrame:
    """Read records from a ``.warc`` or ``.warc.gz`` file, or recursively from a directory.

    Filters on header columns are evaluated before a record's block is read, and filters on
    ``http_status`` before its payload is decoded. Blocks are read only if ``columns`` includes
    ``http_status``, ``http_headers`` or ``payload``. Missing headers are null, and header names in
    the map columns are lowercased.

    Small files are combined into partitions of up to ``partition_bytes``, and large files are split
    if their records are gzipped individually. A corrupt file fails the read unless ``skip_damaged``
    is set, in which case only the rest of the affected split is skipped.

    Spark keeps one set of pushed filters per loaded table. To read the same archives under two
    different filters within one query, call this function twice.
    """
    register(spark)
    reader = spark.read.format("warc").schema(_build_schema_ddl(columns))
    reader = reader.option("min_partitions", spark.sparkContext.defaultParallelism)
    # An always-true filter prevents Spark from reusing an earlier query's pushed filters.
    return (
        reader.options(**options)
        .load(path)
        .where(F.col("offset") >= 0)
        .select(*columns)
    )


def write_warc(rows: DataFrame, path: str, **options) -> None:
    """Append WARC files to the directory at ``path``, writing one record per row.

    Non-null values of columns in the :func:`read_warc` schema are used; other columns are ignored.
    If ``http_status`` is set, ``payload`` is wrapped in an HTTP response. Files roll over at
    ``file_bytes``, and each record is gzipped individually at ``level`` (0 disables compression).
    Files become visible to readers only after all tasks have succeeded.
    """
    register(rows.sparkSession)
    warc_records = rows.select(*(name for name in rows.columns if name in COLUMNS))
    warc_records.write.format("warc").options(**options).mode("append").save(path)


class WarcDataSource(datasource.DataSource):
    """See :func:`read_warc` and :func:`write_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema_ddl(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only added to; write to a new folder")
        return WarcWriter(self.options)


class _WarcPartition(NamedTuple):
    """A file split covering the records that begin in the byte range ``[start, end)``."""

    path: str
    start: int
    end: int


class WarcReader(datasource.DataSourceReader):
    """Plans input partitions and reads the records that match the pushed filters."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.schema = to_arrow_schema(schema)
        self.path = options["path"]
        self.partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self.min_partitions = int(options.get("min_partitions", 1))
        self.skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self.filters: dict[str, list[datasource.Filter]] = {}

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        for condition in filters:
            predicate = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            is_supported = (
                isinstance(predicate, (*_COMPARISONS, *_NULL_FILTERS))
                and len(predicate.attribute) == 1
            )
            if is_supported and COLUMNS.get(predicate.attribute[0]) in (
                "string",
                "long",
                "int",
            ):
                self.filters.setdefault(predicate.attribute[0], []).append(condition)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        archives = [
            file
            for file in _list_archives(self.path)
            if self._passes({"file": file.path})
        ]
        total_bytes = sum(file.size for file in archives)
        bytes_per_partition = max(
            -(-total_bytes // self.min_partitions), _MIN_SPLIT_BYTES
        )
        target_bytes = min(self.partition_bytes, bytes_per_partition)
        splits = []
        for file in archives:
            step = target_bytes if file.path.endswith(".gz") else max(file.size, 1)
            starts = range(0, file.size, step)
            splits += [
                _WarcPartition(file.path, start, min(start + step, file.size))
                for start in starts
            ]
        groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (split.start - split.end, split)):
            if group_bytes and group_bytes + split.end - split.start > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.end - split.start
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._read_part, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _read_part(self, split: _WarcPartition) -> Iterator[dict]:
        path, start, end = split
        uses_block = not _BLOCK_COLUMNS.keys().isdisjoint(self.schema.names)

        def build_header_row(offset: int, headers: records.Headers) -> dict:
            row = {
                column: headers.get(name.lower())
                for column, name in HEADER_NAMES.items()
            }
            size = int(headers["content-length"])
            return dict(
                row, file=path, offset=offset, content_length=size, headers=headers
            )

        def needs_block(offset: int, headers: records.Headers) -> bool:
            return uses_block and self._passes(build_header_row(offset, headers))

        with open_storage(self.path)[0].open_input_file(path) as file:
            try:
                source = io.BufferedReader(file, 1 << 20)
                first_offset = (
                    records.find_next_member(source, start, end) if start else 0
                )
                if first_offset < end:
                    end = records.find_next_member(source, end, file.size())
                source.seek(first_offset)
                for offset, headers, block in records.scan_records(
                    source, end, needs_block
                ):
                    row = build_header_row(offset, headers)
                    if self._passes(row) and (
                        block is None or self._add_block(row, block)
                    ):
                        yield row
            except records.CorruptArchiveError as error:
                if not self.skip_damaged:
                    raise records.CorruptArchiveError(f"{path}: {error}") from error

    def _add_block(self, row: dict, block: bytes) -> bool:
        """Add the block columns to ``row``, or return false if an HTTP status filter rejects it."""
        status, headers = None, None
        if (row["content_type"] or "").lower().startswith("application/http"):
            status, headers, block = records.parse_http_message(block)
        if not self._passes({"http_status": status}):
            return False
        row.update(http_status=status, http_headers=headers)
        if "payload" in self.schema.names:
            row["payload"] = records.decode_body(block, headers or {})
        return True

    def _passes(self, values: dict) -> bool:
        columns = self.filters.keys() & values.keys()
        return all(
            _evaluate_filter(predicate, values[name])
            for name in columns
            for predicate in self.filters[name]
        )


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files and, on commit, renames those from accepted task attempts."""

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.level = int(options.get("level", 3))
        self.file_bytes = int(options.get("file_bytes", 128 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = open_storage(self.path)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        encoded = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        names = []
        for first_record in encoded:
            names.append(f"{uuid.uuid4().hex}.warc" + (".gz" if self.level else ""))
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                f"{root}/_{names[-1]}", None, 1 << 20
            ) as sink:
                for record in chain([first_record], encoded):
                    sink.write(record)
                    if sink.tell() >= self.file_bytes:
                        break
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = open_storage(self.path)
        filesystem.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = open_storage(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(f"{root}/_{name}")

    def _encode(self, row: dict) -> bytes:
        fields = ((name, row.get(column)) for column, name in HEADER_NAMES.items())
        headers = {name: value for name, value in fields if value is not None}
        block = row.get("payload") or b""
        if row.get("http_status") is not None:
            headers["Content-Type"] = "application/http; msgtype=response"
            block = records.build_http_response(
                row["http_status"], row.get("http_headers") or [], block
            )
        reserved_names = {"content-length", *map(str.lower, headers)}
        for name, value in row.get("headers") or []:
            if value is not None and name.lower() not in reserved_names:
                headers[name] = value
        record = records.serialize_record(headers, block)
        return records.compress(record, self.level) if self.level else record


def _build_schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(
        f"{name} {COLUMNS[name]}" for name in dict.fromkeys([*columns, "offset"])
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = open_storage(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    visible = (
        file
        for file in entries
        if file.is_file and not file.base_name.startswith(("_", "."))
    )
    return [file for file in visible if file.base_name.endswith((".warc", ".warc.gz"))]


def _evaluate_filter(predicate: datasource.Filter, value) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning ``None`` for unknown."""
    match predicate:
        case datasource.Not(child):
            child_result = _evaluate_filter(child, value)
            return None if child_result is None else not child_result
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == predicate.value
    has_null = value is None or predicate.value is None
    return None if has_null else _COMPARISONS[type(predicate)](value, predicate.value)
