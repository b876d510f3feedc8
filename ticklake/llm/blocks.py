"""Compressed block storage for operators that make several passes over the same documents.

These operators shuffle small keys and then join the results back to the texts. Blocks keep that
join cheap and balanced: they are evenly sized regardless of document skew, they shuffle at under
half the raw text size, and they give each document a stable ``row`` id, even when document ids are
null or duplicated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklake.llm.kernels.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    splitmix64,
    find_runs,
    unpack_binary,
)
from ticklake.workspace import materialize

BLOCK_BYTES = 4 << 20

# A row id packs the input partition id, the block index within it and the position in the block.
_POSITION_BITS = 16
_BLOCK_BITS = 20

# Tuned for a small number of large rows that are already compressed.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(2 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Blocks:
    """Materialized document blocks. A block's id is the ``row`` id of its first document."""

    table: DataFrame
    schema: StructType

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Materialize ``df`` in blocks of about ``block_bytes`` of ``text``, without a shuffle."""

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_index = TaskContext.get().partitionId() << _BLOCK_BITS
            for index, chunk in enumerate(
                rebatch_by_bytes(batches, block_bytes), first_index
            ):
                yield pa.record_batch(
                    {"block": [index << _POSITION_BITS], "rows": [_compress(chunk)]}
                )

        packed_df = df.mapInArrow(pack_blocks, "block long, rows binary")
        return cls(
            materialize(packed_df, "blocks", _LARGE_ROW_WRITE_OPTIONS), df.schema
        )

    def visit(
        self,
        metadata_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with ``metadata_df`` and call ``func(block_id, rows, metadata)`` on each block.

        Metadata is matched on its ``block`` column if present, otherwise by document ``row`` id.
        """
        if "block" not in metadata_df.columns:
            metadata_df = metadata_df.withColumn(
                "block", F.col("row").bitwiseAND(-1 << _POSITION_BITS)
            )

        def apply_to_block(packed: pa.Table, metadata: pa.Table) -> pa.Table:
            return func(
                packed["block"][0].as_py(), _decompress(packed["rows"][0]), metadata
            )

        cogrouped = self.table.groupBy("block").cogroup(metadata_df.groupBy("block"))
        return cogrouped.applyInArrow(apply_to_block, schema)


@dataclass(frozen=True)
class Census:
    """Computes the document frequency of each 64-bit key across all blocks.

    Keys are pre-aggregated per block, so hot keys cause no skew. A key is identified by its bucket
    and 32 more bits. The rare keys that collide are counted together, so a shared key is never
    mistaken for a unique one. Counts have about seven significant digits (float32).
    """

    buckets: int

    @classmethod
    def over(cls, blocks: Blocks) -> "Census":
        """Create an instance whose buckets each hold about as many keys as two blocks."""
        return cls(blocks.table.count() // 2 + 1)

    def take(
        self,
        blocks: Blocks,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Return, for each block, statistics on its keys that occur in multiple documents.

        ``extract_keys`` returns a block's keys, deduplicated per document, each with a one-byte
        mark for its position in the block. The minimum block and mark define the key's *anchor*.
        """

        def count_block_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
                    yield self._report(block_id, *extract_keys(_decompress(payload)))

        report_schema = (
            "block long, bucket long, keys binary, counts binary, marks binary"
        )
        by_bucket = blocks.table.mapInArrow(count_block_keys, report_schema).groupBy(
            "bucket"
        )
        return by_bucket.applyInArrow(
            _aggregate_bucket_reports, report_schema.replace("marks", "anchors")
        )

    def look_up(self, key_stats: pa.Table, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the indices, counts and anchors of the ``keys`` found in multiple documents."""
        shared_keys, sizes = unpack_binary(key_stats["keys"], np.uint32)
        shared_keys = (
            np.repeat(key_stats["bucket"].to_numpy() << 32, sizes) | shared_keys
        )
        counts, _ = unpack_binary(key_stats["counts"], np.float32)
        anchors, _ = unpack_binary(key_stats["anchors"], np.uint32)
        positions = (
            pc.index_in(self._shorten(keys), pa.array(shared_keys))
            .fill_null(-1)
            .to_numpy()
        )
        shared_indices = np.flatnonzero(positions >= 0)
        return (
            shared_indices,
            counts[positions[shared_indices]],
            anchors[positions[shared_indices]],
        )

    def _shorten(self, keys: np.ndarray) -> np.ndarray:
        bucket = (keys >> 32) * self.buckets >> 32
        return (bucket << 32 | keys & 0xFFFFFFFF).view(np.int64)

    def _report(
        self, block_id: int, keys: np.ndarray, marks: np.ndarray
    ) -> pa.RecordBatch:
        keys = self._shorten(keys)
        order = np.argsort(keys)
        keys = keys[order]
        run_starts, counts = find_runs(keys)
        keys = keys[run_starts]
        bucket_starts, sizes = find_runs(keys >> 32)
        columns = {
            "block": np.full(len(sizes), block_id),
            "bucket": keys[bucket_starts] >> 32,
            "keys": to_binary_array(keys.astype(np.uint32), sizes),
            "counts": to_binary_array(counts.clip(max=0xFFFF).astype(np.uint16), sizes),
            "marks": to_binary_array(
                np.minimum.reduceat(marks[order], run_starts), sizes
            ),
        }
        return pa.record_batch(columns)


def unique_per_document_mask(keys: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a boolean mask that deduplicates keys within each document."""
    pair_hashes = keys ^ splitmix64(doc_indices)
    sorted_hashes = np.sort(pair_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    keep_mask = ~pc.is_in(pair_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    duplicate_indices = np.flatnonzero(~keep_mask)
    keep_mask[
        duplicate_indices[
            np.unique(pair_hashes[duplicate_indices], return_index=True)[1]
        ]
    ] = True
    return keep_mask


def _aggregate_bucket_reports(reports: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return each block's shared keys, counts and anchors."""
    keys, sizes = unpack_binary(reports["keys"], np.uint32)
    counts, _ = unpack_binary(reports["counts"], np.uint16)
    marks, _ = unpack_binary(reports["marks"], np.uint8)
    sorted_pairs = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    indices = sorted_pairs.astype(np.uint32)
    same_key = (sorted_pairs[1:] ^ sorted_pairs[:-1]) >> 32 == 0
    indices = indices[
        np.append(same_key, False) | np.append(False, same_key) | (counts[indices] > 1)
    ]

    block_ids = reports["block"].to_numpy()[
        np.searchsorted(np.cumsum(sizes), indices, "right")
    ]
    run_starts, blocks_per_key = find_runs(keys[indices])
    totals = np.repeat(
        np.add.reduceat(counts[indices].astype(np.int64), run_starts), blocks_per_key
    )
    anchors = np.repeat(
        np.minimum.reduceat(block_ids + marks[indices], run_starts), blocks_per_key
    )
    order = np.argsort(block_ids)
    run_starts, sizes = find_runs(block_ids[order])
    columns = {
        "block": block_ids[order[run_starts]],
        "bucket": np.full(len(sizes), reports["bucket"][0].as_py()),
        "keys": to_binary_array(keys[indices[order]], sizes),
        "counts": to_binary_array(totals[order].astype(np.float32), sizes),
        "anchors": to_binary_array(splitmix64(anchors[order]).astype(np.uint32), sizes),
    }
    return pa.table(columns)


def _compress(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _decompress(payload: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
