"""Shard a corpus so that a per-shard index finds every cross-document duplicate.

A *window* is a fixed number of consecutive units (bytes or words) of a document. Each window selects
one shorter n-gram inside it by content alone (its *minimiser*), so equal windows share a minimiser.

1. Compute the document frequency of each minimiser. A window whose minimiser is unique to its
   document cannot be a duplicate, which filters out most of a corpus.
2. Partition the remaining windows by *route*, a key derived from the minimiser's anchor (the first
   page of text that contains it), so equal windows are co-located. Adjacent windows usually share an
   anchor and are merged into one *passage*, so a copied page is shuffled once, not once per window.
3. The caller's index flags windows that also occur in a document with a smaller id in the same shard.
4. High-frequency minimisers are salted across several shards. Each shard's first occurrences are then
   reprocessed, using the whole window as the n-gram, until all equal windows have been compared.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.blocks import BLOCK_BYTES, Blocks, Census, unique_per_document_mask
from ticklake.llm.frames import store
from ticklake.llm.kernels.arrays import (
    rebatch_by_bytes,
    sliding_uint64,
    splitmix64,
    find_runs,
)

_MAX_ID = np.iinfo(np.int64).max
_PAGES_PER_BLOCK = 256
_STRIDE = 1 << 15
# A route is split across chunks only once it reaches this multiple of the chunk size.
_MAX_ROUTE_LENGTH = 4
_PASSAGE_SCHEMA = (
    "row long, doc_id long, start long, text binary, route long, spread boolean"
)
_MATCH_SCHEMA = "row long, doc_id long, start long, end long, text binary"


class Units(NamedTuple):
    """Texts encoded as integer ``symbols``, with per-text ``offsets``.

    ``bounds`` maps symbol ranges to byte ranges in ``data``.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    bounds: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the text of each symbol range."""
        byte_ranges = zip(*(bound.tolist() for bound in self.bounds(starts, ends)))
        return pa.array(
            [self.data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
        )

    def window_starts(self, window: int) -> np.ndarray:
        """Return a mask of the symbols that start a full window within their own text."""
        sizes = np.diff(self.offsets)
        window_counts = np.maximum(sizes - window + 1, 0)
        run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
        return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


@dataclass(frozen=True)
class RepeatSearch:
    """A sharded search for duplicate windows.

    ``split`` tokenizes texts into units. ``find`` is the per-shard index. It receives a shard as
    chunks of about ``part_bytes`` with ``doc_id``, ``text`` and ``divided`` (whether the passage's
    route spans multiple chunks). It yields each passage once, with a mask of the units that start a
    window also found in a passage with a smaller id. A shard receives each n-gram from at most
    about ``fan_in`` documents, and is closed once it reaches ``shard_bytes``.
    """

    split: Callable[[pa.ChunkedArray], Units]
    find: Callable[[Iterator[pa.Table]], Iterator[tuple[pa.Table, np.ndarray]]]
    window: int
    gram: int
    fan_in: int
    shard_bytes: int
    part_bytes: int

    def __post_init__(self):
        if not 2 <= self.window <= _STRIDE // 2:
            raise ValueError(f"A window must be from 2 to {_STRIDE // 2} long")

    def spans(self, blocks: Blocks) -> DataFrame:
        """Return possibly overlapping spans (``row``, ``start``, ``end``) covering all duplicates."""
        search = self
        span_dfs = []
        prev_pending_count = None
        while True:
            matches_df = store(search._pass(blocks), "repeats")
            span_dfs.append(
                matches_df.filter(F.isnull("text")).select("row", "start", "end")
            )
            pending_df = matches_df.filter(F.isnotnull("text")).drop("end")
            pending_count = pending_df.count()
            if not pending_count:
                return reduce(DataFrame.union, span_dfs)
            # Rows with the same id are not deduplicated against each other, so they need larger shards.
            stalled = (
                prev_pending_count is not None
                and 2 * pending_count > prev_pending_count
            )
            fan_in = search.fan_in * (32 if stalled else 1)
            search = replace(search, gram=self.window, fan_in=fan_in)
            blocks = Blocks.of(pending_df, BLOCK_BYTES // 8)
            prev_pending_count = pending_count

    def _pass(self, blocks: Blocks) -> DataFrame:
        census = Census.over(blocks)

        def extract_passages(
            block_id: int, rows: pa.Table, ngram_stats: pa.Table
        ) -> pa.Table:
            return self._passages(census, block_id, rows, ngram_stats)

        def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_shards(batches, self.shard_bytes, self.part_bytes):
                for chunk, is_duplicate in self.find(shard):
                    yield from self._findings(chunk, is_duplicate)

        passages_df = blocks.visit(
            census.take(blocks, self._keys), extract_passages, _PASSAGE_SCHEMA
        )
        partitioned_df = passages_df.repartition("route").sortWithinPartitions("route")
        return partitioned_df.mapInArrow(find_matches, _MATCH_SCHEMA)

    def _segments(self, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, size and n-gram hash of each run of windows sharing a minimiser."""
        minimisers = _find_minimisers(units.symbols, self.window, self.gram)
        minimisers[~units.window_starts(self.window)] = -1
        starts, sizes = find_runs(minimisers)
        is_valid = minimisers[starts] >= 0
        starts, sizes = starts[is_valid], sizes[is_valid]
        return (
            starts,
            sizes,
            _hash_ngrams(units.symbols, minimisers[starts].astype(np.int64), self.gram),
        )

    def _keys(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        units = self.split(rows["text"])
        starts, _, keys = self._segments(units)
        unique_mask = unique_per_document_mask(keys, units.owners(starts))
        pages = starts[unique_mask] * _PAGES_PER_BLOCK // max(len(units.symbols), 1)
        return keys[unique_mask], pages.astype(np.uint8)

    def _passages(
        self, census: Census, block_id: int, rows: pa.Table, ngram_stats: pa.Table
    ) -> pa.Table:
        if "row" not in rows.column_names:
            rows = rows.append_column("row", pa.array(block_id + np.arange(len(rows))))
            rows = rows.append_column("start", pa.array(np.zeros(len(rows), np.int64)))
        units = self.split(rows["text"])
        starts, sizes, keys = self._segments(units)
        shared, doc_counts, anchors = census.look_up(ngram_stats, keys)
        starts, sizes = starts[shared], sizes[shared]
        row_indices = units.owners(starts)

        # Round up to a power of two so that adjacent n-grams with similar counts get the same route.
        salt_buckets = np.exp2(
            np.ceil(np.log2(np.maximum(doc_counts / self.fan_in, 1)))
        ).astype(np.uint64)
        routes = (
            splitmix64(anchors) + splitmix64(block_id + row_indices) % salt_buckets
        ).view(np.int64)
        skipped = starts + sizes - np.cumsum(sizes)
        run_starts, run_lengths = find_runs(routes, salt_buckets > 1, skipped)
        ends = (starts + sizes)[run_starts + run_lengths - 1] + self.window - 1
        starts = starts[run_starts]
        row_indices = row_indices[run_starts]
        columns = {
            "row": rows["row"].take(row_indices),
            "doc_id": rows["doc_id"].fill_null(_MAX_ID).take(row_indices),
            "start": rows["start"].to_numpy()[row_indices]
            + starts
            - units.offsets[row_indices],
            "text": units.excerpts(starts, ends),
            "route": routes[run_starts],
            "spread": salt_buckets[run_starts] > 1,
        }
        return pa.table(columns)

    def _findings(
        self, chunk: pa.Table, is_duplicate: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans with null text, then spans pending another pass with their text."""
        units = self.split(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        is_salted = np.repeat(chunk["spread"].to_numpy(), np.diff(units.offsets))
        is_pending = is_salted & ~is_duplicate & units.window_starts(self.window)
        for mask in (is_duplicate, is_pending):
            boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
            starts = boundaries[::2]
            ends = boundaries[1::2] + self.window - 1
            row_indices = units.owners(starts)
            shift = chunk["start"].to_numpy()[row_indices] - units.offsets[row_indices]
            null_texts = pa.nulls(len(starts), pa.binary())
            columns = {
                "row": chunk["row"].to_numpy()[row_indices],
                "doc_id": doc_ids[row_indices],
                "start": starts + shift,
                "end": ends + shift,
                "text": (
                    null_texts if mask is is_duplicate else units.excerpts(starts, ends)
                ),
            }
            yield pa.record_batch(columns)


def choose_ngram_size(window: int) -> int:
    """Return an n-gram size long enough to be rare but short enough for many adjacent windows to share."""
    return window - 9 * window // 25


def deduplicate_passages(
    texts: pa.ChunkedArray, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, the minimum document id of each, and each row's dictionary index."""
    encoded = texts.combine_chunks().dictionary_encode()
    indices = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_ID)
    np.minimum.at(min_doc_ids, indices, doc_ids)
    return encoded.dictionary, min_doc_ids, indices


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int, chunk_bytes: int
) -> Iterator[Iterator[pa.Table]]:
    """Group route-sorted passages into shards of whole routes, each an iterator of chunks."""
    chunks = _iter_chunks(batches, chunk_bytes)

    def read_shard(first_chunk: tuple[pa.Table, bool]) -> Iterator[pa.Table]:
        for count, (chunk, route_continues) in enumerate(
            chain([first_chunk], chunks), 1
        ):
            yield chunk
            if count * chunk_bytes >= shard_bytes and not route_continues:
                return

    return map(read_shard, chunks)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Yield each chunk of about ``chunk_bytes`` and whether its last route continues in the next."""
    buffer: list[pa.Table] = []
    prev_route: list[int] = []

    def flush(next_route: list[int]) -> tuple[pa.Table, bool]:
        chunk = pa.concat_tables(buffer)
        chunk_routes = chunk["route"].to_numpy()
        is_split = pa.array(
            np.isin(chunk_routes, np.array(prev_route + next_route, np.int64))
        )
        buffer.clear()
        prev_route[:] = chunk_routes[-1:].tolist()
        return chunk.append_column("divided", is_split), prev_route == next_route

    for rows in rebatch_by_bytes(batches, chunk_bytes):
        routes = rows["route"].to_numpy()
        last_route_start = np.searchsorted(routes, routes[-1])
        if last_route_start and rows.nbytes >= chunk_bytes:
            buffer.append(rows.slice(0, last_route_start))
            yield flush(routes[-1:].tolist())
            rows = rows.slice(last_route_start)
        elif sum(table.nbytes for table in buffer) >= _MAX_ROUTE_LENGTH * chunk_bytes:
            yield flush(routes[:1].tolist())
        buffer.append(rows)
    if buffer:
        yield flush([])


def _find_minimisers(symbols: np.ndarray, window: int, ngram_size: int) -> np.ndarray:
    """Return, for each window, the start of the n-gram whose leading bytes have the lowest hash."""
    num_ngrams = window - ngram_size + 1
    view = sliding_uint64(symbols)[:: symbols.itemsize]
    unused_bits = 8 * max(8 - ngram_size * symbols.itemsize, 0)
    minimisers = np.zeros(len(symbols), np.int32)
    positions = np.arange(2 * _STRIDE, dtype=np.uint32)
    for start in range(0, len(symbols) - window + 1, _STRIDE):
        chunk = view[start : min(start + _STRIDE + num_ngrams - 1, len(symbols))]
        hashes = chunk * np.uint64((0x9E3779B97F4A7C15 << unused_bits) % (1 << 64))
        # Pack the hash in the high half and the position in the low half, so one minimum gives both.
        min_keys = (hashes >> 32).astype(np.uint32) & 0xFFFF0000 | positions[
            : len(chunk)
        ]
        covered = 1
        while covered < num_ngrams:
            step = min(covered, num_ngrams - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        minimisers[start : start + len(min_keys)] = (min_keys & 0xFFFF) + start
    return minimisers


def _hash_ngrams(
    symbols: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    view = sliding_uint64(symbols)
    ngram_bytes = ngram_size * symbols.itemsize
    starts, hashes = starts * symbols.itemsize, np.ones(len(starts), np.uint64)
    for offset in range(0, ngram_bytes, 8):
        hashes = splitmix64(
            hashes ^ view[starts + offset] << 8 * max(8 + offset - ngram_bytes, 0)
        )
    return hashes
