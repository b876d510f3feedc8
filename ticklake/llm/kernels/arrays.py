"""NumPy utilities for ragged arrays, runs and spans, with Arrow conversions."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: long, end: long>>"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment. Empty segments sum to zero."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of the ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    run_starts = np.flatnonzero(run_start_mask(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of equal rows."""
    return np.maximum.accumulate(np.arange(len(columns[0])) * run_start_mask(*columns))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


class Spans:
    """Merged spans for each text in a batch, where ``sizes`` holds the text lengths."""

    def __init__(
        self,
        sizes: np.ndarray,
        text_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        # Leave a gap after each text so that spans from adjacent texts are not merged.
        text_offsets = sizes_to_offsets(sizes + 1)
        starts, ends = merge_spans(
            text_offsets[text_ids] + starts, text_offsets[text_ids] + ends
        )
        self.sizes = sizes
        self.owners = np.searchsorted(text_offsets, starts, "right") - 1
        self.starts, self.ends = (
            starts - text_offsets[self.owners],
            ends - text_offsets[self.owners],
        )
        self.counts = np.bincount(self.owners, minlength=len(sizes))

    def covered(self) -> np.ndarray:
        """Return the number of positions covered by spans in each text."""
        return segment_sums(self.ends - self.starts, sizes_to_offsets(self.counts))

    def outside(self) -> np.ndarray:
        """Return a mask of the positions in the concatenated texts that no span covers."""
        text_offsets = sizes_to_offsets(self.sizes)
        boundaries = (
            np.column_stack([self.starts, self.ends]) + text_offsets[self.owners, None]
        )
        lengths = np.diff(boundaries.ravel(), prepend=0, append=text_offsets[-1])
        return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)

    def to_arrow(self) -> pa.ListArray:
        """Return an Arrow array with one list of ``(start, end)`` structs per text."""
        structs = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return to_list_array(structs, self.counts)


class RangeMinSparseTable:
    """A sparse table for constant-time range minimum queries."""

    def __init__(self, values: np.ndarray):
        self.levels = np.empty(
            (max(1, len(values).bit_length()), len(values)), values.dtype
        )
        self.levels[0] = values
        for level in range(1, len(self.levels)):
            half = 1 << level - 1
            prev_level = self.levels[level - 1]
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self.levels[level, :-half]
            )
            self.levels[level, -half:] = prev_level[-half:]

    def least(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, end)``. Ranges must be non-empty."""
        level = np.frexp(ends - starts)[1].astype(np.int64) - 1
        row_offsets = level * self.levels.shape[1]
        table = self.levels.ravel()
        return np.minimum(
            table[row_offsets + starts], table[row_offsets + ends - (1 << level)]
        )


class RefinableRanking:
    """A ranking by sort key that supports incremental tie-breaking. Tied items share a rank."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.ranks = np.empty_like(self.order)
        self.ranks[self.order] = run_start_indices(keys[self.order])

    def tied(self) -> np.ndarray:
        """Return the indices of items that share a rank with another item."""
        return np.flatnonzero(np.bincount(self.ranks)[self.ranks] > 1)

    def refine(self, items: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
        """Sort complete tie groups by the ranks of ``tiebreakers``; return the items still tied."""
        keys = self.ranks[items] * len(self.ranks) + self.ranks[tiebreakers]
        order = np.argsort(keys)
        items, keys = items[order], keys[order]
        ranks = self.ranks[items]
        rank_offsets = ranks - run_start_indices(ranks)
        self.order[rank_offsets + np.arange(len(items))] = items
        self.ranks[items] = rank_offsets + run_start_indices(keys)
        is_run_start = run_start_mask(keys)
        return items[~(is_run_start & np.roll(is_run_start, -1))]


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = to_contiguous_array(texts.cast(pa.large_binary())).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of ``values`` into an Arrow array with one binary value per segment."""
    offsets = _arrow_offsets(sizes * values.itemsize).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data])


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and segment sizes packed by :func:`to_binary_array`."""
    data, offsets = flatten_bytes(column)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Convert ``values`` to an Arrow array with one list per segment."""
    return pa.ListArray.from_arrays(_arrow_offsets(sizes), values)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int,
    column: str = "text",
    most_rows: int = 0xFFFF,
) -> Iterator[pa.Table]:
    """Rebatch rows into tables by the byte size of ``column``.

    Each table ends with the row that reaches ``target_bytes``, or after ``most_rows`` rows.
    """
    buffer, buffered_bytes, buffered_rows = [], 0, 0
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            target_end = int(
                np.searchsorted(offsets, offsets[start] + target_bytes - buffered_bytes)
            )
            end = min(target_end, start + most_rows - buffered_rows, len(batch))
            buffer.append(batch.slice(start, end - start))
            buffered_bytes += offsets[end] - offsets[start]
            buffered_rows += end - start
            start = end
            if buffered_bytes >= target_bytes or buffered_rows == most_rows:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, buffered_bytes, buffered_rows = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _arrow_offsets(sizes: np.ndarray) -> pa.Int32Array:
    offsets = sizes_to_offsets(sizes)
    if offsets[-1] >> 31:
        raise OverflowError("A batch is too large for one Arrow array")
    return pa.array(offsets.astype(np.int32))
