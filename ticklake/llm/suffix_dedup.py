"""Byte-level substring deduplication across documents, using external-memory suffix arrays."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticklake.llm.blocks import BLOCK_BYTES, Blocks
from ticklake.llm.frames import (
    CARRIED_COLUMN,
    carried,
    select_id_and_text,
    with_carried_field,
)
from ticklake.llm.kernels.arrays import (
    SPANS_TYPE,
    Spans,
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    splitmix64,
    concat_ranges,
    find_runs,
)
from ticklake.llm.kernels.induced_sort import ExternalSortConfig, SuffixSorter
from ticklake.llm.repeats import (
    RepeatSearch,
    Units,
    deduplicate_passages,
    choose_ngram_size,
)
from ticklake.workspace import make_temp_path

_NO_ID = np.iinfo(np.int64).max
# Hashing a shard chunk uses many times more memory than its text.
_PARTS_PER_QUEUE = 16


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    *,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    fan_in: int = 256,
    shard_bytes: int = 2 << 20,
    queue_bytes: int = 32 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every run of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Matches are computed on the original input and never cross document boundaries; duplicates
    within a document are kept. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, the maximal ``removed`` byte spans, the ``kept`` bytes, and the ``carry`` columns
    in a ``carried`` struct. With ``whole_characters``, a character is removed if any of its bytes
    is, so that ``kept`` is valid UTF-8.

    Candidate duplicates are partitioned into shards (see :mod:`ticklake.llm.repeats`). A shard's
    passages, its suffixes during induced sorting, and the match results are buffered in queues that
    each hold ``queue_bytes`` in memory and spill the rest to shared storage. A shard can therefore
    be far larger than memory, though small ones are faster. The size parameters affect only
    partitioning, never the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id are not deduplicated
    against each other. Other columns are ignored, and empty input produces empty output.
    """
    sort_config = ExternalSortConfig(
        make_temp_path(docs.sparkSession, "suffix-queues"), queue_bytes
    )
    match_fn = partial(_find_repeated_windows, length=length, space=sort_config)
    size_limits = shard_bytes, min(shard_bytes, max(queue_bytes // _PARTS_PER_QUEUE, 1))
    search = RepeatSearch(
        _tokenize_bytes,
        match_fn,
        length,
        choose_ngram_size(length),
        fan_in,
        *size_limits,
    )
    blocks = Blocks.of(select_id_and_text(docs, *carried(carry)), block_bytes)

    def remove_spans(block_id: int, rows: pa.Table, matches: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(rows["text"])
        row_indices = matches["row"].to_numpy() - block_id
        starts = matches["start"].to_numpy()
        ends = matches["end"].to_numpy()
        if whole_characters:
            starts = _align_to_char_boundary(data, offsets, row_indices, starts, -1)
            ends = _align_to_char_boundary(data, offsets, row_indices, ends, 1)
        spans = Spans(np.diff(offsets), row_indices, starts, ends)
        columns = {
            "doc_id": rows["doc_id"],
            "n_bytes": spans.sizes,
            "n_removed": spans.covered(),
            "removed": spans.to_arrow(),
            "kept": to_binary_array(
                data[spans.outside()], spans.sizes - spans.covered()
            ),
        }
        return pa.table(
            columns | ({CARRIED_COLUMN: rows[CARRIED_COLUMN]} if carry else {})
        )

    schema = (
        f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
    )
    return blocks.visit(
        search.spans(blocks), remove_spans, with_carried_field(schema, blocks.schema)
    )


def _tokenize_bytes(texts: pa.ChunkedArray) -> Units:
    data, offsets = flatten_bytes(texts)
    return Units(data, offsets, data, lambda starts, ends: (starts, ends))


def _find_repeated_windows(
    parts: Iterator[pa.Table], length: int, space: ExternalSortConfig
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each shard chunk with a mask of bytes that start a window also found under a smaller id.

    Holds one chunk in memory at a time, plus the end offset and minimum id of each distinct excerpt.
    """
    sorter = SuffixSorter(space)
    chunk_queue = space.queue()
    excerpt_queue = space.queue()
    chunk_starts, ends, excerpt_min_ids = [], [], []
    for chunk_id, chunk in enumerate(parts):
        units = _tokenize_bytes(chunk["text"])
        starts, window_counts = _find_candidate_runs(
            units, chunk["divided"].to_numpy(), length
        )
        doc_ids = chunk["doc_id"].to_numpy()[units.owners(starts)]
        texts = pa.chunked_array(
            [units.excerpts(starts, starts + window_counts + length - 1)]
        )
        distinct_texts, min_ids, text_indices = deduplicate_passages(texts, doc_ids)
        data, offsets = flatten_bytes(distinct_texts)
        chunk_starts.append(sorter.size)
        ends.append(sorter.size + offsets[1:])
        excerpt_min_ids.append(min_ids)
        sorter.append(data)
        columns = {
            "first": starts,
            "windows": window_counts,
            "doc_id": doc_ids,
            "place": offsets[text_indices],
        }
        excerpt_queue.push(np.full(len(starts), chunk_id), pa.record_batch(columns))
        chunk_queue.push(
            np.full(len(chunk), chunk_id), pa.concat_batches(chunk.to_batches())
        )

    match_queue = space.queue()
    chunk_starts = np.array(chunk_starts)
    excerpt_metadata = np.concatenate(ends), np.concatenate(excerpt_min_ids)
    for positions, match_ids in _find_min_doc_ids(
        sorter, *excerpt_metadata, length, space
    ):
        chunk_ids = np.searchsorted(chunk_starts, positions, "right") - 1
        match_queue.push(
            chunk_ids,
            pa.record_batch(
                {"place": positions - chunk_starts[chunk_ids], "id": match_ids}
            ),
        )

    for chunk_id, chunk in enumerate(map(pa.table, chunk_queue.drain())):
        window_min_ids = np.repeat(
            excerpt_min_ids[chunk_id],
            np.diff(ends[chunk_id], prepend=chunk_starts[chunk_id]),
        )
        for batch in match_queue.pop(chunk_id, space.batch):
            window_min_ids[batch["place"].to_numpy()] = batch["id"].to_numpy()
        is_duplicate = np.zeros(len(flatten_bytes(chunk["text"])[0]), bool)
        for batch in excerpt_queue.pop(chunk_id, space.batch):
            starts, window_counts, doc_ids, positions = (
                column.to_numpy() for column in batch.columns
            )
            in_earlier_doc = window_min_ids[
                concat_ranges(positions, window_counts)
            ] < np.repeat(doc_ids, window_counts)
            is_duplicate[concat_ranges(starts, window_counts)] = in_earlier_doc
        yield chunk, is_duplicate


def _find_candidate_runs(
    units: Units, is_split: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of candidate duplicate windows. Many runs are identical.

    A window is excluded if its hash is unique in this chunk and its route is not split across chunks.
    Runs end where the occurrence count changes, so a shared substring is split the same way in every
    text that contains it. Each split adds a window's length of overlap, so short runs are merged.
    """
    is_window = units.window_starts(length)
    starts = np.flatnonzero(is_window)
    position_bits = len(units.data).bit_length()
    hashes = _hash_windows(units.data, length)[starts]
    keys = np.sort(hashes >> position_bits << position_bits | starts.view(np.uint64))
    _, hash_counts = find_runs(keys >> position_bits)
    occurrences = np.zeros(len(units.data), np.int32)
    occurrences[(keys & (1 << position_bits) - 1).view(np.int64)] = np.repeat(
        hash_counts, hash_counts
    )
    occurrences += is_window & np.repeat(is_split, np.diff(units.offsets))
    occurrences *= occurrences > 1

    run_starts, run_lengths = find_runs(occurrences)
    run_labels = np.where(
        2 * run_lengths < length,
        np.sign(occurrences[run_starts]),
        occurrences[run_starts],
    )
    group_starts, _ = find_runs(run_labels)
    run_starts = run_starts[group_starts]
    is_candidate = run_labels[group_starts] > 0
    return (
        run_starts[is_candidate],
        np.diff(run_starts, append=len(occurrences))[is_candidate],
    )


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte window at each position. The high bits depend on all of its bytes."""
    covered = min(length, 8)
    hashes = splitmix64(sliding_uint64(data) << 8 * (8 - covered))
    while covered < length:
        step = min(covered, length - covered)
        factor = pow(0x9E3779B97F4A7C15, step, 1 << 64)
        hashes = hashes[:-step] * factor + hashes[step:]
        covered = covered + step
    return hashes


def _find_min_doc_ids(
    sorter: SuffixSorter,
    ends: np.ndarray,
    min_ids: np.ndarray,
    length: int,
    space: ExternalSortConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window positions in the sorter's text and the minimum document id containing each window.

    ``ends`` and ``min_ids`` describe the text's excerpts. A position may be omitted if its own
    excerpt already has the minimum id.
    """
    # Suffixes with a common prefix are adjacent. A batch's last group may continue in the next batch.
    pending_group = space.queue()
    pending_min_id = _NO_ID

    def flush_group(min_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in pending_group.pop(0, space.batch):
            yield rows["place"].to_numpy(), np.full(len(rows), min_id)

    for suffixes, lcp in sorter.sorted_suffixes(length):
        excerpt_indices = np.searchsorted(ends, suffixes, "right")
        # Ignore suffixes whose window crosses into the next excerpt.
        doc_ids = np.where(
            suffixes + length <= ends[excerpt_indices], min_ids[excerpt_indices], _NO_ID
        )
        groups = np.cumsum(lcp < length)
        group_min_ids = np.append(pending_min_id, np.full(groups[-1], _NO_ID))
        np.minimum.at(group_min_ids, groups, doc_ids)
        if groups[-1]:
            yield from flush_group(group_min_ids[0])
        in_last_group = groups == groups[-1]
        is_duplicate = ~in_last_group & (group_min_ids[groups] < doc_ids)
        yield suffixes[is_duplicate], group_min_ids[groups[is_duplicate]]
        pending_group.push(
            np.zeros_like(groups[in_last_group]),
            pa.record_batch({"place": suffixes[in_last_group]}),
        )
        pending_min_id = group_min_ids[-1]
    yield from flush_group(pending_min_id)


def _align_to_char_boundary(
    data: np.ndarray,
    offsets: np.ndarray,
    row_indices: np.ndarray,
    positions: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Move positions inside a UTF-8 character to its start (``direction=-1``) or end (``1``)."""
    sizes = np.diff(offsets)[row_indices]
    for _ in range(3):
        is_continuation = (
            data.take(offsets[row_indices] + positions, mode="clip") & 0xC0 == 0x80
        )
        positions = positions + direction * (
            is_continuation & (positions > 0) & (positions < sizes)
        )
    return positions
