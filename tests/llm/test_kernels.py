"""Tests for suffix sorting and the FM-index against naive slice-based implementations."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ticklake.llm.kernels.arrays import rebatch_by_bytes, sizes_to_offsets
from ticklake.llm.kernels.disk_queue import DiskPriorityQueue
from ticklake.llm.kernels.fm_index import FMIndex, MatchIndex
from ticklake.llm.kernels.induced_sort import ExternalSortConfig, SuffixSorter

PIECES = st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=6)
REPEATED_PIECES = st.lists(st.tuples(PIECES, st.integers(1, 7)), min_size=1, max_size=6)
TEXTS = REPEATED_PIECES.map(
    lambda parts: b"".join(bytes(piece) * n for piece, n in parts)
)
DOCUMENTS = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=25), min_size=1, max_size=5
)


def sorted_suffixes(text: np.ndarray, limit: int, space: ExternalSortConfig):
    sorter = SuffixSorter(space)
    for chunk in np.array_split(text, 3):
        sorter.append(chunk)
    return sorter.sorted_suffixes(limit)


def assert_suffix_order_and_lcp(
    text: bytes, limit: int, space: ExternalSortConfig
) -> None:
    batches = sorted_suffixes(np.frombuffer(text, np.uint8), limit, space)
    suffix_array, lcp_array = (
        np.concatenate(column).tolist() for column in zip(*batches)
    )
    expected = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert [text[start:] for start in suffix_array] == expected
    adjacent_pairs = zip([b"", *expected], expected)
    assert lcp_array == [
        min(limit, len(os.path.commonprefix(pair))) for pair in adjacent_pairs
    ]


@settings(max_examples=80, deadline=None)
@given(
    TEXTS, st.sampled_from([1, 4, 5, 50]), st.sampled_from([3, 16, 999]), st.booleans()
)
def test_suffix_order_and_lcp_match_brute_force(
    tmp_path_factory, text, limit, batch_size, spill
):
    space = ExternalSortConfig(
        str(tmp_path_factory.getbasetemp()), 1_000 if spill else 1 << 20, batch_size
    )
    assert_suffix_order_and_lcp(text, limit, space)


@pytest.mark.parametrize("limit", [7, 50, 2_000])
def test_lcp_is_correct_after_deep_recursion(tmp_path, limit):
    # A Fibonacci word forces deep recursion: its reduced string is equally repetitive at each level.
    previous, text = b"aaa", b"aaab"
    while len(text) < 1_000:
        previous, text = text, text + previous
    assert_suffix_order_and_lcp(
        text, limit, ExternalSortConfig(str(tmp_path), 4_000, 64)
    )


def test_peak_memory_is_bounded_for_memory_mapped_text(tmp_path):
    def measure_peak_bytes(size: int) -> int:
        text = np.memmap(tmp_path / f"text-{size}", np.uint8, "w+", shape=size)
        text[:] = np.tile(np.random.default_rng(0).integers(0, 4, size // 2), 2)
        space = ExternalSortConfig(str(tmp_path / "queues"), 200_000, 4_096)
        arrow_baseline = pa.total_allocated_bytes()
        tracemalloc.start()
        arrow_peak = max(
            pa.total_allocated_bytes() for _ in sorted_suffixes(text, 50, space)
        )
        traced_peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return traced_peak + arrow_peak - arrow_baseline

    assert measure_peak_bytes(320_000) < 2 * measure_peak_bytes(40_000)
    assert not list((tmp_path / "queues").iterdir())


def test_priority_queue_preserves_order_after_spilling(tmp_path):
    queue = DiskPriorityQueue(str(tmp_path), 500)
    for values in np.arange(300).reshape(10, 30):
        queue.push(-(values % 3), pa.record_batch({"n": values}))
    assert list(tmp_path.iterdir())
    actual = [batch["n"].to_pylist() for batch in queue.drain()]
    assert actual == [list(range(start, 300, 3)) for start in (2, 1, 0)]
    assert not list(tmp_path.iterdir())


@settings(deadline=None)
@given(DOCUMENTS, st.integers(1, 4))
def test_search_and_locate(documents, pattern_length):
    symbols = np.concatenate(documents)
    pattern = documents[0][:pattern_length]
    index = FMIndex(symbols, np.array([len(doc) for doc in documents]), sample=5)
    (lo,), (hi,) = index.search(
        symbols, np.array([len(pattern)]), np.array([len(pattern)])
    )
    assert sorted(zip(*index.locate(np.arange(lo, hi)))) == [
        (doc_index, start)
        for doc_index, doc in enumerate(documents)
        for start in range(len(doc))
        if doc[start : start + len(pattern)] == pattern
    ]


@settings(deadline=None)
@given(DOCUMENTS)
def test_matching_statistics(documents):
    symbols = np.concatenate(documents)
    sizes = np.array([len(doc) for doc in documents])
    ranks = np.arange(len(documents)) * 2 // 3
    offsets = sizes_to_offsets(sizes)
    index = MatchIndex(symbols, sizes, ranks)
    actual = index.matching_statistics(symbols, offsets[:-1], offsets[1:], ranks)
    expected = []
    for doc, rank in zip(map(bytes, documents), ranks):
        earlier_text = b"|".join(
            bytes(other)
            for other, other_rank in zip(documents, ranks)
            if other_rank < rank
        )
        for start in range(len(doc)):
            expected.append(
                sum(
                    doc[start : end + 1] in earlier_text
                    for end in range(start, len(doc))
                )
            )
    assert actual.tolist() == expected


def test_rebatches_by_byte_size_and_row_count():
    batches = [pa.record_batch({"text": ["x" * 9, None, "", "yy", "z"]})] * 2
    assert [len(batch) for batch in rebatch_by_bytes(batches, 3)] == [1, 4, 1, 4]
    assert [len(batch) for batch in rebatch_by_bytes(batches, 99, most_rows=4)] == [
        4,
        4,
        2,
    ]
