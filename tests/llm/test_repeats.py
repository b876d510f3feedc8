"""Tests for byte-level and word-level substring deduplication."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.faults import fail_first_task_attempt
from tests.llm.brute_force import flag_repeated_units, flags_to_spans
from tests.llm.corpora import (
    make_documents_df,
    make_corpus_with_duplicates,
    check_same_rows,
)
from ticklake.llm import repeats, suffix_dedup
from ticklake.llm.kernels.induced_sort import ExternalSortConfig
from ticklake.llm.substring_dedup import remove_repeated_words
from ticklake.llm.suffix_dedup import remove_repeated_bytes

ROWS = make_corpus_with_duplicates()
# Small enough to split the test corpus into many blocks and shards and distribute frequent text.
SMALL_SHARD_OPTIONS = {"fan_in": 6, "shard_bytes": 8_000, "block_bytes": 20_000}


def expected_rows(rows, length, join_units):
    for (doc_id, units), repeat_flags in zip(rows, flag_repeated_units(rows, length)):
        deduplicated = join_units(
            unit for unit, is_repeated in zip(units, repeat_flags) if not is_repeated
        )
        yield doc_id, len(units), sum(repeat_flags), flags_to_spans(
            repeat_flags
        ), deduplicated


def collect_actual_rows(df):
    return [
        (*row[:3], [tuple(span) for span in row.removed], row.kept)
        for row in df.collect()
    ]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, {}),
        (50, SMALL_SHARD_OPTIONS | {"queue_bytes": 20_000}),
        (7, {"fan_in": 50}),
    ],
)
def test_byte_dedup_matches_brute_force(spark, length, sizes):
    result_df = remove_repeated_bytes(make_documents_df(spark, ROWS), length, **sizes)
    rows = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    assert check_same_rows(
        collect_actual_rows(result_df), expected_rows(rows, length, bytes)
    )


@pytest.mark.parametrize(
    ("length", "sizes"), [(50, {}), (50, SMALL_SHARD_OPTIONS), (2, {})]
)
def test_word_dedup_matches_brute_force(spark, length, sizes):
    result_df = remove_repeated_words(make_documents_df(spark, ROWS), length, **sizes)
    rows = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in ROWS]
    expected = expected_rows(rows, length, lambda words: b" ".join(words).decode())
    assert check_same_rows(collect_actual_rows(result_df), expected)


def test_route_exceeding_queue_size_is_processed_in_bounded_memory(tmp_path):
    def generate_batches(count: int):
        # Each random text repeats in the second half of the route, sometimes with a smaller doc_id.
        for i in range(count):
            text = np.random.default_rng(i % (count // 2)).bytes(2_000)
            yield pa.record_batch(
                {"route": [7], "doc_id": [i * 7 % count], "text": [text]}
            )

    def measure_peak_bytes(count: int) -> int:
        sort_config = ExternalSortConfig(str(tmp_path), 100_000, 4_096)
        n_processed = 0
        arrow_peak = 0
        arrow_baseline = pa.total_allocated_bytes()
        tracemalloc.start()
        for shard in repeats._iter_shards(generate_batches(count), 4_000, 4_000):
            for batch, repeat_flags in suffix_dedup._find_repeated_windows(
                shard, 50, sort_config
            ):
                is_duplicate = batch["doc_id"].to_numpy() >= count // 2
                assert (
                    repeat_flags
                    == np.outer(is_duplicate, np.arange(2_000) <= 1_950).ravel()
                ).all()
                n_processed = n_processed + len(batch)
                arrow_peak = max(arrow_peak, pa.total_allocated_bytes())
        traced_peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert n_processed == count
        return traced_peak + arrow_peak - arrow_baseline

    assert measure_peak_bytes(20) * 3 > measure_peak_bytes(160)
    assert not list(tmp_path.iterdir())


def test_task_retries_do_not_change_results(spark):
    docs_df = fail_first_task_attempt(
        make_documents_df(spark, ROWS[:40]).select("doc_id", "text")
    )
    rows = [(doc_id, (text or "").encode()) for doc_id, text in ROWS[:40]]
    assert check_same_rows(
        collect_actual_rows(remove_repeated_bytes(docs_df)),
        expected_rows(rows, 50, bytes),
    )


def test_matches_do_not_cross_document_boundaries(spark):
    rows = list(
        enumerate(["abcdef", "ghijkl", "abcdef", "ghijkl", "defghi", "jklabc"], 1)
    )
    result_df = remove_repeated_bytes(make_documents_df(spark, rows), 6)
    assert {row.doc_id for row in result_df.collect() if row.n_removed} == {3, 4}


def test_whole_characters_preserves_valid_utf8_and_passthrough_columns(spark):
    # The two accented letters share their first UTF-8 byte.
    docs_df = make_documents_df(spark, [(1, "shared é"), (2, "so shared è!")])
    result_df = remove_repeated_bytes(
        docs_df, 6, whole_characters=True, carry=docs_df.columns
    )
    second_doc = result_df.filter("doc_id = 2").first()
    assert second_doc.kept.decode() == "so !"
    assert second_doc.carried == docs_df.filter("doc_id = 2").first()


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_input_and_null_text(spark, operator, rows):
    assert [
        row.n_removed for row in operator(make_documents_df(spark, rows)).collect()
    ] == [0] * len(rows)
