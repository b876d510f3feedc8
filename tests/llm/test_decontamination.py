"""Tests for benchmark decontamination against a brute-force search."""

import pytest

from tests.llm.brute_force import find_benchmark_hits, plain_words, flags_to_spans
from tests.llm.corpora import (
    make_documents_df,
    make_corpus_with_duplicates,
    check_same_rows,
)
from ticklake.llm.decontamination import decontaminate

ROWS = make_corpus_with_duplicates()
LONG_TEXTS = [text for _, text in ROWS if len(text or "") > 400]
# Synthetic benchmark items: corpus excerpts, short items, edge cases and duplicates.
BENCHMARK_ITEMS = [(i, text[90:260].upper()) for i, text in enumerate(LONG_TEXTS[:9])]
BENCHMARK_ITEMS += [(100 + i, text[40:300]) for i, text in enumerate(LONG_TEXTS[:12])]
BENCHMARK_ITEMS += [
    (20, "One"),
    (21, "a-b"),
    (21, "la la"),
    (22, None),
    (23, "?!"),
    (24, "not in there"),
]
BENCHMARK_ITEMS += [(None, "of the"), BENCHMARK_ITEMS[10], (25, "la " * 30)]


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 9_000, "benchmark_bytes": 2_500}]
)
def test_hits_match_brute_force(spark, sizes):
    result = decontaminate(
        make_documents_df(spark, ROWS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        **sizes,
    ).collect()
    actual = [
        (
            *row[:3],
            [tuple(span) for span in row.hits],
            row["items"],
            plain_words(row.kept),
        )
        for row in result
    ]
    expected = []
    for (doc_id, text), (flags, item_ids) in zip(
        ROWS, find_benchmark_hits([t for _, t in ROWS], BENCHMARK_ITEMS, 10)
    ):
        clean_words = tuple(
            word for word, is_hit in zip(plain_words(text), flags) if not is_hit
        )
        expected.append(
            (
                doc_id,
                len(flags),
                sum(flags),
                flags_to_spans(flags),
                item_ids,
                clean_words,
            )
        )
    assert check_same_rows(actual, expected)


def test_removes_only_matched_text_within_document_boundaries(spark):
    docs = make_documents_df(
        spark, [(1, "Keep: Red, GREEN blue! Rest."), (2, "red green"), (3, "blue")]
    )
    benchmark_df = make_benchmark_df(spark, [(7, "red green blue")])
    result = decontaminate(docs.coalesce(1), benchmark_df, carry=["kept"])
    actual = [(row.doc_id, row.kept, row.carried.kept) for row in result.collect()]
    expected_texts = {1: "Keep: ! Rest.", 2: "red green", 3: "blue"}
    assert check_same_rows(
        actual, [(doc_id, text, "extra") for doc_id, text in expected_texts.items()]
    )


def test_empty_tables(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    for rows, items in [(ROWS[:5], []), ([(None, None)], BENCHMARK_ITEMS)]:
        result = decontaminate(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
        assert [row.n_hit for row in result.collect()] == [0] * len(rows)
