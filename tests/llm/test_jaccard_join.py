"""Tests for near-duplicate pairs and groups against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from tests.llm.brute_force import rank, shingle_set, find_similar_groups
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    make_corpus_with_duplicates,
    check_same_rows,
)
from ticklake.llm import jaccard_join
from ticklake.llm.jaccard_join import find_near_duplicate_groups, similar_pairs


def groups(spark, rows, *args, **options):
    return find_near_duplicate_groups(
        make_documents_df(spark, rows), *args, **options
    ).collect()


@pytest.mark.parametrize(("percent", "words", "crowd"), [(80, 5, 16), (55, 2, 3)])
def test_groups_match_brute_force(spark, percent, words, crowd):
    rows = make_corpus_with_duplicates()
    actual = groups(spark, rows, percent / 100, words, crowd=crowd, block_bytes=30_000)
    assert check_same_rows(
        [row[:3] for row in actual], find_similar_groups(rows, percent, words)
    )


def test_candidate_filters_keep_pairs_at_threshold(spark):
    # Build pairs of unigram sets covering a range of small overlaps and differences.
    rows = []
    for overlap in range(1, 26):
        for unique_counts in [(0, 1), (1, 1), (0, 3), (2, 1), (2, 3), (0, 6)]:
            pair_id = len(rows)
            for side, unique_count in enumerate(unique_counts):
                words = [f"{pair_id}c{n}" for n in range(overlap)]
                words += [f"{pair_id}s{side}{n}" for n in range(unique_count)]
                rows.append((len(rows), " ".join(words)))
    # Add a document with all the unique words, so every word is shared regardless of sort order.
    unique_words = [word for _, text in rows for word in text.split() if "s" in word]
    rows.append((len(rows), " ".join(unique_words)))
    assert check_same_rows(
        [row[:3] for row in groups(spark, rows, 0.8, 1)],
        find_similar_groups(rows, 80, 1),
    )


def test_transitive_matches_form_one_group_with_one_representative(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [
        (40 - step, " ".join(words[4 * step : 4 * step + 60])) for step in range(30)
    ]
    actual = groups(spark, [*rows, rows[-1]], carry=["text", "size"])
    assert {row.component_id for row in actual} == {11}
    assert [tuple(row.carried) for row in actual if row.is_first] == [
        (rows[-1][1], "extra")
    ]


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    base_text = generate_text(rng, 200)
    rows = [
        (doc_id, replace_random_words(rng, base_text, doc_id % 2))
        for doc_id in range(600)
    ]
    compared_pairs = []
    original_verified = jaccard_join._verified

    def record_and_verify(pairs, *args):
        compared_pairs.extend(pairs.collect())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", record_and_verify)
    assert {row.component_id for row in groups(spark, rows)} == {0}
    assert len(compared_pairs) == len(set(compared_pairs)) < 2 * len(rows)


@pytest.mark.parametrize("rows", [[], [(3, None), (4, " "), (5, " ")]])
def test_null_and_blank_documents_are_not_grouped(spark, rows):
    assert check_same_rows(
        groups(spark, rows), [(doc_id, 0, doc_id, True) for doc_id, _ in rows]
    )


@pytest.mark.parametrize(("percent", "words"), [(80, 5), (55, 2)])
def test_pairs_and_neighbor_counts_match_brute_force(spark, percent, words):
    rows = make_corpus_with_duplicates()
    shingle_sets = {
        text: shingles for _, text in rows if (shingles := shingle_set(text, words))
    }
    min_ids = {
        text: min((doc_id for doc_id, doc_text in rows if doc_text == text), key=rank)
        for text in shingle_sets
    }
    similarities = {(text, text): 1.0 for text in shingle_sets}
    expected_pairs = []
    for a, b in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a] | shingle_sets[b])
        if 100 * overlap >= percent * union_size:
            similarities[a, b] = similarities[b, a] = overlap / union_size
            expected_pairs.append(
                (*sorted([min_ids[a], min_ids[b]], key=rank), similarities[a, b])
            )
    neighbor_counts = {
        text: sum((text, other) in similarities for _, other in rows) - 1
        for text in shingle_sets
    }
    expected_members = [
        (
            doc_id,
            len(shingle_sets.get(text, ())),
            min_ids.get(text, doc_id),
            neighbor_counts.get(text, 0),
        )
        for doc_id, text in rows
    ]
    actual = similar_pairs(
        make_documents_df(spark, rows), percent / 100, words, block_bytes=30_000
    )
    assert check_same_rows(actual.pairs.collect(), expected_pairs) and check_same_rows(
        actual.members.collect(), expected_members
    )


def test_empty_table_has_no_pairs(spark):
    assert [df.collect() for df in similar_pairs(make_documents_df(spark, []))] == [
        [],
        [],
    ]
