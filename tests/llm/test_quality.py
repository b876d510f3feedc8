"""Tests for the quality classifier and quality rules. The low-quality texts are synthetic."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_corpus_with_duplicates,
    check_same_rows,
)
from ticklake.llm.quality_classifier import classify_quality
from ticklake.llm.quality_rules import (
    LabelModel,
    classify_by_rules,
    compute_text_statistics,
)
from ticklake.llm.queries import read_table

DOCS_SCHEMA = "doc_id long, text string, host string, path string"
LABELS_SCHEMA = "doc_id long, quality int"


def run_classifier(spark, rows, labels) -> list:
    input_dfs = make_documents_df(spark, rows, DOCS_SCHEMA), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )
    return classify_quality(
        *input_dfs, F.col("host"), F.col("path"), carry=["kept"]
    ).collect()


def compute_accuracy(predictions_df, labels_df) -> float:
    joined_df = predictions_df.select("doc_id", "kept").join(labels_df, "doc_id")
    return joined_df.agg(F.expr("avg(int(kept = (quality = 1)))")).first()[0]


def expected_base_counts(text: str | None) -> tuple:
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(byte in b"#*$%&|<>" for byte in content)
    counts = (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeat_words, len(words) < 50 or 2 * n_repeat_words > len(words)


def test_classifier_accuracy_on_held_out_labels(spark, recorded):
    docs_df, labels_df = (
        read_table(spark, recorded, name) for name in ("documents", "labels")
    )
    train_df = labels_df.filter("doc_id % 2 = 0")
    predictions_df = classify_quality(
        docs_df, train_df, F.col("source"), F.col("lang"), training_rows=180
    )
    assert compute_accuracy(predictions_df, labels_df.filter("doc_id % 2 = 1")) > 0.96


def test_site_priors_resolve_ambiguous_documents_with_shrinkage_for_sparse_sites(spark):
    rng, rows, labels = random.Random(2), [], []
    sites = [("good", "a", 1, 60), ("good", "b", 1, 60), ("good", "spam", 0, 30)]
    sites += [("tiny", "a", 0, 1)]
    for host, path, quality, count in [
        *sites,
        ("bad", "a", 0, 45),
        ("bad", "b", 0, 45),
    ]:
        for _ in range(count):
            text = generate_text(rng, 80)
            labels.append((len(rows), quality))
            rows.append(
                (len(rows), text if quality else text.replace(" ", "$$$ "), host, path)
            )
    # Give the same text conflicting labels so it cannot be classified from the text alone.
    ambiguous_text = "1 2 3 4 " * 20
    host_paths = [("good", "a"), ("good", "spam"), ("good", "new")]
    host_paths += [("bad", "a"), ("tiny", "a"), (None, "a")]
    for i, host_path in enumerate([*host_paths, *[(None, None)] * 34]):
        rows.append((1000 + i, ambiguous_text, *host_path))
        labels.append((1000 + i, i % 2))

    predictions = {row.doc_id: row for row in run_classifier(spark, rows, labels)}
    good, spam, new_path, bad, sparse, no_host = (
        predictions[1000 + i] for i in range(6)
    )
    assert 0.3 < good.text_quality == bad.text_quality < 0.7
    assert good.kept and new_path.kept and not spam.kept and not bad.kept
    assert (
        bad.quality < sparse.quality < no_host.quality < new_path.quality < good.quality
    )
    assert no_host.quality == pytest.approx(no_host.text_quality)
    assert all(
        predictions[doc_id].kept == bool(quality)
        for doc_id, quality in labels
        if doc_id < 1000
    )


def test_classifier_handles_edge_case_rows_and_missing_labels(spark):
    rows = [
        (doc_id, text, None if not text else "h", None)
        for doc_id, text in make_corpus_with_duplicates()
    ]
    predictions = run_classifier(spark, rows, [(None, 1), (5000, None)])
    expected = [
        (doc_id, 0.5 * bool((text or "").split()), "extra") for doc_id, text, *_ in rows
    ]
    assert check_same_rows(
        [(row.doc_id, row.text_quality, row.carried.kept) for row in predictions],
        expected,
    )
    assert run_classifier(spark, [], [(1, 1)]) == []


def test_base_counts_match_brute_force(spark):
    rows = [
        *make_corpus_with_duplicates(),
        (1, "a #b\n\n \na #b\na #b\r\n<😀|> c d\x0be\n \na #b"),
    ]
    predictions_df, _ = classify_by_rules(
        make_documents_df(spark, rows), carry=["kept"]
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [(doc_id, *expected_base_counts(text)) for doc_id, text in rows]
    assert check_same_rows(
        predictions_df.select("doc_id", *columns).collect(), expected
    )
    assert predictions_df.filter("kept AND base_failed").isEmpty()
    assert classify_by_rules(make_documents_df(spark, []))[0].collect() == []


def test_label_model_recovers_rule_accuracies_without_labels():
    accuracies = (0.95, 0.8, 0.7, 0.55)
    coverage = 0.6
    class_prior = 0.7

    def likelihood(votes, label: int) -> float:
        vote_distributions = (
            {
                0: 1 - coverage,
                label: coverage * accuracy,
                -label: coverage * (1 - accuracy),
            }
            for accuracy in accuracies
        )
        return math.prod(probs[vote] for probs, vote in zip(vote_distributions, votes))

    pattern_counts = [
        (
            votes,
            round(
                1e7
                * (
                    class_prior * likelihood(votes, 1)
                    + (1 - class_prior) * likelihood(votes, -1)
                )
            ),
        )
        for votes in itertools.product((-1, 0, 1), repeat=4)
    ]
    model = LabelModel.fit(pattern_counts, 4)
    assert model.good_share == pytest.approx(class_prior, abs=0.01)
    assert model.accuracies == pytest.approx(accuracies, abs=0.01)
    assert model.log_odds((1, 0, -1, -1)) > 0


def test_rule_predictions_match_unseen_labels(spark, recorded):
    docs_df = read_table(spark, recorded, "documents")
    predictions_df = classify_by_rules(docs_df)[0].filter("NOT base_failed")
    assert (
        compute_accuracy(predictions_df, read_table(spark, recorded, "labels")) > 0.98
    )
    assert not predictions_df.filter("kept AND array_contains(votes, -1)").isEmpty()
    plan = (
        compute_text_statistics(docs_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
