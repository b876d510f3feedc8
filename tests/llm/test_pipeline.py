"""Tests for the corpus pipeline stages, individually and end to end, using synthetic texts."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    check_same_rows,
)
from ticklake.llm.frames import store
from ticklake.sources.files import Folder
from ticklake.workspace import get_shared_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(8)
CLEAN_TEXTS = [generate_text(RNG, 200) for _ in range(30)]
PASSAGE = generate_text(RNG, 60)
ITEM = generate_text(RNG, 25).rstrip(".,")
OWN = generate_text(RNG, 90)
TEXTS = dict(enumerate(CLEAN_TEXTS))
TEXTS |= {50 + i: generate_text(RNG, 99).replace(" ", "### ") for i in range(10)}
TEXTS |= {
    70: CLEAN_TEXTS[0],
    71: replace_random_words(RNG, CLEAN_TEXTS[1], 1),
    72: None,
    73: "",
}
TEXTS |= {80: f"{generate_text(RNG, 99)}:{PASSAGE}", 81: f"{OWN};{PASSAGE}"}
TEXTS |= {82: f"{OWN[::-1]} {ITEM}"}
ROWS = [
    (n, text, "en", f"site{n % 3}", text and len(text) or 0)
    for n, text in TEXTS.items()
]
ROWS += [ROWS[2], (None, generate_text(RNG, 30_000), None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 50)) for doc_id in TEXTS if doc_id < 60 and doc_id % 5
    ]
    tables = {
        "documents": make_documents_df(spark, ROWS, SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_each_stage_removes_its_target_content(spark, folder, monkeypatch):
    stage_outputs = {}

    def store_spy(df, name):
        return stage_outputs.setdefault(name, store(df, name))

    monkeypatch.setattr(corpus_pipeline, "store", store_spy)
    shared_dir = Folder(spark, get_shared_root(spark))
    markers_before = set(shared_dir.find("*/*/*/_SUCCESS"))
    result_df = corpus_pipeline.run(spark, folder)
    assert len(set(shared_dir.find("*/*/*/_SUCCESS")) - markers_before) == len(
        corpus_pipeline.PIPELINE_STAGES
    )
    *filtered_dfs, _ = (
        stage_outputs[name] for name, _ in corpus_pipeline.PIPELINE_STAGES
    )
    assert all(
        df.dtypes == make_documents_df(spark, [], SCHEMA).dtypes for df in filtered_dfs
    )
    high_quality, deduplicated, trimmed, decontaminated = (
        [row[:5] for row in df.collect()] for df in filtered_dfs
    )

    def replace_text(rows, doc_id, text):
        return [
            (doc_id, text, *row[2:4], len(text)) if row[0] == doc_id else row
            for row in rows
        ]

    assert check_same_rows(
        high_quality, [row for row in ROWS if row[1] and "###" not in row[1]]
    )
    assert check_same_rows(
        deduplicated, {row for row in high_quality if row[0] not in (70, 71)}
    )
    assert check_same_rows(trimmed, replace_text(deduplicated, 81, f"{OWN};"))
    assert check_same_rows(decontaminated, replace_text(trimmed, 82, f"{OWN[::-1]} "))
    assert {row.doc_id for row in result_df.collect()} == {
        row[0] for row in decontaminated
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_null_rows_and_empty_input(spark, folder, name, stage):
    nulls_df = make_documents_df(spark, [(None,) * 5] * 2, SCHEMA)
    assert len(stage(spark, nulls_df, folder).collect()) == (
        0 if name == "quality_classifier" else 2
    )
    assert stage(spark, nulls_df.limit(0), folder).collect() == []
