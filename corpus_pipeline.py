"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the input columns,
regardless of their names. Rows with null or duplicate IDs are processed normally, nulls in other
columns pass through, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.decontamination import decontaminate
from ticklake.llm.frames import carried, store
from ticklake.llm.jaccard_join import find_near_duplicate_groups
from ticklake.llm.quality_classifier import classify_quality
from ticklake.llm.queries import build_packing_plan, read_table
from ticklake.llm.suffix_dedup import remove_repeated_bytes
from ticklake.workspace import materialize_with_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents with no words."""
    # Rows with equal values in these columns get the same prediction. Joining on a key with the
    # text hashed identifies the rejected rows without storing their text with the predictions.
    input_cols = ["doc_id", "text", "source", "lang"]
    join_key = F.struct("doc_id", F.md5("text"), "source", "lang")
    input_df = docs.select(*input_cols, join_key.alias("key"))
    labels_df = read_table(spark, sf_dir, "labels")
    predictions_df = classify_quality(
        input_df, labels_df, F.col("source"), F.col("lang"), carry=["key"]
    )
    rejected_keys_df = store(
        predictions_df.filter("NOT kept").select("carried.key").distinct(), "rejected"
    )
    keyed_df = docs.select(join_key.alias("key"), *carried(docs.columns))
    return keyed_df.join(rejected_keys_df, "key", "anti").select("carried.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group, plus all rows with no words."""
    return (
        find_near_duplicate_groups(docs, carry=docs.columns)
        .filter("is_first")
        .select("carried.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a lower ID."""
    result = remove_repeated_bytes(
        docs, whole_characters=True, carry=_non_text_columns(docs)
    )
    return _apply_text_removals(result, "n_removed", docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every word 10-gram that also occurs in a benchmark item."""
    result = decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), carry=_non_text_columns(docs)
    )
    return _apply_text_removals(result, "n_hit", docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2,048-token sequences. Null text yields only an end-of-document ID."""
    return build_packing_plan(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage.

    A stage's intermediate data is deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize_with_cleanup(
            partial(stage, spark, docs, sf_dir), name, store
        )
    return docs


def _non_text_columns(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name != "text"]


def _apply_text_removals(result: DataFrame, removed: str, docs: DataFrame) -> DataFrame:
    """Return the cleaned documents with the same columns as ``docs``.

    Documents left with no words by a removal are dropped. Rows with nothing removed are unchanged,
    except that null text becomes an empty string.
    """
    text = F.col("kept").cast("string")
    has_removals = F.col(removed) > 0
    columns = {name: F.col("carried")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(has_removals, length).otherwise(columns["n_chars"])
    filtered_df = result.filter(~has_removals | text.rlike(r"[^\x20\x09-\x0D]"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))
