"""Predefined queries that run the corpus operators over a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Output texts and token
ids are replaced with checksums so that results can be compared across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.decontamination import decontaminate
from ticklake.llm.jaccard_join import find_near_duplicate_groups
from ticklake.llm.language_id import LanguageModel, identify_languages
from ticklake.llm.packing import pack_mixture
from ticklake.llm.quality_classifier import classify_quality
from ticklake.llm.quality_rules import classify_by_rules
from ticklake.llm.substring_dedup import remove_repeated_words
from ticklake.llm.suffix_dedup import remove_repeated_bytes
from ticklake.llm.tokens import Vocabulary
from ticklake.llm.warc.pages import archive_pages, read_archived_pages
from ticklake.workspace import make_temp_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences; return each piece's position and token checksum."""
    pieces = pack_mixture(docs, Vocabulary(TOKENIZER_FILE), END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents so that each sequence follows the source mixture of the corpus."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document deduplication of 50-byte substrings found in an earlier document."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign near-duplicate groups using Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents")).drop(
        "is_first"
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document deduplication of 50-word spans found in an earlier document."""
    return remove_repeated_words(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page using a text model trained on the documents."""
    model = LanguageModel.fit(read_table(spark, folder, "documents"))
    return identify_languages(read_table(spark, folder, "pages"), model)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to new WARC archives, deduplicating large payloads, and read them back."""
    archive_path = make_temp_path(spark, "archives")
    archive_pages(read_table(spark, folder, "pages"), archive_path)
    return read_archived_pages(spark, archive_path).drop("url", "payload")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality, using ``source`` as the host and ``lang`` as the path."""
    tables = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return classify_quality(*tables, host=F.col("source"), path=F.col("lang"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic statistics and whether it passes the weighted quality rules."""
    classified, _ = classify_by_rules(read_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contaminated word count and benchmark matches, by 10-gram overlap."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontaminate(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
