"""Find near-duplicate document pairs and groups with an exact Jaccard join on word shingles.

The filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008). With shingles ordered by ascending frequency, two similar sets must share a
shingle in their short *prefixes*. A *posting* is one prefix shingle plus the filter inputs:

``size``   the size of its set
``reach``  the maximum size of a similar set if this is the first shared shingle
``rest``   the number of subsequent shingles of the set in each of a few hash buckets
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklake.llm.blocks import BLOCK_BYTES, Blocks, Census, unique_per_document_mask
from ticklake.llm.frames import (
    CARRIED_COLUMN,
    carried,
    select_id_and_text,
    store,
    with_group_totals,
)
from ticklake.llm.kernels.arrays import (
    to_list_array,
    splitmix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from ticklake.llm.kernels.words import TokenizedTexts
from ticklake.operators.components import connected_components
from ticklake.operators.salting import compute_salt, salted_join
from ticklake.workspace import materialize_with_cleanup

_NUM_RANGES = 4
_REMAINDER_COLUMNS = [f"rest{bucket}" for bucket in range(_NUM_RANGES)]
_POSTING_SCHEMA = ", ".join(
    ["shingle: long", "reach: long", *(f"{name}: int" for name in _REMAINDER_COLUMNS)]
)
_PROFILE_SCHEMA = f"row long, doc_id long, size long, text binary, postings array<struct<{_POSTING_SCHEMA}>>"


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    *,
    carry: Sequence[str] = (),
    crowd: int = 16,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents into components connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its set of shingles of ``words`` words; a shorter document is a
    single shingle. Text is split on ASCII whitespace, with ASCII-only case folding. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the group),
    ``is_first`` (true for exactly one row with that id), and the ``carry`` columns in a
    ``carried`` struct.

    There are no false negatives, and each edge is verified once against the texts. Duplicates are
    not expanded into all pairs: identical texts are deduplicated before the join, and pairs that
    are already connected are skipped. When more than ``crowd`` groups share a prefix shingle, they
    are first compared with a single pivot. To get the edges themselves, use :func:`similar_pairs`.

    Null texts and texts without words match nothing. Rows with duplicate ids are treated as
    separate documents. Null ids sort last. Other columns are ignored, and empty input produces an
    empty result.
    """
    rule = _Similarity.of(threshold, words)
    # Blocks already contain the text, so avoid storing it again in the carried struct.
    extra_names = [name for name in carry if name != "text"]
    blocks = Blocks.of(select_id_and_text(docs, *carried(extra_names)), block_bytes)
    groups = materialize_with_cleanup(
        lambda: _assign_groups(blocks, rule, crowd), "groups"
    )
    if not carry:
        return groups.drop("row")
    group_schema = groups.drop("row").schema
    joined_schema = StructType([*group_schema, *blocks.schema[1:]])

    def attach_groups(_: int, rows: pa.Table, block_groups: pa.Table) -> pa.Table:
        sorted_groups = block_groups.sort_by("row").select(group_schema.names)
        return pa.table(
            [*sorted_groups.columns, *rows.columns[1:]], joined_schema.names
        )

    text = F.col("text").cast("string")
    columns = (
        (F.col(CARRIED_COLUMN)[name] if name in extra_names else text).alias(name)
        for name in carry
    )
    joined = blocks.visit(groups, attach_groups, joined_schema)
    return joined.select(*group_schema.names, F.struct(*columns).alias(CARRIED_COLUMN))


class SimilarPairs(NamedTuple):
    """Similar pairs of exact-duplicate classes, and the documents in each class."""

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Return all pairs of distinct texts with a Jaccard similarity of at least ``threshold``.

    Shingling follows :func:`find_near_duplicate_groups`. Identical texts form a class, identified
    by its minimum ``doc_id``. ``pairs`` has ``class_id``, ``other_class_id`` (never the smaller id)
    and ``similarity``. ``members`` has one row per input row: ``doc_id``, ``n_shingles``,
    ``class_id``, and ``n_links`` (the number of other rows that are similar or identical).

    Each shingle's postings are salted so that pair generation for a large group runs across many
    tasks. Pairs grow quadratically with a group's distinct texts; grouping alone is much cheaper.

    A null text or a text without words forms its own class and has no matches. Rows with duplicate
    ids are treated as separate documents, so two classes may share an id. Null ids sort last.
    Other columns are ignored, and empty input produces two empty DataFrames.
    """
    rule = _Similarity.of(threshold, words)
    profiles, canonical_map, sets = _deduplicate_sets(
        Blocks.of(select_id_and_text(docs), block_bytes), rule
    )
    postings = sets.select("row", "size", F.inline("postings"))
    salted = postings.filter("reach >= size").withColumn(
        "group", compute_salt(docs.sparkSession, "row")
    )
    # Probes use group -1, which differs from every salt, so they join with all salt buckets.
    candidates = _find_candidate_pairs(
        postings.withColumn("group", F.lit(-1)),
        _build_posting_lists(salted),
        salted,
        rule.threshold,
    )
    edges = _verified(
        candidates.filter("a != b").select("a", "b").distinct(), sets, rule
    ).filter("similar")

    members = _with_group_labels(
        profiles.select("row", "doc_id", "size"), canonical_map.toDF("row", "group")
    )
    classes = store(
        members.groupBy("group").agg(F.min("doc_id"), F.count("*")), "classes"
    )
    for side in "ab":
        edges = edges.join(classes.toDF(side, f"{side}_id", f"{side}_copies"), side)
    edges = store(edges, "similar-pairs")
    larger_id = F.when(
        F.isnotnull("a_id") & F.isnotnull("b_id"), F.greatest("a_id", "b_id")
    )
    id_columns = F.least("a_id", "b_id").alias("class_id"), larger_id.alias(
        "other_class_id"
    )

    neighbour_counts = [
        edges.select(side, f"{side}_id", f"{other}_copies")
        for side, other in ("ab", "ba")
    ]
    match_counts = reduce(
        DataFrame.union, neighbour_counts, classes.toDF("group", "class_id", "copies")
    )
    totals = match_counts.groupBy("group", "class_id").agg(
        (F.sum("copies") - 1).alias("n_links")
    )
    members = salted_join(members, totals, "group", spread="row")
    members = members.select(
        "doc_id", F.col("size").alias("n_shingles"), "class_id", "n_links"
    )
    return SimilarPairs(edges.select(*id_columns, "similarity"), members)


def _deduplicate_sets(
    blocks: Blocks, rule: "_Similarity"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all profiles, each matchable row's canonical row, and the deduplicated profiles."""
    key_counter = Census.over(blocks)

    def build_profiles(block: int, rows: pa.Table, key_stats: pa.Table) -> pa.Table:
        return rule.profiles(key_counter, block, rows, key_stats)

    profiles = blocks.visit(
        key_counter.take(blocks, rule.census_keys), build_profiles, _PROFILE_SCHEMA
    )
    profiles = store(
        profiles.withColumn("digest", F.unhex(F.sha2("text", 256))), "profiles"
    )

    # Text and digest are null unless the document has a shared shingle in its prefix.
    row_id = F.col("row")
    digests = profiles.select("row", "digest").dropna()
    canonical_map = with_group_totals(
        digests, ["digest"], row_id, {"original": row_id}, F.min
    )
    canonical_map = store(canonical_map.select("row", "original"), "equal-texts")
    distinct_sets = store(
        profiles.join(canonical_map.filter("row = original"), "row", "semi"), "sets"
    )
    return profiles, canonical_map, distinct_sets


def _assign_groups(blocks: Blocks, rule: "_Similarity", crowd: int) -> DataFrame:
    profiles, canonical_map, distinct_sets = _deduplicate_sets(blocks, rule)
    # Exact duplicates are excluded from the graph and inherit their canonical row's group.
    components = _label_components(
        _find_similarity_edges(distinct_sets, rule, crowd)
    ).toDF("original", "group")
    labels = salted_join(
        canonical_map, components, "original", spread="row", how="left"
    )
    labels = store(
        labels.select("row", F.coalesce("group", "original").alias("group")), "labels"
    )

    row_id = F.col("row")
    members = _with_group_labels(profiles.select("row", "doc_id", "size"), labels)
    sort_key = {"first": F.struct(F.isnull("doc_id"), "doc_id", "row")}
    return with_group_totals(members, ["group"], row_id, sort_key, F.min).select(
        "row",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.row") == row_id).alias("is_first"),
    )


@dataclass(frozen=True)
class _Similarity:
    """Executor-side shingling, profiling and similarity verification."""

    threshold: Fraction
    words: int

    @classmethod
    def of(cls, threshold: float, words: int) -> "_Similarity":
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        return cls(Fraction(threshold).limit_denominator(10_000), words)

    def shingles(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles and their document indices."""
        tokens = TokenizedTexts(texts, lower=True)
        counts = tokens.counts - np.clip(tokens.counts, 1, self.words) + 1
        doc_indices = sizes_to_segment_ids(counts)
        # Zero-pad each text so that a short text still yields one full-length shingle.
        pad_positions = np.repeat(tokens.offsets[1:], self.words - 1)
        hashes = np.insert(tokens.hashes(), pad_positions, 0)
        combined = np.zeros(len(hashes) - self.words + 1, np.uint64)
        for offset in range(self.words):
            combined *= 0x9E3779B97F4A7C15
            combined ^= combined >> 32
            combined += hashes[offset : offset + len(combined)]
        keys = splitmix64(
            combined[
                concat_ranges(tokens.offsets[:-1], counts)
                + doc_indices * (self.words - 1)
            ]
        )
        unique_mask = unique_per_document_mask(keys, doc_indices)
        return keys[unique_mask], doc_indices[unique_mask]

    def census_keys(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, _ = self.shingles(rows["text"])
        return keys, np.zeros(len(keys), np.uint8)

    def profiles(
        self, key_counter: Census, block: int, rows: pa.Table, key_stats: pa.Table
    ) -> pa.Table:
        """Compute set sizes and postings. Unshared shingles sort first and need no postings."""
        keys, doc_indices = self.shingles(rows["text"])
        sizes = np.bincount(doc_indices, minlength=len(rows))
        shared, counts, _ = key_counter.look_up(key_stats, keys)
        order = shared[np.lexsort([keys[shared], counts, doc_indices[shared]])]
        keys = keys[order]
        doc_indices = doc_indices[order]

        ends = np.searchsorted(doc_indices, np.arange(len(rows)), "right")[doc_indices]
        remaining = ends - np.arange(len(keys))
        size = sizes[doc_indices]
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix = np.flatnonzero(remaining * denominator >= size * numerator)
        columns = [
            keys[prefix].view(np.int64),
            (remaining * (denominator + numerator) // numerator - size)[prefix],
        ]
        for bucket in range(_NUM_RANGES):
            bucket_cumsum = sizes_to_offsets(keys % _NUM_RANGES == bucket)
            columns.append(
                (bucket_cumsum[ends[prefix]] - bucket_cumsum[prefix + 1]).astype(
                    np.int32
                )
            )
        postings = pa.StructArray.from_arrays(
            columns, ["shingle", "reach", *_REMAINDER_COLUMNS]
        )
        posting_counts = np.bincount(doc_indices[prefix], minlength=len(rows))
        row_indices = np.arange(len(rows))
        profiles = {
            "row": block + row_indices,
            "doc_id": rows["doc_id"],
            "size": sizes,
            "text": rows["text"].take(pa.array(row_indices, mask=posting_counts == 0)),
            "postings": to_list_array(postings, posting_counts),
        }
        return pa.table(profiles)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each pair's exact Jaccard similarity from its words rather than hashes."""
        cached_row_id, cached_shingles, (numerator, denominator) = (
            None,
            set(),
            self.threshold.as_integer_ratio(),
        )
        for batch in batches:
            overlap, union = np.zeros((2, len(batch)), np.int64)
            pairs = zip(batch["a"].to_pylist(), batch["a_text"], batch["b_text"])
            for i, (row_id, text, other_text) in enumerate(pairs):
                if row_id != cached_row_id:
                    cached_row_id = row_id
                    cached_shingles = self._set_of(text.as_py())
                shingles = self._set_of(other_text.as_py())
                overlap[i] = len(cached_shingles & shingles)
                union[i] = len(cached_shingles) + len(shingles) - overlap[i]
            scores = {
                "similarity": overlap / union,
                "similar": overlap * denominator >= union * numerator,
            }
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], **scores})

    def _set_of(self, text: bytes) -> set[tuple[bytes, ...]]:
        tokens = text.lower().split()
        return set(
            zip(*(tokens[offset:] for offset in range(min(self.words, len(tokens)))))
        )


def _find_similarity_edges(sets: DataFrame, rule: _Similarity, crowd: int) -> DataFrame:
    """Return enough edges to preserve the connected components of the full similarity graph.

    Early passes merge the groups that share hot shingles by comparing each set with only its
    highest-scoring pivot. The last pass compares all candidate pairs still in different groups.
    """
    postings = sets.select("row", "size", F.inline("postings"))
    grouped = postings.withColumn("group", F.col("row"))
    verified_dfs = []
    previous_hot_count = None
    while True:
        # The smaller set of a similar pair always has reach >= size, so only those postings are
        # indexed. Postings with the same shingle and group form a posting list.
        indexed = grouped.filter("reach >= size")
        posting_lists = _build_posting_lists(indexed)
        pivots = store(_pivots(posting_lists, crowd), "pivots")
        hot_count = pivots.agg(F.sum("lists")).first()[0]
        is_last_pass = not hot_count or (
            previous_hot_count is not None and hot_count > 0.9 * previous_hot_count
        )
        pairs = _find_candidate_pairs(
            grouped, posting_lists if is_last_pass else pivots, indexed, rule.threshold
        )
        for verified_df in verified_dfs:
            pairs = pairs.join(verified_df, ["a", "b"], "left_anti")
        if not is_last_pass:
            best = F.max(F.struct("promise", "a", "b")).alias("best")
            pairs = pairs.groupBy("row").agg(best).select("best.*")
        verified_dfs.append(
            store(_verified(pairs.select("a", "b").distinct(), sets, rule), "pairs")
        )
        edges = reduce(DataFrame.union, verified_dfs).filter("similar").select("a", "b")
        if is_last_pass:
            return edges
        labelled = _with_group_labels(
            sets.select("row", "size", "postings"), _label_components(edges)
        )
        grouped = store(labelled, "postings").select(
            "row", "size", "group", F.inline("postings")
        )
        previous_hot_count = hot_count


def _build_posting_lists(indexed: DataFrame) -> DataFrame:
    """Aggregate postings by shingle and group, with bounds that pass a filter if any posting does."""
    bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    return indexed.groupBy("shingle", "group").agg(
        F.count("*").alias("members"), *bounds
    )


def _pivots(posting_lists: DataFrame, crowd: int) -> DataFrame:
    """Pick each hot shingle's shortest posting list, breaking ties by highest reach-to-size ratio."""
    best = F.min(
        F.struct("members", F.col("size") / F.col("reach"), "group", "size", "reach")
    )
    shingle_stats = posting_lists.groupBy("shingle").agg(
        F.count("*").alias("lists"), best.alias("best")
    )
    hot_shingles = shingle_stats.filter(F.col("lists") > crowd)
    return hot_shingles.select(
        "shingle", "lists", "best.group", "best.size", "best.reach"
    )


def _find_candidate_pairs(
    probes: DataFrame, posting_lists: DataFrame, indexed: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join probes to other groups' postings and return the pairs that pass all filters."""
    # Checking each size against the other's reach applies both the length and positional filters.
    in_reach = F.expr(
        "probe.shingle = other.shingle AND probe.size <= other.reach AND other.size <= probe.reach"
    )
    cross_group_match = in_reach & F.expr("probe.group != other.group")
    list_matches = probes.alias("probe").join(
        posting_lists.alias("other"), cross_group_match
    )
    list_matches = list_matches.select(
        "probe.*", F.col("other.group").alias("visited")
    ).alias("probe")
    candidates = list_matches.join(
        indexed.alias("other"), in_reach & F.expr("visited = other.group")
    )

    # Suffix filter: in each hash bucket, the overlap is bounded by the smaller of the two counts.
    max_overlap = 1 + sum(
        F.least(f"probe.{name}", f"other.{name}").cast("long")
        for name in _REMAINDER_COLUMNS
    )
    total_size, (numerator, denominator) = (
        F.expr("probe.size + other.size"),
        threshold.as_integer_ratio(),
    )
    return candidates.filter(
        max_overlap * (denominator + numerator) >= total_size * numerator
    ).select(
        "probe.row",
        F.least("probe.row", "other.row").alias("a"),
        F.greatest("probe.row", "other.row").alias("b"),
        (max_overlap / total_size).alias("promise"),
    )


def _verified(pairs: DataFrame, sets: DataFrame, rule: _Similarity) -> DataFrame:
    """Verify candidate pairs, returning ``a``, ``b``, ``similarity`` and a ``similar`` flag."""
    with_texts = pairs = store(pairs, "candidates")
    for side, other in ("ba", "ab"):
        texts = sets.select(
            F.col("row").alias(side), F.col("text").alias(f"{side}_text")
        )
        with_texts = salted_join(with_texts, texts, side, spread=other, keys=pairs)
    return with_texts.mapInArrow(
        rule.verify, "a long, b long, similarity double, similar boolean"
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``row`` in ``edges`` with its connected component as ``group``."""
    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    return connected_components(store(symmetric_edges, "links")).toDF("row", "group")


def _with_group_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "row", "left").withColumn(
        "group", F.coalesce("group", "row")
    )
