"""Detect and remove benchmark passages from training data, using one FM-index per shard."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.frames import (
    CARRIED_COLUMN,
    carried,
    select_id_and_text,
    store,
    with_carried_field,
)
from ticklake.llm.kernels.arrays import (
    SPANS_TYPE,
    Spans,
    to_binary_array,
    rebatch_by_bytes,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    to_contiguous_array,
)
from ticklake.llm.kernels.fm_index import FMIndex
from ticklake.llm.kernels.words import NON_ALPHANUMERIC, TokenizedTexts

# Per-item overhead on top of the text size, so a chunk of many tiny items is still bounded.
_ITEM_OVERHEAD_BYTES = 16
_ITEM_IDS_TYPE = "array<string>"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    *,
    carry: Sequence[str] = (),
    shard_bytes: int = 4 << 20,
    benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Find and remove every n-gram of ``length`` words that also occurs in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns; shorter items are matched in full. Words are
    runs of ASCII letters, digits and characters from other scripts, with ASCII-only case folding.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``hits`` (merged word spans),
    ``items`` (distinct matched item ids, as sorted strings), ``kept`` (the text with the hits
    removed), and the ``carry`` columns in a ``carried`` struct.

    Documents are indexed within their input partition, ``shard_bytes`` at a time, and are never
    shuffled. The benchmark is sized and then broadcast in chunks of about ``benchmark_bytes``,
    with one pass over the documents per chunk.

    Null texts have no words. An item with a null id produces hits but is omitted from ``items``.
    Duplicate documents each get a row, while duplicate items count once. Other columns are
    ignored. An empty benchmark produces no hits, and empty ``docs`` produce an empty result.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    items_df = items_df.filter(F.isnotnull("text")).distinct()
    item_bytes = (
        F.length("text")
        + F.length(F.coalesce("item_id", F.lit("")))
        + _ITEM_OVERHEAD_BYTES
    )
    num_chunks = (
        items_df.agg(F.sum(item_bytes)).first()[0] or 0
    ) // benchmark_bytes + 1

    empty_matches = F.array().cast(SPANS_TYPE).alias("hits"), F.array().cast(
        _ITEM_IDS_TYPE
    ).alias("items")
    df = select_id_and_text(docs, *empty_matches, *carried(carry))
    ddl = f"doc_id long, n_words long, n_hit long, hits {SPANS_TYPE}, items {_ITEM_IDS_TYPE}, text binary"
    schema = with_carried_field(ddl, df.schema)
    for chunk_id in range(num_chunks):
        chunk_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == chunk_id
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(chunk_df.toArrow())
        is_last_pass = chunk_id == num_chunks - 1
        df = df.mapInArrow(
            _make_scanner(broadcast_items, length, shard_bytes, is_last_pass), schema
        )
        if not is_last_pass:
            df = store(df, "decontaminated")
            broadcast_items.destroy()
    item_ids = F.array_sort(F.array_distinct("items"))
    final_columns = {"items": item_ids, "text": F.col("text").cast("string")}
    return df.withColumns(final_columns).withColumnRenamed("text", "kept")


@dataclass(frozen=True)
class _Phrases:
    """The n-grams of benchmark items. N-gram ``i`` is the ``sizes[i]`` words before ``ends[i]``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    items: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, length: int) -> "_Phrases":
        tokens = TokenizedTexts(items["text"], NON_ALPHANUMERIC, lower=True)
        codes, vocabulary = tokens.encode()
        sizes = np.clip(tokens.counts, 1, length)
        ngram_counts = tokens.counts - sizes + 1
        item_indices = sizes_to_segment_ids(ngram_counts)
        ends = concat_ranges(tokens.offsets[:-1] + sizes, ngram_counts)
        return cls(
            to_contiguous_array(items["item_id"]),
            vocabulary,
            codes,
            item_indices,
            ends,
            sizes[item_indices],
        )

    def find_in(
        self, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
        """Return each match's document index, start and end, and the items matched per document."""
        symbols, vocabulary = tokens.encode()
        remapped_codes = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )
        oov_cumsum = sizes_to_offsets(remapped_codes < 0)
        candidates = np.flatnonzero(
            oov_cumsum[self.ends] == oov_cumsum[self.ends - self.sizes]
        )
        index = FMIndex(symbols, tokens.counts)
        range_starts, range_ends = index.search(
            remapped_codes, self.ends[candidates], self.sizes[candidates]
        )

        # Identical n-grams share an FM-index range and size, so each is located only once.
        matched = np.flatnonzero(range_starts < range_ends)
        matched = matched[
            np.lexsort([self.sizes[candidates[matched]], range_starts[matched]])
        ]
        ngrams = candidates[matched]
        range_starts = range_starts[matched]
        range_ends = range_ends[matched]
        run_starts, run_lengths = find_runs(range_starts, self.sizes[ngrams])
        match_counts = (range_ends - range_starts)[run_starts]
        doc_indices, starts = index.locate(
            concat_ranges(range_starts[run_starts], match_counts)
        )
        run_ids = sizes_to_segment_ids(match_counts)

        matched_docs, matched_runs = np.unique([doc_indices, run_ids], axis=1)
        items = self.items[
            ngrams[concat_ranges(run_starts[matched_runs], run_lengths[matched_runs])]
        ]
        matched_docs, items = np.unique(
            [np.repeat(matched_docs, run_lengths[matched_runs]), items], axis=1
        )
        doc_items = pa.table(
            {"document": matched_docs, "item": self.item_ids.take(items)}
        ).drop_null()
        return (
            doc_indices,
            starts,
            starts + self.sizes[ngrams[run_starts]][run_ids],
            doc_items,
        )


def _make_scanner(
    broadcast_items: Broadcast, length: int, shard_bytes: int, remove_hits: bool
) -> Callable:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _Phrases.of(broadcast_items.value, length)
        for shard in rebatch_by_bytes(batches, shard_bytes):
            yield from _scan_shard(shard, phrases, remove_hits).to_batches()

    return scan_partition


def _scan_shard(shard: pa.Table, phrases: _Phrases, remove_hits: bool) -> pa.Table:
    """Find ``phrases`` in the shard and merge them with the hits and items from earlier passes."""
    tokens = TokenizedTexts(shard["text"], NON_ALPHANUMERIC, lower=True)
    *new_hits, doc_items = phrases.find_in(tokens)

    hits = to_contiguous_array(shard["hits"])
    items = to_contiguous_array(shard["items"])
    previous_hits = hits.value_parent_indices(), *hits.flatten().flatten()
    spans = Spans(tokens.counts, *map(np.append, new_hits, previous_hits))
    previous_items = pa.table(
        {"document": items.value_parent_indices(), "item": items.flatten()}
    )
    doc_items = pa.concat_tables(
        [previous_items, doc_items.cast(previous_items.schema)]
    ).sort_by("document")
    item_counts = np.bincount(doc_items["document"].to_numpy(), minlength=len(shard))

    columns = {
        "doc_id": shard["doc_id"],
        "n_words": tokens.counts,
        "n_hit": spans.covered(),
        "hits": spans.to_arrow(),
        "items": to_list_array(to_contiguous_array(doc_items["item"]), item_counts),
        "text": (
            _remove_matched_spans(shard["text"], tokens, spans)
            if remove_hits
            else shard["text"]
        ),
    }
    return pa.table(
        columns
        | {name: shard[name] for name in shard.column_names if name == CARRIED_COLUMN}
    )


def _remove_matched_spans(
    texts: pa.ChunkedArray, tokens: TokenizedTexts, hits: Spans
) -> pa.BinaryArray:
    """Remove each hit from the texts, from the start of its first word to the end of its last."""
    data, offsets = flatten_bytes(texts)
    first_word = tokens.offsets[hits.owners]
    byte_offset = tokens.origins[hits.owners]
    starts = tokens.starts[first_word + hits.starts] - byte_offset
    ends = tokens.ends[first_word + hits.ends - 1] - byte_offset
    byte_spans = Spans(np.diff(offsets), hits.owners, starts, ends)
    return to_binary_array(
        data[byte_spans.outside()], byte_spans.sizes - byte_spans.covered()
    )
