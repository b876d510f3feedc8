"""Word-level substring deduplication across documents, using matching statistics."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.blocks import BLOCK_BYTES, Blocks
from ticklake.llm.frames import (
    CARRIED_COLUMN,
    carried,
    select_id_and_text,
    with_carried_field,
)
from ticklake.llm.kernels.arrays import (
    SPANS_TYPE,
    Spans,
    to_list_array,
    sizes_to_segment_ids,
    concat_ranges,
)
from ticklake.llm.kernels.fm_index import MatchIndex
from ticklake.llm.kernels.words import TokenizedTexts
from ticklake.llm.repeats import (
    RepeatSearch,
    Units,
    deduplicate_passages,
    choose_ngram_size,
)

# Long texts are split into overlapping lanes of this many windows, which are searched in lockstep.
_LANE_WINDOWS = 128


def remove_repeated_words(
    docs: DataFrame,
    length: int = 50,
    *,
    carry: Sequence[str] = (),
    fan_in: int = 256,
    shard_bytes: int = 2 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every run of ``length`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Matches are computed on the original
    input, and duplicates within a document are kept. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, the maximal ``removed`` word spans, the ``kept`` words joined by
    single spaces, and the ``carry`` columns in a ``carried`` struct.

    Candidate duplicates are partitioned into shards (see :mod:`ticklake.llm.repeats`). Each shard
    builds an FM-index and uses backward search to find, at every word, the longest match in an
    earlier document. The size parameters affect only partitioning, never the result.

    Null text has no words, and null ids sort last. Rows with the same id are not deduplicated
    against each other. Other columns are ignored, and empty input produces empty output.
    """
    match_fn = partial(_match_shard, length=length)
    ngram_size = choose_ngram_size(length)
    search = RepeatSearch(
        _tokenize_words, match_fn, length, ngram_size, fan_in, shard_bytes, shard_bytes
    )
    blocks = Blocks.of(select_id_and_text(docs, *carried(carry)), block_bytes)

    def remove_spans(block_id: int, rows: pa.Table, matches: pa.Table) -> pa.Table:
        words = TokenizedTexts(rows["text"])
        bounds = matches["start"].to_numpy(), matches["end"].to_numpy()
        spans = Spans(words.counts, matches["row"].to_numpy() - block_id, *bounds)
        kept_words = words.to_arrow().filter(spans.outside()).cast(pa.binary())
        columns = {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": spans.covered(),
            "removed": spans.to_arrow(),
            "kept": pc.binary_join(
                to_list_array(kept_words, words.counts - spans.covered()), b" "
            ),
        }
        return pa.table(
            columns | ({CARRIED_COLUMN: rows[CARRIED_COLUMN]} if carry else {})
        )

    schema = (
        f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, kept binary"
    )
    result_df = blocks.visit(
        search.spans(blocks), remove_spans, with_carried_field(schema, blocks.schema)
    )
    return result_df.withColumn("kept", F.col("kept").cast("string"))


def _tokenize_words(texts: pa.ChunkedArray) -> Units:
    """Encode words as 32-bit hashes. These are used only for routing; shards compare words exactly."""
    words = TokenizedTexts(texts)
    return Units(
        words.hashes().astype(np.uint32),
        words.offsets,
        words.data,
        lambda starts, ends: (words.starts[starts], words.ends[ends - 1]),
    )


def _match_shard(
    parts: Iterator[pa.Table], length: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    shard = pa.concat_tables(parts)
    yield shard, _find_repeated_windows(
        shard["text"], shard["doc_id"].to_numpy(), length
    )


def _find_repeated_windows(
    texts: pa.ChunkedArray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag each word that starts a ``length``-word window also found in a text with a smaller id."""
    words = TokenizedTexts(texts)
    symbols, _ = words.encode()
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    _, min_ranks, text_indices = deduplicate_passages(texts, doc_ranks)
    distinct_rows = np.unique(text_indices, return_index=True)[1]
    sizes = words.counts[distinct_rows]
    indexed_symbols = symbols[concat_ranges(words.offsets[distinct_rows], sizes)]
    index = MatchIndex(indexed_symbols, sizes, min_ranks.astype(np.int32))

    lane_counts = -(-np.maximum(words.counts - length + 1, 0) // _LANE_WINDOWS)
    row_indices = sizes_to_segment_ids(lane_counts)
    starts = words.offsets[row_indices] + _LANE_WINDOWS * concat_ranges(0, lane_counts)
    ends = np.minimum(
        starts + _LANE_WINDOWS + length - 1, words.offsets[row_indices + 1]
    )
    return (
        index.matching_statistics(symbols, starts, ends, doc_ranks[row_indices])
        >= length
    )
