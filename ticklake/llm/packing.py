"""Pack documents into training sequences that each follow a target source mixture.

Each source is a token queue, and the queues are scheduled with deficit round-robin (Shreedhar and
Varghese, 1996). In every round a queue is credited a quantum (its share of one sequence's length),
emits as many whole cells (fixed-size token blocks) as its credit allows, and carries the remainder
forward as its deficit. The emitted tokens form a single stream that is split into sequences, so
only the last sequence needs padding.

Because cells have a fixed size, a queue's cumulative output after any round has a closed form.
Each task can therefore compute the deficits left by all earlier sequences and partitions on its
own, and the result matches that of a single sequential packer.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.frames import named, store
from ticklake.llm.kernels.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    sizes_to_segment_ids,
    concat_ranges,
    unpack_binary,
)
from ticklake.llm.tokens import Vocabulary, tokenize

_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack_mixture(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    length: int = 2048,
    *,
    weights: Mapping[str | None, float] | None = None,
    source: str = "source",
    cell: int = 32,
    queues: int = 256,
    stripe_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack those into sequences of ``length``.

    A document is encoded as its token ids followed by ``end_id``. Each piece has ``doc_id``,
    ``source``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset``, and its ``ids`` as little-endian 32-bit integers. Every token
    belongs to exactly one piece.

    ``weights`` sets the target proportions by source; the key ``None`` covers all unlisted sources.
    If that key is absent, they keep their share of the corpus. If ``weights`` is omitted, every
    source keeps its corpus share, and all but the ``queues`` largest share a default queue.
    After every round, each source is less than ``cell`` tokens below its target. Once a source is
    exhausted, the others continue in their relative proportions.

    Within a queue, documents are in a deterministic pseudo-random order. Positions are computed in
    stripes of about ``stripe_tokens`` to avoid shuffling an entire source to one task.

    A null text is treated as empty and yields only ``end_id``. A null source counts as unlisted.
    Rows with null or duplicate ids are packed normally. Other columns are ignored, and empty
    input produces no pieces.
    """
    if weights is not None and not all(weight > 0 for weight in weights.values()):
        raise ValueError(
            "Every weight must be positive; filter a source out to leave it unused"
        )
    source_col = named(source).cast("string").alias("source")
    tokens = store(tokenize(docs, vocabulary, end_id, source_col), "tokens")
    source_names = (
        _largest_sources(tokens, queues)
        if weights is None
        else sorted(weights.keys() - {None})
    )
    # Queue 0 is the default for sources without a dedicated queue.
    queue_col = F.array_position(
        F.lit(source_names).cast("array<string>"), F.col("source")
    )
    tokens = tokens.withColumn("queue", F.coalesce(queue_col, F.lit(0)))

    totals = np.zeros(len(source_names) + 1, np.int64)
    for queue_id, total in tokens.groupBy("queue").agg(F.sum("doc_tokens")).collect():
        totals[queue_id] = total
    scheduler = DeficitRoundRobin(
        totals, _compute_queue_shares(totals, source_names, weights) * length, cell
    )
    id_type = vocabulary.id_type(end_id)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 1 << 20, "ids"):
            yield from _pieces(batch, scheduler, length, id_type).to_batches()

    n_stripes = F.get(
        F.lit((totals // stripe_tokens + 1).tolist()), F.col("queue").cast("int")
    )
    return _with_queue_position(tokens, n_stripes).mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens`` and ordered ``pieces``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    n_tokens = F.sum("length").alias("n_tokens")
    sequences = pieces.groupBy("sequence_id").agg(n_tokens, parts.alias("parts"))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(token_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Scheduler for queues that hold ``totals`` tokens and are credited ``quanta`` per round."""

    totals: np.ndarray
    quanta: np.ndarray
    cell: int

    def served(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted after ``rounds`` rounds."""
        n_cells = np.floor(rounds * self.quanta[queues] / self.cell)
        return np.minimum(n_cells * self.cell, self.totals[queues]).astype(np.int64)

    def round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which each queue emits the token at the given position."""
        required_credit = (positions // self.cell + 1) * self.cell
        rounds = np.ceil(required_credit / self.quanta[queues]).astype(np.int64) - 1
        rounds -= self.served(queues, rounds) > positions
        return rounds + (self.served(queues, rounds + 1) <= positions)

    def turn_start(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the stream offset at which each queue's turn starts after ``rounds`` rounds."""
        unique_rounds, round_idx = np.unique(rounds, return_inverse=True)
        all_queues = np.arange(len(self.totals))
        served_before = self.served(all_queues, unique_rounds[:, None])
        turn_sizes = self.served(all_queues, unique_rounds[:, None] + 1) - served_before
        return (
            served_before.sum(axis=1)[round_idx]
            + (turn_sizes.cumsum(axis=1) - turn_sizes)[round_idx, queues]
        )


def _largest_sources(tokens: DataFrame, limit: int) -> list[str]:
    source_sizes = tokens.groupBy("source").agg(F.sum("doc_tokens").alias("n")).dropna()
    return sorted(
        row.source for row in source_sizes.orderBy(F.desc("n"), "source").take(limit)
    )


def _compute_queue_shares(
    totals: np.ndarray,
    source_names: list[str],
    weights: Mapping[str | None, float] | None,
) -> np.ndarray:
    """Return each queue's target fraction of a sequence while no queue is exhausted."""
    corpus_shares = totals / max(totals.sum(), 1)
    if weights is None:
        return corpus_shares
    targets = np.array(
        [weights.get(None, 0), *map(weights.get, source_names)], float
    ) * (totals > 0)
    targets /= targets.sum() or 1
    return (
        targets
        if None in weights
        else np.append(corpus_shares[0], targets[1:] * (1 - corpus_shares[0]))
    )


def _with_queue_position(tokens: DataFrame, n_stripes: Column) -> DataFrame:
    """Add ``position``, the token offset of each document within its queue."""
    tokens = tokens.withColumn("draw", F.xxhash64("doc_id", "doc_tokens"))
    tokens = tokens.withColumn("stripe", F.pmod("draw", n_stripes))
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stripe_sizes = tokens.groupBy("queue", "stripe").agg(
        F.sum("doc_tokens").alias("size")
    )
    stripe_start = F.sum("size").over(
        running_window.partitionBy("queue").orderBy("stripe")
    ) - F.col("size")
    stripe_offsets = stripe_sizes.select(
        "queue", "stripe", stripe_start.alias("stripe_start")
    )
    stripe_window = running_window.partitionBy("queue", "stripe").orderBy(
        "draw", "source", "ids"
    )
    running_total = F.sum("doc_tokens").over(stripe_window)
    position = F.col("stripe_start") + running_total - F.col("doc_tokens")
    return tokens.join(stripe_offsets, ["queue", "stripe"]).withColumn(
        "position", position
    )


def _pieces(
    batch: pa.Table, scheduler: DeficitRoundRobin, length: int, id_type: np.dtype
) -> pa.Table:
    """Split documents at their queue's turn boundaries, then at sequence boundaries."""
    queue, doc_start, doc_size = (
        batch[name].to_numpy() for name in ("queue", "position", "doc_tokens")
    )
    first_round = scheduler.round_of(queue, doc_start)
    n_rounds = scheduler.round_of(queue, doc_start + doc_size - 1) - first_round + 1
    n_cells = (
        (doc_start + doc_size - 1) // scheduler.cell - doc_start // scheduler.cell + 1
    )

    # Queues with a quantum smaller than a cell get one turn per cell; others get one per round.
    has_small_quantum = scheduler.quanta[queue] < scheduler.cell
    n_turns = np.where(has_small_quantum, n_cells, n_rounds)
    doc_idx = sizes_to_segment_ids(n_turns)
    turn = concat_ranges(0, n_turns)
    queue, doc_start, end = (
        queue[doc_idx],
        doc_start[doc_idx],
        (doc_start + doc_size)[doc_idx],
    )
    cell_rounds = scheduler.round_of(
        queue, np.minimum(doc_start + turn * scheduler.cell, end - 1)
    )
    rounds = np.where(
        has_small_quantum[doc_idx], cell_rounds, first_round[doc_idx] + turn
    )
    served = scheduler.served(queue, rounds)
    start = np.maximum(served, doc_start)
    end = np.minimum(scheduler.served(queue, rounds + 1), end)
    stream_shift = scheduler.turn_start(queue, rounds) - served
    start = start + stream_shift
    end = end + stream_shift

    n_sequences = np.where(end > start, (end - 1) // length - start // length + 1, 0)
    span_idx = sizes_to_segment_ids(n_sequences)
    sequence_id = concat_ranges(start // length, n_sequences)
    start = np.maximum(start[span_idx], sequence_id * length)
    piece_sizes = np.minimum(end[span_idx], (sequence_id + 1) * length) - start
    columns = {
        "doc_id": batch["doc_id"].take(doc_idx[span_idx]),
        "source": batch["source"].take(doc_idx[span_idx]),
        "start": start - (stream_shift + doc_start)[span_idx],
        "length": piece_sizes,
        "doc_tokens": doc_size[doc_idx[span_idx]],
        "sequence_id": sequence_id,
        "offset": start - sequence_id * length,
        "ids": to_binary_array(
            unpack_binary(batch["ids"], id_type)[0].astype("<u4"), piece_sizes
        ),
    }
    return pa.table(columns)
