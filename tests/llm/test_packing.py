"""Tests for sequence packing: round trip, mixture weights and parity with a sequential packer."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, generate_text, check_same_rows
from ticklake.llm.packing import DeficitRoundRobin, assemble_sequences, pack_mixture
from ticklake.llm.tokens import Vocabulary

SCHEMA = "doc_id long, text string, source string"
WORD_VOCABULARY = Vocabulary("word_bpe_49k.json")
RNG = random.Random(5)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "a ^ b^ ^^",
    "It's é ́a ΟΔΟΣ 12 b\x1c<|endoftext|>x\x85y 　 😀",
]
TEXTS = [generate_text(RNG, RNG.randint(1, 200)) for _ in range(150)]
TEXTS += [*EDGE_CASE_TEXTS, generate_text(RNG, 4000)]
ROWS = [
    (n, text, RNG.choice(["a", "a", "b", "c", None])) for n, text in enumerate(TEXTS)
]


def run_packing(spark, rows, vocabulary=WORD_VOCABULARY, **options):
    return pack_mixture(
        make_documents_df(spark, rows, SCHEMA), vocabulary, 1, 256, **options
    )


def in_order(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def reference_deficit_round_robin(totals, quanta, cell_size):
    """Return each token's queue index in output order, using textbook deficit round-robin."""
    remaining = list(totals)
    deficits = [0.0] * len(totals)
    schedule = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= cell_size:
                schedule += [queue] * min(cell_size, remaining[queue])
                remaining[queue] -= min(cell_size, remaining[queue])
                deficits[queue] -= cell_size
    return schedule


@pytest.mark.parametrize(
    ("file", "options"),
    [
        ("word_bpe_49k.json", {"queues": 2, "stripe_tokens": 900}),
        ("byte_bpe_50k.json", {"weights": {"a": 1, "b": 0.01, "absent": 3}}),
    ],
)
def test_every_token_is_packed_once_without_gaps(spark, file, options):
    vocabulary = Vocabulary(file)
    pieces = in_order(run_packing(spark, ROWS, vocabulary, **options))
    offsets = itertools.accumulate((piece.length for piece in pieces), initial=0)
    assert all(
        divmod(offset, 256) == (p.sequence_id, p.offset)
        for offset, p in zip(offsets, pieces)
    )
    assert all(0 < piece.length <= 256 - piece.offset for piece in pieces)

    tokens_by_doc = {doc_id: [] for doc_id, _, _ in ROWS}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    encode = Tokenizer.from_str(vocabulary.definition).encode
    for doc_id, text, _ in ROWS:
        assert tokens_by_doc[doc_id] == [
            *encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)


def test_distributed_packing_matches_sequential_reference(spark):
    weights = {None: 1, "a": 2, "b": 60, "c": 1}
    pieces = in_order(
        run_packing(spark, ROWS, weights=weights, cell=7, stripe_tokens=500)
    )
    schedule = [
        list(weights).index(piece.source)
        for piece in pieces
        for _ in range(piece.length)
    ]
    totals = [schedule.count(queue) for queue in range(4)]
    assert schedule == reference_deficit_round_robin(totals, [4, 8, 240, 4], 7)


def test_sequences_match_target_mixture_weights(spark):
    weights = {"a": 0.2, "b": 0.5, "c": 0.2, None: 0.1}
    token_counts = Counter()
    for piece in run_packing(spark, ROWS, weights=weights, cell=1).collect():
        token_counts[piece.sequence_id, piece.source] += piece.length
    for sequence_id, (source, weight) in itertools.product(range(20), weights.items()):
        assert abs(token_counts[sequence_id, source] - 256 * weight) <= len(weights)


def test_round_lookup_handles_floating_point_error():
    scheduler = DeficitRoundRobin(
        np.array([10**13] * 3), np.array([0.1, 2048 / 3, 32 / 7]), 32
    )
    queues = np.arange(90_000) % 3
    token_offsets = 10**12 + 32 * np.arange(90_000)
    rounds = scheduler.round_of(queues, token_offsets)
    assert np.all(scheduler.served(queues, rounds) <= token_offsets)
    assert np.all(scheduler.served(queues, rounds + 1) > token_offsets)


def test_sequences_are_assembled_and_padded(spark):
    rows = [(None, "a", None), (4, "b", "x"), (4, "b", "x")]
    (sequence,) = assemble_sequences(run_packing(spark, rows), 256, pad_id=9).collect()
    token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
    assert token_ids[1:6:2] == [1, 1, 1] and token_ids[6:] == [9] * 250
    assert check_same_rows(
        [(p.doc_id, p.length) for p in sequence.pieces], [(None, 2), (4, 2), (4, 2)]
    )


def test_handles_empty_table_and_rejects_non_positive_weights(spark):
    assert run_packing(spark, []).collect() == []
    with pytest.raises(ValueError, match="positive"):
        run_packing(spark, ROWS, weights={"a": 0})
