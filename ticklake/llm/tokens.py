"""Encode documents as token ids."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from ticklake.llm.frames import select_id_and_text
from ticklake.llm.kernels.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    to_list_array,
    segment_sums,
    concat_ranges,
)
from ticklake.llm.kernels.words import TokenizedTexts

_BATCH_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1 << 21
_WORDS_PER_CALL = 64
# Delimits words that are encoded in one call. Any rare single-token word works.
_SEPARATOR = "^"


class Vocabulary:
    """A ``tokenizers`` JSON file, read on the driver and broadcast to executors.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str):
        self.definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            "utf-8"
        )
        config = json.loads(self.definition)
        self.size = len(config["model"]["vocab"]) + len(config["added_tokens"])
        # An end-of-word suffix already marks word boundaries, so whitespace does not affect the ids.
        self.by_word = bool(config["model"].get("end_of_word_suffix"))

    def id_type(self, eos_id: int) -> np.dtype:
        """Return the narrowest little-endian integer dtype that fits every token id."""
        return np.dtype("<u2" if max(self.size, eos_id + 1) <= 1 << 16 else "<u4")


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, *extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, ``extra_cols``, ``doc_tokens`` and ``ids`` (token ids, then ``eos_id``)."""
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    by_word = vocabulary.by_word
    id_type = vocabulary.id_type(eos_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        for rows in rebatch_by_bytes(batches, _BATCH_BYTES):
            ids, sizes = (encoder.by_word if by_word else encoder.by_text)(rows["text"])
            ids = np.insert(ids.astype(id_type), np.cumsum(sizes), eos_id)
            rows = rows.drop_columns("text").append_column(
                "doc_tokens", pa.array(sizes + 1)
            )
            yield from rows.append_column(
                "ids", to_binary_array(ids, sizes + 1)
            ).to_batches()

    input_df = select_id_and_text(docs, *extra_cols)
    schema = input_df.drop("text").schema.add("doc_tokens", "long").add("ids", "binary")
    return input_df.mapInArrow(encode_batches, schema)


class _Encoder:
    """Encodes texts into a flat array of token ids and a token count per text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def by_text(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = [
            encode([text], add_special_tokens=False)[0].ids
            for text in _decode_texts(texts)
        ]
        sizes = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.int32), sizes

    def by_word(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode like :meth:`by_text`, but call the tokenizer only for uncached words."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        words = TokenizedTexts(texts)
        codes, distinct_words = words.encode()
        cache_hits = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(distinct_words.take(cache_misses))
        starts = self._offsets[cache_indices]
        sizes = (self._offsets[cache_indices + 1] - starts)[codes]
        return self._ids[concat_ranges(starts[codes], sizes)], segment_sums(
            sizes, words.offsets
        )

    def _learn(self, words: pa.Array) -> None:
        separator_ids = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        delimited = pc.binary_join_element_wise(
            words.cast(pa.binary()), _SEPARATOR.encode(), b" "
        )
        batch_sizes = np.bincount(np.arange(len(words)) // _WORDS_PER_CALL)
        ids, _ = self.by_text(
            pc.binary_join(to_list_array(delimited, batch_sizes), b" ")
        )
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(ends) == len(words):
            ids = np.delete(ids, ends)
            sizes = np.diff(ends, prepend=-1) - 1
        else:
            ids, sizes = self.by_text(words)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.append(self._ids, ids)
        self._offsets = np.append(self._offsets, self._offsets[-1] + np.cumsum(sizes))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [text.decode(errors="replace") for text in texts.fill_null(b"").to_pylist()]
