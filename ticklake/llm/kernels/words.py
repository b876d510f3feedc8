"""Vectorized word tokenization for batches of UTF-8 texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticklake.llm.kernels.arrays import (
    sliding_uint64,
    flatten_bytes,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts:
    """A batch of texts split into words, i.e. maximal runs of bytes not in ``separators``.

    ``data`` holds the concatenated texts, each followed by a space, and ``origins`` holds their
    byte offsets. ``starts`` and ``ends`` are the word boundaries in ``data``. Text ``i`` contains
    the words from ``offsets[i]`` up to ``offsets[i + 1]``; null texts have no words. If ``lower``
    is set, ASCII letters are lowercased.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, self.origins = flatten_bytes(padded)
        content = data.tobytes().lower() if lower else data.tobytes()
        self.data = np.frombuffer(content, np.uint8)
        word_mask = content.translate(
            bytes(byte not in separators for byte in range(256))
        )
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._edges, self.origins) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return all words, in order, as an Arrow array."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._edges)),
            pa.py_buffer(self.data),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return gaps_and_words.take(np.arange(1, len(self._edges), 2))

    def encode(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        view = sliding_uint64(self.data)
        sizes = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return splitmix64((view[starts] << unused_bits) + splitmix64(remaining))

        hashes = hash_chunks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            extra_chunks = (sizes[long_words] - 1) // 8
            word_idx = np.repeat(long_words, extra_chunks)
            chunk_offsets = 8 * concat_ranges(1, extra_chunks)
            tail_hashes = hash_chunks(
                self.starts[word_idx] + chunk_offsets, sizes[word_idx] - chunk_offsets
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, sizes_to_offsets(extra_chunks)[:-1]
            )
        return hashes
