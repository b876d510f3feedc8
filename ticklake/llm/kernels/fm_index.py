"""An FM-index over integer symbols, with vectorised batch search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and for
matching statistics Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact
Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from ticklake.llm.kernels.arrays import (
    RefinableRanking,
    RangeMinSparseTable,
    sizes_to_offsets,
    sizes_to_segment_ids,
)

# Symbol 0 is the end-of-text sentinel and 1 ends each document. Input symbols are shifted past both.
_SEPARATOR = 1
_RESERVED = 2


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        remaining_bits = self._words[word_indices] >> (positions & 63).view(np.uint64)
        return self._before[1:][word_indices] - np.bitwise_count(remaining_bits)


class WaveletTree:
    """A symbol sequence stored as a wavelet matrix, with one bit vector per tree level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        # Partitioning on the lowest bit first leaves the symbols sorted after the last level.

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, plus all smaller symbols."""
        for bit, level in enumerate(self._levels):
            ones = level.rank(positions)
            positions = np.where(
                symbols & (1 << bit), level.zeros + ones, positions - ones
            )
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return :meth:`sorted_rank` for the symbols stored at ``positions`` (the LF mapping)."""
        for level in self._levels:
            ones = level.rank(positions)
            positions = np.where(level[positions], level.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of a document collection, with a sampled suffix array.

    ``symbols`` holds the concatenated documents and ``sizes`` their lengths. Every ``sample``-th
    text position is stored. A *row* is an index into the suffix array. Matches never cross
    document boundaries.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, sample: int = 16):
        self._origins = sizes_to_offsets(sizes + 1)
        text = np.insert(
            symbols.astype(np.int32) + _RESERVED, np.cumsum(sizes), _SEPARATOR
        )
        text = np.append(text, np.int32(0))
        self.rows = len(text)
        suffix_array = self._sort_suffixes(text)
        self._transform = WaveletTree(
            text[suffix_array - 1], max(int(text.max()) + 1, _RESERVED)
        )
        is_sampled = suffix_array % sample == 0
        self._sampled = BitVector(is_sampled)
        self._positions = suffix_array[is_sampled]

    def extend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step: return the row intervals after prepending each symbol.

        ``intervals[0]`` holds the start rows and ``intervals[1]`` the exclusive end rows.
        """
        return self._transform.sorted_rank(symbols + _RESERVED, intervals)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the interval of rows matching each pattern ``symbols[end - size : end]``."""
        intervals = np.tile([[0], [self.rows]], len(ends))
        active, match_length = np.arange(len(ends)), 0
        while len(active):
            match_length += 1
            extended = self.extend(
                symbols[ends[active] - match_length], intervals[:, active]
            )
            intervals[:, active] = extended
            active = active[
                (extended[0] < extended[1]) & (sizes[active] > match_length)
            ]
        return intervals

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and the offset within that document of each row's suffix."""
        positions = np.empty_like(rows)
        active = np.arange(len(rows))
        lf_steps = 0
        while len(active):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._positions[self._sampled.rank(rows[is_sampled])] + lf_steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            lf_steps += 1
        doc_indices = np.searchsorted(self._origins, positions, "right") - 1
        return doc_indices, positions - self._origins[doc_indices]

    def _sort_suffixes(self, text: np.ndarray) -> np.ndarray:
        """Build the suffix array by prefix doubling, starting from prefixes packed into an int64."""
        bits_per_symbol = max(1, int(text.max()).bit_length())
        prefix_length = min(63 // bits_per_symbol, len(text))
        keys = np.zeros(len(text), np.int64)
        for offset in range(prefix_length):
            keys <<= bits_per_symbol
            keys[: len(text) - offset] |= text[offset:]
        ranking = RefinableRanking(keys)
        tied = ranking.tied()
        while len(tied):
            tied = ranking.refine(tied, tied + prefix_length)
            prefix_length *= 2
        return ranking.order


class MatchIndex(FMIndex):
    """An FM-index that finds the longest matches in documents with a lower age than the query."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, ages: np.ndarray):
        self._age_at = np.append(ages[sizes_to_segment_ids(sizes + 1)], ages.max())
        super().__init__(symbols, sizes)

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ages: np.ndarray,
    ) -> np.ndarray:
        """Return the longest match length from each position, among documents with a lower age.

        Each query ``symbols[start:end]`` has its own age and is scanned backwards. Matches stop at
        the end of their query. Where queries overlap, the longer match is used.
        """
        max_lengths = np.zeros(len(symbols), np.int64)
        positions, lengths = ends - 1, np.zeros_like(ends)
        intervals = np.tile([[0], [self.rows]], len(ends))
        while len(positions):
            extended = self.extend(symbols[positions], intervals)
            matched = extended[0] < extended[1]
            matched[matched] = self._ages.least(*extended[:, matched]) < ages[matched]
            needs_retry = ~matched & (lengths > 0)
            intervals, lengths = (
                np.where(matched, extended, intervals),
                lengths + matched,
            )
            intervals[:, needs_retry], lengths[needs_retry] = self._widen(
                *intervals[:, needs_retry]
            )
            np.maximum.at(max_lengths, positions[matched], lengths[matched])
            positions = positions - ~needs_retry
            active = positions >= starts
            positions, starts, ages, lengths = (
                a[active] for a in (positions, starts, ages, lengths)
            )
            intervals = intervals[:, active]
        return max_lengths

    def _widen(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Truncate each match to its parent LCP interval; return the intervals and match lengths."""
        boundary = np.where(self._common[starts] > self._common[ends], starts, ends)
        return self._enclosing[:, boundary], self._common[boundary]

    def _sort_suffixes(self, text: np.ndarray) -> np.ndarray:
        """Build the suffix array by prefix doubling.

        Also store the longest common prefix (LCP) array, the enclosing LCP intervals and a range
        minimum table of row ages.
        """
        ranking = RefinableRanking(text)
        tied, rank_history = ranking.tied(), []
        while len(tied):
            rank_history.append(ranking.ranks.astype(np.int32))
            tied = ranking.refine(tied, tied + (1 << len(rank_history) - 1))
        suffix_array = ranking.order

        self._common = np.zeros(len(text) + 1, np.int32)
        lcp = self._common[1:-1]
        while rank_history:
            ranks = rank_history.pop()
            same_rank = ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
            lcp[same_rank] += 1 << len(rank_history)
        prev_smaller = len(text) - _next_smaller_indices(self._common[::-1])[::-1]
        self._enclosing = np.stack([prev_smaller, _next_smaller_indices(self._common)])
        self._ages = RangeMinSparseTable(self._age_at[suffix_array])
        return suffix_array


def _next_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's next smaller value, or the last index if there is none."""
    last_index = len(values) - 1
    indices = np.arange(len(values), dtype=np.int32)
    for level, minima in reversed(list(enumerate(RangeMinSparseTable(values).levels))):
        indices = np.minimum(
            indices + (minima[indices] >= values) * np.int32(1 << level), last_index
        )
    return indices
