"""External-memory induced suffix sorting, with longest common prefix (LCP) lengths.

Implements Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External
Memory" (2013), on batches of suffixes so that it can be vectorised with NumPy.

A suffix is *L-type* if it is greater than the suffix one symbol shorter, and *S-type* otherwise. A
*seed* is a leftmost S-type (LMS) suffix: one that becomes L-type when extended by one symbol.
From the sorted seeds, an ascending sweep sorts the L-type suffixes and a descending sweep sorts
the S-type suffixes. The seeds are sorted by assigning a lexicographic name to each LMS substring
(the text between two consecutive seeds) and recursively sorting the reduced string of names.
LCPs are induced along with the order at every level: the LCP of two adjacent seeds in the reduced
string is used to derive their LCP in the level above.

The text is read sequentially, with no random access. Each suffix is a record with these fields:

``length``   the suffix length, which serves as its ID
``symbols``  its first symbol, followed by the preceding symbols up to the next seed
``steps``    how many of those symbols the current sweep prepends to it
``rank``     the rank of the suffix it was induced from, or its own rank for a seed
``common``   its LCP with the previous record queued for the same first symbol
``run``      the run length of its first symbol
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from ticklake.llm.kernels.arrays import (
    RefinableRanking,
    RangeMinSparseTable,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_start_mask,
    run_start_indices,
)
from ticklake.llm.kernels.disk_queue import DiskPriorityQueue

_RANK_BITS = 40


@dataclass(frozen=True)
class ExternalSortConfig:
    """The spill directory, memory limit per queue and number of suffixes per batch."""

    folder: str
    queue_bytes: int = 32 << 20
    batch: int = 1 << 16

    def queue(self) -> DiskPriorityQueue:
        """Create an empty disk-backed priority queue."""
        return DiskPriorityQueue(self.folder, self.queue_bytes)


class SuffixSorter:
    """A single-use suffix sorter that buffers text chunks in a disk-backed queue."""

    def __init__(self, space: ExternalSortConfig):
        self.size = 0
        self._space = space
        self._pieces = space.queue()
        self._counts = np.zeros(256, np.int64)

    def append(self, data: np.ndarray) -> None:
        """Append bytes to the text."""
        chunk_size = 4 * self._space.batch
        for chunk in (
            data[start : start + chunk_size]
            for start in range(0, len(data), chunk_size)
        ):
            self._pieces.push(
                np.array([-self.size]), pa.record_batch({"bytes": [chunk.tobytes()]})
            )
            self._counts += np.bincount(chunk, minlength=256)
            self.size += len(chunk)

    def sorted_suffixes(self, max_lcp: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of suffix start positions and LCPs in descending lexicographic order.

        Each LCP is relative to the previous suffix in the output and is capped at ``max_lcp``.
        """
        if not self.size:
            return
        sampled_ranks = np.arange(self._space.batch, self.size, self._space.batch)
        pivots = np.unique(
            np.searchsorted(sizes_to_offsets(self._counts), sampled_ranks, "right")
        )
        chunks = (flatten_bytes(rows["bytes"])[0] for rows in self._pieces.drain())
        reversed_chunks = (chunk[::-1].astype(np.int16) + 1 for chunk in chunks)
        for batch in _sort_suffixes(reversed_chunks, pivots, max_lcp, self._space):
            yield self.size - batch.length, batch.common


def _sort_suffixes(
    reversed_chunks: Iterable[np.ndarray],
    pivots: np.ndarray,
    max_lcp: int,
    space: ExternalSortConfig,
) -> Iterator[SimpleNamespace]:
    """Sort the suffixes of a text of positive symbols, supplied in reverse order.

    At most one batch of suffixes may start with symbols between two consecutive ``pivots``.
    """
    seed_queue = space.queue()
    ranker = _SeedRanker(pivots, space)
    lcp_resolver = _SeedLcpResolver(max_lcp, space)
    for seeds, prefixes in _find_seeds(reversed_chunks, max_lcp):
        batch_ids = seeds["number"].to_numpy() // space.batch
        seed_queue.push(batch_ids, seeds)
        lcp_resolver.openings.push(batch_ids, prefixes)
        ranker.add(seeds)

    rank_queue = space.queue()
    rank_batches = ranker.seed_ranks(lcp_resolver.name_limit)
    for seeds, (ranks, name_lcp) in zip(seed_queue.drain(), rank_batches, strict=True):
        seeds = seeds.append_column("rank", pa.array(ranks))
        rank_queue.push(
            ranks // space.batch, seeds.append_column("shared", pa.array(name_lcp))
        )

    sorted_queue = space.queue()
    for batch_id, seeds in enumerate(rank_queue.drain()):
        seeds = seeds.take(_invert_permutation(seeds["rank"].to_numpy() % space.batch))
        lcp_resolver.ask(seeds)
        sorted_queue.push(np.full(len(seeds), batch_id), seeds)

    sweep = _Sweep(pivots, max_lcp, space)
    for seeds, lcp in lcp_resolver.answer(sorted_queue.drain()):
        lcp_columns = {"common": lcp, "run": seeds["run"]}
        sweep.add_seeds(
            _build_seed_batch(seeds, seeds["length"], seeds["rank"], **lcp_columns)
        )
    return sweep.turn(keep_all=True).run()


def _find_seeds(
    reversed_chunks: Iterable[np.ndarray], max_lcp: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield seeds, starting with the empty suffix, each with the next seed's length and prefix.

    A seed's prefix (the ``opening`` column) is its first LMS substring, extended through any
    further repeats of that substring's last symbol.
    """
    pending = np.zeros(1, np.int16)
    base_offset = 0
    seed_count = 0
    first_run_length = 1
    for chunk in chain(reversed_chunks, [pending[:0]]):
        text = np.concatenate([pending, chunk])
        run_starts = run_start_indices(text)
        is_s_type = np.append(True, text[1:] < text[:-1])[run_starts]
        lms_positions = np.flatnonzero(is_s_type[:-1] & ~is_s_type[1:])
        if not len(chunk):
            lms_positions = np.append(lms_positions, len(text) - 1)
        run_lengths = np.append(
            first_run_length, (lms_positions - run_starts[lms_positions] + 1)[1:]
        ).clip(max=max_lcp)
        if len(lms_positions) > 1:
            seeds = {
                "number": seed_count + np.arange(len(lms_positions) - 1),
                "length": base_offset + lms_positions[:-1],
                "steps": np.diff(np.cumsum(~is_s_type)[lms_positions]).astype(np.int32),
                "symbols": _extract_substrings(
                    text, lms_positions[:-1], np.diff(lms_positions) + 1
                ),
                "run": run_lengths[:-1].astype(np.int16),
            }
            sizes = np.minimum(np.diff(lms_positions) + run_lengths[:-1], max_lcp)
            # Clipping is safe because repeats in an earlier chunk equal this chunk's first symbol.
            prefix_symbols = to_list_array(
                text.take(-concat_ranges(-lms_positions[1:], sizes), mode="clip"), sizes
            )
            prefixes = {
                "length": base_offset + lms_positions[1:],
                "opening": prefix_symbols,
            }
            yield pa.record_batch(seeds), pa.record_batch(prefixes)
        pending = text[lms_positions[-1] :]
        base_offset = base_offset + lms_positions[-1]
        seed_count = seed_count + len(lms_positions) - 1
        first_run_length = run_lengths[-1]


class _SeedLcpResolver:
    """Converts the LCPs of adjacent seeds from a count of names to a count of symbols.

    After their shared names, two seeds continue as two shorter seeds with different names, which
    mismatch within their ``opening`` prefixes. Those prefixes are fetched by a queue-based join.
    """

    def __init__(self, max_lcp: int, space: ExternalSortConfig):
        # A name represents at least two symbols and also determines the symbol that follows.
        self.name_limit = max(1, max_lcp // 2)
        self.openings = space.queue()
        self._questions = space.queue()
        self._limit, self._space = max_lcp, space
        self._last_number, self._last_shared = 0, 0

    def ask(self, seeds: pa.RecordBatch) -> None:
        """Enqueue prefix lookups for the next batch of seeds in rank order.

        The ``shared`` column holds each seed's LCP, in names, with the next greater seed.
        """
        seed_ids, ranks, next_name_lcp = (
            seeds[column].to_numpy() for column in ("number", "rank", "shared")
        )
        prev_seed_ids = np.append(self._last_number, seed_ids[:-1])
        name_lcp = np.append(self._last_shared, next_name_lcp[:-1])
        self._last_number, self._last_shared = seed_ids[-1], next_name_lcp[-1]

        unresolved = np.flatnonzero((name_lcp < self.name_limit) & (prev_seed_ids > 0))
        for side, side_ids in enumerate([prev_seed_ids, seed_ids]):
            batch_ids, positions = np.divmod(
                (side_ids - name_lcp - 1)[unresolved], self._space.batch
            )
            lookups = {"place": positions, "slot": 2 * ranks[unresolved] + side}
            self._questions.push(batch_ids, pa.record_batch(lookups))

    def answer(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield the seeds passed to :meth:`ask`, each with its LCP with the next smaller seed."""
        batch_size = self._space.batch
        result_queue = self._space.queue()
        for batch_id, prefixes in enumerate(self.openings.drain()):
            for lookups in self._questions.pop(batch_id, batch_size):
                joined = prefixes.take(lookups["place"]).append_column(
                    "slot", lookups["slot"]
                )
                result_queue.push(
                    lookups["slot"].to_numpy() // (2 * batch_size), joined
                )

        for batch_id, seeds in enumerate(batches):
            # The first two seeds are the empty suffix and its successor, so their LCP is zero.
            lcp = np.where(seeds["rank"].to_numpy() < 2, 0, self._limit)
            for joined in result_queue.pop(batch_id, 2 * batch_size):
                row_by_slot = np.full(2 * batch_size, -1)
                row_by_slot[joined["slot"].to_numpy() % (2 * batch_size)] = np.arange(
                    len(joined)
                )
                positions = np.flatnonzero(row_by_slot[::2] >= 0)
                left = row_by_slot[2 * positions]
                right = row_by_slot[2 * positions + 1]
                base_lcp = (
                    seeds["length"].to_numpy()[positions]
                    - joined["length"].to_numpy()[right]
                )
                lcp[positions] = base_lcp + _common_prefix_lengths(
                    joined["opening"], left, right
                )
            yield seeds, lcp.clip(max=self._limit).astype(np.int16)


class _SeedRanker:
    """Ranks seeds. Each seed record stores the LMS substring that the next seed starts with."""

    def __init__(self, pivots: np.ndarray, space: ExternalSortConfig):
        self.count = 0
        self._space = space
        self._sweep = _Sweep(pivots, 0, space)
        self._pending = space.queue()
        self._kinds = space.queue()

    def add(self, seeds: pa.RecordBatch) -> None:
        """Enqueue the next batch of seeds."""
        next_seed_ids = self.count + 1 + np.arange(len(seeds))
        self._pending.push(
            next_seed_ids // self._space.batch, seeds.select(["steps", "symbols"])
        )
        self.count += len(seeds)

    def seed_ranks(self, max_lcp: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of seed ranks and LCPs in insertion order.

        Each LCP counts the leading names shared with the next greater seed, capped at ``max_lcp``.
        """
        self._queue_distinct_stretches()
        batch_size = self._space.batch
        name_store = _IndexedValueStore(self._space)
        pivots = [np.zeros(0, np.int64)]
        named_count = 0
        distinct_count = 0
        last_rank = -1
        last_name = 0
        for batch in self._sweep.turn(keep_all=False).run():
            complete = np.flatnonzero(~batch.seed & (batch.steps == 0))
            if not len(complete):
                continue
            ranks, (substring_ids, duplicate_counts) = batch.rank[complete], np.divmod(
                batch.length[complete], batch_size
            )
            offsets = named_count + sizes_to_offsets(duplicate_counts + 1)
            names = self.count - 1 - offsets[run_start_indices(ranks)]
            names[ranks == last_rank] = last_name
            name_store.put(substring_ids, names)
            pivots.append(names[np.diff(offsets // batch_size) > 0])
            distinct_count += np.count_nonzero(np.diff(names, prepend=last_name))
            named_count = offsets[-1]
            last_rank = ranks[-1]
            last_name = names[-1]
        batches = zip(name_store.in_order(), self._kinds.drain(), strict=True)
        name_batches = (
            name_by_code[rows["kind"].to_numpy()] for name_by_code, rows in batches
        )
        if distinct_count == named_count:
            return ((ranks, np.zeros_like(ranks)) for ranks in name_batches)

        # Drop name 0, the empty suffix, because each recursion level adds its own.
        dtype = np.min_scalar_type(-self.count)
        reduced_chunks = (
            names[names > 0].astype(dtype) for names in name_batches if names.any()
        )
        rank_store = _IndexedValueStore(self._space)
        remaining = self.count - 1
        for batch in _sort_suffixes(
            reduced_chunks, np.unique(np.concatenate(pivots)), max_lcp, self._space
        ):
            ranks = remaining - np.arange(len(batch.length))
            rank_store.put(batch.length, ranks * (max_lcp + 1) + batch.common)
            remaining -= len(batch.length)
        return (np.divmod(packed, max_lcp + 1) for packed in rank_store.in_order())

    def _queue_distinct_stretches(self) -> None:
        """Deduplicate each batch's LMS substrings before sorting, as duplicates share a name."""
        batch_size = self._space.batch
        for batch_id, seeds in enumerate(self._pending.drain()):
            # The first seed (the empty suffix) gets its own code. The last substring starts no seed.
            code_offset = int(batch_id == 0)
            seeds = seeds.slice(0, self.count - batch_id * batch_size - code_offset)
            sizes = seeds["symbols"].value_lengths().to_numpy()
            substrings = to_binary_array(seeds["symbols"].flatten().to_numpy(), sizes)
            codes = substrings.dictionary_encode().indices.to_numpy()
            first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
            # Pack the substring ID and duplicate count into ``length``, which reaches its final
            # value once the substring is fully extended.
            labels = (
                batch_id * batch_size + code_offset + np.arange(len(first_indices))
            ) * batch_size + np.bincount(codes)
            distinct_seeds = _build_seed_batch(
                seeds.take(first_indices),
                labels - sizes[first_indices],
                np.zeros_like(labels),
            )
            self._sweep.add_seeds(distinct_seeds)
            codes = np.pad(codes + code_offset, (code_offset, 0))
            self._kinds.push(
                np.full(len(codes), batch_id), pa.record_batch({"kind": codes})
            )


class _IndexedValueStore:
    """Stores values written in any order for batched reads in index order. Index 0 holds 0."""

    def __init__(self, space: ExternalSortConfig):
        self._queue = space.queue()
        self._batch = space.batch
        self.put(np.zeros(1, np.int64), np.zeros(1, np.int64))

    def put(self, indices: np.ndarray, values: np.ndarray) -> None:
        rows = pa.record_batch({"place": indices % self._batch, "value": values})
        self._queue.push(indices // self._batch, rows)

    def in_order(self) -> Iterator[np.ndarray]:
        for rows in self._queue.drain():
            values = np.empty(len(rows), np.int64)
            values[rows["place"].to_numpy()] = rows["value"].to_numpy()
            yield values


class _Sweep:
    """One induction pass: pop the smallest suffixes, prepend a symbol and enqueue the results."""

    def __init__(self, pivots: np.ndarray, max_lcp: int, space: ExternalSortConfig):
        self._pivots = pivots
        self._limit = max_lcp
        self._space = space
        # Each pivot gets its own odd priority. Symbols between two pivots share an even priority.
        self._bounds = np.append(np.column_stack([pivots, pivots + 1]), 1 << _RANK_BITS)
        self._seeds = space.queue()
        self._induced = space.queue()
        self._done = 0
        self._last = SimpleNamespace(key=None, symbol=0, seed=True, run=0, rank=0)
        self._least_since = _MinLcpTracker()

    def add_seeds(self, records: pa.RecordBatch) -> None:
        """Enqueue presorted suffixes. In each symbol bucket they follow the induced suffixes."""
        symbols = records["symbols"]
        first_symbols = symbols.values.to_numpy()[symbols.offsets.to_numpy()[:-1]]
        self._seeds.push(self._priorities(first_symbols), records)

    def run(self) -> Iterator[SimpleNamespace]:
        """Yield batches of the seeds and all suffixes induced from them, in ascending order."""
        batch_size = self._space.batch
        while self._seeds.sizes or self._induced.sizes:
            priority = min(chain(self._seeds.sizes, self._induced.sizes))
            upper_bound = self._bounds[priority]
            induced_count = self._induced.sizes[priority]
            if priority % 2 == 0:
                batches = [
                    *self._induced.pop(priority, batch_size),
                    *self._seeds.pop(priority, batch_size),
                ]
                yield self._settle(
                    pa.concat_batches(batches), induced_count, upper_bound, batch_size
                )
            elif induced_count:
                for records in self._induced.pop(priority, batch_size):
                    yield self._settle(
                        records,
                        len(records),
                        upper_bound,
                        max(batch_size // induced_count - 1, 0),
                    )
            else:
                for records in self._seeds.pop(priority, batch_size):
                    yield self._settle(records, 0, upper_bound, 0)

    def turn(self, keep_all: bool) -> "_Sweep":
        """Run this sweep and return the reverse sweep, seeded with its output with symbols negated.

        Unless ``keep_all`` is set, drop suffixes that cannot be extended further.
        """
        stack = self._space.queue()
        for batch_id, batch in enumerate(self.run()):
            steps = np.where(batch.steps == 0, batch.end - batch.at - 1, 0).astype(
                np.int32
            )
            selected = np.flatnonzero(~batch.seed & (keep_all | (steps > 0)))[::-1]
            columns = {
                "length": batch.length[selected],
                "rank": (1 << _RANK_BITS) - 1 - batch.rank[selected],
                "steps": steps[selected],
                "symbols": _extract_substrings(
                    -batch.text, batch.at[selected], steps[selected] + 1
                ),
            }
            if self._limit:
                columns |= {
                    "common": batch.common[selected],
                    "run": batch.run[selected],
                }
            stack.push(np.full(len(selected), -batch_id), pa.record_batch(columns))

        reverse_sweep = _Sweep(-self._pivots[::-1], self._limit, self._space)
        prev_lcp = np.int16(0)
        for records in stack.drain():
            if self._limit:
                # Shift LCPs by one: in reverse order, each belongs to the other suffix of its pair.
                lcp = np.append(prev_lcp, records["common"].to_numpy())
                column_index = records.schema.get_field_index("common")
                records = records.set_column(column_index, "common", lcp[:-1])
                prev_lcp = lcp[-1]
            reverse_sweep.add_seeds(records)
        return reverse_sweep

    def _priorities(self, symbols: np.ndarray) -> np.ndarray:
        dtype = np.min_scalar_type(-len(self._bounds))
        return np.searchsorted(self._bounds, symbols, "right").astype(dtype)

    def _settle(
        self,
        records: pa.RecordBatch,
        induced_count: int,
        upper_bound: int,
        max_depth: int,
    ) -> SimpleNamespace:
        """Sort ``records`` and enqueue their extensions.

        The first ``induced_count`` records are induced suffixes and the rest are seeds. Extensions
        starting with a symbol below ``upper_bound`` would be popped again immediately, so up to
        ``max_depth`` of them per record are sorted with this batch.
        """
        text = records["symbols"].values.to_numpy()
        offsets = records["symbols"].offsets.to_numpy().astype(np.int64)
        steps = records["steps"].to_numpy()
        starts = offsets[:-1]
        in_range_counts = np.cumsum(text < upper_bound)
        sizes = 1 + np.minimum(
            in_range_counts[starts + steps] - in_range_counts[starts], max_depth
        )
        record_ids = sizes_to_segment_ids(sizes)
        depths = concat_ranges(0, sizes)
        positions = starts[record_ids] + depths
        symbols = text[positions]

        # Order within a symbol bucket: queued suffixes, then suffixes induced here, then seeds.
        record_keys = records["rank"].to_numpy().copy()
        record_keys[induced_count:] += 2 << _RANK_BITS
        keys = np.full(len(positions), 1 << _RANK_BITS)
        keys[sizes_to_offsets(sizes)[:-1]] = record_keys
        ranking = RefinableRanking(
            keys + ((symbols.astype(np.int64) - symbols.min()) << _RANK_BITS + 2)
        )
        prefix_length = 1
        while len(extended := np.flatnonzero(depths >= prefix_length)):
            ranking.refine(extended, extended - prefix_length)
            prefix_length *= 2

        order = ranking.order
        sorted_ids = record_ids[order]
        sorted_depths = depths[order]
        batch = SimpleNamespace(
            text=text,
            at=positions[order],
            end=offsets[1:][sorted_ids],
            length=records["length"].to_numpy()[sorted_ids] + sorted_depths,
            rank=self._done + ranking.ranks[order],
            steps=steps[sorted_ids] - sorted_depths,
            seed=(sorted_ids >= induced_count) & (sorted_depths == 0),
        )
        if (symbols[order[0]], keys[order[0]]) == self._last.key:
            batch.rank[batch.rank == self._done] = self._last.rank
        self._last.key, self._last.rank = (
            symbols[order[-1]],
            keys[order[-1]],
        ), batch.rank[-1]
        self._done += len(order)

        extends_in_batch = sorted_depths + 1 < sizes[sorted_ids]
        to_enqueue = np.flatnonzero((batch.steps > 0) & ~extends_in_batch)
        # Sort by priority before building the records so that the queue need not reorder them.
        priorities = self._priorities(text[batch.at[to_enqueue] + 1])
        priority_order = np.argsort(priorities, kind="stable")
        to_enqueue = to_enqueue[priority_order]
        next_positions = batch.at[to_enqueue] + 1
        columns = {
            "length": batch.length[to_enqueue] + 1,
            "rank": batch.rank[to_enqueue],
            "steps": (batch.steps[to_enqueue] - 1).astype(np.int32),
            "symbols": _extract_substrings(
                text, next_positions, batch.end[to_enqueue] - next_positions
            ),
        }
        if self._limit:
            run_lengths = (
                np.arange(len(positions)) - run_start_indices(record_ids, symbols)
            )[order]
            run_lengths += np.where(
                run_lengths == sorted_depths, records["run"].to_numpy()[sorted_ids], 1
            )
            batch.run = np.minimum(run_lengths, self._limit).astype(np.int16)
            batch.common = np.where(
                sorted_depths == 0,
                records["common"].to_numpy()[sorted_ids],
                self._limit,
            )
            extension_indices = np.where(
                extends_in_batch, np.roll(ranking.ranks, -1)[order], -1
            )
            columns["common"] = self._induce_common(batch, extension_indices)[
                to_enqueue
            ]
            columns["run"] = (
                batch.run[to_enqueue]
                * (text[next_positions] == text[next_positions - 1])
                + 1
            )
        self._induced.push(priorities[priority_order], pa.record_batch(columns))
        return batch

    def _induce_common(
        self, batch: SimpleNamespace, extension_indices: np.ndarray
    ) -> np.ndarray:
        """Fill in ``batch.common`` and return the LCP of each suffix's extension.

        When two suffixes are consecutively extended by the same symbol, the LCP of the extensions
        is one plus the minimum LCP between the originals. ``extension_indices`` holds each
        extension's index in the batch, or -1 if it is not in the batch.
        """
        lcp = batch.common
        symbols = batch.text[batch.at]
        last = self._last
        same_bucket = symbols == np.append(last.symbol, symbols[:-1])
        lcp *= same_bucket
        # A bucket's last induced suffix and first seed share only a leading run of that symbol.
        is_boundary = same_bucket & batch.seed & ~np.append(last.seed, batch.seed[:-1])
        lcp[is_boundary] = np.minimum(batch.run, np.append(last.run, batch.run[:-1]))[
            is_boundary
        ]
        last.symbol, last.seed, last.run = symbols[-1], batch.seed[-1], batch.run[-1]

        positions = np.flatnonzero(batch.steps > 0)
        prepended = batch.text[batch.at[positions] + 1]
        order = np.argsort(prepended, kind="stable")
        positions = positions[order]
        prepended = prepended[order]
        is_run_start = run_start_mask(prepended)
        range_starts = np.where(is_run_start, 0, np.roll(positions, 1) + 1)
        lcp_caps = np.full(len(positions), self._limit - 1, np.int16)
        lcp_caps[is_run_start] = self._least_since.of(prepended[is_run_start]).clip(
            max=self._limit - 1
        )

        in_batch = np.flatnonzero(extension_indices[positions] >= 0)
        extended = extension_indices[positions[in_batch]]
        in_batch = in_batch[same_bucket[extended]]
        extended = extended[same_bucket[extended]]
        while True:
            range_min = RangeMinSparseTable(lcp)
            new_lcp = 1 + np.minimum(
                range_min.least(range_starts[in_batch], positions[in_batch] + 1),
                lcp_caps[in_batch],
            )
            if np.array_equal(new_lcp, lcp[extended]):
                break
            lcp[extended] = new_lcp

        trailing_min = np.append(
            np.minimum.accumulate(lcp[::-1])[::-1], np.int16(self._limit)
        )
        is_run_end = np.roll(is_run_start, -1)
        self._least_since.advance(
            trailing_min[0],
            prepended[is_run_end],
            trailing_min[positions[is_run_end] + 1],
        )
        extension_lcp = np.zeros_like(lcp)
        extension_lcp[positions] = 1 + np.minimum(
            range_min.least(range_starts, positions + 1), lcp_caps
        )
        return extension_lcp


class _MinLcpTracker:
    """Tracks, per symbol, the minimum LCP since that symbol was last prepended to a suffix.

    Zeros are not stored, so the table is cleared whenever a sweep enters a new symbol bucket.
    """

    def __init__(self):
        self._symbols = np.zeros(0, np.int64)
        self._least = np.zeros(0, np.int16)

    def of(self, symbols: np.ndarray) -> np.ndarray:
        if not len(self._symbols):
            return np.zeros(len(symbols), np.int16)
        indices = np.searchsorted(self._symbols[:-1], symbols)
        return self._least[indices] * (self._symbols[indices] == symbols)

    def advance(
        self, batch_min_lcp: int, symbols: np.ndarray, min_lcps: np.ndarray
    ) -> None:
        """Update the table after a batch, given the minimum LCP since each symbol's last use."""
        symbols = np.concatenate([symbols, self._symbols])
        min_lcps = np.concatenate([min_lcps, np.minimum(self._least, batch_min_lcp)])
        self._symbols, latest_indices = np.unique(
            symbols[min_lcps > 0], return_index=True
        )
        self._least = min_lcps[min_lcps > 0][latest_indices]


def _build_seed_batch(
    seeds: pa.RecordBatch, length, rank, **lcp_columns: np.ndarray
) -> pa.RecordBatch:
    payload = {"steps": seeds["steps"], "symbols": seeds["symbols"]}
    return pa.record_batch({"length": length, "rank": rank, **payload, **lcp_columns})


def _extract_substrings(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    return to_list_array(text[concat_ranges(starts, sizes)], sizes)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _common_prefix_lengths(
    lists: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of lists indexed by ``left`` and ``right``."""
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    sizes = np.minimum(sizes[left], sizes[right])
    is_mismatch = (
        values[concat_ranges(offsets[left], sizes)]
        != values[concat_ranges(offsets[right], sizes)]
    )
    mismatches = np.flatnonzero(np.append(is_mismatch, True))
    starts = sizes_to_offsets(sizes)[:-1]
    return np.minimum(mismatches[sizes_to_offsets(is_mismatch)[starts]] - starts, sizes)
