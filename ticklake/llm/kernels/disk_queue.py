"""A priority queue of Arrow rows that spills to disk when it exceeds its memory limit."""

import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ticklake.llm.kernels.arrays import find_runs
from ticklake.llm.storage import open_storage


class DiskPriorityQueue:
    """A queue of rows keyed by integer priority, in FIFO order within each priority.

    Once more than ``memory_bytes`` have been pushed, all in-memory rows spill to one new file in
    ``spill_dir``. Each spill file is deleted as soon as it has been fully read.
    """

    def __init__(self, spill_dir: str, memory_bytes: int):
        self._files, self._folder = open_storage(spill_dir)
        self._memory_bytes = memory_bytes
        self._pushed_bytes = 0
        self._in_memory: dict[int, list[pa.RecordBatch]] = defaultdict(list)
        self._on_disk: dict[int, list[tuple[str, int]]] = defaultdict(list)
        self._unread: Counter[str] = Counter()
        self.sizes: Counter[int] = Counter()

    def push(self, priorities: np.ndarray, rows: pa.RecordBatch) -> None:
        """Enqueue ``rows`` with one priority per row."""
        if np.any(priorities[1:] < priorities[:-1]):
            sort_keys = priorities.astype(
                np.min_scalar_type(-1 - np.abs(priorities).max())
            )
            order = np.argsort(sort_keys, kind="stable")
            priorities = priorities[order]
            rows = rows.take(order)
        starts, sizes = find_runs(priorities)
        for priority, start, size in np.column_stack(
            [priorities[starts], starts, sizes]
        ).tolist():
            self._in_memory[priority].append(rows.slice(start, size))
            self.sizes[priority] += size
        self._pushed_bytes += rows.get_total_buffer_size()
        if self._pushed_bytes > self._memory_bytes and self._in_memory:
            self._spill()

    def pop(self, priority: int, batch_rows: int) -> Iterator[pa.RecordBatch]:
        """Dequeue the rows currently at ``priority``, in batches of about ``batch_rows`` rows."""
        del self.sizes[priority]
        chunks = deque(
            [*self._on_disk.pop(priority, []), *self._in_memory.pop(priority, [])]
        )
        return self._read(chunks, batch_rows)

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Dequeue all rows in ascending priority order, yielding one batch per priority."""
        for priority in sorted(self.sizes):
            yield from self.pop(priority, self.sizes[priority])

    def _read(self, chunks: deque, batch_rows: int) -> Iterator[pa.RecordBatch]:
        while chunks:
            buffer, buffered_rows = [], 0
            while chunks and buffered_rows < batch_rows:
                chunk = chunks.popleft()
                buffer.append(self._load(*chunk) if isinstance(chunk, tuple) else chunk)
                buffered_rows += len(buffer[-1])
            yield pa.concat_batches(buffer)

    def _spill(self) -> None:
        path = f"{self._folder}/{uuid.uuid4().hex}.arrow"
        schema = next(iter(self._in_memory.values()))[0].schema
        self._files.create_dir(self._folder)
        with self._files.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, schema
        ) as writer:
            for priority, batches in self._in_memory.items():
                for batch in batches:
                    writer.write_batch(batch)
                    self._on_disk[priority].append((path, self._unread[path]))
                    self._unread[path] += 1
        self._in_memory.clear()
        self._pushed_bytes = 0

    def _load(self, path: str, batch_index: int) -> pa.RecordBatch:
        with self._files.open_input_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(batch_index)
        self._unread[path] -= 1
        if not self._unread[path]:
            self._files.delete_file(path)
        return batch
