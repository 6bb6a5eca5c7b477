"""Record buffers and priority queues that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files in Spark's local directory. They are private to the task
that wrote them and are deleted when it ends. A retried task creates its own.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from starcast.llm.arrays import stable_argsort

# When a queue has more sorted runs than this, it merges the shorter half of them.
_FAN_IN = 64


def batch_size(memory_bytes: int) -> int:
    """Return the number of records per batch, capped so that a batch fits in CPU cache."""
    return min(max(memory_bytes // 256, 2), 1 << 15)


def concat_records(arrays: Sequence[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate contiguous record arrays as raw bytes, which is by far the fastest method."""
    return np.frombuffer(
        bytearray().join(array.view(np.uint8) for array in arrays), dtype
    )


class SpillBuffer:
    """An append-only record buffer that spills to a file once it exceeds its memory limit."""

    def __init__(self, dtype: np.dtype | type, memory_bytes: int):
        self.length = 0
        self._dtype = np.dtype(dtype)
        self._memory_bytes = memory_bytes
        self._held: list[np.ndarray] = []
        self._file = None

    def append(self, records: np.ndarray) -> None:
        """Append records to the buffer."""
        self._held.append(np.ascontiguousarray(records, self._dtype))
        self.length += len(records)
        if self.length * self._dtype.itemsize > self._memory_bytes:
            if self._file is None:
                spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
                self._file = tempfile.TemporaryFile(dir=spill_dir or None)
            self._file.writelines(chunk.view(np.uint8) for chunk in self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        """Return all records as one array, memory-mapped if they were spilled."""
        if self._file is None:
            chunks, self._held = self._held, []
            return concat_records(chunks, self._dtype)
        with self._file as file:
            file.flush()
            return np.frombuffer(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), self._dtype
            )


def materialize_batches(
    batches: Iterable[np.ndarray], dtype: np.dtype | type, memory_bytes: int
) -> np.ndarray:
    """Write batches to a ``SpillBuffer`` and return its contents."""
    buffer = SpillBuffer(dtype, memory_bytes)
    for batch in batches:
        buffer.append(batch)
    return buffer.finish()


@dataclass
class _SortedRun:
    """The remaining sorted records from one push, and the memory that the run still occupies."""

    records: np.ndarray
    held_bytes: int


class PriorityQueue:
    """An external-memory min-priority queue of records, ordered by ``key`` and accessed in batches.

    Each push creates a sorted run, which spills to disk once ``memory_bytes`` are in use. Each pop
    merges the heads of all runs, so files are only read sequentially.
    """

    def __init__(self, dtype: np.dtype, memory_bytes: int):
        self._dtype = dtype
        self._memory_bytes = memory_bytes
        self._runs: list[_SortedRun] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, records: np.ndarray) -> None:
        """Add a batch of records with integer keys, in any order."""
        self.push_sorted(records.take(stable_argsort(records["key"])))

    def push_sorted(self, records: np.ndarray) -> None:
        """Add a batch of records that is already sorted by key."""
        if records.nbytes > self._free_bytes():
            self.push_run([records])
        elif len(records):
            self._add(_SortedRun(records, records.nbytes))

    def push_run(self, batches: Iterable[np.ndarray]) -> None:
        """Add a sequence of batches that together form one sorted run."""
        free_bytes = self._free_bytes()
        records = materialize_batches(batches, self._dtype, free_bytes)
        if len(records):
            self._add(
                _SortedRun(
                    records, records.nbytes if records.nbytes <= free_bytes else 0
                )
            )

    def _free_bytes(self) -> int:
        return self._memory_bytes - sum(run.held_bytes for run in self._runs)

    def _add(self, run: _SortedRun) -> None:
        self._runs.append(run)
        if len(self._runs) > _FAN_IN:
            self._runs.sort(key=lambda run: len(run.records))
            merge_queue = PriorityQueue(self._dtype, self._memory_bytes)
            merge_queue._runs, self._runs = (
                self._runs[: _FAN_IN // 2],
                self._runs[_FAN_IN // 2 :],
            )
            self.push_run(merge_queue.drain())

    def pop(self) -> np.ndarray:
        """Remove and return a sorted batch of the records with the smallest keys."""
        heads = []
        for run, count in zip(self._runs, self._front_sizes()):
            if count:
                heads.append(run.records[:count])
                run.records = run.records[count:]
        self._runs = [run for run in self._runs if len(run.records)]
        batch = concat_records(heads, self._dtype)
        return (
            batch
            if len(heads) == 1
            else batch.take(np.argsort(batch["key"], kind="stable"))
        )

    def _front_sizes(self) -> Sequence[int]:
        """Return how many records to pop from each run. Ties are split only if they fill a batch."""
        target_size = batch_size(self._memory_bytes)
        run_keys = [run.records["key"] for run in self._runs]
        stride = max(target_size // (4 * len(run_keys)), 1)
        samples = np.sort(
            np.concatenate(
                [keys[stride - 1 : target_size : stride] for keys in run_keys]
            )
        )
        if len(samples) < target_size // stride:
            return [len(keys) for keys in run_keys]
        pivot = samples[target_size // stride - 1]
        counts_below = [keys[:target_size].searchsorted(pivot) for keys in run_keys]
        if any(counts_below):
            return counts_below
        cumulative_ties = np.cumsum(
            [keys[:target_size].searchsorted(pivot, "right") for keys in run_keys]
        )
        return np.diff(np.minimum(cumulative_ties, target_size), prepend=0)

    def drain(self) -> Iterator[np.ndarray]:
        """Pop batches until the queue is empty."""
        while self:
            yield self.pop()
