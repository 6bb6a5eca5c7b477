"""Use a shard's suffix array to find windows that also occur in an earlier document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import change_mask, run_offsets
from starcast.llm.batches import to_byte_buffer
from starcast.llm.disk_queue import PriorityQueue, SpillBuffer, materialize_batches
from starcast.llm.induced_sorting import sort_suffixes

MATCH_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "data": pa.binary(),
    }
)

# Each excerpt is terminated by a byte that never occurs in valid UTF-8.
_SEPARATOR = 0xFE
_CHUNK_BYTES = 1 << 20
_EXCERPTS_PER_BATCH = 1024

_EXCERPT_DTYPE = np.dtype(
    [("doc_id", "i8"), ("variant", "i8"), ("start", "i8"), ("split", "i8")]
)
_KEY_DTYPE = np.dtype([("key", "i8")])
_UNDECIDED, _REPEATED = 1, 2


class Shard:
    """Excerpts concatenated in id order, spilled to disk if they don't fit in memory."""

    def __init__(
        self, batches: Iterable[pa.RecordBatch], window_size: int, memory_bytes: int
    ):
        self._window = window_size
        self._memory_bytes = memory_bytes
        text, offsets, excerpts = (
            SpillBuffer(dtype, memory_bytes) for dtype in ("u1", "i8", _EXCERPT_DTYPE)
        )
        for batch in batches:
            data, batch_offsets = to_byte_buffer(batch["data"])
            offsets.append(text.length + batch_offsets[:-1] + np.arange(len(batch)))
            text.append(np.insert(data, batch_offsets[1:], _SEPARATOR))
            columns = [
                batch[name].cast(pa.int64()).to_numpy() for name in _EXCERPT_DTYPE.names
            ]
            excerpts.append(np.rec.fromarrays(columns, dtype=_EXCERPT_DTYPE))
        offsets.append(np.array([text.length]))
        self._text, self._offsets, self._excerpts = (
            buf.finish() for buf in (text, offsets, excerpts)
        )

    def verdicts(self) -> Iterator[pa.RecordBatch]:
        """Yield the spans covered by duplicate windows, with ``data`` set to null.

        An excerpt flagged as ``split`` belongs to a partition that spans several shards, so it may
        have matches elsewhere. Its unmatched windows are also yielded as spans, with their bytes.
        """
        duplicate_positions = materialize_batches(
            self._repeated_windows(), np.int64, self._memory_bytes
        )
        for batch_start in range(0, len(self._excerpts), _EXCERPTS_PER_BATCH):
            offsets = self._offsets[batch_start : batch_start + _EXCERPTS_PER_BATCH + 1]
            excerpts = self._excerpts[batch_start : batch_start + _EXCERPTS_PER_BATCH]
            states = np.repeat(
                (excerpts["split"] * _UNDECIDED).astype(np.int8), np.diff(offsets)
            )
            states[offsets[1:, None] - offsets[0] - np.arange(1, self._window + 1)] = 0
            low, high = duplicate_positions.searchsorted(offsets[[0, -1]])
            states[duplicate_positions[low:high] - offsets[0]] = _REPEATED

            runs = run_offsets(states)
            run_states = states[runs[:-1]]
            starts = runs[:-1][run_states > 0] + offsets[0]
            ends = runs[1:][run_states > 0] + offsets[0] + self._window - 1
            excerpt_indices = offsets.searchsorted(starts, "right") - 1
            shift = excerpts["start"][excerpt_indices] - offsets[excerpt_indices]
            data = [
                self._text[start:end].tobytes() if state == _UNDECIDED else None
                for start, end, state in zip(starts, ends, run_states[run_states > 0])
            ]
            keys = (
                excerpts["doc_id"][excerpt_indices],
                excerpts["variant"][excerpt_indices],
            )
            yield pa.record_batch(
                [*keys, starts + shift, ends + shift, data], schema=MATCH_RESULT_SCHEMA
            )

    def _equal_windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted group ids and positions of suffixes that start with identical windows.

        These suffixes are adjacent in the suffix array, with a longest common prefix (LCP) of at
        least the window size.
        """
        text = self._text
        position_bits = len(self._text).bit_length()
        chunks = (
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        queue = PriorityQueue(_KEY_DTYPE, self._memory_bytes)
        n_groups = 0
        for positions, lcp in sort_suffixes(chunks, self._window, self._memory_bytes):
            is_group_start = lcp < self._window
            group_ids = n_groups + np.cumsum(is_group_start)
            is_singleton = is_group_start & np.append(is_group_start[1:], False)
            n_groups = group_ids[-1]
            queue.push_sorted(
                np.sort((group_ids << position_bits | positions)[~is_singleton]).view(
                    _KEY_DTYPE
                )
            )
        for batch in queue.drain():
            yield batch["key"] >> position_bits, batch["key"] & (1 << position_bits) - 1

    def _repeated_windows(self) -> Iterator[np.ndarray]:
        """Yield the sorted positions of windows that first occur in an earlier document."""
        duplicates = PriorityQueue(_KEY_DTYPE, self._memory_bytes)
        last_group_id = -1
        first_doc_ids = [0]
        for group_ids, positions in self._equal_windows():
            excerpt_indices = self._offsets.searchsorted(positions, "right") - 1
            in_bounds = np.flatnonzero(
                positions + self._window < self._offsets[excerpt_indices + 1]
            )
            if len(in_bounds):
                group_ids = group_ids[in_bounds]
                doc_ids = self._excerpts["doc_id"][excerpt_indices[in_bounds]]
                is_group_start = change_mask(group_ids, last_group_id)
                last_group_id = group_ids[-1]
                first_doc_ids = np.append(first_doc_ids[-1], doc_ids[is_group_start])[
                    np.cumsum(is_group_start)
                ]
                duplicates.push_sorted(
                    np.sort(positions[in_bounds][doc_ids > first_doc_ids]).view(
                        _KEY_DTYPE
                    )
                )
        return (batch["key"] for batch in duplicates.drain())
