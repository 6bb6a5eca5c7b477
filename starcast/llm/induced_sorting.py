"""Build the suffix array and longest common prefix (LCP) array of one shard in external memory.

Implements induced sorting (SA-IS; Nong, Zhang and Chan, 2009) with priority queues (Bingmann,
Fischer and Osipov, 2013). A suffix is *L-type* if it is greater than the next suffix in the text,
and *S-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix that follows an L-type
one. Given the sorted LMS suffixes, an ascending pass sorts all L-type suffixes and a descending
pass sorts the rest. The LMS suffixes are sorted by assigning lexicographic names to the substrings
between them and recursively sorting the suffixes of the resulting reduced text.

Each pass pops suffixes from a queue and pushes their predecessors, which are one symbol longer.
Records cache a few preceding symbols, so random access to the text is rare. In the final two passes
they also carry the LCP with their neighbour, which is induced along with the order (Fischer, 2011).
Only one batch of records needs to be in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.arrays import change_mask, concat_ranges, stable_argsort
from starcast.llm.disk_queue import (
    PriorityQueue,
    batch_size,
    concat_records,
    materialize_batches,
)

MAX_TEXT_BYTES = 2**31 - 2

# ``key`` packs a bucket followed by the rank of the suffix one symbol shorter. The bucket is twice
# the first symbol, numbered in the direction of the pass, plus one for the pass's seed suffixes.
# ``behind`` packs the preceding symbols below a sentinel bit, ``common`` is the LCP, and ``run`` is
# the run length of the first symbol.
_SUFFIX_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("behind", "i8"),
        ("position", "i4"),
        ("common", "u2"),
        ("run", "u2"),
    ]
)
_KEY_VALUE_DTYPE = np.dtype([("key", "i4"), ("value", "i4")])


def sort_suffixes(
    chunks: Iterable[np.ndarray], max_lcp: int, memory_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array and LCP array of a text in batches, in descending suffix order.

    The text is passed as chunks of bytes below 255, which holds for all UTF-8. Each batch contains
    the suffix positions and each suffix's LCP with the previous one, capped at ``max_lcp``. No
    queue or spill buffer holds more than ``memory_bytes`` in memory.
    """
    padding = np.zeros(max_lcp + 1, np.uint8)
    padded = materialize_batches(
        chain((chunk + 1 for chunk in chunks), [padding]), np.uint8, memory_bytes
    )
    if len(padded) - len(padding) > MAX_TEXT_BYTES:
        raise ValueError(f"a shard may have at most {MAX_TEXT_BYTES} bytes")
    text = _TextLevel(padded[:-max_lcp], 256, memory_bytes)
    prefixes = sliding_window_view(padded, max_lcp)
    seeds = text.queue()
    seeds.push_run(_with_lcp(_rank_lms_suffixes(text), prefixes, memory_bytes))
    for rows in _induce_sort(text, seeds, max_lcp):
        yield rows["position"], rows["common"]


@dataclass(frozen=True)
class _TextLevel:
    """The text at one recursion level. Symbols are below ``alphabet``, and only the last is 0."""

    symbols: np.ndarray
    alphabet: int
    memory_bytes: int

    @property
    def symbol_bits(self) -> int:
        return max(self.alphabet - 1, 1).bit_length()

    @property
    def rank_bits(self) -> int:
        return len(self.symbols).bit_length()

    @property
    def piece_symbols(self) -> int:
        """Maximum substring length: as many symbols as fit in an integer key, or 7 if too few do."""
        symbols_per_key = 63 // self.alphabet.bit_length()
        return symbols_per_key if symbols_per_key >= 5 else 7

    def queue(self, dtype: np.dtype = _SUFFIX_DTYPE) -> PriorityQueue:
        return PriorityQueue(dtype, self.memory_bytes)

    def parts(self, length: int) -> Iterator[slice]:
        size = batch_size(self.memory_bytes)
        return (slice(start, start + size) for start in range(0, length, size))

    def behind(self, positions: np.ndarray) -> np.ndarray:
        packed = np.ones(len(positions), np.int64)
        positions = positions.astype(np.int64)
        for distance in range(62 // self.symbol_bits, 0, -1):
            packed <<= self.symbol_bits
            packed |= self.symbols.take(positions - distance, mode="clip")
        return packed

    def valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS positions in text order, ending with the position of the sentinel."""
        run_starts = np.empty(0, np.int64)
        is_decrease = np.empty(0, bool)
        for batch_slice in self.parts(len(self.symbols) - 1):
            diffs = np.diff(
                self.symbols[batch_slice.start : batch_slice.stop + 1].astype(np.int32)
            )
            changes = np.flatnonzero(diffs)
            run_starts = np.append(run_starts[-1:], changes + batch_slice.start + 1)
            is_decrease = np.append(is_decrease[-1:], diffs[changes] < 0)
            yield run_starts[np.flatnonzero(is_decrease[:-1] & ~is_decrease[1:])]
        yield np.array([len(self.symbols) - 1])

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode substrings (bounds inclusive) as keys that sort like the suffixes they begin.

        A short substring ends at an LMS position, where any longer one with the same symbols is
        still L-type. It is therefore padded with a symbol greater than all others.
        """
        indices = starts + np.arange(self.piece_symbols)[:, None]
        symbols = self.symbols.take(indices, mode="clip").astype(np.int64)
        np.putmask(symbols, indices > ends, self.alphabet)
        if self.piece_symbols * self.alphabet.bit_length() > 63:
            return (
                np.ascontiguousarray(symbols.T, ">u4")
                .view(f"S{4 * len(symbols)}")
                .ravel()
            )
        return reduce(
            lambda key, symbol: key << self.alphabet.bit_length() | symbol, symbols
        )

    def seeds(self, positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        rows = np.zeros(len(positions), _SUFFIX_DTYPE)
        rows["key"] = (
            2 * self.symbols[positions].astype(np.int64) + 1
        ) << self.rank_bits | ranks
        rows["position"], rows["behind"] = positions, self.behind(positions)
        return rows


def _rank_lms_suffixes(text: _TextLevel) -> Iterator[np.ndarray]:
    """Yield the LMS suffixes in text order, with their relative ranks encoded in their keys."""
    lms_positions = materialize_batches(text.valleys(), np.int32, text.memory_bytes)
    stride = text.piece_symbols - 1

    def iter_substrings() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Split LMS substrings to a bounded length, yielding starts, ends and an LMS-start mask."""
        for batch_slice in text.parts(len(lms_positions) - 1):
            bounds = lms_positions[batch_slice.start : batch_slice.stop + 1]
            counts = -(-np.diff(bounds) // stride)
            offsets = concat_ranges(0, counts) * stride
            starts = np.repeat(bounds[:-1], counts) + offsets
            yield starts, np.repeat(bounds[1:], counts), offsets == 0

    dtype = np.dtype(
        [
            ("key", text.spell(lms_positions[:1], lms_positions[:1]).dtype),
            ("position", "i8"),
        ]
    )
    substring_queue = text.queue(dtype)
    for starts, ends, _ in iter_substrings():
        rows = np.empty(len(starts), dtype)
        rows["key"], rows["position"] = text.spell(starts, ends), starts
        substring_queue.push_sorted(rows.take(np.argsort(rows["key"])))
    reduced = _build_reduced_text(text, substring_queue.drain(), descending=False)
    if reduced.alphabet < len(reduced.symbols):
        seeds = reduced.queue()
        for rows in _rank_lms_suffixes(reduced):
            seeds.push(rows)
        reduced = _build_reduced_text(
            reduced, _induce_sort(reduced, seeds), descending=True
        )

    ranks = reduced.symbols
    for starts, _, is_lms in iter_substrings():
        yield text.seeds(starts[is_lms], ranks[: len(starts)][is_lms])
        ranks = ranks[len(starts) :]
    yield text.seeds(lms_positions[-1:], ranks)


def _build_reduced_text(
    text: _TextLevel, batches: Iterable[np.ndarray], descending: bool
) -> _TextLevel:
    """Dense-rank the sorted keys from 1 and order the ranks by position to form a new text."""
    by_position, last_key, n_names = text.queue(_KEY_VALUE_DTYPE), None, 0
    for rows in batches:
        ranked = np.empty(len(rows), _KEY_VALUE_DTYPE)
        ranked["key"] = rows["position"]
        ranked["value"] = n_names + np.cumsum(change_mask(rows["key"], last_key))
        last_key, n_names = rows["key"][-1], int(ranked["value"][-1])
        by_position.push(ranked)
    rank_batches = (rows["value"] for rows in by_position.drain())
    names = chain(
        (n_names + 1 - ranks if descending else ranks for ranks in rank_batches),
        [np.zeros(1)],
    )
    return _TextLevel(
        materialize_batches(names, np.int32, text.memory_bytes),
        n_names + 1,
        text.memory_bytes,
    )


def _with_lcp(
    lms_batches: Iterable[np.ndarray], prefixes: np.ndarray, memory_bytes: int
) -> Iterator[np.ndarray]:
    """Sort the LMS suffixes with their prefixes attached and compute the LCP of adjacent pairs."""
    width = prefixes.shape[1]
    dtype = np.dtype([*_SUFFIX_DTYPE.descr, ("prefix", "u1", (width,))], align=True)
    queue = PriorityQueue(dtype, memory_bytes)
    for rows in lms_batches:
        wide_rows = np.empty(len(rows), dtype)
        wide_rows[list(_SUFFIX_DTYPE.names)], wide_rows["prefix"] = (
            rows,
            prefixes[rows["position"]],
        )
        queue.push(wide_rows)

    def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = np.ones((len(left), width + 1), bool)
        np.not_equal(left, right, out=mismatches[:, :width])
        return mismatches.argmax(axis=1)

    prefix = np.zeros((1, width), np.uint8)
    for wide_rows in queue.drain():
        rows = wide_rows[list(_SUFFIX_DTYPE.names)].astype(_SUFFIX_DTYPE)
        prefix = np.concatenate([prefix[-1:], wide_rows["prefix"]])
        rows["common"] = compute_lcp(prefix[1:], prefix[:-1])
        rows["run"] = compute_lcp(prefix[1:], prefix[1:, :1])
        yield rows


def _induce_sort(
    text: _TextLevel, seeds: PriorityQueue, max_lcp: int = 0
) -> Iterator[np.ndarray]:
    """Induce all suffixes except the sentinel, in descending order, from the ranked LMS suffixes."""
    ascending = _InductionPass(text, seeds, False, max_lcp).batches()
    induced = (
        rows.compress(rows["key"] >> text.rank_bits & 1 == 0) for rows in ascending
    )
    descending_seeds = text.queue()
    descending_seeds.push_run(
        _to_descending_seeds(
            text, materialize_batches(induced, _SUFFIX_DTYPE, text.memory_bytes)
        )
    )
    return _InductionPass(text, descending_seeds, True, max_lcp).batches()


def _to_descending_seeds(
    text: _TextLevel, l_suffixes: np.ndarray
) -> Iterator[np.ndarray]:
    """Convert the L-type suffixes from the ascending pass into seeds for the descending pass."""
    max_key = (2 * text.alphabet << text.rank_bits) - 1
    lcp = np.zeros(1, np.uint16)
    for batch_slice in text.parts(len(l_suffixes)):
        rows = l_suffixes.take(-1 - np.arange(*batch_slice.indices(len(l_suffixes))))
        lcp = np.append(lcp[-1:], rows["common"])
        rows["key"], rows["common"] = max_key - rows["key"], lcp[:-1]
        yield rows


class _InductionPass:
    """A single pass that scans suffixes in sorted order and induces their predecessors.

    A batch spans several buckets, so some induced suffixes belong within the current batch. These
    are merged in immediately, and only the rest go through the queue.
    """

    def __init__(
        self, text: _TextLevel, queue: PriorityQueue, descending: bool, max_lcp: int
    ):
        self._text = text
        self._queue = queue
        self._descending = descending
        self._prefixes = _LcpInducer(2 * text.alphabet, max_lcp) if max_lcp else None

    def batches(self) -> Iterator[np.ndarray]:
        """Yield batches of suffixes in sorted order, each with its own rank encoded in its key."""
        shift, n_emitted = self._text.rank_bits, 0
        while self._queue:
            rows, targets, merged_indices = self._next_batch()
            buckets = rows["key"] >> shift
            inducers = np.flatnonzero(targets >= (0 if self._prefixes else buckets[-1]))
            inducers = inducers[stable_argsort(targets[inducers])]
            lcp = 0
            if self._prefixes:
                lcp = self._prefixes.induce(
                    rows, buckets, inducers, targets, merged_indices
                )
                inducers = inducers[len(merged_indices) :]
            predecessors = self._step_back(rows.take(inducers), targets[inducers])
            predecessors["key"] |= n_emitted + inducers
            predecessors["common"] = lcp
            self._queue.push_sorted(predecessors)
            rows["key"] = buckets << shift | np.arange(n_emitted, n_emitted + len(rows))
            n_emitted += len(rows)
            yield rows

    def _targets(self, rows: np.ndarray) -> np.ndarray:
        """Return the bucket of each suffix's predecessor, or -1 if this pass doesn't induce it."""
        symbols = rows["behind"] & (1 << self._text.symbol_bits) - 1
        buckets = (
            self._text.alphabet - 1 - symbols if self._descending else symbols
        ) << 1
        induces = (buckets >= rows["key"] >> self._text.rank_bits) & (
            rows["position"] > 0
        )
        return buckets | induces.view(np.int8) - 1

    def _step_back(self, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Replace each suffix with its predecessor, in place."""
        text = self._text
        if self._prefixes:
            extends_run = targets == rows["key"] >> text.rank_bits
            rows["run"] = np.minimum(rows["run"] * extends_run + 1, self._prefixes.most)
        rows["key"] = targets << text.rank_bits
        rows["position"] -= 1
        rows["behind"] >>= text.symbol_bits
        exhausted = np.flatnonzero(rows["behind"] == 1)
        if len(exhausted):
            rows["behind"][exhausted] = text.behind(rows["position"][exhausted])
        return rows

    def _next_batch(self) -> tuple[np.ndarray, ...]:
        """Return the next sorted batch, its target buckets and the indices of merged-in suffixes."""
        popped = self._queue.pop()
        while (expanded := self._with_descendants(popped)) is None:
            popped, deferred = np.array_split(popped, 2)
            self._queue.push_sorted(deferred)
        layers, targets, parents = expanded
        if len(layers) == 1:
            return popped, targets, np.empty(0, np.int64)
        rows = concat_records(layers, _SUFFIX_DTYPE)
        order, merged_indices = _merge_induced(
            rows["key"] >> self._text.rank_bits, len(popped), parents
        )
        return rows.take(order), targets[order], merged_indices

    def _with_descendants(
        self, popped: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray] | None:
        """Induce within a batch and return its layers, targets and parents, or None if too large."""
        last_bucket = popped["key"][-1] >> self._text.rank_bits
        layers = [popped]
        targets = []
        parents = [np.arange(len(popped))]
        n_processed = 0
        while n_processed < 8 * batch_size(self._text.memory_bytes):
            targets.append(self._targets(layers[-1]))
            in_batch = np.flatnonzero((targets[-1] >= 0) & (targets[-1] < last_bucket))
            if not len(in_batch):
                return layers, np.concatenate(targets), np.concatenate(parents)
            parents.append(n_processed + in_batch)
            n_processed += len(layers[-1])
            layers.append(
                self._step_back(layers[-1].take(in_batch), targets[-1][in_batch])
            )
        return None


def _merge_induced(
    buckets: np.ndarray, n_popped: int, parents: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge a sorted batch with the suffixes induced within it, which follow it in the input.

    In each bucket, induced suffixes sort after the popped ones, in the order of their parents. A
    parent may itself be induced, so ties are broken by pointer jumping to more distant ancestors.
    Returns the sort order and the indices of the induced suffixes within it.
    """
    n = len(buckets)
    induced = n_popped + stable_argsort(buckets[n_popped:])
    merged_indices = np.arange(len(induced)) + buckets[:n_popped].searchsorted(
        buckets[induced], "right"
    )
    ranks = np.empty(n, np.int64)
    ranks[:n_popped] = np.delete(np.arange(n), merged_indices)
    slots = merged_indices
    is_group_start = change_mask(buckets[induced])
    while len(induced):
        ranks[induced] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        induced = induced.compress(is_tied)
        slots = slots.compress(is_tied)
        keys = ranks[induced] * n + ranks[parents[induced]]
        parents[induced] = parents[parents[induced]]
        key_order = stable_argsort(keys)
        induced = induced[key_order]
        is_group_start = change_mask(keys[key_order])
    order = np.empty(n, np.int64)
    order[ranks] = np.arange(n)
    return order, merged_indices


class _LcpInducer:
    """Induces LCP values: the LCP of adjacent suffixes in a bucket is their parents' LCP plus one.

    The parents' LCP is the range minimum of the LCP values between them. A running minimum is kept
    per bucket to handle parents from earlier batches.
    """

    def __init__(self, n_buckets: int, max_lcp: int):
        self.most = max_lcp
        self._since_last_inducer = np.zeros(n_buckets, np.uint16)
        self._last_bucket, self._last_run = -1, 0

    def induce(
        self,
        rows: np.ndarray,
        buckets: np.ndarray,
        inducers: np.ndarray,
        targets: np.ndarray,
        merged_indices: np.ndarray,
    ) -> np.ndarray:
        """Fill in the batch's LCP values in place and return those of the suffixes to enqueue."""
        lcp = rows["common"].copy()
        runs = np.append(self._last_run, rows["run"])
        lcp[merged_indices] = self.most
        # At the boundary between a symbol's L-type and S-type suffixes, the LCP is the shorter run.
        bucket_starts = np.flatnonzero(change_mask(buckets, self._last_bucket))
        prev_buckets = np.where(
            bucket_starts > 0, buckets[bucket_starts - 1], self._last_bucket
        )
        same_symbol = buckets[bucket_starts] >> 1 == prev_buckets >> 1
        lcp[bucket_starts] = (
            np.minimum(runs[bucket_starts], runs[bucket_starts + 1]) * same_symbol
        )

        batch_inducers = inducers[: len(merged_indices)]
        queue_inducers = inducers[len(merged_indices) :]
        while len(batch_inducers):
            updated_lcp = np.minimum(
                self._of_children(lcp, batch_inducers, targets), lcp[merged_indices]
            )
            if np.array_equal(updated_lcp, lcp[merged_indices]):
                break
            lcp[merged_indices] = updated_lcp
        queued_lcp = self._of_children(lcp, queue_inducers, targets)

        tail_minima = np.append(
            np.minimum.accumulate(lcp[::-1])[::-1], np.uint16(self.most)
        )
        np.minimum(
            self._since_last_inducer, tail_minima[0], out=self._since_last_inducer
        )
        last_inducers = queue_inducers[::-1][change_mask(targets[queue_inducers[::-1]])]
        self._since_last_inducer[targets[last_inducers]] = tail_minima[
            last_inducers + 1
        ]
        rows["common"], self._last_bucket, self._last_run = lcp, buckets[-1], runs[-1]
        return queued_lcp

    def _of_children(
        self, lcp: np.ndarray, inducers: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        buckets = targets[inducers]
        bucket_starts = np.flatnonzero(change_mask(buckets))
        range_starts = np.roll(inducers, 1) + 1
        range_starts[bucket_starts] = 0
        minima = _range_minima(lcp, range_starts, inducers)
        minima[bucket_starts] = np.minimum(
            minima[bucket_starts], self._since_last_inducer[buckets[bucket_starts]]
        )
        return np.minimum(minima + 1, self.most)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over inclusive ``[start, end]`` ranges using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )
