"""NumPy helpers shared by the operators: hashing, ragged arrays and sorted runs."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_ROWS_PER_GATHER = 1 << 14


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a uint64 with SplitMix64. Results are deterministic across machines."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def change_mask(values: np.ndarray, previous: object = None) -> np.ndarray:
    """Flag values that differ from their predecessor. The first is compared with ``previous``."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    if previous is not None:
        changed[:1] = values[:1] != previous
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(change_mask(values)), len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    NumPy uses radix sort for keys of up to 16 bits. For wider keys, ``sort`` is several times
    faster than ``argsort``, so the indices are packed into the keys' unused bits when they fit.
    """
    key_bits = int(keys.max(initial=0)).bit_length()
    index_bits = len(keys).bit_length()
    if key_bits <= 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    if key_bits + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def segment_sums(
    table: np.ndarray, rows: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> np.ndarray:
    """Sum the given ``rows`` of a table by segment. ``segment_ids`` must be sorted."""
    sums = np.zeros((n_segments, table.shape[1]), table.dtype)
    for start in range(0, len(rows), _ROWS_PER_GATHER):
        batch = slice(start, start + _ROWS_PER_GATHER)
        run_starts = run_offsets(segment_ids[batch])[:-1]
        sums[segment_ids[batch][run_starts]] += np.add.reduceat(
            table.take(rows[batch], axis=0), run_starts
        )
    return sums
