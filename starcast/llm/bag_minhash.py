"""Word shingle multisets (bags) and their BagMinHash signatures (Ertl, 2018).

A bag stores the frequency of each shingle. The probability that two signatures match in a given
component equals the weighted Jaccard similarity of their bags: the sum of the per-shingle minimum
counts divided by the sum of the maximum counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    hash_integers,
)
from starcast.llm.batches import EncodedWords, hash_strings

# Active Poisson processes sample a growing number of points per iteration, up to this limit.
_MAX_POINTS_PER_DRAW = 64


@dataclass(frozen=True)
class ShingleBags:
    """64-bit shingle hashes for a batch of texts, including duplicates, sorted within each text."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Build bags of lowercased word shingles. Short or empty texts produce a single shingle."""
        words = EncodedWords.of(texts)
        vocab_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
        word_offsets = lengths_to_offsets(np.maximum(words.counts, shingle_size))
        padded_hashes = np.zeros(word_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(word_offsets[:-1], words.counts)] = vocab_hashes[
            words.codes
        ]
        rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
        for i in range(shingle_size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[i : i + len(rolling_hashes)]
        sizes = np.diff(word_offsets) - shingle_size + 1
        bags = cls(
            hash_integers(rolling_hashes[concat_ranges(word_offsets[:-1], sizes)]),
            lengths_to_offsets(sizes),
        )
        for start, end in pairwise(bags.offsets):
            bags.shingles[start:end].sort()
        return bags

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each bag, including duplicates."""
        return np.diff(self.offsets)

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, hash and count of each distinct shingle in each bag."""
        is_run_start = change_mask(self.shingles)
        is_run_start[self.offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=len(is_run_start))
        return (
            lengths_to_segment_ids(self.sizes)[run_starts],
            self.shingles[run_starts],
            counts,
        )

    def occurrences(self) -> np.ndarray:
        """Return a distinct hash per shingle occurrence, so bags can be intersected as sets."""
        return (
            self.shingles
            + concat_ranges(0, self.counted()[2]).astype(np.uint64) * GOLDEN_GAMMA
        )

    def parities(self, n_bits: int) -> np.ndarray:
        """Return a parity bitmap per bag, flipping one bit per occurrence (Sandes et al., 2017).

        The Hamming distance of two bitmaps is a lower bound on the number of differing occurrences.
        """
        bit_indices = ((self.occurrences() >> 32) * n_bits >> 32).astype(np.int64)
        flip_counts = np.zeros(len(self) * n_bits, np.uint8)
        np.add.at(
            flip_counts,
            lengths_to_segment_ids(self.sizes) * n_bits + bit_indices,
            np.uint8(1),
        )
        return np.packbits(flip_counts.reshape(len(self), n_bits) & 1, axis=1)


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact weighted Jaccard similarity of two bags from their ``occurrences``."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def compute_signatures(
    bags: ShingleBags, n_components: int, seed: int = 0
) -> np.ndarray:
    """Compute BagMinHash signatures: the earliest accepted Poisson arrival per bag and component.

    Weights are discretised into unit cells, which is exact for counts. Each (shingle, cell) pair
    has a Poisson process of rate 1. Each point is assigned to a random component and is accepted by
    the bags in which the shingle's count reaches that cell. To avoid simulating every process
    separately, cells are grouped into levels: (0, 1], (1, 2], (2, 4], (4, 8] and so on. Each level
    is one process with the combined rate of its cells, and a point's cell is selected by bisecting
    the range with random bits. A process terminates once it passes the maximum value in its bag's
    signature. The cost per bag is therefore about one point per distinct shingle plus ``m log m``
    for ``m`` components, rather than their product.
    """
    bag_ids, shingles, counts = bags.counted()
    n_levels = np.frexp(counts - 1)[1] + 1
    levels = concat_ranges(0, n_levels)
    bag_ids, shingles, counts = (
        np.repeat(x, n_levels) for x in (bag_ids, shingles, counts)
    )
    lower_bounds = (1 << levels) >> 1
    widths = np.maximum(lower_bounds, 1)
    cells_reached = counts - lower_bounds
    process_seeds = shingles ^ hash_integers(np.arange(64) + 64 * seed)[levels]
    last_times = np.zeros(len(process_seeds))

    signatures = np.full((len(bags), n_components), np.inf)
    max_times, n_drawn = np.empty(len(bags)), 0
    while len(process_seeds):
        n_points = min(n_drawn // 2 + 1, _MAX_POINTS_PER_DRAW)
        counters = (
            np.arange(n_drawn, n_drawn + n_points, dtype=np.uint64) * GOLDEN_GAMMA
        )
        random_bits = hash_integers(counters[:, None] + process_seeds)
        interarrivals = -np.log(((random_bits >> 11) + 1) * 2.0**-53) / widths
        times = last_times + (
            interarrivals if n_points == 1 else interarrivals.cumsum(axis=0)
        )
        point_hashes = (hash_integers(random_bits) >> 1).view(np.int64)
        components = (point_hashes >> 31) * n_components >> 32
        accepted_times = np.where(
            point_hashes & (widths - 1) < cells_reached, times, np.inf
        )
        flat_indices = bag_ids * n_components + components
        np.minimum.at(signatures.ravel(), flat_indices.ravel(), accepted_times.ravel())

        active_bags = bag_ids[change_mask(bag_ids)]
        max_times[active_bags] = signatures[active_bags].max(axis=1)
        active = np.flatnonzero(times[-1] < max_times[bag_ids])
        bag_ids, process_seeds, last_times = (
            bag_ids[active],
            process_seeds[active],
            times[-1][active],
        )
        widths = widths[active]
        cells_reached = cells_reached[active]
        n_drawn += n_points
    return signatures
