"""Compare documents within tiles of LSH buckets, processing many small tiles per batch.

Tile rows have ``signature``, ``size``, ``class_id`` and two flags: ``asks`` (probe side) and
``answers`` (build side). Each probe row forms a candidate pair with each build row of a different
class. Pairs are materialized only in this module, in bounded batches. A tile outputs at most one
row per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest

from starcast.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from starcast.llm.bag_minhash import ShingleBags, weighted_jaccard
from starcast.llm.batches import binary_to_matrix, iter_slices

TILE_KEY = ["band", "bucket", "tile_row", "tile_column"]

# Sentinel band for tiles whose documents were grouped by something other than their signatures.
NO_BAND = -1

# Maximum probability that signature screening rejects a pair at the similarity threshold.
_SCREENING_FALSE_NEGATIVE_RATE = 1e-7

_MAX_PARITY_WORDS = 128
_PAIRS_PER_BATCH = 1 << 13
_SHINGLES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        threshold: Minimum weighted Jaccard similarity for two documents to be linked.
        n_bands: Number of LSH bands. Documents that match in any band are candidates.
        band_rows: Number of signature components per band. With the defaults, the false negative
            rate is three in a million at the threshold, and below one in 10**8 at 0.85.
        tile_documents: Approximate maximum number of documents per part when splitting a bucket.
        tile_shingles: Approximate maximum number of shingles per part when splitting a bucket.
        seed: Random seed for the signatures.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_rows: int = 5
    tile_documents: int = 512
    tile_shingles: int = 2_000_000
    seed: int = 0

    @classmethod
    def for_edits(cls, edit_rate: float, shingle_words: int = 3) -> NearDedupSettings:
        """Return settings that match duplicates with up to about ``edit_rate`` of words replaced.

        The defaults tolerate about 2%. An edit changes every shingle that contains it, which
        determines the threshold. The band count targets a false negative rate of one in 10,000 at
        that threshold.
        """
        unchanged_fraction = 1 - shingle_words * edit_rate
        if not 0.5 <= unchanged_fraction < 1:
            raise ValueError(
                "the edits must spoil some of the shingles, but at most half"
            )
        threshold = unchanged_fraction / (2 - unchanged_fraction)
        band_rows = 4
        n_bands = math.ceil(math.log(1e-4) / math.log1p(-(threshold**band_rows)))
        return cls(shingle_words, threshold, n_bands, band_rows)

    def parts_for(self, n_documents: Column, n_shingles: Column) -> Column:
        """Return how many parts to split a group into so that each fits one side of a tile."""
        size_ratios = n_documents / self.tile_documents, n_shingles / self.tile_shingles
        return ceil(greatest(*size_ratios))

    @property
    def n_components(self) -> int:
        """The signature length."""
        return self.n_bands * self.band_rows

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature components needed to pass screening."""
        n, p = self.n_components, self.threshold
        binomial_pmf = reduce(np.convolve, [(1 - p, p)] * n)
        return int((np.cumsum(binomial_pmf) <= _SCREENING_FALSE_NEGATIVE_RATE).sum())


class TileComparer:
    """Compares the documents in a tile in two stages: signature screening and text verification."""

    def __init__(self, settings: NearDedupSettings):
        self._settings = settings
        self._least_agreement = settings.least_agreement()

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows that are in a candidate pair, so only their texts need to be fetched."""
        for tiles in _rebatch_by_tile(batches):
            is_candidate = np.zeros(len(tiles), bool)
            for pairs in self._plausible_pairs(tiles):
                is_candidate[pairs] = True
            yield from tiles.filter(is_candidate).to_batches()

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield class edges ``a``, ``b`` with the same connected components as all similar pairs.

        A pair is skipped only if it is already connected or provably below the threshold.
        """
        threshold = self._settings.threshold
        for tiles in _rebatch_by_tile(batches):
            sizes = tiles["size"].to_numpy()
            original_classes = tiles["class_id"].to_numpy()
            (occurrences, parities), classes = (
                self._shingle(tiles),
                original_classes.copy(),
            )
            for pairs in self._plausible_pairs(tiles):
                diff_bits = np.bitwise_count(parities[pairs[0]] ^ parities[pairs[1]])
                hamming = diff_bits.sum(axis=1, dtype=np.int64)
                size_sum = sizes[pairs].sum(axis=0)
                for a, b in pairs.T[
                    (size_sum - hamming) / (size_sum + hamming) >= threshold
                ].tolist():
                    low, high = sorted((classes[a], classes[b]))
                    if (
                        low < high
                        and weighted_jaccard(occurrences[a], occurrences[b])
                        >= threshold
                    ):
                        classes[classes == high] = low
            yield pa.record_batch({"a": original_classes, "b": classes}).filter(
                original_classes != classes
            )

    def _shingle(self, tiles: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        n_bits = 64 * min(
            int(tiles["size"].to_numpy().max()) // 16 + 1, _MAX_PARITY_WORDS
        )
        occurrences, bitmaps = [], []
        for texts in iter_slices(tiles["text"].combine_chunks()):
            bags = ShingleBags.of(texts, self._settings.shingle_words)
            occurrences += np.split(bags.occurrences(), bags.offsets[1:-1])
            bitmaps.append(bags.parities(n_bits).view(np.uint64))
        return occurrences, np.concatenate(bitmaps)

    def _plausible_pairs(self, tiles: pa.Table) -> Iterator[np.ndarray]:
        """Yield candidate pairs as (2, n) row indices, each only in its first matching band."""
        settings = self._settings
        signatures = binary_to_matrix(tiles["signature"], np.uint8)
        bands, sizes, classes, is_probe, is_build = (
            tiles[name].to_numpy()
            for name in ("band", "size", "class_id", "asks", "answers")
        )
        n_preceding = concat_ranges(0, np.diff(_tile_offsets(tiles)))
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(n_preceding)[:-1] // _PAIRS_PER_BATCH)
        ):
            a = start + lengths_to_segment_ids(n_preceding[start:end])
            b = a - concat_ranges(1, n_preceding[start:end])
            eligible = (is_probe[a] & is_build[b] | is_probe[b] & is_build[a]) & (
                classes[a] != classes[b]
            )
            size_ratios = np.minimum(sizes[a], sizes[b]) / np.maximum(
                sizes[a], sizes[b]
            )
            a, b = pairs = np.stack([a, b]).compress(
                eligible & (size_ratios >= settings.threshold), axis=1
            )
            matches = (
                signatures.take(a, axis=0) == signatures.take(b, axis=0)
            ).T.copy()
            band_matches = matches.reshape(
                settings.n_bands, settings.band_rows, len(a)
            ).all(axis=1)
            has_min_matches = (
                matches.sum(axis=0, dtype=np.uint16) >= self._least_agreement
            )
            is_first_band = (band_matches.argmax(axis=0) == bands[a]) | (
                bands[a] == NO_BAND
            )
            yield pairs.compress(has_min_matches & is_first_band, axis=1)


def _tile_offsets(rows: pa.Table) -> np.ndarray:
    is_tile_start = np.any(
        [change_mask(rows[name].to_numpy()) for name in TILE_KEY], axis=0
    )
    return np.append(np.flatnonzero(is_tile_start), len(rows))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into tables near the target size, without splitting a tile."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        tile_starts = _tile_offsets(rows)[:-1]
        batch_ids = (
            lengths_to_offsets(rows["size"].to_numpy())[tile_starts]
            // _SHINGLES_PER_BATCH
        )
        for start, end in pairwise(tile_starts[run_offsets(batch_ids[:-1])]):
            yield rows.slice(start, end - start)
        pending = rows.slice(tile_starts[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
