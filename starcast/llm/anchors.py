"""Find candidate excerpts that may share a byte window with another document.

A window's *anchor* is its winnowing fingerprint: the minimum hash of its shorter substrings. Equal
windows therefore have equal anchors (Schleimer, Wilkerson and Aiken, 2003). An anchor that occurs
in several documents is assigned a shard key, ``home``. Each text segment gets a pseudorandom value,
and the home is the minimum over all segments containing the anchor. Adjacent anchors in a
duplicated passage thus get the same home and stay in one excerpt. Equal windows always fall in
excerpts with the same home, so sharding by home misses no matches. Hash collisions only add a few
false positives.

Blocks of documents resolve their anchors' homes through ``anchor_exchange``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, pmod, xxhash64

from starcast.llm.anchor_exchange import (
    MESSAGE_SCHEMA,
    RoutingHop,
    exchange_anchors,
    decode_replies,
)
from starcast.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_integers,
)
from starcast.llm.batches import to_byte_buffer
from starcast.llm.tables import TEXT_KEY
from starcast.session import get_shuffle_partitions

# Segment size in bytes (one pseudorandom value each), and the maximum windows per excerpt.
STRETCH = 1024

_WINDOWS_PER_PASS = 1 << 15
_BYTES_PER_ANCHOR = 8


def find_shared_excerpts(
    passages_df: DataFrame, window: int, anchor: int, block_bytes: int, fan_out: int
) -> DataFrame:
    """Return the excerpts that share an anchor with another document, each with its ``home``.

    Passages and excerpts both have the text key columns, a ``start`` offset into the text and
    their bytes in ``data``.
    """
    n_bytes = passages_df.agg(F.sum(length("data"))).first()[0] or 0
    anchor_bytes = n_bytes * _BYTES_PER_ANCHOR * 2 / (window - anchor + 2)
    n_blocks = math.ceil(max(n_bytes, anchor_bytes) / block_bytes)
    hop = RoutingHop.first(
        max(n_blocks, get_shuffle_partitions(passages_df.sparkSession)), fan_out
    )

    def emit_anchors(block: pa.Table) -> pa.Table:
        return _PassageBlock(block, window, anchor).sightings(hop)

    def extract_excerpts(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _PassageBlock(block, window, anchor).excerpts(decode_replies(replies))

    blocks = passages_df.withColumn("block", pmod(xxhash64("doc_id"), hop.n_nodes))
    blocks = blocks.groupBy("block")
    replies_df = exchange_anchors(
        blocks.applyInArrow(emit_anchors, MESSAGE_SCHEMA), hop
    )
    return blocks.cogroup(replies_df.groupBy("sender")).applyInArrow(
        extract_excerpts,
        "doc_id bigint, variant bigint, start bigint, data binary, home bigint",
    )


def compute_window_anchors(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Compute the anchor (minimum substring hash) of each sliding window over a byte array."""
    n_words = len(data) - 7
    n_substrings = len(data) - anchor + 1
    word_hashes = hash_integers(np.ndarray(n_words, "<u8", data, strides=(1,)))
    hashes = word_hashes[anchor - 8 :].copy()
    for offset in range(0, anchor - 8, 8):
        hashes += hashes << 2
        hashes ^= word_hashes[offset : offset + n_substrings]
    covered, span = 1, window - anchor + 1
    while covered < span:
        step = min(covered, span - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


class _PassageBlock:
    """A block of passages, represented as runs of consecutive windows with the same anchor."""

    def __init__(self, passages: pa.Table, window: int, anchor: int):
        # Row order is nondeterministic, so sort to ensure a retried task computes the same homes.
        passages = passages.sort_by(
            [(name, "ascending") for name in (*TEXT_KEY, "start")]
        )
        self._passages, self._window = passages, window
        self._data, self._offsets = data, offsets = to_byte_buffer(passages["data"])
        starts, anchors = [], []
        for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_PASS):
            batch_anchors = compute_window_anchors(
                data[batch_start:][: _WINDOWS_PER_PASS + window - 1], window, anchor
            )
            is_run_start = change_mask(batch_anchors)
            low, high = offsets.searchsorted(
                [batch_start, batch_start + len(batch_anchors)]
            )
            is_run_start[offsets[low:high] - batch_start] = True
            starts.append(batch_start + np.flatnonzero(is_run_start))
            anchors.append(batch_anchors[starts[-1] - batch_start])
        starts = np.concatenate(starts)
        rows = lengths_to_segment_ids(np.diff(starts.searchsorted(offsets)))
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - window + 1
        )
        in_bounds = starts < ends
        self._starts = starts[in_bounds]
        self._ends = ends[in_bounds]
        self._rows = rows[in_bounds]

        hashes = hash_integers(np.concatenate(anchors)[in_bounds])
        self._order = np.argsort(hashes)
        self._groups = run_offsets(hashes[self._order])
        self._distinct = hashes[self._order[self._groups[:-1]]]

    def _places_in_text(self, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return starts + (self._passages["start"].to_numpy() - self._offsets[:-1])[rows]

    def sightings(self, hop: RoutingHop) -> pa.Table:
        """Build messages with the sorted, distinct anchors and the minimum segment hash of each."""
        doc_ids = self._passages["doc_id"].to_numpy()
        group_starts = self._groups[:-1]
        segment_ids = (self._places_in_text(self._starts, self._rows) // STRETCH).view(
            np.uint64
        )
        segment_hashes = (
            hash_integers(hash_integers(doc_ids)[self._rows] + segment_ids) >> 33
        ).astype(np.uint32)
        doc_changed = change_mask(doc_ids[self._rows[self._order]])
        doc_changed[group_starts] = False
        homes = np.minimum.reduceat(segment_hashes[self._order], group_starts) << 1
        homes |= np.diff(lengths_to_offsets(doc_changed)[self._groups]) > 0
        return hop.send(
            self._passages["block"][0].as_py(), hop.keys(self._distinct), homes
        )

    def excerpts(self, replies: np.ndarray) -> pa.Table:
        """Build excerpts by merging adjacent runs whose anchors have the same home."""
        anchor_homes = np.full(len(self._distinct), -1)
        anchor_homes[replies["index"]] = replies["home"]
        homes = np.empty(len(self._order), np.int64)
        homes[self._order] = np.repeat(anchor_homes, np.diff(self._groups))
        bounds = np.append(
            np.flatnonzero(change_mask(homes) | change_mask(self._rows)), len(homes)
        )
        is_shared = homes[bounds[:-1]] >= 0
        first_runs, ends = bounds[:-1][is_shared], self._ends[bounds[1:][is_shared] - 1]

        n_chunks = -((self._starts[first_runs] - ends) // STRETCH)
        first_runs, ends = np.repeat(first_runs, n_chunks), np.repeat(ends, n_chunks)
        starts = self._starts[first_runs] + concat_ranges(0, n_chunks) * STRETCH
        rows = self._rows[first_runs]
        ends = np.minimum(ends, starts + STRETCH) + self._window - 1
        data = pa.array(
            [self._data[start:end].tobytes() for start, end in zip(starts, ends)],
            pa.binary(),
        )
        key_columns = self._passages.select(TEXT_KEY).take(rows).columns
        columns = [
            *key_columns,
            self._places_in_text(starts, rows),
            data,
            homes[first_runs],
        ]
        return pa.table(columns, [*TEXT_KEY, "start", "data", "home"])
