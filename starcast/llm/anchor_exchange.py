"""Shuffle anchors by key across any number of blocks, and report the shared ones to each block.

Anchors are sent as packed arrays. If every block sent an array to every hash bucket, the row count
would grow quadratically with corpus size, and a hot anchor would reach its bucket from every block.
Instead, the blocks form the nodes of a butterfly network. On each *hop*, a node partitions its
anchors by the next key digit across a bounded number of nodes, which merge equal anchors before
forwarding them. After the last hop, all anchors with the same key are on the same node. Replies
follow the reverse route and identify anchors by index.

Regardless of corpus size, a node receives at most ``fan_out`` rows, which together hold about one
block's worth of anchors.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.llm.arrays import concat_ranges, run_offsets, stable_argsort
from starcast.llm.batches import to_binary_array, to_byte_buffer

# ``first`` is the index of the message's first anchor in the sender's full anchor array.
MESSAGE_SCHEMA = "receiver bigint, sender bigint, first bigint, anchors binary"

_REPLY_SCHEMA = "sender bigint, homes binary"
_REPLY_DTYPE = np.dtype([("index", "u4"), ("home", "u4")])

# Key range remaining at the final node, after routing has consumed the leading digits.
_FINGERPRINT_SPACE = 1 << 32


@dataclass(frozen=True)
class RoutingHop:
    """A routing step between nodes whose ids differ at most in the digit of place value ``weight``."""

    n_nodes: int
    fan_out: int
    weight: int

    @classmethod
    def first(cls, min_nodes: int, max_fan_out: int) -> RoutingHop:
        """Return the first hop of a network with at least ``min_nodes`` nodes.

        Minimizes the number of hops first, then the number of nodes.
        """
        n_hops = next(n for n in count(1) if max_fan_out**n >= min_nodes)
        fan_out = next(n for n in count(1) if n**n_hops >= min_nodes)
        return cls(fan_out**n_hops, fan_out, fan_out ** (n_hops - 1))

    @property
    def sighting(self) -> np.dtype:
        """Anchor record dtype for this hop. The low bit of ``home`` flags a known shared anchor."""
        return np.dtype([("key", "u4" if self.weight == 1 else "u8"), ("home", "u4")])

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to routing keys (final node id and fingerprint), preserving order."""
        return hashes // np.uint64(-(-(1 << 64) // (self.n_nodes * _FINGERPRINT_SPACE)))

    def send(self, sender: int, keys: np.ndarray, homes: np.ndarray) -> pa.Table:
        """Build one message per leading digit of the sorted keys, stripping that digit."""
        records = np.empty(len(keys), self.sighting)
        digits, records["key"] = np.divmod(
            keys, np.uint64(self.weight * _FINGERPRINT_SPACE)
        )
        records["home"], offsets = homes, run_offsets(digits)
        digit_deltas = (
            digits[offsets[:-1]].view(np.int64) - sender // self.weight % self.fan_out
        )
        route = {
            "receiver": sender + digit_deltas * self.weight,
            "sender": np.full(len(digit_deltas), sender),
        }
        return pa.table(
            route
            | {"first": offsets[:-1], "anchors": to_binary_array(records, offsets)}
        )


def exchange_anchors(messages_df: DataFrame, hop: RoutingHop) -> DataFrame:
    """Return replies listing each ``sender``'s shared anchors and their minimum ``homes``."""
    next_hop = replace(hop, weight=hop.weight // hop.fan_out)

    def resolve_shared_anchors(received: pa.Table) -> pa.Table:
        node = _ExchangeNode(received, hop)
        shared_indices = np.flatnonzero(node.homes & 1)
        return node.replies(shared_indices, node.homes[shared_indices] >> 1)

    def forward_anchors(received: pa.Table) -> pa.Table:
        node = _ExchangeNode(received, hop)
        return next_hop.send(received["receiver"][0].as_py(), node.keys, node.homes)

    def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
        shared_anchors = decode_replies(replies)
        return _ExchangeNode(received, hop).replies(
            shared_anchors["index"], shared_anchors["home"]
        )

    by_receiver = messages_df.groupBy("receiver")
    if hop.weight == 1:
        return by_receiver.applyInArrow(resolve_shared_anchors, _REPLY_SCHEMA)
    replies_df = exchange_anchors(
        by_receiver.applyInArrow(forward_anchors, MESSAGE_SCHEMA), next_hop
    )
    return by_receiver.cogroup(replies_df.groupBy("sender")).applyInArrow(
        relay_replies, _REPLY_SCHEMA
    )


def decode_replies(replies: pa.Table) -> np.ndarray:
    """Decode one sender's ``exchange_anchors`` rows into each shared anchor's ``index`` and ``home``."""
    return to_byte_buffer(replies["homes"])[0].view(_REPLY_DTYPE)


class _ExchangeNode:
    """The sorted, distinct ``keys`` received by one node, with their aggregated ``homes``."""

    def __init__(self, received: pa.Table, hop: RoutingHop):
        data, offsets = to_byte_buffer(received["anchors"])
        records = data.view(hop.sighting)
        self._received = received
        self._offsets = offsets // records.itemsize
        self._order = stable_argsort(records["key"])
        keys, homes = (records[name][self._order] for name in ("key", "home"))
        group_offsets = run_offsets(keys)
        self._firsts = group_offsets[:-1]
        self._sizes = np.diff(group_offsets)
        self.keys = keys[self._firsts]
        self.homes = np.minimum.reduceat(homes, self._firsts) | (self._sizes > 1)

    def replies(self, shared_indices: np.ndarray, homes: np.ndarray) -> pa.Table:
        """Build replies that return the homes of the keys at ``shared_indices`` to their senders."""
        positions = self._order[
            concat_ranges(self._firsts[shared_indices], self._sizes[shared_indices])
        ]
        sender_order = stable_argsort(positions)
        positions = positions[sender_order]
        offsets = positions.searchsorted(self._offsets)
        index_shifts = self._received["first"].to_numpy() - self._offsets[:-1]
        replies = np.empty(len(positions), _REPLY_DTYPE)
        replies["index"] = positions + np.repeat(index_shifts, np.diff(offsets))
        replies["home"] = np.repeat(homes, self._sizes[shared_indices])[sender_order]
        table = pa.table(
            {
                "sender": self._received["sender"],
                "homes": to_binary_array(replies, offsets),
            }
        )
        return table.filter(np.diff(offsets) > 0)
