"""Tests for the disk-backed queue and suffix sorter against in-memory sorts, under memory limits."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.disk_queue import PriorityQueue
from starcast.llm.induced_sorting import sort_suffixes
from tests.llm.corpus import random_text

REPETITIVE_TEXT = st.lists(
    st.tuples(st.text("ab\0é", max_size=6), st.integers(1, 25)), max_size=8
).map(lambda parts: "".join(part * repeats for part, repeats in parts).encode())


def test_queue_pops_in_order_after_spilling_to_disk():
    rng = np.random.default_rng(0)
    dtype = np.dtype([("key", "i8"), ("value", "i8")])
    pushed = rng.integers(50, size=(300, 40, 2)).view(dtype)[..., 0]
    queue = PriorityQueue(dtype, 16_384)
    for batch in pushed:
        queue.push(batch)
    batches = list(queue.drain())
    popped = np.concatenate(batches)
    assert max(map(len, batches)) <= 128
    assert popped["key"].tolist() == sorted(pushed["key"].ravel())
    assert sorted(popped.tolist()) == sorted(pushed.ravel().tolist())


@settings(deadline=None, max_examples=150)
@given(
    REPETITIVE_TEXT, st.sampled_from([1, 4, 50]), st.sampled_from([1024, 8192, 1 << 20])
)
def test_suffix_order_and_lcp_match_brute_force(text, max_lcp, memory_bytes):
    batches = list(
        sort_suffixes([np.frombuffer(text, np.uint8)], max_lcp, memory_bytes)
    )
    order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    prefixes = [text[start : start + max_lcp] for start in order]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert [pair for batch in batches for pair in zip(*batch)] == list(
        zip(order, lcp_lengths)
    )


def test_peak_memory_does_not_grow_with_input_size():
    def measure_peak_bytes(n_words):
        text = np.frombuffer((random_text(0, n_words) * 2).encode(), np.uint8)
        chunks = np.array_split(text, len(text) // 4096)
        tracemalloc.start()
        total = sum(
            int(positions.sum()) for positions, _ in sort_suffixes(chunks, 50, 1 << 19)
        )
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert total == len(text) * (len(text) - 1) // 2
        return peak

    # The smaller input is just large enough for every queue and spill buffer to hit its memory limit.
    assert measure_peak_bytes(96_000) < 1.2 * measure_peak_bytes(32_000)
