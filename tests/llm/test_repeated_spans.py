"""Tests for repeated span removal against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from starcast.llm import queries
from starcast.llm.anchor_exchange import RoutingHop
from starcast.llm.repeated_spans import SpanSettings, remove_repeated_spans
from starcast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import collect_tuples


def brute_force(rows, window=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(text for text in texts if text[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + window]] < doc_id
            ):
                mask[start : start + window] = b"x" * window
        deduplicated = bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )
        yield doc_id, len(data), tuple(
            run.span() for run in re.finditer(b"x+", mask)
        ), deduplicated


def collect_repeated_spans(docs, settings=SpanSettings()):
    rows = remove_repeated_spans(docs, settings).collect()
    return Counter(
        (doc_id, n, tuple(map(tuple, spans)), deduplicated)
        for doc_id, n, spans, deduplicated in rows
    )


def test_handles_edge_case_rows_and_window_boundaries(spark):
    letters = random_text(9, 40).replace("é", "e")
    texts = [
        letters,
        f"<{letters[:49]}>{letters[60:110]}<",
        letters[:30],
        letters[30:60],
    ]
    texts += [
        "é" + letters[::-1] + "é",
        "©" + letters[::-1] + "è",
        random_text(8, 20) * 3,
    ]
    texts += ["z" * 5000, "z" * 49, "y" + "z" * 50]
    rows = [
        *EDGE_CASE_ROWS,
        *((20 + i, text, "", "", 0) for i, text in enumerate(texts)),
    ]
    assert collect_repeated_spans(make_edge_case_documents(spark, rows)) == Counter(
        brute_force(rows)
    )


def test_frequent_passage_is_split_across_disk_backed_shards(skewed_spark):
    rng = random.Random(0)
    passages = [random_text(seed, 4 + 3 * seed) for seed in range(5)]
    suffixes = [
        rng.choice("ab") + rng.choice(passages)[rng.randrange(9) :] for _ in range(150)
    ]
    texts = [
        random_text(100 + i, 3) + passages[1] + suffix
        for i, suffix in enumerate(suffixes)
    ]
    low_memory_settings = SpanSettings(
        20, anchor=11, block_bytes=4000, shard_bytes=1500, memory_bytes=16384
    )
    assert collect_repeated_spans(
        make_documents(skewed_spark, texts), low_memory_settings
    ) == Counter(brute_force(enumerate(texts), 20))


def test_three_hop_anchor_routing_matches_brute_force(spark):
    rng = random.Random(1)
    passages = [random_text(seed, 15) for seed in range(30)]
    texts = [
        random_text(100 + i, 9) + rng.choice(passages) + passages[0] * (i % 2)
        for i in range(90)
    ]
    three_hop_settings = SpanSettings(block_bytes=800, fan_out=3)
    assert 9 < sum(map(len, texts)) / three_hop_settings.block_bytes < 25
    assert collect_repeated_spans(
        make_documents(spark, texts), three_hop_settings
    ) == Counter(brute_force(enumerate(texts)))


@pytest.mark.parametrize("n_blocks", [1, 4096, 4097, 10**6, 25 * 10**6])
def test_fan_out_is_bounded_for_any_block_count(n_blocks):
    hashes = np.arange(1 << 16, dtype=np.uint64) << 48 | (1 << 48) - 1
    hop = RoutingHop.first(n_blocks, 4096)
    sent = hop.send(n_blocks - 1, hop.keys(hashes), np.zeros(len(hashes), np.uint32))
    assert (
        len(sent) == hop.fan_out <= 4096 and n_blocks <= hop.n_nodes <= 1.05 * n_blocks
    )
    assert all(0 <= node < hop.n_nodes for node in sent["receiver"].to_pylist())


def test_handles_empty_table(spark):
    assert not collect_repeated_spans(make_edge_case_documents(spark, []))


def test_repeated_passages_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n,
            n - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n, spans, deduplicated in brute_force(
            collect_tuples(read_corpus_table(spark, small_dir))
        )
    ]
    assert collect_tuples(queries.repeated_passages(spark, small_dir)) == expected
