"""Pack tokenized documents into fixed-length sequences, splitting only those that are too long.

Best-fit decreasing depends only on chunk lengths, so the packing can be planned from a length
histogram (Krell and others, 2021). The plan's size depends on the sequence length, not on the
corpus size. Each chunk is then mapped to its planned slot by its rank among chunks of that length.

Copies of a document produce chunks of equal length, which best fit would place next to each other.
To avoid this, chunks can be packed in *layers*: all first copies, then all second copies, and so on.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from starcast.llm.arrays import lengths_to_offsets, concat_ranges
from starcast.llm.batches import to_binary_array, apply_text_udf, sanitize_text
from starcast.llm.tables import DuplicateKeyIndexer, null_safe_key, checkpoint_to_table
from starcast.llm.tokens import read_tokenizer_json, tokenizer_for

DEFAULT_CAPACITY = 1024
END_OF_DOCUMENT = 2

_PIECE_TYPE = pa.struct({"start": pa.int64(), "ids": pa.binary()})
_SLICE_BYTES = 2 << 20

# Chunks that share this key are interchangeable when assigning slots.
_LENGTH_GROUP_KEY = ["layer", "length"]


class SlotRun(NamedTuple):
    """Slots for consecutive ranks of one chunk length, spread evenly over consecutive sequences."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def number_copies(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``copy``, a zero-based row number within each id.

    Rows with a null id form one group. Other columns are ignored, and empty input yields no rows.
    """
    keyed_df = docs.select("doc_id", "text", null_safe_key("doc_id").alias("id"))
    return (
        DuplicateKeyIndexer.find(keyed_df, "id")
        .number(keyed_df, [xxhash64("text")], "copy")
        .drop("id")
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize documents and return one row per chunk.

    The output has ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` and the pass-through columns
    listed in ``carried``. ``end_id`` is appended to each document's tokens. Only documents longer
    than ``capacity`` are split, and every chunk but the first is full. ``ids`` are little-endian
    32-bit integers. The default tokenizer is ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` folder.

    Null or empty text yields the single token ``end_id``, and long texts are never truncated. Every
    row is treated as a document, including duplicates and rows with a null id. Other columns are
    ignored, and empty input yields no rows.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_file)
    )

    def chunk_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer_for(tokenizer_json.value).encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        lengths = np.diff(offsets) + 1
        n_chunks = -(-lengths // capacity)
        unused_capacity = np.repeat(n_chunks * capacity - lengths, n_chunks)
        starts = np.maximum(concat_ranges(0, n_chunks) * capacity - unused_capacity, 0)
        boundaries = np.append(
            np.repeat(lengths_to_offsets(lengths)[:-1], n_chunks) + starts, len(ids)
        )
        chunks = pa.StructArray.from_arrays(
            [starts, to_binary_array(ids, boundaries)], type=_PIECE_TYPE
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(n_chunks), chunks)

    chunks = apply_text_udf(
        sanitize_text(), chunk_texts, pa.list_(_PIECE_TYPE), _SLICE_BYTES
    )
    exploded_df = docs.select(
        "doc_id", *carried, posexplode_outer(chunks).alias("piece", "cut")
    )
    length = expr("length(cut.ids) DIV 4 AS length")
    return exploded_df.select(
        "doc_id", "piece", "cut.start", length, "cut.ids", *carried
    )


def plan_slots(
    histogram: Mapping[int, int],
    capacity: int = DEFAULT_CAPACITY,
    first_sequence: int = 0,
) -> list[SlotRun]:
    """Run best-fit decreasing bin packing on a histogram of chunk lengths.

    Sequences with the same layout are tracked as one id range. Each length adds at most two ranges
    and visits each range at most twice, so the plan's size is at most quadratic in the capacity.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    ranges_by_free_space: list[list[range]] = [[] for _ in range(capacity)]
    runs, n_sequences = [], first_sequence
    for length, count in sorted(histogram.items(), reverse=True):
        n_assigned, free_space = 0, length
        while n_remaining := count - n_assigned:
            while free_space < capacity and not ranges_by_free_space[free_space]:
                free_space += 1
            # The best-fit sequence remains the best fit until it has no space for another chunk.
            per_sequence = min(free_space // length, n_remaining)
            if free_space == capacity:
                selected = range(n_sequences, n_sequences + n_remaining // per_sequence)
                n_sequences = selected.stop
            else:
                best_fit = ranges_by_free_space[free_space].pop()
                selected = best_fit[: n_remaining // per_sequence]
                unused = best_fit[n_remaining // per_sequence :]
                if unused:
                    ranges_by_free_space[free_space].append(unused)
            n_slots = len(selected) * per_sequence
            runs.append(
                SlotRun(
                    length,
                    n_assigned,
                    n_slots,
                    selected.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            ranges_by_free_space[free_space - per_sequence * length].append(selected)
            n_assigned += n_slots
    return runs


def assign_slots(
    chunks_df: DataFrame, capacity: int = DEFAULT_CAPACITY, n_layers: int = 1
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Each sequence is filled contiguously from offset 0. Every row gets its own slot, including
    duplicates, and the assignment is deterministic. Existing ``sequence_id`` and ``offset`` columns
    are overwritten, and all other columns are preserved.

    With multiple layers, rows need a ``copy`` number, which assigns them to layers round-robin.
    Each layer has its own range of sequences, so up to ``n_layers`` copies never share a sequence.
    """
    chunks_df = checkpoint_to_table(chunks_df.drop("sequence_id", "offset"))
    copy_index = coalesce("copy", lit(0)) if n_layers > 1 else lit(0)
    layered_df = chunks_df.select(
        *(
            "doc_id",
            copy_index.alias("copy"),
            "piece",
            "length",
            struct("*").alias("row"),
        ),
        pmod(copy_index, n_layers).cast("int").alias("layer"),
    )
    histograms: list[dict[int, int]] = [{} for _ in range(n_layers)]
    for layer, length, count in (
        layered_df.groupBy(_LENGTH_GROUP_KEY).count().take(n_layers * capacity + 1)
    ):
        histograms[layer][length] = count

    plan, n_sequences = [], 0
    for layer, histogram in enumerate(histograms):
        for run in plan_slots(histogram, capacity, n_sequences):
            plan.append((layer, *run))
            n_sequences = max(
                n_sequences, run.first_sequence + run.n_slots // run.per_sequence
            )
    column_names = "layer", *SlotRun._fields
    plan_table = pa.table(
        list(np.array(plan, np.int64).reshape(-1, len(column_names)).T), column_names
    )
    return (
        _rank_within_length(layered_df, _slice_counts(histograms))
        .join(
            broadcast(chunks_df.sparkSession.createDataFrame(plan_table)),
            _LENGTH_GROUP_KEY,
        )
        .where("rank >= first_rank AND rank < first_rank + n_slots")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def _slice_counts(histograms: Sequence[Mapping[int, int]]) -> Column:
    """Return the number of hash slices used to rank each length: ``sqrt(n)`` for ``n`` chunks."""
    counts = sum(map(Counter, histograms), Counter())
    slices_per_length = (
        math.isqrt(counts.get(length, 1))
        for length in range(max(counts, default=0) + 1)
    )
    return expr(f"array({', '.join(map(str, slices_per_length))})[int(length)]")


def _rank_within_length(chunks_df: DataFrame, n_slices: Column) -> DataFrame:
    """Assign each chunk a zero-based rank within its layer and length."""
    chunk_key = ["doc_id", "piece", "copy"]
    slice_key = [*_LENGTH_GROUP_KEY, "slice"]
    sliced_df = chunks_df.withColumn("slice", pmod(xxhash64(*chunk_key), n_slices))
    running_total = F.sum("count").over(
        Window.partitionBy(_LENGTH_GROUP_KEY).orderBy("slice")
    )
    counts_df = sliced_df.groupBy(slice_key).count()
    offsets_df = counts_df.select(
        *slice_key, (running_total - col("count")).alias("first")
    )
    rank = (
        col("first")
        + row_number().over(Window.partitionBy(slice_key).orderBy(chunk_key))
        - 1
    )
    return sliced_df.join(offsets_df, slice_key).select(
        "row", *_LENGTH_GROUP_KEY, rank.alias("rank")
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``.

    Trainers need the lengths to mask attention across document boundaries.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )
