"""Run NumPy code over a DataFrame's Arrow batches in size-bounded slices of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from starcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_integers,
)
from starcast.session import add_package_to_worker_path

# Intermediate arrays are tens of times larger than the input text and should stay in CPU cache.
SLICE_BYTES = 1 << 20

# Batches sent to Python are held off-heap, with several copies per core, and the allocator retains
# that memory. Spark's default batch size suits far larger executors than text processing needs.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = "3m"

# Per-row overhead added when sizing slices, which also bounds the row count for short texts.
_BYTES_PER_ROW = 512

_LOWERCASE_LETTERS_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on workers and set a small Arrow batch size if none is set.

    The setting is not restored, because DataFrames are evaluated lazily after the operator returns.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, _DEFAULT_BATCH_BYTES)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(column), lit(""))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_bytes`` bytes without splitting individual texts."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(lengths)[:-1] // slice_bytes)
    ):
        yield texts.slice(start, end - start)


def apply_text_udf(
    text: Column,
    func: Callable[..., Any],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
    beside: Sequence[Column] = (),
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF that returns one value per text.

    Columns in ``beside`` are sliced to the same rows and passed as additional arguments.
    """
    prepare_workers(SparkSession.active())

    def process_batch(*columns: pa.Array) -> pa.Array:
        results, offset = [], 0
        for text_slice in iter_slices(columns[0], slice_bytes):
            extra_args = (
                column.slice(offset, len(text_slice)) for column in columns[1:]
            )
            results.append(pa.array(func(text_slice, *extra_args), return_type))
            offset += len(text_slice)
            # Workers are long-lived, and Arrow's pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(process_batch, from_arrow_type(return_type))(text, *beside)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_to_matrix(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a matrix, one row per value."""
    return to_byte_buffer(values)[0].view(dtype).reshape(len(values), -1)


def to_binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Convert array segments to binary values. Without ``offsets``, each row is a segment."""
    offsets = np.arange(len(values) + 1) if offsets is None else offsets
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    data = np.ascontiguousarray(values).ravel().view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each string."""
    data, offsets = to_byte_buffer(values)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        hash_integers(concat_ranges(0, np.diff(offsets)) << 8 | data),
        out=prefix_sums[1:],
    )
    return hash_integers(np.diff(prefix_sums[offsets]))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed only once.

    Attributes:
        vocabulary: The distinct words.
        codes: The words of all texts in order, as indices into the vocabulary.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize texts on non-letter ASCII characters and lowercase the ASCII letters."""
        data, offsets = to_byte_buffer(texts)
        letters = np.frombuffer(
            data.tobytes().translate(_LOWERCASE_LETTERS_TABLE), np.uint8
        )
        return cls.of(to_binary_array(letters, offsets).view(pa.string()))

    @classmethod
    def from_lists(cls, token_lists: pa.Array) -> EncodedWords:
        """Encode pre-tokenized texts, dropping empty tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        return cls(
            encoded.dictionary,
            codes[is_nonempty],
            np.diff(lengths_to_offsets(is_nonempty)[offsets]),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)
