"""Feature extraction for candidate secrets, and the word dictionary that the features use."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, log2

from starcast.llm.arrays import lengths_to_segment_ids
from starcast.llm.batches import (
    EncodedWords,
    to_byte_buffer,
    prepare_workers,
    iter_slices,
    sanitize_text,
)
from starcast.llm.tables import checkpoint_to_table
from starcast.llm.tokens import read_tokenizer_json

# Shorter words occur in random strings by chance.
_WORD_LENGTHS = range(4, 13)

_WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]{2,}(?![a-z])")
_START = re.compile(r"\A(?:[A-Za-z]{2}[-_]|\W|.{4})")

# Prefixes that identify the source of each context feature.
CONTEXT_FEATURE_KINDS = ("name", "near", "signs", "start", "value", "path")


def _build_byte_lookup(groups: Iterable[str]) -> np.ndarray:
    """Build a table that maps each byte to its 1-based group id, or 0 if it is in no group."""
    lookup = np.zeros(256, np.int64)
    for group_id, characters in enumerate(groups, 1):
        lookup[list(characters.encode())] = group_id
    return lookup


_LETTER_LOOKUP = _build_byte_lookup(
    letter + letter.upper() for letter in string.ascii_lowercase
)
_CHAR_CLASS_LOOKUP = _build_byte_lookup(
    [string.ascii_lowercase, string.ascii_uppercase, string.digits]
)
_CHAR_GROUP_LOOKUP = _build_byte_lookup(
    [string.hexdigits, "_", "-", ".", "/", "+=", "()[]{}<>", "!@#$%^&*?"]
)


class Dictionary:
    """Words of 4 to 12 lowercase ASCII letters, also encoded as integers with 5 bits per letter."""

    def __init__(self, words: Iterable[str]):
        self.words = frozenset(
            word for word in words if re.fullmatch("[a-z]{4,12}", word)
        )
        padded = "".join(
            word.rjust(_WORD_LENGTHS[-1]) for word in ("", *self.words)
        ).encode()
        letters = _LETTER_LOOKUP[np.frombuffer(padded, np.uint8)].reshape(
            -1, _WORD_LENGTHS[-1]
        )
        self._codes = np.sort(letters @ 32 ** np.arange(_WORD_LENGTHS[-1])[::-1])

    def covers(self, data: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes covered by a dictionary word within one segment, ignoring case."""
        letters = np.append(_LETTER_LOOKUP[data], 0)
        match_ends = np.zeros(len(data), np.int64)
        segment_ids = np.append(segment_ids, -1)
        starts = np.arange(len(data))
        codes = np.zeros_like(match_ends)
        for length in range(1, _WORD_LENGTHS.stop):
            last_indices = starts + length - 1
            can_extend = (letters[last_indices] > 0) & (
                segment_ids[last_indices] == segment_ids[starts]
            )
            starts = starts[can_extend]
            codes = (codes << 5 | letters[last_indices])[can_extend]
            if length in _WORD_LENGTHS:
                match_starts = starts[
                    self._codes[self._codes.searchsorted(codes, "right") - 1] == codes
                ]
                match_ends[match_starts] = match_starts + length
        return np.maximum.accumulate(match_ends) > np.arange(len(data))


def load_vocabulary_words(tokenizer_file: str | None = None) -> frozenset[str]:
    """Load the lowercase words of 4 to 12 letters that are single tokens in a byte-level tokenizer."""
    tokens = json.loads(read_tokenizer_json(tokenizer_file))["model"]["vocab"]
    return frozenset(
        token[1:] for token in tokens if re.fullmatch("Ġ[a-z]{4,12}", token)
    )


def find_common_words(docs: DataFrame, n_words: int = 20_000) -> frozenset[str]:
    """Return the corpus's most frequent words of 4 to 12 ASCII letters, breaking ties alphabetically."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts = pa.concat_tables(map(_count_words, iter_slices(batch["text"])))
            totals = counts.group_by("word", use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from totals.to_batches()

    prepare_workers(docs.sparkSession)
    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "word string, n_sum bigint"
    )
    totals = checkpoint_to_table(counts.groupBy("word").agg(F.sum("n_sum").alias("n")))
    # Use a log-scale histogram (at most about 1,000 bins) to prune rare words before collecting.
    frequency_bin = floor(16 * log2("n"))
    histogram = sorted(totals.groupBy(frequency_bin).count().collect(), reverse=True)
    cumulative_counts = zip(histogram, accumulate(size for _, size in histogram))
    min_bin = next(
        (
            bin_row[0]
            for bin_row, n_cumulative in cumulative_counts
            if n_cumulative >= n_words
        ),
        0,
    )
    frequent_words = totals.where(frequency_bin >= min_bin).orderBy(desc("n"), "word")
    return frozenset(row.word for row in frequent_words.take(n_words))


def _count_words(texts: pa.Array) -> pa.Table:
    words = EncodedWords.of_letters(texts)
    counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    has_valid_length = np.isin(
        pc.binary_length(words.vocabulary).to_numpy(), _WORD_LENGTHS
    )
    is_valid = pc.and_(pc.string_is_ascii(words.vocabulary), has_valid_length)
    return pa.table({"word": words.vocabulary, "n": counts}).filter(is_valid)


def extract_value_features(values: pa.Array, dictionary: Dictionary) -> np.ndarray:
    """Return a feature row per value: byte length, entropy, dictionary coverage and frequencies.

    The relative frequencies are of character classes, transitions between classes, and characters
    that repeat or increment the previous character.
    """
    data, offsets = to_byte_buffer(values)
    lengths = np.diff(offsets)
    segment_ids = lengths_to_segment_ids(lengths)
    char_classes = _CHAR_CLASS_LOOKUP[data]
    bigram_ends = np.flatnonzero(segment_ids[1:] == segment_ids[:-1]) + 1

    def compute_frequencies(
        codes: np.ndarray, n_codes: int, row_ids: np.ndarray = segment_ids
    ) -> np.ndarray:
        counts = np.bincount(row_ids * n_codes + codes, minlength=len(values) * n_codes)
        return counts.reshape(-1, n_codes) / np.maximum(lengths, 1)[:, None]

    byte_freqs = compute_frequencies(data, 256)
    deltas = np.minimum(data[bigram_ends] - data[bigram_ends - 1], 2)
    return np.column_stack(
        [
            lengths,
            -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1)))
            .sum(axis=1)
            .round(9),
            compute_frequencies(dictionary.covers(data, segment_ids), 2)[:, 1],
            compute_frequencies(char_classes, 4),
            compute_frequencies(_CHAR_GROUP_LOOKUP[data], _CHAR_GROUP_LOOKUP.max() + 1)[
                :, 1:
            ],
            compute_frequencies(
                4 * char_classes[bigram_ends - 1] + char_classes[bigram_ends],
                16,
                segment_ids[bigram_ends],
            ),
            compute_frequencies(deltas, 3, segment_ids[bigram_ends])[:, :2],
        ]
    )


def extract_context_features(
    value: str, before: str, after: str, path: str, dictionary: Dictionary
) -> list[str]:
    """Return the tokens in and around a candidate as ``kind:token`` features.

    ``name`` is the last word before the candidate, and ``near`` covers the four words before and
    two after it. ``signs`` is the punctuation on either side. The candidate itself contributes only
    its dictionary words (``value``) and its first few characters (``start``).
    """
    preceding_words = _WORD.findall(before)
    tokens_by_kind = (
        preceding_words[-1:],
        preceding_words[-4:] + _WORD.findall(after)[:2],
        [before.rstrip(" \"'")[-1:].strip(string.ascii_letters) + "_", "_" + after[:1]],
        _START.findall(value),
        dictionary.words.intersection(map(str.lower, _WORD.findall(value))),
        _WORD.findall(path),
    )
    return sorted(
        {
            f"{kind}:{token.lower()}"
            for kind, tokens in zip(CONTEXT_FEATURE_KINDS, tokens_by_kind)
            for token in tokens
        }
    )
