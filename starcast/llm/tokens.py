"""Tokenize texts with the ``tokenizers`` library, caching each distinct word's ids per worker.

Byte-level BPE never merges across the boundaries of its split pattern. Splitting texts at bytes
that are guaranteed boundaries and caching the token ids of the pieces gives the same ids as
encoding whole texts, in a fraction of the time. Other tokenizer types fall back to whole texts.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm.arrays import lengths_to_offsets, concat_ranges
from starcast.llm.batches import to_binary_array, to_byte_buffer, iter_slices

# A worker clears its cache once the cached words exceed this size.
_MAX_CACHE_BYTES = 16 << 20

_BLANK = 1
_BREAK = 2
_SOLID = 4
_LETTER = 8
_MARK = 16

# UTF-8 lead bytes of non-ASCII characters that may be whitespace.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class WordTokenizer:
    """A caching tokenizer built from a JSON definition. Does not add special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._classes = _build_byte_classes(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit them."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[codes]
        ids = self._ids[concat_ranges(starts[codes], lengths)]
        return ids, lengths_to_offsets(lengths)[word_offsets.searchsorted(text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Splits fall before the whitespace byte that precedes a word, also after that byte unless it
        is a space, and between a letter and punctuation.
        """
        classes = np.frombuffer(data.tobytes().translate(self._classes), np.uint8)
        lookahead = np.append(classes, np.uint8(0))
        lookahead[text_offsets] = 0
        next_is_non_space = lookahead[1:] & _SOLID > 0
        is_boundary = np.append((classes & _BLANK > 0) & next_is_non_space, True)
        is_boundary[1:] |= (classes & _BREAK > 0) & next_is_non_space
        is_boundary[1:] |= (classes & _LETTER > 0) & (lookahead[1:] & _MARK > 0)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        encoded = [self._encode_words(chunk) for chunk in iter_slices(new_words)]
        ends = np.cumsum(
            np.concatenate([self._offsets[-1:], *(counts for _, counts in encoded)])
        )
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded)])
        self._offsets = np.append(self._offsets, ends[1:])
        self._known = pa.concat_arrays([self._known, new_words])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words, and each word's token count.

        Each tokenizer input has a high fixed overhead, so words that start at a guaranteed boundary
        are merged into the previous input. Per-word counts are recovered from token byte lengths.
        """
        data, offsets = to_byte_buffer(words)
        classes = np.frombuffer(
            data.tobytes().translate(self._classes) + b"\0", np.uint8
        )
        first_class = classes[offsets[:-1]]
        second_class = classes[offsets[:-1] + 1]
        can_merge = (
            (first_class == _BLANK)
            & (second_class & _SOLID > 0)
            & (np.diff(offsets) > 1)
        )
        inputs = to_binary_array(
            data, np.delete(offsets, 1 + np.flatnonzero(can_merge[1:]))
        ).view(pa.string())
        encodings = self._tokenizer.encode_batch_fast(
            inputs.to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        if len(inputs) == len(words):
            return ids, np.array([len(word_ids) for word_ids in id_lists])
        return ids, np.diff(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )


@lru_cache(maxsize=1)
def tokenizer_for(definition: str) -> WordTokenizer:
    """Return the per-process tokenizer, whose word cache is reused across tasks."""
    return WordTokenizer(definition)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(added_token.content.encode())
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _build_byte_classes(tokenizer: Tokenizer) -> bytes:
    """Build a lookup table of boundary flags per byte, all zero for unsupported tokenizers."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    reserved_bytes = "".join(token.content for token in added_tokens).encode()
    classes = np.zeros(256, np.uint8)
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and set(reserved_bytes).isdisjoint(string.whitespace.encode())
    ):
        classes[ord("!") :] = _SOLID
        classes[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = 0
        classes[list(string.whitespace.encode())] = _BLANK | _BREAK
        classes[ord(" ")] = _BLANK
        classes[list(string.ascii_letters.encode())] |= _LETTER
        classes[list(set(string.punctuation.encode()) - set(reserved_bytes))] |= _MARK
    return classes.tobytes()


def read_tokenizer_json(tokenizer_file: str | None = None) -> str:
    """A tokenizer's JSON, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return path.read_text(encoding="utf-8")
