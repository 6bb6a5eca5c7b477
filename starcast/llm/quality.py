"""Score document quality with a weighted k-nearest-neighbours vote over labelled examples.

Texts are converted to tf-idf vectors over three term types: words, word shapes and binned layout
features. A truncated SVD of the labelled vectors defines a latent semantic space (Deerwester and
others, 1990). The labelled vectors are broadcast and every document is compared with all of them,
so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from starcast.llm.arrays import change_mask, lengths_to_offsets, run_offsets
from starcast.llm.batches import (
    EncodedWords,
    to_binary_array,
    to_byte_buffer,
    binary_to_matrix,
    apply_text_udf,
    hash_strings,
    sanitize_text,
)
from starcast.llm.tables import bounded_sample

_WORD_TERMS = 512
_SHAPE_TERMS = 512
_LAYOUT_MEASURES = 6
_LAYOUT_BINS = 16
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LAYOUT_MEASURES * _LAYOUT_BINS

# Unit vectors are quantized to multiples of 1 / scale. This makes their dot products exact in
# single precision and independent of how documents are batched.
_QUANTIZATION_SCALE = 2048
_BLOCK_ROWS = 128

_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[128:] = ord("a")


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters of the quality model.

    Attributes:
        max_examples: Maximum size of the deterministic sample of labelled documents kept in the
            model. This bounds the data that is collected and broadcast.
        n_dimensions: Dimensionality of the latent space.
        n_neighbours: Number of neighbours that vote. Ties with the last neighbour are included.
        sharpness: Exponent applied to cosine similarity to weight each vote. Any two texts are
            fairly similar, so with raw cosines distant neighbours would outvote a few close ones.
        seed: Random seed for sampling.
    """

    max_examples: int = 8192
    n_dimensions: int = 64
    n_neighbours: int = 9
    sharpness: float = 16.0
    seed: int = 0


DEFAULT_QUALITY_SETTINGS = QualitySettings()


@dataclass(frozen=True)
class QualityModel:
    """A projection from terms to the latent space, and the labelled documents' embeddings."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int = 1
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = DEFAULT_QUALITY_SETTINGS,
    ) -> QualityModel:
        """Fit the model on the documents that have a ``quality`` of 0 or 1 in ``labels``.

        Null labels and ids are ignored. Each id is one example, with its labels averaged.
        """
        labelled_df = labels.select("doc_id", "quality").dropna()
        labelled_df = labelled_df.groupBy("doc_id").agg(avg("quality").alias("label"))
        labelled_df = labelled_df.join(docs, "doc_id", "left_semi")
        sample_df = bounded_sample(
            labelled_df, settings.max_examples, settings.seed, "doc_id"
        )
        terms = apply_text_udf(
            sanitize_text(), lambda t: to_binary_array(term_frequencies(t)), pa.binary()
        )
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sample_df), "doc_id")
            .select("doc_id", "label", terms.alias("terms"))
            .groupBy("doc_id", "label")
            .agg(F.min("terms").alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
        if not len(examples):
            return cls(
                np.zeros((_N_TERMS, 1)), np.zeros((1, 1), np.float32), np.array([0.5])
            )
        frequencies = binary_to_matrix(examples["terms"], np.float32)
        projection = _fit_lsa_projection(frequencies, settings.n_dimensions)
        vectors = _normalize_and_quantize(frequencies @ projection)
        example_labels = examples["label"].to_numpy()
        k = min(settings.n_neighbours, len(vectors))
        return cls(projection, vectors, example_labels, k, settings.sharpness)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors in the latent space."""
        return _normalize_and_quantize(term_frequencies(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest neighbours."""
        scores = np.full(len(vectors), self.labels.mean())
        for start in range(0, len(vectors), _BLOCK_ROWS):
            cosines = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            kth_cosines = np.partition(cosines, -self.n_neighbours)[
                :, [-self.n_neighbours]
            ]
            flat_idx = np.flatnonzero(
                cosines >= np.maximum(kth_cosines, _QUANTIZATION_SCALE**-2)
            )
            rows, neighbours = np.divmod(flat_idx, len(self.vectors))
            weights = cosines.take(flat_idx).astype(np.float64) ** self.sharpness
            weight_sums = np.bincount(rows, weights, len(cosines))
            label_sums = np.bincount(
                rows, weights * self.labels[neighbours], len(cosines)
            )
            np.divide(
                label_sums,
                weight_sums,
                out=scores[start : start + _BLOCK_ROWS],
                where=weight_sums > 0,
            )
        return scores

    def score(self, column: str = "text") -> Column:
        """Return a quality score from 0 to 1 for each row, computed from the text alone.

        Long texts are never truncated, and null text is scored as an empty string. A text with no
        similar example gets the mean label, or 0.5 if the model was fitted without examples.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> np.ndarray:
            return broadcast_model.value.vote(broadcast_model.value.embed(texts))

        return apply_text_udf(sanitize_text(column), score_batch, pa.float64())


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square roots of its relative frequencies per term type."""
    words = EncodedWords.of(texts)
    counts_by_type = (
        _hashed_counts(words, words.vocabulary, _WORD_TERMS),
        _hashed_counts(words, _word_shapes(words.vocabulary), _SHAPE_TERMS),
        _layout_features(words, EncodedWords.from_lists(pc.split_pattern(texts, "\n"))),
    )
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in counts_by_type
    ]
    return np.sqrt(np.hstack(frequencies, dtype=np.float32))


def _hashed_counts(words: EncodedWords, terms: pa.Array, n_buckets: int) -> np.ndarray:
    buckets = (hash_strings(terms) % n_buckets).astype(np.int64)
    flat_idx = words.owners() * n_buckets + buckets[words.codes]
    return np.bincount(flat_idx, minlength=len(words.counts) * n_buckets).reshape(
        -1, n_buckets
    )


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Collapse each word to its runs of uppercase, lowercase, digits and symbols: ``Aa.``, ``0%``."""
    data, offsets = to_byte_buffer(vocabulary)
    shapes = _SHAPE_OF_BYTE[data]
    is_run_start = change_mask(shapes)
    is_run_start[offsets[offsets < len(data)]] = True
    return to_binary_array(
        shapes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    )


def _repetition_features(tokens: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct token ratio and the relative frequency of its top token."""
    keys = np.sort(tokens.owners() << 32 | tokens.codes)
    offsets = run_offsets(keys)
    text_idx = keys[offsets[:-1]] >> 32
    max_counts = np.zeros(len(tokens.counts), np.int64)
    np.maximum.at(max_counts, text_idx, np.diff(offsets))
    n_tokens = np.maximum(tokens.counts, 1)
    return (
        np.bincount(text_idx, minlength=len(n_tokens)) / n_tokens,
        max_counts / n_tokens,
    )


def _layout_features(words: EncodedWords, lines: EncodedWords) -> np.ndarray:
    """Return length and repetition features, scaled to [0, 1] and soft-binned over nearby bins."""
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    n_bytes = np.bincount(words.owners(), lengths, len(words.counts))
    features = np.column_stack(
        [
            np.log2(1 + words.counts) / 12,
            np.log2(1 + n_bytes / np.maximum(words.counts, 1)) / 4,
            np.log2(1 + words.counts / np.maximum(lines.counts, 1)) / 12,
            *_repetition_features(words),
            _repetition_features(lines)[0],
        ]
    )
    bin_positions = features.clip(0, 1)[:, :, None] * (_LAYOUT_BINS - 1)
    return np.maximum(2 - np.abs(bin_positions - np.arange(_LAYOUT_BINS)), 0).reshape(
        len(features), -1
    )


def _fit_lsa_projection(frequencies: np.ndarray, n_dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors of the tf-idf matrix, scaled by the IDF weights."""
    idf = 1 + np.log(
        (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0))
    )
    tfidf = frequencies * idf.astype(np.float32)
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    return idf[:, None] * eigenvectors[:, -min(n_dimensions, len(frequencies)) :]


def _normalize_and_quantize(vectors: np.ndarray) -> np.ndarray:
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return (
        np.rint(vectors / norms * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    ).astype(np.float32)
