"""Identify languages from averaged subword embeddings (Joulin et al., 2017).

A text is represented by the mean embedding of its words' hashed byte n-grams, and a linear softmax
classifier predicts its language. Spark converts a bounded sample of documents into sparse counts of
all their subwords, and stochastic gradient descent streams through them one shard at a time. The
model is then broadcast, so prediction needs no shuffle. Part of the sample is held out to calibrate
the probabilities, including for short texts, and to set the thresholds for rejecting a prediction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_integers,
    segment_sums,
    stable_argsort,
)
from starcast.llm.batches import (
    EncodedWords,
    to_binary_array,
    to_byte_buffer,
    apply_text_udf,
    sanitize_text,
)
from starcast.llm.tables import checkpoint_to_table

UNDETERMINED = "und"

_SUBWORD_BYTES = (2, 3, 4)
_SLICE_BYTES = 2 << 20
_TEXTS_PER_SHARD = 1000

# Each text is augmented with snippets of these word counts, as examples of short texts.
_SNIPPET_WORDS = (1, 4, 16)

# This fraction of known subwords is always sufficient, however homogeneous the sample was.
_MIN_SUBWORD_COVERAGE = 0.9

_COUNT_DTYPE = np.dtype([("bucket", "<u4"), ("n", "<u4")])
_PREDICTION_TYPE = pa.struct(
    {"best": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters.

    Attributes:
        max_examples: Maximum number of documents in the deterministic training sample, split
            evenly across languages. Documents are not truncated.
        n_buckets: Number of hash buckets for subwords, each with its own embedding.
        n_dimensions: Embedding dimension.
        n_steps: Minimum number of gradient steps. Each step uses one example, and every example is
            used at least once.
        learning_rate: Initial learning rate, which decays linearly to zero.
        precision: Target precision of accepted predictions.
        unfamiliar_share: Texts are rejected if their fraction of known subwords is below this
            quantile of the holdout set. This filters out scripts not seen in training.
        seed: Random seed for sampling and training.
    """

    max_examples: int = 10_000
    n_buckets: int = 1 << 17
    n_dimensions: int = 16
    n_steps: int = 20_000
    learning_rate: float = 0.5
    precision: float = 0.99
    unfamiliar_share: float = 0.002
    seed: int = 0


DEFAULT_LANGUAGE_SETTINGS = LanguageSettings()


class TrainingExample(NamedTuple):
    """A text's label, distinct subword buckets, their relative frequencies and its subword count."""

    label: int
    buckets: np.ndarray
    shares: np.ndarray
    n_subwords: int

    def mean(self, bucket_embeddings: np.ndarray) -> np.ndarray:
        """Return the weighted mean embedding. The product is too small to be worth multithreading."""
        return np.einsum("i,ij", self.shares, bucket_embeddings)


@dataclass(frozen=True)
class TrainingSample:
    """Sampled documents stored as a table of subword counts and read one shard at a time."""

    table: DataFrame
    languages: tuple[str, ...]
    shards: Sequence[int]
    held_shards: Sequence[int]

    @classmethod
    def of(cls, docs: DataFrame, settings: LanguageSettings) -> TrainingSample:
        """Sample the documents with the lowest hashes per language, holding out every fifth one."""
        sample_key = (
            shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", "text"), 11)
            / 2**53
        )
        labelled = docs.select(
            "text", col("lang").cast("string"), sample_key.alias("lot")
        )
        labelled = labelled.where("lang IS NOT NULL")
        max_examples = settings.max_examples
        counts = labelled.groupBy("lang").count().limit(max_examples + 1).toArrow()
        if len(counts) > max_examples:
            raise ValueError(
                f"a sample of {max_examples} documents can't cover so many languages"
            )
        quota = max_examples // max(len(counts), 1)
        n_texts = int(np.minimum(counts["count"].to_numpy(), quota).sum())
        n_shards = 5 * math.ceil(max(n_texts, 1) / (5 * _TEXTS_PER_SHARD))

        def count_subwords(texts: pa.Array) -> pa.Array:
            return _count_subwords(texts, settings.n_buckets)

        row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        table = checkpoint_to_table(
            labelled.join(broadcast(docs.sparkSession.createDataFrame(counts)), "lang")
            .where((col("lot") * col("count") < quota) & _has_letter("text"))
            .withColumns({"place": row_number, "shard": row_number % n_shards})
            .where(col("place") <= quota)
            .repartitionById(n_shards, "shard")
            .withColumn(
                "views",
                apply_text_udf(sanitize_text(), count_subwords, pa.list_(pa.binary())),
            )
            .select("shard", "lang", "place", "views")
        )
        languages, shards = table.agg(collect_set("lang"), collect_set("shard")).first()
        holdout_shards = {shard for shard in shards if shard % 5 == 0}
        return cls(
            table,
            tuple(sorted(languages)),
            sorted(set(shards) - holdout_shards),
            sorted(holdout_shards),
        )

    def examples(self, shard: int) -> list[TrainingExample]:
        """Load a shard's examples: each full document, followed by its snippets."""
        rows = self.table.where(col("shard") == shard).toArrow()
        rows = rows.sort_by([("place", "ascending"), ("lang", "ascending")])
        labels = pc.index_in(rows["lang"], pa.array(self.languages)).to_numpy()
        data, offsets = to_byte_buffer(pc.list_flatten(rows["views"]))
        examples = []
        for label, (start, end) in zip(
            labels.repeat(1 + len(_SNIPPET_WORDS)), pairwise(offsets)
        ):
            counts = data[start:end].view(_COUNT_DTYPE)
            total = int(counts["n"].sum())
            examples.append(
                TrainingExample(label, counts["bucket"], counts["n"] / total, total)
            )
        return examples

    def held_back(self) -> Iterator[TrainingExample]:
        """Yield the holdout examples, which are excluded from training."""
        for shard in self.held_shards:
            yield from self.examples(shard)


@dataclass(frozen=True)
class LanguageModel:
    """A trained and calibrated language classifier.

    Attributes:
        languages: Class labels seen in training.
        embeddings: One row per bucket. The last column is 1 for buckets seen in training.
        output: Weights that map an embedding to one logit per language.
        sharpness: Inverse temperature by which the logits are scaled.
        half_trust: Logits are also scaled by ``n / (n + half_trust)`` for a text of ``n`` subwords.
        least_score: Minimum probability for a prediction to be accepted.
        least_familiar: Minimum fraction of a text's subwords that must have been seen in training
            for a prediction to be accepted.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0
    least_score: float = 0.0
    least_familiar: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = DEFAULT_LANGUAGE_SETTINGS
    ) -> LanguageModel:
        """Train a model to predict ``lang`` from ``text``.

        Rows with no label or no letters are ignored, as are other columns. Duplicate rows count as
        separate examples. An empty input returns a model with no languages.
        """
        sample = TrainingSample.of(docs, settings)
        if not sample.languages:
            return cls((), np.zeros((1, 1)), np.zeros((0, 0)))
        model = cls(sample.languages, *_run_gradient_descent(sample, settings))
        return (
            model._calibrated(sample.held_back(), settings)
            if sample.held_shards
            else model
        )

    def _probabilities(self, means: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        logit_scale = (
            self.sharpness * lengths / np.maximum(lengths + self.half_trust, 1)
        )
        return _softmax(
            means[:, :-1].astype(np.float64) @ self.output * logit_scale[:, None]
        )

    def _calibrated(
        self, holdout: Iterator[TrainingExample], settings: LanguageSettings
    ) -> LanguageModel:
        """Tune the logit scaling to minimize log loss, then set both acceptance thresholds."""
        embedded = (
            (e.mean(self.embeddings[e.buckets]), e.n_subwords, e.label) for e in holdout
        )
        means, lengths, labels = map(np.array, zip(*embedded))

        def log_loss(model: LanguageModel) -> float:
            label_probabilities = model._probabilities(means, lengths)[
                np.arange(len(labels)), labels
            ]
            return -np.log(label_probabilities + 1e-9).mean()

        param_grid = product(
            2 ** np.arange(-3, 3.1, 0.5), (0, 2, 4, 8, 16, 32, 64, 128)
        )
        model = min(
            (replace(self, sharpness=s, half_trust=h) for s, h in param_grid),
            key=log_loss,
        )
        probabilities = model._probabilities(means, lengths)
        scores = probabilities.max(axis=1)
        score_order = np.argsort(-scores, kind="stable")
        cumulative_correct = np.cumsum(
            (probabilities.argmax(axis=1) == labels)[score_order]
        )
        meets_precision = cumulative_correct >= settings.precision * np.arange(
            1, len(cumulative_correct) + 1
        )
        coverage_threshold = np.quantile(means[:, -1], settings.unfamiliar_share)
        return replace(
            model,
            least_score=scores[score_order][meets_precision].min(initial=1.0),
            least_familiar=min(coverage_threshold, _MIN_SUBWORD_COVERAGE),
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language, its probability and whether it is accepted."""
        words = EncodedWords.of_letters(texts)
        subwords, subwords_per_word = _hash_subwords(
            words.vocabulary, len(self.embeddings)
        )
        word_embeddings = segment_sums(
            self.embeddings,
            subwords,
            lengths_to_segment_ids(subwords_per_word),
            len(subwords_per_word),
        )
        sums = segment_sums(
            word_embeddings.astype(np.float64), words.codes, words.owners(), len(texts)
        )
        lengths = np.bincount(
            words.owners(), subwords_per_word[words.codes], len(texts)
        )
        means = sums / np.maximum(lengths, 1)[:, None]
        probabilities = self._probabilities(means, lengths)
        predicted_labels = probabilities.argmax(axis=1)
        scores = probabilities.max(axis=1)
        accepted = (scores >= self.least_score) & (means[:, -1] >= self.least_familiar)
        columns = [
            pa.array(self.languages).take(predicted_labels),
            scores.round(9),
            accepted,
        ]
        return pa.StructArray.from_arrays(columns, type=_PREDICTION_TYPE)

    def predict(self, column: str = "text") -> Column:
        """Return a struct of the ``best`` language, its ``score`` from 0 to 1, and ``accepted``.

        The prediction depends only on the text, which is never truncated. Ties go to the first
        language in sorted order. A text that is null or has no letters gets ``und``, 0 and false,
        as do all texts if the model had no training data.
        """
        undetermined = expr(
            f"struct('{UNDETERMINED}' AS best, 0D AS score, false AS accepted)"
        )
        if not self.languages:
            return undetermined
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        prediction = apply_text_udf(
            sanitize_text(column),
            lambda batch: broadcast_model.value.classify(batch),
            _PREDICTION_TYPE,
            _SLICE_BYTES,
        )
        return when(_has_letter(column), prediction).otherwise(undetermined)


def _has_letter(column: str) -> Column:
    return col(column).rlike(r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _hash_subwords(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram buckets of each ``<word>``, and the n-gram count per word."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise("<", pc.utf8_lower(vocabulary), ">", "")
    )
    byte_windows = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    sizes = np.array(_SUBWORD_BYTES)
    ngrams = (byte_windows[:, None] & ((1 << 8 * sizes) - 1).astype(np.uint32))[
        remaining_bytes[:, None] >= sizes
    ]
    subwords_per_word = np.maximum(np.diff(offsets)[:, None] - sizes + 1, 0).sum(axis=1)
    return ((hash_integers(ngrams) >> 32) * n_buckets >> 32).astype(
        np.int32
    ), subwords_per_word


def _count_subwords(texts: pa.Array, n_buckets: int) -> pa.Array:
    """Return packed subword bucket counts for each full text, followed by each of its snippets."""
    words = EncodedWords.of_letters(texts)
    subwords, subwords_per_word = _hash_subwords(words.vocabulary, n_buckets)
    n_words = words.counts[:, None]
    sizes = np.hstack([n_words, np.minimum(n_words, _SNIPPET_WORDS)])
    snippet_offsets = (hash_integers(n_words << 32 | sizes) >> 1).view(np.int64) % (
        n_words - sizes + 1
    )
    starts = (lengths_to_offsets(words.counts)[:-1, None] + snippet_offsets).ravel()
    sizes = sizes.ravel()

    word_keys = (
        lengths_to_segment_ids(sizes) * len(subwords_per_word)
        + words.codes[concat_ranges(starts, sizes)]
    )
    word_keys, word_counts = np.unique(word_keys, return_counts=True)
    example_ids, codes = np.divmod(word_keys, max(len(subwords_per_word), 1))
    buckets = subwords[
        concat_ranges(
            lengths_to_offsets(subwords_per_word)[codes], subwords_per_word[codes]
        )
    ]
    bucket_keys = example_ids.repeat(subwords_per_word[codes]) * n_buckets + buckets
    order = stable_argsort(bucket_keys)
    runs = run_offsets(bucket_keys[order])
    counts = np.empty(len(runs) - 1, _COUNT_DTYPE)
    example_ids, counts["bucket"] = np.divmod(bucket_keys[order[runs[:-1]]], n_buckets)
    counts["n"] = np.diff(
        lengths_to_offsets(word_counts.repeat(subwords_per_word[codes])[order])[runs]
    )
    packed = to_binary_array(
        counts, example_ids.searchsorted(np.arange(len(sizes) + 1))
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * (1 + len(_SNIPPET_WORDS)), packed
    )


def _run_gradient_descent(
    sample: TrainingSample, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize log loss and return the embeddings, with a seen-bucket column, and output weights."""
    rng = np.random.default_rng(settings.seed)
    n_dimensions = settings.n_dimensions
    embeddings = np.zeros((settings.n_buckets, n_dimensions))
    seen_buckets = np.zeros(settings.n_buckets)
    output_weights = rng.normal(
        0, n_dimensions**-0.5, (n_dimensions, len(sample.languages))
    )
    for shard_index, shard in enumerate(sample.shards):
        examples = sample.examples(shard)
        n_epochs = max(
            math.ceil(settings.n_steps / len(sample.shards) / len(examples)), 1
        )
        example_order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(n_epochs)]
        )
        progress = (
            shard_index + np.arange(len(example_order)) / len(example_order)
        ) / len(sample.shards)
        for example_index, learning_rate in zip(
            example_order, settings.learning_rate * (1 - progress)
        ):
            label, buckets, frequencies, _ = example = examples[example_index]
            bucket_embeddings = embeddings.take(buckets, axis=0)
            hidden = example.mean(bucket_embeddings)
            (errors,) = _softmax(hidden[None] @ output_weights)
            errors[label] -= 1
            bucket_embeddings -= frequencies[:, None] * (
                learning_rate * output_weights @ errors
            )
            embeddings[buckets], seen_buckets[buckets] = bucket_embeddings, 1
            output_weights -= hidden[:, None] * (learning_rate * errors)
    # Quantize the embeddings so that sums are exact and a text's score doesn't depend on its batch.
    return (
        np.column_stack([np.rint(embeddings * 1024) / 1024, seen_buckets]).astype(
            np.float32
        ),
        output_weights,
    )
