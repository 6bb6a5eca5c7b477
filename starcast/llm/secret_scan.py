"""Detect credentials in documents with high-recall regexes and a random forest classifier.

Patterns that match unknown key formats also match checksums, identifiers and placeholders. The
classifier is trained on labelled findings to filter out these false positives. Its value features
are a candidate's length, character transitions and dictionary word coverage. Nearby words and path
words are *context features*: each is encoded as a log odds ratio learned in training, and these are
aggregated per feature kind.

A scan is a single pass with no shuffle, and candidate values are never written or collected.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline_outer, xxhash64

from starcast.llm.batches import apply_text_udf, iter_slices, sanitize_text
from starcast.llm.forest import Forest
from starcast.llm.secret_features import (
    CONTEXT_FEATURE_KINDS,
    Dictionary,
    extract_context_features,
    extract_value_features,
)
from starcast.llm.tables import bounded_sample
from starcast.sources.filesystem import Folder

_CANDIDATE = re.compile(
    r"""
      (?<=[=:]) (?! >? \ {0,2} ["']? [\w+.:-]{1,32} :// ) (?:
          >? \ {0,2} ["'] (?P<quoted> [^\s"']{8,}+ ) (?=["'])
        | (?i: (?<=key.) | (?<=pwd.) | (?<=pass.) | (?<=auth.) | (?<=token.) | (?<=secret.)
             | (?<=passwd.) | (?<=password.) | (?<=passphrase.) | (?<=credential.)
             | (?<=credentials.) | (?<=\ =) )
          \ {0,2} (?P<assigned> [^\s"']{8,} )
      )
    | -----BEGIN \ [A-Z0-9\ ]{1,40} ----- (?:\s|\\n)++
      (?P<block> [\w+/=\\]++ (?:\s++[\w+/=\\]++)*+ ) (?=\s*+-----END)
    | :// [\w.-]{0,64} : (?P<in_url> [^\s/@]{4,}+ ) (?=@)
    | (?<![\w+/-]) (?=[\w+/-]{16}) (?=[\w+/-]*? (?: [A-Za-z][0-9] | [0-9][A-Za-z] | [a-z][A-Z] ))
      (?! //[\w.-]{0,64}: ) (?P<opaque> [\w+/-]+ (?: \.[\w-]{16,} )* ={0,2} )
    """,
    re.VERBOSE | re.ASCII,
)

# Every match contains or follows one of these patterns, which are much faster to search for.
_CANDIDATE_PREFILTER = "[=:]|-----BEGIN|[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]"
_CONTEXT_CHARACTERS = 48

_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "rule": pa.string()}
_CONTEXT_COLUMNS = ("value", "before", "after", "path")
_CANDIDATE_TYPE = pa.struct(
    _SPAN_FIELDS | dict.fromkeys(_CONTEXT_COLUMNS[:-1], pa.string())
)
_SCORED_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"score": pa.float64()}))
_REDACTION_TYPE = pa.struct({"masked": pa.string(), "secrets": _SCORED_SPANS_TYPE})
_RAW_FEATURES_TYPE = pa.struct(
    {"shape": pa.list_(pa.float64()), "clues": pa.list_(pa.string())}
)


class Candidate(NamedTuple):
    """A potential secret, with its offsets, the rule that matched and the surrounding text."""

    start: int
    end: int
    rule: str
    value: str
    before: str
    after: str


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for training the random forest.

    Attributes:
        max_examples: Maximum number of findings in the deterministic training sample.
        min_clue_findings: Minimum number of sampled findings a context feature must appear in.
        n_trees: Number of trees.
        max_depth: Maximum depth of each tree.
        seed: Random seed for the training sample and each tree's rows and features.
    """

    max_examples: int = 10_000
    min_clue_findings: int = 10
    n_trees: int = 32
    max_depth: int = 12
    seed: int = 0


DEFAULT_FOREST_SETTINGS = ForestSettings()


def candidates_in(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's candidates in order: assigned values, URL passwords, key blocks, tokens."""

    def extract_candidates(text: str) -> list[Candidate]:
        return [
            Candidate(
                *(start, end, match.lastgroup, text[start:end]),
                text[max(start - _CONTEXT_CHARACTERS, 0) : start],
                text[end : end + _CONTEXT_CHARACTERS],
            )
            for match in _CANDIDATE.finditer(text)
            for start, end in [match.span(match.lastgroup)]
        ]

    prefilter_mask = pc.match_substring_regex(texts, _CANDIDATE_PREFILTER).to_pylist()
    return [
        extract_candidates(text.as_py()) if passed else []
        for text, passed in zip(texts, prefilter_mask)
    ]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per ``Candidate``, with ``doc_id`` and ``path``. Add a ``label`` to train."""
    candidates = apply_text_udf(
        sanitize_text(), candidates_in, pa.list_(_CANDIDATE_TYPE)
    )
    exploded = docs.select(
        "doc_id", col(path).cast("string").alias("path"), inline_outer(candidates)
    )
    return exploded.where("rule IS NOT NULL")


@dataclass(frozen=True)
class SecretForest:
    """A fitted random forest, with its dictionary and each context feature's log odds ratio."""

    dictionary: Dictionary
    clue_odds: Mapping[str, float]
    forest: Forest

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        words: Iterable[str],
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> SecretForest:
        """Train on ``value``, ``before``, ``after``, ``path`` and ``label`` (1 for a secret).

        ``words`` populates the dictionary. Rows whose label is not 0 or 1 are ignored, and nulls in
        other columns are treated as empty strings. Raises an error if the input is empty or does
        not contain both classes.
        """
        dictionary = Dictionary(words)

        def featurize(*columns: pa.Array) -> list[tuple]:
            return list(zip(*_extract_raw_features(_rows(columns), dictionary)))

        labelled = findings.select(*_CONTEXT_COLUMNS, col("label").cast("double"))
        labelled = labelled.where("label IN (0, 1)").select(
            "label",
            xxhash64(*labelled.columns).alias("key"),
            _apply_text_udf(_CONTEXT_COLUMNS, featurize, _RAW_FEATURES_TYPE).alias(
                "described"
            ),
        )
        sample = bounded_sample(labelled, settings.max_examples, settings.seed, "key")
        examples = sample.select("label", "described.*").toArrow()
        labels = examples["label"].to_numpy()
        context_features = examples["clues"].to_pylist()
        if len(set(labels)) < 2:
            raise ValueError("the findings must include both secrets and false alarms")
        log_odds = _fit_log_odds(context_features, labels, settings.min_clue_findings)
        features = _build_feature_matrix(
            np.stack(examples["shape"].to_numpy()),
            _apply_indicator_dropout(context_features),
            log_odds,
        )
        classifier = RandomForestClassifier(
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
        )
        return cls(
            dictionary,
            log_odds,
            Forest.grow(findings.sparkSession, classifier, features, labels),
        )

    def probabilities(self, rows: Sequence[tuple[str, str, str, str]]) -> np.ndarray:
        """Return the probability that each ``(value, before, after, path)`` row is a secret."""
        if not rows:
            return np.empty(0)
        value_features, context_features = _extract_raw_features(rows, self.dictionary)
        return self.forest.probabilities(
            _build_feature_matrix(value_features, context_features, self.clue_odds)
        )

    def findings(
        self, texts: pa.Array, paths: pa.Array
    ) -> list[list[tuple[int, int, str, float]]]:
        """Return the start, end, rule and probability of each text's candidates."""
        candidates_by_text = candidates_in(texts)
        rows = [
            (*c[3:], path)
            for candidates, path in zip(candidates_by_text, paths.to_pylist())
            for c in candidates
        ]
        scores = iter(self.probabilities(rows).tolist())
        return [
            [(*candidate[:3], next(scores)) for candidate in candidates]
            for candidates in candidates_by_text
        ]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Set ``score`` to the probability that each row of ``find_candidates`` is a secret."""
        broadcast_model = candidates.sparkSession.sparkContext.broadcast(self)
        score = _apply_text_udf(
            _CONTEXT_COLUMNS,
            lambda *cols: broadcast_model.value.probabilities(_rows(cols)),
            pa.float64(),
        )
        return candidates.withColumn("score", score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, which must not already contain one."""
        nodes = {name: values.tolist() for name, values in vars(self.forest).items()}
        payload = {
            "words": sorted(self.dictionary.words),
            "odds": self.clue_odds,
            "nodes": nodes,
        }
        Folder(spark, path).write_json("secret_forest.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretForest:
        """Load a saved model."""
        payload = Folder(spark, path).read_json("secret_forest.json")
        forest = Forest(
            **{name: np.array(values) for name, values in payload["nodes"].items()}
        )
        return cls(Dictionary(payload["words"]), payload["odds"], forest)


def scan_for_secrets(
    docs: DataFrame, model: SecretForest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Score each candidate: ``doc_id``, ``start``, ``end``, ``rule``, ``score`` and ``is_secret``.

    Offsets are in characters with an exclusive end, and matched values are omitted from the result.
    The threshold is inclusive. A null or empty text has no candidates, a null path contributes no
    words, and texts are never truncated. Rows are scanned independently, so duplicate rows produce
    duplicate findings, and null ids are preserved. Other columns are ignored, and empty input
    returns no rows.
    """
    scored = model.score(find_candidates(docs, path))
    is_secret = (col("score") >= threshold).alias("is_secret")
    return scored.select("doc_id", "start", "end", "rule", "score", is_secret)


def redact_secrets(
    docs: DataFrame, model: SecretForest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Mask each secret in ``text`` with asterisks, and list the findings in a ``secrets`` column.

    Rows are scanned as in ``scan_for_secrets``, and a null text stays null. An existing ``secrets``
    column is overwritten and all other columns are preserved. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def redact(texts: pa.Array, paths: pa.Array) -> list[tuple]:
        findings_by_text = broadcast_model.value.findings(texts, paths)
        secrets = [
            [finding for finding in findings if finding[-1] >= threshold]
            for findings in findings_by_text
        ]
        return [
            (_mask_secrets(t.as_py(), spans) if spans else None, spans)
            for t, spans in zip(texts, secrets)
        ]

    result = _apply_text_udf(("text", path), redact, _REDACTION_TYPE)
    text = coalesce(result["masked"], "text")
    return docs.withColumns({"text": text, "secrets": result["secrets"]})


def _apply_text_udf(
    columns: Sequence[str], func: Callable, return_type: pa.DataType
) -> Column:
    first, *others = (sanitize_text(col(name).cast("string")) for name in columns)
    return apply_text_udf(first, func, return_type, beside=others)


def _rows(columns: Sequence[pa.Array]) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in columns)))


def _mask_secrets(text: str, secrets: Sequence[tuple]) -> str:
    parts, prev_end = [], 0
    for start, end, *_ in secrets:
        parts += [text[prev_end:start], "*" * (end - start)]
        prev_end = end
    return "".join([*parts, text[prev_end:]])


def _extract_raw_features(
    rows: Sequence[tuple], dictionary: Dictionary
) -> tuple[np.ndarray, list]:
    values = pa.array([value for value, *_ in rows], pa.string())
    value_features = np.vstack(
        [extract_value_features(chunk, dictionary) for chunk in iter_slices(values)]
    )
    return value_features, [extract_context_features(*row, dictionary) for row in rows]


def _fit_log_odds(
    context_features: Sequence[list[str]], labels: np.ndarray, min_count: int
) -> dict[str, float]:
    """Compute each frequent context feature's log odds ratio, smoothed towards zero."""
    counts = Counter(chain(*context_features))
    secret_counts = Counter(chain(*compress(context_features, labels)))
    prior = labels.mean()

    def log_odds(n_secret: int, n: int) -> float:
        return math.log((n_secret / prior + 2) / ((n - n_secret) / (1 - prior) + 2))

    # Round to steps of 0.5. With finer steps the trees would overfit to individual words.
    frequent = sorted((feature, n) for feature, n in counts.items() if n >= min_count)
    return {
        feature: round(2 * log_odds(secret_counts[feature], n)) / 2
        for feature, n in frequent
    }


def _apply_indicator_dropout(context_features: Sequence[list[str]]) -> list[list[str]]:
    """Drop ``path`` or ``near`` features from half the rows: real texts often have no known ones."""
    dropped_kinds = cycle(["path", "near", None, None])
    return [
        [f for f in row if f.partition(":")[0] != kind]
        for row, kind in zip(context_features, dropped_kinds)
    ]


def _build_feature_matrix(
    value_features: np.ndarray, context_features: Sequence[list[str]], log_odds: Mapping
) -> np.ndarray:
    """Append the max, min and sum of context log odds, per kind and overall, to value features."""

    def aggregate_log_odds(row_features: list[str]) -> list[float]:
        log_odds_by_kind = defaultdict(lambda: [0.0])
        for feature in log_odds.keys() & row_features:
            log_odds_by_kind[feature.partition(":")[0]].append(log_odds[feature])
        groups = [log_odds_by_kind[kind] for kind in CONTEXT_FEATURE_KINDS]
        return [
            agg(group)
            for group in (*groups, [*chain(*groups)])
            for agg in (max, min, sum)
        ]

    return np.hstack([value_features, list(map(aggregate_log_odds, context_features))])
