"""Tests for secret candidates, features and held-out accuracy. All credentials are synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from starcast.llm import queries
from starcast.llm.forest import Forest
from starcast.llm.secret_examples import (
    FAMILIES,
    RandomValueGenerator,
    label_findings,
    generate_synthetic_texts,
    fit_baseline_forest,
)
from starcast.llm.secret_features import (
    Dictionary,
    find_common_words,
    extract_value_features,
    load_vocabulary_words,
)
from starcast.llm.secret_scan import (
    ForestSettings,
    SecretForest,
    find_candidates,
    redact_secrets,
    scan_for_secrets,
)
from starcast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import make_df, get_physical_plan, to_pandas, collect_tuples

WORDS = "account balance change example handler here number request value your".split()
LABELLED_SCHEMA = "doc_id bigint, text string, source string, label int"
HEX = "0f9a7c31d2e84b56a0c1f37e9b2d4c68"


def make_synthetic_documents(seed, n):
    """Yield documents with a secret, or a false positive that only one feature type can detect."""
    rng = random.Random(seed)
    for doc_id in range(n):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        letters = "".join(rng.choices(string.ascii_lowercase, k=18))
        phrase = "".join(rng.sample(WORDS, 3))
        placeholder = "X" * rng.randint(8, 40)
        text, path, label = rng.choice(
            [
                (f'token = "{rng.randbytes(20).hex()}"', "src/app.py", 1),
                (f'checksum = "{rng.randbytes(20).hex()}"', "src/app.py", 0),
                (f'api_key = "{key}"', "src/app.py", 1),
                (f'api_key = "{key}"', "docs/sample.md", 0),
                (f'pwd = "{letters}"', "src/app.py", 1),
                (f'pwd = "{phrase}"', "src/app.py", 0),
                (f'token = "{placeholder}"', "src/app.py", 0),
            ]
        )
        yield doc_id, f"{rng.choice(WORDS)} {text} {rng.choice(WORDS)}", path, label


@pytest.fixture(scope="module")
def forest(spark):
    docs = make_df(spark, list(make_synthetic_documents(0, 700)), LABELLED_SCHEMA)
    findings = find_candidates(docs).join(docs.select("doc_id", "label"), "doc_id")
    return SecretForest.fit(
        findings, frozenset(WORDS), ForestSettings(n_trees=12, max_depth=8)
    )


@pytest.fixture(scope="module")
def starter(spark):
    return fit_baseline_forest(spark)


def test_find_candidates_extracts_values_by_rule(spark):
    texts = {
        f"é see {HEX}.": [("opaque", HEX)],
        "name: 'correct-horse'": [("quoted", "correct-horse")],
        "PASSWORD=hunter2hunter2 next": [("assigned", "hunter2hunter2")],
        "https://me:pa55w0rd@example.com": [("in_url", "pa55w0rd")],
        'url = "redis://:pa55w0rd@host"': [("in_url", "pa55w0rd")],
        "note: incomprehensibilities are plain words, and x = 1": [],
    }
    candidates = find_candidates(
        make_documents(spark, list(texts)), path="doc_id"
    ).collect()
    for doc_id, (text, expected) in enumerate(texts.items()):
        doc_candidates = [row for row in candidates if row.doc_id == doc_id]
        assert [
            (row.rule, text[row.start : row.end]) for row in doc_candidates
        ] == expected
        assert all(row.before + row.value + row.after == text for row in doc_candidates)


def test_common_words_and_dictionary_coverage(spark):
    docs = make_documents(
        spark, ["Your key, your value; YOUR value!", None, "the the the zebra apple"]
    )
    assert find_common_words(docs, 3) == {"your", "value", "apple"}
    assert (
        extract_value_features(pa.array(["YourValue_9"]), Dictionary(WORDS))[0, 2]
        == 9 / 11
    )


def test_features_match_reference_implementation():
    rng = random.Random(0)
    parts = [*WORDS, "Your", "HERE", "he", "re", *"aabZ019_-./+(!"]
    values = ["".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(300)]
    for value, row in zip(
        values, extract_value_features(pa.array(values), Dictionary(WORDS))
    ):
        n, candidates = max(len(value), 1), product(range(len(value)), WORDS)
        matches = [
            (i, word) for i, word in candidates if value.lower().startswith(word, i)
        ]
        covered = {i + j for i, word in matches for j in range(len(word))}
        entropy = -sum(
            count / n * math.log2(count / n) for count in Counter(value).values()
        )
        transitions = Counter(
            pairwise(c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in value)
        )
        assert row[:3] == pytest.approx([len(value), entropy, len(covered) / n])
        assert row[-18:-2].tolist() == [
            transitions[pair] / n for pair in product(range(4), repeat=2)
        ]


def test_exported_forest_matches_spark_ml_probabilities(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 9, (300, 4)) / 2
    labels = (features[:, 0] * features[:, 1] + rng.normal(size=300) > 3) * 1.0
    estimator = RandomForestClassifier(numTrees=5, maxDepth=4, seed=1)
    rows = [(Vectors.dense(row), float(label)) for row, label in zip(features, labels)]
    model = estimator.fit(
        spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    )
    boundary_features = features + 0.25
    expected = [
        model.predictProbability(Vectors.dense(row))[1]
        for row in boundary_features[:60]
    ]
    actual = Forest.grow(spark, estimator, features, labels).probabilities(
        boundary_features[:60]
    )
    assert actual == pytest.approx(expected)


def test_precision_and_recall_on_held_out_families(spark):
    words = load_vocabulary_words()

    def evaluate_fold(fold):
        test_families = dict(list(FAMILIES.items())[fold::6])
        train_families = {
            name: family
            for name, family in FAMILIES.items()
            if name not in test_families
        }
        findings = label_findings(
            spark.createDataFrame(generate_synthetic_texts(words, train_families))
        )
        test_set = generate_synthetic_texts(
            words, test_families, each=50, seed=1
        ).combine_chunks()
        texts, paths = (test_set[name].chunk(0) for name in ("text", "source"))
        test_findings = SecretForest.fit(findings, words).findings(texts, paths)
        predictions = (
            any(score >= 0.5 for *_, score in doc_findings)
            for doc_findings in test_findings
        )
        return Counter(zip(test_set["is_secret"].to_pylist(), predictions))

    with ThreadPoolExecutor(3) as pool:
        counts = sum(pool.map(evaluate_fold, range(6)), Counter())
    true_pos = counts[True, True]
    false_neg = counts[True, False]
    false_pos = counts[False, True]
    assert (
        true_pos / (true_pos + false_neg) >= 0.9
        and true_pos / (true_pos + false_pos) >= 0.9
    )


COMMON_TEMPLATES = [
    (
        True,
        'password = "{}"',
        lambda gen: f"{gen.one('summer', 'blue')}Tiger{gen.randrange(100)}",
    ),
    (
        True,
        "postgres://app:{}@db.example.com/x",
        lambda gen: f"Dragon{gen.randint(1950, 2020)}",
    ),
    (True, 'credential = "{}"', lambda gen: gen.randbytes(20).hex()),
    (True, 'api_key = "{}"', RandomValueGenerator.uuid),
    (True, "curl -H 'Authorization: Bearer {}'", RandomValueGenerator.web_token),
    (True, "{}", lambda gen: f"ghp_{gen.text(36, 36)}"),
    (False, '<script integrity="sha384-{}">', lambda gen: gen.base64(48)),
    (False, "data:image/png;base64,{}", lambda gen: gen.base64(60, 300)),
    (False, "request_id={}", lambda gen: gen.text(24, 32)),
    (False, "X-Request-Id: {}", RandomValueGenerator.uuid),
    (False, "commit {}", lambda gen: gen.randbytes(20).hex()),
    (
        False,
        'api_key = "{}"',
        lambda gen: gen.one("YOUR_API_KEY", "${API_KEY}", "x" * 32),
    ),
]


@pytest.mark.parametrize(("is_secret", "form", "value"), COMMON_TEMPLATES)
def test_classifies_common_templates_embedded_in_unseen_text(
    starter, is_secret, form, value
):
    values = [value(RandomValueGenerator(seed, WORDS)) for seed in range(20)]
    texts = [
        f"{random_text(i, 9)} {form.format(v)} {random_text(i + 20, 9)}"
        for i, v in enumerate(values)
    ]
    findings = starter.findings(pa.array(texts), pa.array(["web"] * 20))
    detected = [
        [t[a:b] for a, b, _, score in doc_findings if score >= 0.5]
        for t, doc_findings in zip(texts, findings)
    ]
    assert detected == [[v] * is_secret for v in values]


def test_masks_tokens_in_sample_data_in_a_single_pass(
    spark, medium_dir, starter, tmp_path
):
    starter.save(spark, str(tmp_path))
    result = queries.secret_findings(spark, medium_dir, str(tmp_path))
    assert [
        get_physical_plan(result).count(s) for s in ("Scan", "EvalPython", "Exchange")
    ] == [1, 1, 0]
    token_pattern = re.compile(r"\b[0-9a-fA-F]{40}\b")
    docs = collect_tuples(read_corpus_table(spark, medium_dir))
    expected = [
        (doc_id, *token_pattern.subn("*" * 40, text)) for doc_id, text, *_ in docs
    ]
    assert (
        any(n for *_, n in expected)
        and collect_tuples(result.drop("secrets")) == expected
    )


def test_single_document_table_uses_baseline_forest(spark, starter, tmp_path):
    text = f'commit {HEX}12345678 has token = "{HEX}"'
    make_edge_case_documents(spark, [(1, text, None, None, 0)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    assert row.text == f'commit {HEX}12345678 has token = "{"*" * len(HEX)}"'
    assert row.secrets == starter.findings(pa.array([text]), pa.array([""]))[0][1:]


def test_rejects_false_positives_in_held_out_documents(spark, forest):
    docs = make_df(spark, list(make_synthetic_documents(1, 400)), LABELLED_SCHEMA)
    findings = to_pandas(scan_for_secrets(docs, forest).join(docs, "doc_id"))
    assert len(findings) == 400
    assert (findings.is_secret == findings.label).mean() >= 0.98


def test_handles_edge_case_rows(spark, forest):
    row = (10, f'{LONG_TEXT} token = "{HEX}"', None, None, None)
    findings = scan_for_secrets(
        make_edge_case_documents(spark, [*EDGE_CASE_ROWS, row, row, (None, *row[1:])]),
        forest,
    )
    expected = (len(LONG_TEXT) + 10, len(LONG_TEXT) + 10 + len(HEX), "quoted", True)
    assert collect_tuples(findings.drop("score")) == [
        (doc_id, *expected) for doc_id in (None, 10, 10)
    ]
    assert scan_for_secrets(make_edge_case_documents(spark, []), forest).collect() == []


def test_redaction_masks_only_secrets(any_spark, forest):
    def make_rows(value):
        text = f'é token = "{value}" and some more words checksum = "{HEX}12345678"'
        return [
            *EDGE_CASE_ROWS,
            *((doc_id, text, "", "src/app.py", 0) for doc_id in (7, 10, 10, None)),
        ]

    redacted = redact_secrets(
        make_edge_case_documents(any_spark, make_rows(HEX)), forest
    ).drop("secrets")
    assert collect_tuples(redacted) == collect_tuples(
        make_edge_case_documents(any_spark, make_rows("*" * len(HEX)))
    )
    assert (
        redact_secrets(make_edge_case_documents(any_spark, []), forest).collect() == []
    )


@pytest.mark.parametrize("texts", [[], [HEX]], ids=["no findings", "one label"])
def test_fit_requires_both_labels(spark, texts):
    findings = find_candidates(make_documents(spark, texts), "doc_id").selectExpr(
        "*", "1 AS label"
    )
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        SecretForest.fit(
            findings, find_common_words(make_edge_case_documents(spark, []))
        )
