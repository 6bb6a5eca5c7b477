"""Queries that run each corpus operator with default settings on a directory of tables."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from starcast.llm.exact_dedup import find_exact_duplicates
from starcast.llm.fill_in_middle import fill_in_middle, restore
from starcast.llm.filter_audit import (
    DEFAULT_RULES,
    audit_filters,
    compute_filter_masks,
    with_label_flags,
)
from starcast.llm.inner_products import quantize, top_inner_products
from starcast.llm.language_id import LanguageModel
from starcast.llm.mixing import plan_mix
from starcast.llm.near_dedup import find_near_duplicates
from starcast.llm.packing import assign_slots, tokenize_and_chunk
from starcast.llm.pseudonyms import pseudonymize
from starcast.llm.quality import QualityModel
from starcast.llm.repeated_spans import remove_repeated_spans
from starcast.llm.secret_examples import fit_baseline_forest
from starcast.llm.secret_scan import SecretForest, redact_secrets
from starcast.llm.tables import read_corpus_table

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.starcast.pseudonymSecret"
_DEMO_KEY = "a public key that protects nothing"

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal identifiers replaced by pseudonyms.

    Set ``spark.starcast.pseudonymSecret`` for real data. Otherwise a publicly known demo key is
    used, and anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, _DEMO_KEY)
    if key == _DEMO_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} isn't set: anybody can reverse the result",
            stacklevel=2,
        )
    pseudonymized_df = pseudonymize(read_corpus_table(spark, data_dir), key.encode())
    return pseudonymized_df.select(
        "doc_id", "text", size("pseudonyms").alias("n_replaced"), "pseudonyms"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = LanguageModel.fit(docs.where(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict().alias("answer")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "answer.best AS lang_pred",
        "answer.score",
        "answer.accepted",
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality model on the labels in ``data_dir``, holding out 20% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return QualityModel.fit(docs, labels.where(~_in_fold(0, 5)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1 and flag those that meet ``MIN_QUALITY``."""
    docs = read_corpus_table(spark, data_dir)
    score = fit_quality_model(spark, docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    return plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    chunks = tokenize_and_chunk(read_corpus_table(spark, data_dir))
    return assign_slots(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_findings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's redacted text with the count and positions of its secrets.

    Uses the forest saved in ``model_dir`` if given, otherwise the baseline forest. Neither depends
    on the input, so a document gets the same result in any table. See ``redact_secrets`` for how
    edge cases are handled.
    """
    forest = (
        SecretForest.load(spark, model_dir) if model_dir else fit_baseline_forest(spark)
    )
    redacted_df = redact_secrets(read_corpus_table(spark, data_dir), forest)
    return redacted_df.select(
        "doc_id", "text", size("secrets").alias("n_secrets"), "secrets"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50+ byte spans seen in earlier documents; return counts and a digest of the rest."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of its output and restored text."""
    return restore(fill_in_middle(read_corpus_table(spark, data_dir))).selectExpr(
        *("doc_id", "n", "form"),
        "bigint(length(prefix)) AS prefix_chars",
        "bigint(length(middle)) AS middle_chars",
        "sha2(output, 256) AS output_sha256",
        "sha2(text, 256) AS restored_sha256",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit what the four default rules and exact deduplication (filter E) remove per source."""
    masks = compute_filter_masks(read_corpus_table(spark, data_dir))
    label_conditions = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    labelled_df = with_label_flags(
        masks, read_corpus_table(spark, data_dir, "labels"), label_conditions
    )
    return audit_filters(labelled_df, [*DEFAULT_RULES, "E"], list(label_conditions))
