"""Pipeline that turns raw documents into packed training sequences.

Filters out low-quality documents, then removes exact and near duplicates. The remaining documents
are resampled to the source weights, tokenized and packed. Each stage is checkpointed as Parquet in
the shared directory, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starcast.llm.exact_dedup import drop_exact_duplicates
from starcast.llm.mixing import DEFAULT_MIX_SETTINGS, mix
from starcast.llm.near_dedup import drop_near_duplicates
from starcast.llm.packing import (
    assemble_sequences,
    assign_slots,
    tokenize_and_chunk,
    number_copies,
)
from starcast.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, fit_quality_model
from starcast.llm.tables import read_corpus_table, checkpoint_to_table
from starcast.session import build_session
from starcast.sources.scratch import IterationState, scratch_scope
from starcast.sources.store import Store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose nearest-neighbour quality score is at least ``MIN_QUALITY``."""
    return docs.where(fit_quality_model(spark, docs, sf_dir).score() >= MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the first document."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and sequence position for each ``doc_id``, ``copy`` and ``piece``.

    Second and third copies are placed after all first copies, like additional epochs.
    """
    chunks_df = tokenize_and_chunk(number_copies(docs), carried=["copy"])
    packed_df = assign_slots(chunks_df, n_layers=DEFAULT_MIX_SETTINGS.max_copies)
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    See each stage's operator for how it handles nulls, empty or long texts, duplicate rows and
    empty tables. Every stage except the last preserves the input columns, whatever their names.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    state = IterationState()
    for _, stage in upstream_stages:
        docs = checkpoint_to_table(stage(spark, docs, sf_dir), state)
    return final_stage(spark, docs, sf_dir)


def publish(spark: SparkSession, data_dir: str, output_dir: str) -> Store:
    """Run all stages and publish the packed ``sequences`` table and the ``pieces`` index.

    The index maps each document copy to its sequences. A rerun replaces both tables atomically.
    """
    store = Store(spark, output_dir)
    with scratch_scope(), store.commit() as commit:
        chunks_df = checkpoint_to_table(run(spark, data_dir))
        commit.replace("sequences", assemble_sequences(chunks_df))
        commit.replace("pieces", chunks_df.drop("ids"))
    return store


def main(argv: Sequence[str] | None = None) -> None:
    """Publish the training sequences for a corpus and print the output paths."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("--output-dir", required=True, help="the folder to publish in")
    args = parser.parse_args(argv)
    store = publish(build_session("starcast corpus"), args.data_dir, args.output_dir)
    for name in store.names:
        print(f"{name}: {store.path(name)}")


if __name__ == "__main__":
    main()
