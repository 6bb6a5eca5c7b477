"""Score streams with saved models.

Each model is fitted once, before the first micro-batch, and saved to the output directory. A
restarted stream loads the same model, so a pair's prediction doesn't depend on when it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starcast.columns import BUSINESS
from starcast.operators.blending import CF_WEIGHT, HybridModel
from starcast.operators.collaborative import ItemCF
from starcast.operators.merge import add_to_totals
from starcast.operators.ratings import filter_labelled
from starcast.operators.trees import DEFAULT_TREE_SETTINGS, TreeSettings
from starcast.sources.csv_lines import parse_pair_lines
from starcast.sources.lines import accepted, rejected
from starcast.sources.scratch import materialize
from starcast.sources.store import Commit, open_store
from starcast.sources.tables import SideTables, read_table, stream_table
from starcast.streaming.runner import run_stream


def stream_hybrid_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    cf_weight: float = CF_WEIGHT,
    trees: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Score incoming user-business pairs with the saved hybrid model."""
    store = open_store(spark, output_dir, "stream_hybrid_scoring")
    if "model" not in store.names:
        train_df = read_table(spark, data_dir, "train_ratings")
        side_tables = SideTables.read(spark, data_dir)
        with store.commit() as commit:
            HybridModel.fit_and_save(
                train_df, side_tables, commit.folder("model"), trees, cf_weight
            )
    model = HybridModel.load(spark, store.path("model"))

    def score_batch(commit: Commit, parsed_df: DataFrame) -> None:
        parsed_df = materialize(parsed_df)
        commit.append("predictions", model.predict(accepted(parsed_df)))
        commit.append("quarantine", rejected(parsed_df))

    run_stream(
        parse_pair_lines(stream_table(spark, data_dir, "csv_lines")),
        store,
        score_batch,
        interval,
    )
    return store.read("predictions")


def stream_cf_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track collaborative filtering error per business as ground-truth ratings arrive."""
    store = open_store(spark, output_dir, "stream_cf_error_monitor")
    if "model" not in store.names:
        with store.commit() as commit:
            ItemCF.fit(read_table(spark, data_dir, "train_ratings")).save(
                commit.folder("model")
            )
    metrics = {
        "mean_stars": expr("stars_sum / n"),
        "mean_cf": expr("cf_sum / n"),
        "rmse": expr("sqrt(squared_error_sum / n)"),
    }

    def update_metrics(commit: Commit, ratings: DataFrame) -> None:
        ratings = materialize(ratings)
        model = ItemCF.load(spark, store.path("model"), only_for=ratings)
        batch_sums = (
            model.predict(ratings)
            .groupBy(BUSINESS)
            .agg(
                expr("count(*) AS n"),
                expr("sum(stars) AS stars_sum"),
                expr("sum(cf) AS cf_sum"),
                expr("sum(pow(cf - stars, 2)) AS squared_error_sum"),
            )
        )
        totals = add_to_totals(
            commit.find("errors"), materialize(batch_sums), [BUSINESS]
        )
        commit.upsert("errors", totals.withColumns(metrics), [BUSINESS])

    run_stream(
        filter_labelled(stream_table(spark, data_dir, "val_ratings")),
        store,
        update_metrics,
        interval,
    )
    return store.read("errors").select(BUSINESS, "n", *metrics)
